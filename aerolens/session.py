"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Wall-clock reading times are parsed in the
# session zone, so it must be UTC; AQE re-plans joins and shuffle sizes at run
# time and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state off the JVM heap with incremental checkpoints; a query's
    # checkpoint pins the provider it started with, so restarts are unaffected.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "aerolens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings of SESSION_DEFAULTS to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write their tables and checkpoints below.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder), so
    every executor sees the same files and a lost executor loses nothing.
    Without either setting it falls back to a folder below the session's
    warehouse (``spark.sql.warehouse.dir``), which is shared storage too.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/aerolens_work"
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/aerolens/{job}/{uuid.uuid4().hex}"


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Number of shuffle partitions that gives no task many more than ``rows_per_task`` rows.

    At least ``spark.sql.shuffle.partitions``, which is fixed and would let tasks grow with the data.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return it with no lineage.

    Iterative work (model fitting) then restarts from the saved blocks when
    an executor is lost, instead of re-running the plan that built them.
    Without a checkpoint folder the rows are persisted (memory, then disk).
    """
    from pyspark import StorageLevel

    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
