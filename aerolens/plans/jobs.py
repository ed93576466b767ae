"""Batch jobs that write tables: snapshot cycles, backfills and legacy ingestion.

Every job takes the DataFrame it works on and an output folder, writes with
Spark's writers only, and returns what it wrote, read back from storage.
Rewrites are idempotent: partitions are replaced (dynamic partition
overwrite), never appended to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.timefmt import utc_clock
from aerolens.operators.legacy_csv import TYPED_COLUMNS, parse_landing_lines
from aerolens.operators.snapshots import is_alert, station_batch_averages
from aerolens.schema import STATION_KEYS
from aerolens.session import cut_lineage
from aerolens.sources.files import latest_file_rows
from aerolens.sources.storage import path_exists

SNAPSHOT_COLUMNS = [
    "snapshot_id", *STATION_KEYS, "avg_CO2", "avg_PM2_5", "avg_O3", "processing_time",
]


SNAPSHOT_DDL = (
    "station_id string, station_name string, city string, latitude double, longitude double, "
    "avg_CO2 double, avg_PM2_5 double, avg_O3 double, processing_time timestamp, snapshot_id bigint"
)


def _read_snapshots(spark, path: str) -> DataFrame:
    """Read a snapshot table back; with its schema given, one without any row can be read too."""
    return spark.read.schema(SNAPSHOT_DDL).parquet(path)


def stored_snapshots(spark, output_root: str) -> tuple[DataFrame, DataFrame]:
    """The averages and alerts tables that the snapshot jobs keep below ``output_root``."""
    return tuple(_read_snapshots(spark, f"{output_root}/{name}") for name in ("averages", "alerts"))


def _clock(at) -> dt.datetime:
    """The run's clock: the given instant (naive read as UTC), or now, fixed once per run."""
    return utc_clock(at)


def replace_partitions(df: DataFrame, path: str, column: str, cluster: bool = False) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds.

    ``cluster`` first gathers each partition value's rows into one task, so
    every partition folder gets one file; use it only when a value's rows are
    bounded (one row per station for a snapshot).
    """
    if cluster:
        df = df.repartition(column)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _clear_partition(like: DataFrame, path: str, column: str, value) -> None:
    """Replace one partition of a table with no rows."""
    like.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")

def _snapshot_rows(readings: DataFrame, at) -> DataFrame:
    return station_batch_averages(readings).withColumn(
        "processing_time", F.lit(_clock(at)).cast("timestamp")).select(*SNAPSHOT_COLUMNS)


def batch_snapshot_cycle(readings: DataFrame, output_root: str, at=None) -> DataFrame:
    """One batch cycle: newest landing file -> station means -> snapshot, then alerts.

    The averages replace their snapshot partition. Alerts are filtered from
    the averages just written (no second pass over the readings), so both
    tables share one ``processing_time``. When nothing breaches no alerts
    partition is written, and an alerts partition left by an earlier run of
    the same snapshot is emptied.
    """
    spark = readings.sparkSession
    latest = latest_file_rows(readings)
    snapshot = latest.select("batch_id").first()
    if snapshot is None:
        return _snapshot_rows(latest, at)
    snapshot_id = snapshot[0]
    avg_path, alert_path = f"{output_root}/averages", f"{output_root}/alerts"
    replace_partitions(_snapshot_rows(latest, at), avg_path, "snapshot_id")
    written = _read_snapshots(spark, avg_path).filter(F.col("snapshot_id") == F.lit(snapshot_id))
    alerts = written.filter(is_alert())
    if not alerts.isEmpty():
        replace_partitions(alerts, alert_path, "snapshot_id")
    elif path_exists(spark, f"{alert_path}/snapshot_id={snapshot_id}"):
        _clear_partition(written, alert_path, "snapshot_id", snapshot_id)
    return written.select(*SNAPSHOT_COLUMNS)


def batch_snapshot_backfill(readings: DataFrame, output_root: str, at=None) -> DataFrame:
    """Run the batch cycle for every landing batch at once.

    Per-batch station means go to an averages table and breaching rows to an
    alerts table, both partitioned by ``snapshot_id``. A rerun replaces the
    partitions it recomputes; snapshots that no longer breach lose their
    alert rows.
    """
    spark = readings.sparkSession
    avg_path, alert_path = f"{output_root}/averages", f"{output_root}/alerts"
    replace_partitions(_snapshot_rows(readings, at), avg_path, "snapshot_id", cluster=True)
    batches = cut_lineage(readings.select(F.col("batch_id").alias("snapshot_id")).distinct())
    stored = _read_snapshots(spark, avg_path)
    written = stored.join(batches, "snapshot_id", "left_semi")
    alerts = written.filter(is_alert())
    if path_exists(spark, alert_path) and not (
            _read_snapshots(spark, alert_path).select("snapshot_id").distinct().join(batches, "snapshot_id", "left_semi")
            .join(alerts.select("snapshot_id"), "snapshot_id", "left_anti")).isEmpty():
        # Replacing partitions cannot empty one, so the table is written anew from all averages, in one job.
        (stored.filter(is_alert()).repartition("snapshot_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("snapshot_id").parquet(alert_path))
    else:
        replace_partitions(alerts, alert_path, "snapshot_id", cluster=True)
    return written.select(*SNAPSHOT_COLUMNS)


def legacy_csv_ingest(lines: DataFrame, output_root: str) -> DataFrame:
    """Parse legacy CSV lines, write typed readings and quarantined lines, return the typed rows."""
    spark = lines.sparkSession
    typed, quarantine = parse_landing_lines(lines)
    typed.write.mode("overwrite").parquet(f"{output_root}/typed")
    quarantine.write.mode("overwrite").parquet(f"{output_root}/quarantine")
    return spark.read.parquet(f"{output_root}/typed").select(*TYPED_COLUMNS)
