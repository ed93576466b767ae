"""Intermediate tables in the cluster's shared folder, and session settings for jobs over long texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.session import run_dir
from aerolens.sources.storage import delete_path

SETTINGS = {
    # Arrow batches are held whole by a task, and a text can be long.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # A finished step is read back from its table, so its shuffle files can go at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Workspace:
    """Tables of one run of a job, each in its own new folder below the shared folder.

    Steps that read a stored table start from files every executor can see,
    also after executors were lost, and the work before it is done once.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark, self._job, self._made = spark, job, []

    def table(self, df: DataFrame) -> DataFrame:
        """Store ``df`` until the job ends and return it read from there."""
        path = run_dir(self._spark, self._job)
        self._made.append(path)
        return self._write(df, path)

    def result(self, df: DataFrame) -> DataFrame:
        """Store the job's result; its folder stays."""
        return self._write(df, run_dir(self._spark, self._job))

    def clear(self) -> None:
        """Delete the tables that ``table`` has made so far."""
        while self._made:
            delete_path(self._spark, self._made.pop())

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, job: str) -> Iterator[Workspace]:
    """Run a job under ``SETTINGS``; afterwards restore the session and delete its intermediate tables."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    space = Workspace(spark, job)
    try:
        yield space
    finally:
        space.clear()
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def without(docs: DataFrame, removed: DataFrame, job: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``removed``.

    The removed ids are stored first, so Spark knows their size: it broadcasts
    a short list, and joins a long one by shuffling both sides.
    """
    with workspace(docs.sparkSession, job) as space:
        gone = space.result(removed.select(F.col("doc_id").alias("_removed_id")))
    return docs.join(gone, F.col("doc_id") == F.col("_removed_id"), "left_anti")
