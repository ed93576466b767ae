"""A day-partitioned Parquet table that grows load by load.

A load writes the new state of the days it touches into a folder of its own.
A small version file then lists, for every day, the load that holds it. Writing
that file is the commit: until then readers see the version before, and a load
that fails leaves nothing behind but its own folder. Days that a load does not
touch are neither read nor written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.session import tasks_for
from aerolens.sources.storage import delete_path, list_names, read_text, write_new_text

ROWS_PER_TASK = 500_000  # combined and sorted in memory, without spilling


class LoadConflict(RuntimeError):
    """Another load was committed meanwhile; run this one again."""


class MergedTable:
    """The table below ``path``, with one row group of days per value of the date column ``day``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str) -> None:
        self._spark, self._path, self._schema, self._day = spark, path.rstrip("/"), schema, day

    def _version(self) -> tuple[int, dict[str, str]]:
        """The newest version's number, and the load that holds each of its days."""
        numbers = [int(name[:-5]) for name in list_names(self._spark, f"{self._path}/versions") if name.endswith(".json")]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(read_text(self._spark, f"{self._path}/versions/{max(numbers):010d}.json"))

    def _rows(self, loads: dict[str, str]) -> DataFrame:
        table = None
        reader = self._spark.read.schema(self._schema)
        for load in sorted(set(loads.values())):
            root = f"{self._path}/loads/{load}"
            days = [f"{root}/{self._day}={day}" for day, holder in sorted(loads.items()) if holder == load]
            part = reader.option("basePath", root).parquet(*days)
            table = part if table is None else table.unionByName(part)
        return self._spark.createDataFrame([], self._schema) if table is None else table

    def read(self) -> DataFrame:
        """All rows as of the last committed load."""
        return self._rows(self._version()[1])

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame],
              key: list[str] | None = None) -> None:
        """Add ``rows`` to the stored rows of their days.

        ``combine`` reduces stored and new rows together, those equal in the
        day and the ``key`` columns (default: all columns); where it gives the same for rows it
        has seen before, a load can be repeated or split without a change.
        Raises ``LoadConflict`` if another load was faster.
        """
        number, held = self._version()
        arrived = {str(day): n for day, n in rows.groupBy(self._day).count().collect()}
        days = list(arrived)
        if not days:
            return
        load = uuid.uuid4().hex
        folder = f"{self._path}/loads/{load}"
        stored = self._rows({day: held[day] for day in days if day in held})
        # One shuffle serves both: ranges keep equal rows together for combine, and give each day files by its size.
        order = [self._day, *(c for c in key or stored.columns if c != self._day)]
        tasks = tasks_for(self._spark, sum(arrived.values()) + stored.count(), ROWS_PER_TASK)
        merged = combine(stored.unionByName(rows.select(*stored.columns)).repartitionByRange(tasks, *order))
        try:
            # Rows of a station side by side take less room, here and when a later load shuffles them.
            merged.sortWithinPartitions(*order).write.partitionBy(self._day).parquet(folder)
            version = json.dumps({**held, **{day: load for day in days}}, indent=0, sort_keys=True)
            if not write_new_text(self._spark, f"{self._path}/versions/{number + 1:010d}.json", version):
                raise LoadConflict(f"{self._path} has a newer version than {number}")
        except Exception:
            delete_path(self._spark, folder)
            raise

    def unused_loads(self) -> list[str]:
        """Folders that the newest version no longer needs; delete them once nobody reads older versions."""
        used = set(self._version()[1].values())
        return [f"{self._path}/loads/{name}" for name in list_names(self._spark, f"{self._path}/loads") if name not in used]
