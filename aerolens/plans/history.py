"""Measurement histories that grow load by load, from landed readings and legacy CSV lines.

A measurement is its time, station attributes and pollutant values; the files
that brought it do not matter. Every load merges with the stored rows of the
days it touches, so the number, size and order of loads do not change the
result, and a load that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.functions.timefmt import event_time
from aerolens.operators.legacy_csv import parse_landing_lines
from aerolens.schema import POLLUTANTS, READINGS_COLUMNS, READINGS_SCHEMA, STATION_KEYS
from aerolens.sources.merged_table import MergedTable

MEASUREMENT = ["reading_time", *STATION_KEYS, *POLLUTANTS]
# The same columns, in the order in which neighbouring rows are most alike.
MEASUREMENT_ORDER = [*STATION_KEYS, "reading_time", *POLLUTANTS]
MEASUREMENT_DDL = ("reading_time timestamp, station_id string, station_name string, city string, latitude double, "
                   "longitude double, co2 double, pm2_5 double, o3 double")


def landing_day(batch_id: Column | str) -> Column:
    """UTC date of a landing tick; 1970-01-01 when there is none."""
    return F.to_date(F.timestamp_seconds(F.coalesce(batch_id, F.lit(0))))


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a time ``t`` and a station, and the others with the reason."""
    reason = F.when(F.col("t").isNull(), "bad_time").when(F.col("station_id").isNull(), "no_station")
    tagged = rows.withColumn("reason", reason)
    return tagged.filter("reason is null").drop("reason"), tagged.filter("reason is not null").drop("t")


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``copy``, which tells rows apart that are equal in every column."""
    order = Window.partitionBy(*rows.columns).orderBy(F.lit(1))
    return rows.withColumn("copy", F.row_number().over(order))


# --- readings as landed ------------------------------------------------------

_READINGS_DDL = ", ".join(f"{c} {READINGS_SCHEMA[c].dataType.simpleString()}" for c in READINGS_COLUMNS)


def curated_readings(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, f"{root}/curated", _READINGS_DDL.replace("reading_time string", "reading_time timestamp")
                       + ", reading_date date", "reading_date")


def rejected_readings(spark: SparkSession, root: str) -> MergedTable:
    """Unusable readings as they landed, with the reason and a number per copy."""
    return MergedTable(spark, f"{root}/quarantine", f"{_READINGS_DDL}, reason string, copy int, landed_on date", "landed_on")


def _quarantine(rejected: DataFrame, root: str) -> None:
    rejected_readings(rejected.sparkSession, root).merge(
        _numbered(rejected.select(*READINGS_COLUMNS, "reason")).withColumn("landed_on", landing_day("batch_id")),
        DataFrame.dropDuplicates, [*READINGS_COLUMNS, "reason", "copy"])


def readings_curated_load(readings: DataFrame, root: str) -> DataFrame:
    """Load readings into the typed, validated, day-partitioned table below ``root``, without repeats.

    Rows with no readable time (``bad_time``) or, failing that, no station
    (``no_station``) go unchanged, with the reason, to a quarantine table.
    Accepted rows get a timestamp ``reading_time``, NaN pollutants as null and
    ``reading_date``; exact repeats are stored once, also when another load
    brought them. Returns the whole table.
    """
    good, rejected = _split(readings.withColumn("t", event_time("reading_time")))
    table = curated_readings(readings.sparkSession, root)
    _quarantine(rejected, root)
    table.merge(good.withColumns({"reading_time": F.col("t"), **{c: nan_to_null(c) for c in POLLUTANTS}})
                .select(*READINGS_COLUMNS, F.to_date("t").alias("reading_date")), DataFrame.dropDuplicates,
                [*MEASUREMENT_ORDER, "file_name", "file_time", "batch_id"])
    return table.read().select(*READINGS_COLUMNS, "reading_date")


# --- distinct measurements ---------------------------------------------------

def _merge_measurements(rows: DataFrame, *folded: Column):
    return rows.groupBy(*MEASUREMENT, "reading_date").agg(*folded)


def reading_history(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, f"{root}/history",
                       f"{MEASUREMENT_DDL}, first_batch bigint, last_batch bigint, reading_date date", "reading_date")


def add_readings(readings: DataFrame, root: str) -> None:
    """Merge newly landed readings into the history of distinct measurements below ``root``.

    ``first_batch`` and ``last_batch`` are the landing ticks that brought a
    measurement first and last. Unusable rows go to a quarantine table.
    """
    good, rejected = _split(readings.withColumn("t", event_time("reading_time")))
    _quarantine(rejected, root)
    rows = good.withColumns({"reading_time": F.col("t"), **{c: nan_to_null(c) for c in POLLUTANTS}}).select(
        *MEASUREMENT, F.to_date("t").alias("reading_date"), F.col("batch_id").alias("first_batch"), F.col("batch_id").alias("last_batch"))
    reading_history(readings.sparkSession, root).merge(rows, lambda both: _merge_measurements(
        both, F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch")), MEASUREMENT_ORDER)


def measurement_history_increments(readings: DataFrame, root: str) -> DataFrame:
    """Load the readings' landing days one after another, as a daily job would, and return the whole history."""
    days = readings.select(landing_day("batch_id").alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        start = F.unix_seconds(F.lit(day).cast("timestamp"))
        add_readings(readings.filter((F.col("batch_id") >= start) & (F.col("batch_id") < start + 86400)), root)
    return reading_history(readings.sparkSession, root).read().select(*MEASUREMENT, "reading_date", "first_batch", "last_batch")


# --- both feeds --------------------------------------------------------------

def feed_history(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, f"{root}/history",
                       f"{MEASUREMENT_DDL}, in_readings boolean, in_legacy boolean, reading_date date", "reading_date")


def rejected_records(spark: SparkSession, root: str) -> MergedTable:
    """Unusable rows of both feeds as JSON, with the feed, the reason and a number per copy."""
    return MergedTable(spark, f"{root}/quarantine",
                       "feed string, reason string, record string, copy int, landed_on date", "landed_on")


def _records(rows: DataFrame, feed: str, batch_id: Column) -> DataFrame:
    record = F.to_json(F.struct(*[c for c in rows.columns if c != "reason"]))
    return _numbered(rows.select(F.lit(feed).alias("feed"), "reason", record.alias("record"), landing_day(batch_id).alias("landed_on")))


def measurement_history_load(readings: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Merge both feeds into the table of distinct measurements below ``root``, partitioned by ``reading_date``.

    ``in_readings`` and ``in_legacy`` tell which feeds hold a measurement, so
    far. Rows without a readable time (``bad_time``) or station
    (``no_station``) and malformed legacy lines go to a quarantine table.
    Returns the whole history.
    """
    spark = readings.sparkSession
    typed, malformed = parse_landing_lines(lines)
    landed, bad_landed = _split(readings.withColumns({"t": event_time("reading_time"), **{c: nan_to_null(c) for c in POLLUTANTS}}))
    legacy, bad_legacy = _split(typed.withColumn("t", F.col("reading_time")))
    tick = F.regexp_extract("file_name", r"_(\d+)\.\w+$", 1).try_cast("long")
    rejected_records(spark, root).merge(
        _records(bad_landed, "readings", F.col("batch_id")).unionByName(_records(bad_legacy, "legacy", tick))
        .unionByName(_records(malformed, "legacy", tick)), DataFrame.dropDuplicates, ["feed", "reason", "record", "copy"])

    def measured(rows: DataFrame, feed: str) -> DataFrame:
        return rows.withColumn("reading_time", F.col("t")).select(
            *MEASUREMENT, F.to_date("t").alias("reading_date"),
            *(F.lit(name == feed).alias(f"in_{name}") for name in ("readings", "legacy")))

    table = feed_history(spark, root)
    table.merge(measured(landed, "readings").unionByName(measured(legacy, "legacy")), lambda both: _merge_measurements(
        both, F.bool_or("in_readings").alias("in_readings"), F.bool_or("in_legacy").alias("in_legacy")), MEASUREMENT_ORDER)
    return table.read().select(*MEASUREMENT, "reading_date", "in_readings", "in_legacy")


# Reference SQL (DuckDB) for the tables above after all rows were loaded.
_ACCEPTED_SQL = """
SELECT file_name, CAST(timezone('UTC', file_time) AS TIMESTAMP) AS file_time, batch_id,
       try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS reading_time, station_id, station_name, city, latitude, longitude,
       CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
       CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3
FROM readings WHERE try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL AND station_id IS NOT NULL
"""

READINGS_CURATED_LOAD_SQL = f"SELECT DISTINCT *, CAST(reading_time AS DATE) AS reading_date FROM ({_ACCEPTED_SQL})"

MEASUREMENT_HISTORY_INCREMENTS_SQL = f"""
SELECT {", ".join(MEASUREMENT)}, CAST(reading_time AS DATE) AS reading_date, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM ({_ACCEPTED_SQL}) GROUP BY ALL
"""
