"""Station snapshots: per-batch station means, the latest snapshot and alerts.

A snapshot is one landing batch (``batch_id``). Its station rows are keyed on
the five attributes the station sent, compared exactly, with null as a value.
Means skip null and NaN values and count repeated rows each time.

All of these are one partial/final hash aggregation: the map side folds every
partition to one row per key before the shuffle, so a hot station costs one
row per partition in the exchange, not one row per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.pollutants import ALERT_LIMITS, breaches, nan_to_null
from aerolens.schema import MEAN_COLUMNS, STATION_KEYS

MEANS = list(MEAN_COLUMNS.values())


def mean_aggregates() -> list[Column]:
    """avg_CO2, avg_PM2_5, avg_O3 over non-null, non-NaN values."""
    return [F.avg(nan_to_null(src)).alias(dst) for src, dst in MEAN_COLUMNS.items()]


def station_averages(readings: DataFrame) -> DataFrame:
    """Means per station over all readings, whatever their batch or time."""
    return readings.groupBy(*STATION_KEYS).agg(*mean_aggregates())


def station_batch_averages(readings: DataFrame) -> DataFrame:
    """Means per landing batch (as ``snapshot_id``) and station: the snapshot grain."""
    return (
        readings.groupBy(F.col("batch_id").alias("snapshot_id"), *STATION_KEYS)
        .agg(*mean_aggregates())
    )


def latest_batch_id(df: DataFrame, column: str = "batch_id") -> Column:
    """The greatest batch id of ``df`` as a scalar subquery, evaluated once."""
    return df.select(F.max(column)).scalar()


def latest_batch_rows(readings: DataFrame) -> DataFrame:
    """Readings of the greatest ``batch_id`` only."""
    return readings.filter(F.col("batch_id") == latest_batch_id(readings))


def latest_station_rows(readings: DataFrame) -> DataFrame:
    """Station rows of the latest snapshot, with its ``snapshot_id``."""
    return station_batch_averages(latest_batch_rows(readings))


def is_alert(limits: dict | None = None) -> Column:
    """The alert rule on the mean columns: any mean strictly above its limit."""
    lim = {**ALERT_LIMITS, **(limits or {})}
    return breaches("avg_PM2_5", "avg_CO2", "avg_O3", lim["pm25"], lim["co2"], lim["o3"])


def threshold_alerts(station_rows: DataFrame, limits: dict | None = None) -> DataFrame:
    """Station rows whose means breach a limit. Limits apply to means only."""
    return station_rows.filter(is_alert(limits))


def latest_alerts(readings: DataFrame, snapshot_id: int | None = None) -> DataFrame:
    """Alert rows of one snapshot.

    Without ``snapshot_id``: the greatest snapshot that has any alert, even
    when later snapshots have none. With it: that snapshot's alerts, possibly
    none (the filter then reaches the Parquet scan).
    """
    if snapshot_id is not None:
        rows = readings.filter(F.col("batch_id") == F.lit(int(snapshot_id)))
        return threshold_alerts(station_batch_averages(rows))
    alerts = threshold_alerts(station_batch_averages(readings))
    return alerts.filter(F.col("snapshot_id") == latest_batch_id(alerts, "snapshot_id"))


def snapshot_counts(readings: DataFrame) -> DataFrame:
    """One row: snapshots produced and snapshots holding at least one alert."""
    alerts = threshold_alerts(station_batch_averages(readings))
    processed = readings.select(F.count_distinct("batch_id")).scalar()
    alerting = alerts.select(F.count_distinct("snapshot_id")).scalar()
    return readings.sparkSession.range(1).select(
        processed.alias("processed_files"), alerting.alias("alert_files")
    )


# Reference SQL (DuckDB) for the snapshot grain, reused by the queries below.
STATION_ROWS_SQL = """
SELECT batch_id AS snapshot_id, station_id, station_name, city, latitude, longitude,
       avg(CASE WHEN isnan(co2) THEN NULL ELSE co2 END) AS avg_CO2,
       avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS avg_PM2_5,
       avg(CASE WHEN isnan(o3) THEN NULL ELSE o3 END) AS avg_O3
FROM readings
GROUP BY ALL
"""

ALERT_RULE_SQL = "(coalesce(avg_PM2_5 > 50, false) OR coalesce(avg_CO2 > 450, false) OR coalesce(avg_O3 > 80, false))"

STATION_BATCH_AVERAGES_SQL = STATION_ROWS_SQL

STATION_AVERAGES_SQL = """
SELECT station_id, station_name, city, latitude, longitude,
       avg(CASE WHEN isnan(co2) THEN NULL ELSE co2 END) AS avg_CO2,
       avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS avg_PM2_5,
       avg(CASE WHEN isnan(o3) THEN NULL ELSE o3 END) AS avg_O3
FROM readings
GROUP BY ALL
"""

THRESHOLD_ALERTS_SQL = f"""
WITH s AS ({STATION_ROWS_SQL})
SELECT * FROM s WHERE {ALERT_RULE_SQL}
"""

LATEST_ALERTS_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}), a AS (SELECT * FROM s WHERE {ALERT_RULE_SQL})
SELECT * FROM a WHERE snapshot_id = (SELECT max(snapshot_id) FROM a)
"""

SNAPSHOT_COUNTS_SQL = f"""
WITH s AS ({STATION_ROWS_SQL})
SELECT (SELECT count(DISTINCT batch_id) FROM readings) AS processed_files,
       (SELECT count(DISTINCT snapshot_id) FROM s WHERE {ALERT_RULE_SQL}) AS alert_files
"""

LATEST_STATION_ROWS_SQL = f"""
WITH s AS ({STATION_ROWS_SQL})
SELECT * FROM s WHERE snapshot_id = (SELECT max(batch_id) FROM readings)
"""


def network_status(readings: DataFrame) -> DataFrame:
    """Per snapshot: station rows, alerting station rows and the span of readable measurement times.

    One pass for the times (partial aggregation per batch) and one for the
    station rows; the two per-batch results are joined on ``snapshot_id``.
    """
    from aerolens.functions.timefmt import event_time

    rows = station_batch_averages(readings).groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(F.when(is_alert(), 1).otherwise(0)).alias("alerting"),
    )
    times = readings.groupBy(F.col("batch_id").alias("snapshot_id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(event_time("reading_time")).alias("oldest_time"),
        F.max(event_time("reading_time")).alias("newest_time"),
    )
    return rows.join(times, "snapshot_id").select(
        "snapshot_id", "readings", "stations", "alerting", "oldest_time", "newest_time")


NETWORK_STATUS_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
a AS (SELECT snapshot_id, count(*) AS stations,
             CAST(count(*) FILTER (WHERE {ALERT_RULE_SQL}) AS BIGINT) AS alerting FROM s GROUP BY 1),
t AS (SELECT batch_id AS snapshot_id, count(*) AS readings,
             min(try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS oldest_time,
             max(try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS newest_time
      FROM readings GROUP BY 1)
SELECT a.snapshot_id, readings, stations, alerting, oldest_time, newest_time
FROM a JOIN t USING (snapshot_id)
"""


# --- stored snapshot tables ---------------------------------------------------

def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the greatest ``snapshot_id`` of a stored snapshot table, every part read.

    The comparison with a scalar subquery reaches the scan, so a table
    partitioned by ``snapshot_id`` reads one partition.
    """
    return snapshots.filter(F.col("snapshot_id") == latest_batch_id(snapshots, "snapshot_id"))


def latest_alert_snapshot(alerts: DataFrame, snapshot_id: int | None = None) -> DataFrame:
    """Alert rows of a stored alerts table: the newest snapshot holding any, or a chosen one.

    A cycle without alerts writes no alert rows, so by default the newest
    alerts stay visible after clean cycles.
    """
    if snapshot_id is None:
        return latest_snapshot(alerts)
    return alerts.filter(F.col("snapshot_id") == F.lit(int(snapshot_id)))


def distinct_cities(snapshot_rows: DataFrame) -> DataFrame:
    """Distinct cities of snapshot rows; empty when the rows have no city column."""
    if "city" not in snapshot_rows.columns:
        return snapshot_rows.sparkSession.createDataFrame([], "city string")
    return snapshot_rows.select("city").distinct()


def stored_snapshot_counts(averages: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: snapshots in the averages table and snapshots in the alerts table."""
    processed = averages.select(F.count_distinct("snapshot_id")).scalar()
    alerting = alerts.select(F.count_distinct("snapshot_id")).scalar()
    return averages.sparkSession.range(1).select(
        processed.alias("processed_files"), alerting.alias("alert_files"))
