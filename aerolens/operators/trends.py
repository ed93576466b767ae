"""Trends against the previous snapshot of the same station or city.

``x = (current - previous) / previous * 100`` on mean PM2.5, labelled before
rounding; a missing or zero previous value gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.numeric import change_label, percent_change, round_tenths
from aerolens.operators.snapshots import STATION_ROWS_SQL
from aerolens.schema import STATION_KEYS

STABLE_PCT = 5.0


def station_trend(station_rows: DataFrame, stable_pct: float = STABLE_PCT) -> DataFrame:
    """Every station row with the previous snapshot's PM2.5 of the same five keys.

    The window is partitioned by station keys and ordered by snapshot, so a
    partition holds one row per snapshot of one station: its size grows with
    the time span, never with the reading rate of a hot station.
    """
    w = Window.partitionBy(*STATION_KEYS).orderBy("snapshot_id")
    pct = percent_change(F.col("avg_PM2_5"), F.col("previous_pm25"))
    return (
        station_rows.select("snapshot_id", *STATION_KEYS, "avg_PM2_5")
        .withColumn("previous_pm25", F.lag("avg_PM2_5").over(w))
        .withColumn("_pct", pct)
        .select(
            "snapshot_id", *STATION_KEYS, "avg_PM2_5", "previous_pm25",
            round_tenths("_pct").alias("trend_percentage"),
            change_label(F.col("_pct"), stable_pct, "up", "down").alias("trend"),
        )
    )


def city_means(station_rows: DataFrame) -> DataFrame:
    """Per snapshot and city (null a group): unweighted mean of station PM2.5 means."""
    return station_rows.groupBy("snapshot_id", "city").agg(F.avg("avg_PM2_5").alias("avg_pm25"))


def city_trend(station_rows: DataFrame, stable_pct: float = STABLE_PCT) -> DataFrame:
    """Every city snapshot labelled improving, worsening or stable against its previous one."""
    w = Window.partitionBy("city").orderBy("snapshot_id")
    return (
        city_means(station_rows)
        .withColumn("previous_pm25", F.lag("avg_pm25").over(w))
        .withColumn("trend", change_label(
            percent_change(F.col("avg_pm25"), F.col("previous_pm25")),
            stable_pct, "worsening", "improving"))
    )


def previous_values(rows: DataFrame, keys: list[str], value: str, before,
                    order: str = "snapshot_id", alias: str = "previous") -> DataFrame:
    """Per key, ``value`` at the greatest ``order`` below ``before``.

    A single aggregation with ``max_by``: partial aggregation keeps one row per
    key and partition in the shuffle.
    """
    earlier = rows.filter(F.col(order) < before)
    return earlier.groupBy(*keys).agg(F.max_by(value, order).alias(alias))


def _null_safe_semi(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys]
    return left.join(r, cond, how)


def previous_values_for(current: DataFrame, rows: DataFrame, keys: list[str], value: str,
                        latest, lookback: int | None, order: str = "snapshot_id",
                        alias: str = "previous") -> DataFrame:
    """Previous ``value`` per key of ``current``, searching recent history first.

    With ``lookback`` (in units of ``order``, epoch seconds for batch ids),
    keys are first looked up among rows in ``[latest - lookback, latest)``.
    Only keys not found there are looked up in older rows, and that search
    runs only when such keys exist, so a dashboard refresh reads a bounded
    slice of history instead of all of it. The result is exact either way.
    """
    if lookback is None:
        return previous_values(rows, keys, value, latest, order, alias)
    start = latest - F.lit(lookback)
    recent = previous_values(rows.filter(F.col(order) >= start), keys, value, latest, order, alias)
    missing = _null_safe_semi(current.select(*keys), recent, keys, "left_anti")
    if missing.isEmpty():
        return recent
    older = _null_safe_semi(rows.filter(F.col(order) < start), missing, keys, "left_semi")
    return recent.unionByName(previous_values(older, keys, value, start, order, alias))


STATION_TREND_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
p AS (SELECT *, lag(avg_PM2_5) OVER (PARTITION BY station_id, station_name, city, latitude, longitude
                                     ORDER BY snapshot_id) AS previous_pm25 FROM s),
x AS (SELECT *, (avg_PM2_5 - previous_pm25) / nullif(previous_pm25, 0) * 100 AS pct FROM p)
SELECT snapshot_id, station_id, station_name, city, latitude, longitude, avg_PM2_5, previous_pm25,
       floor(pct * 10 + 0.5) / 10 AS trend_percentage,
       CASE WHEN pct IS NULL THEN NULL WHEN pct > 5 THEN 'up' WHEN pct < -5 THEN 'down' ELSE 'stable' END AS trend
FROM x
"""

CITY_TREND_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
c AS (SELECT snapshot_id, city, avg(avg_PM2_5) AS avg_pm25 FROM s GROUP BY snapshot_id, city),
p AS (SELECT *, lag(avg_pm25) OVER (PARTITION BY city ORDER BY snapshot_id) AS previous_pm25 FROM c),
x AS (SELECT *, (avg_pm25 - previous_pm25) / nullif(previous_pm25, 0) * 100 AS pct FROM p)
SELECT snapshot_id, city, avg_pm25, previous_pm25,
       CASE WHEN pct IS NULL THEN NULL WHEN pct > 5 THEN 'worsening' WHEN pct < -5 THEN 'improving'
            ELSE 'stable' END AS trend
FROM x
"""
