"""Dashboard views over the latest snapshot.

Each view computes station rows for every snapshot once (one aggregation),
then takes the latest snapshot and, per key, the value of the nearest earlier
snapshot with ``max_by``. Both branches share the same aggregate, so Spark
reuses its shuffle instead of scanning twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.aqi import AQI_STRUCT_SQL_TEMPLATE, aqi, who_compliance
from aerolens.functions.goals import GOALS, goal_progress, goal_status, goals_frame
from aerolens.functions.records import json_keyed
from aerolens.functions.numeric import change_label, percent_change, round_tenths
from aerolens.operators.cities import city_statistics
from aerolens.operators.filters import filter_city, search_stations
from aerolens.operators.snapshots import (
    STATION_ROWS_SQL, latest_batch_id, latest_batch_rows, station_batch_averages,
)
from aerolens.operators.trends import STABLE_PCT, previous_values_for

from aerolens.schema import STATION_KEYS

STATION_VIEW_COLUMNS = [
    *STATION_KEYS, "avg_CO2", "avg_PM2_5", "avg_O3", "trend", "trend_percentage", "aqi",
]


def _null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where null equals null; right key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def default_missing_metrics(snapshots: DataFrame) -> DataFrame:
    """An absent mean column counts as 0; null values inside a present column stay null."""
    missing = {c: F.lit(0.0) for c in ("avg_CO2", "avg_PM2_5", "avg_O3") if c not in snapshots.columns}
    return snapshots.withColumns(missing) if missing else snapshots


def snapshots_from_windows(windows: DataFrame) -> DataFrame:
    """Turn stream window output into snapshot rows keyed by the window start (epoch seconds)."""
    return windows.withColumn("snapshot_id", F.unix_seconds(F.col("window.start"))).drop("window")


def station_view(snapshots: DataFrame, latest=None, stable_pct: float = STABLE_PCT,
                 lookback: int | None = None) -> DataFrame:
    """Station rows of the latest snapshot with trend against the same keys' previous one and AQI.

    ``snapshots`` is any snapshot table (``snapshot_id``, five keys, means):
    computed from readings, stored by the batch jobs, or derived from stream
    windows. ``latest`` defaults to its greatest ``snapshot_id``. Trends are
    taken before the latest snapshot is isolated, as they need its history.
    """
    rows = default_missing_metrics(snapshots)
    latest = latest_batch_id(rows, "snapshot_id") if latest is None else latest
    current = rows.filter(F.col("snapshot_id") == latest)
    previous = previous_values_for(current, rows, STATION_KEYS, "avg_PM2_5", latest, lookback,
                                   alias="previous_pm25")
    pct = percent_change(F.col("avg_PM2_5"), F.col("previous_pm25"))
    return (
        _null_safe_left_join(current, previous, STATION_KEYS)
        .withColumn("_pct", pct)
        .withColumn("trend", change_label(F.col("_pct"), stable_pct, "up", "down"))
        .withColumn("trend_percentage", round_tenths("_pct"))
        .withColumn("aqi", aqi("avg_PM2_5"))
        .select(*STATION_VIEW_COLUMNS)
    )


def latest_station_view(readings: DataFrame, stable_pct: float = STABLE_PCT) -> DataFrame:
    """Current station rows with trend against the same keys' previous snapshot and AQI.

    The latest batch id comes from the readings' ``batch_id`` column alone, a
    cheap one-column scan.
    """
    return station_view(station_batch_averages(readings), latest_batch_id(readings), stable_pct)


def filtered_station_view(readings: DataFrame, city: str = "Porto Anil",
                          search: str = "parque|estação") -> DataFrame:
    """The station view, chosen before filtering, restricted by city and name pattern."""
    return search_stations(filter_city(latest_station_view(readings), city), search)


def city_view(snapshots: DataFrame, latest=None, stable_pct: float = STABLE_PCT,
              lookback: int | None = None) -> DataFrame:
    """Per city of the latest snapshot: counts, means, PM2.5 range, AQI, WHO compliance, trend.

    Works on any snapshot table; the trend compares with the city's nearest
    earlier snapshot.
    """
    stats = city_statistics(default_missing_metrics(snapshots))
    latest = latest_batch_id(stats, "snapshot_id") if latest is None else latest
    current = stats.filter(F.col("snapshot_id") == latest)
    previous = previous_values_for(current, stats, ["city"], "avg_pm25", latest, lookback,
                                   alias="previous_pm25")
    pct = percent_change(F.col("avg_pm25"), F.col("previous_pm25"))
    return _null_safe_left_join(current, previous, ["city"]).select(
        "city", "stations", "avg_pm25", "avg_co2", "avg_o3", "max_pm25", "min_pm25",
        aqi("avg_pm25").alias("aqi"),
        who_compliance("avg_pm25").alias("who_compliance"),
        change_label(pct, stable_pct, "worsening", "improving").alias("trend"),
    )


def city_summary(readings: DataFrame, stable_pct: float = STABLE_PCT) -> DataFrame:
    """Per city of the latest snapshot: counts, means, PM2.5 range, AQI, WHO compliance, trend."""
    return city_view(station_batch_averages(readings), latest_batch_id(readings), stable_pct)


def city_summary_keyed(readings: DataFrame) -> DataFrame:
    """The city summary folded into one JSON object keyed by city (null city left out).

    The number of cities is small and does not grow with the readings, so the
    single folding group is bounded; the per-city work stays distributed.
    """
    summary = city_summary(readings).filter(F.col("city").isNotNull())
    return json_keyed(summary, "city")


def environmental_goals(readings: DataFrame, goals=GOALS) -> DataFrame:
    """Network progress towards each pollutant goal in the latest snapshot."""
    return goals_view(station_batch_averages(latest_batch_rows(readings)), goals)


def goals_view(rows: DataFrame, goals=GOALS) -> DataFrame:
    """Network progress towards each pollutant goal from one snapshot's station rows.

    Three rows always exist, even for empty input (with null current).
    """
    network = rows.agg(
        F.avg("avg_PM2_5").alias("pm25"), F.avg("avg_CO2").alias("co2"),
        F.avg("avg_O3").alias("o3"))
    current = network.unpivot([], ["pm25", "co2", "o3"], "pollutant", "current")
    table = goals_frame(rows.sparkSession, goals)
    joined = table.join(F.broadcast(current), "pollutant", "left")
    cur = F.col("current")
    return joined.select(
        "pollutant", cur.alias("current"), "target", "unit",
        goal_progress(cur, F.col("ceiling"), F.col("span")).alias("progress"),
        goal_status(cur, F.col("ceiling"), F.col("within"), F.col("beyond")).alias("status"),
    )


LATEST_STATION_VIEW_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
m AS (SELECT max(batch_id) AS b FROM readings),
cur AS (SELECT * FROM s WHERE snapshot_id = (SELECT b FROM m)),
prev AS (SELECT station_id, station_name, city, latitude, longitude,
                arg_max(avg_PM2_5, snapshot_id) AS q
         FROM s WHERE snapshot_id < (SELECT b FROM m) GROUP BY ALL),
j AS (SELECT cur.*, prev.q, (cur.avg_PM2_5 - prev.q) / nullif(prev.q, 0) * 100 AS x
      FROM cur LEFT JOIN prev ON cur.station_id IS NOT DISTINCT FROM prev.station_id
        AND cur.station_name IS NOT DISTINCT FROM prev.station_name
        AND cur.city IS NOT DISTINCT FROM prev.city
        AND cur.latitude IS NOT DISTINCT FROM prev.latitude
        AND cur.longitude IS NOT DISTINCT FROM prev.longitude)
SELECT station_id, station_name, city, latitude, longitude, avg_CO2, avg_PM2_5, avg_O3,
       CASE WHEN x IS NULL THEN NULL WHEN x > 5 THEN 'up' WHEN x < -5 THEN 'down' ELSE 'stable' END AS trend,
       floor(x * 10 + 0.5) / 10 AS trend_percentage,
       {AQI_STRUCT_SQL_TEMPLATE.format(p='avg_PM2_5')} AS aqi
FROM j
"""

FILTERED_STATION_VIEW_SQL = f"""
SELECT * FROM ({LATEST_STATION_VIEW_SQL})
WHERE city = 'Porto Anil' AND regexp_matches(station_name, 'parque|estação', 'i')
"""

CITY_SUMMARY_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
m AS (SELECT max(batch_id) AS b FROM readings),
c AS (SELECT snapshot_id, city, count(*) AS stations, avg(avg_PM2_5) AS avg_pm25,
             avg(avg_CO2) AS avg_co2, avg(avg_O3) AS avg_o3,
             max(avg_PM2_5) AS max_pm25, min(avg_PM2_5) AS min_pm25
      FROM s GROUP BY snapshot_id, city),
cur AS (SELECT * FROM c WHERE snapshot_id = (SELECT b FROM m)),
prev AS (SELECT city, arg_max(avg_pm25, snapshot_id) AS q FROM c
         WHERE snapshot_id < (SELECT b FROM m) GROUP BY city),
j AS (SELECT cur.*, (cur.avg_pm25 - prev.q) / nullif(prev.q, 0) * 100 AS x
      FROM cur LEFT JOIN prev ON cur.city IS NOT DISTINCT FROM prev.city)
SELECT city, stations, avg_pm25, avg_co2, avg_o3, max_pm25, min_pm25,
       {AQI_STRUCT_SQL_TEMPLATE.format(p='avg_pm25')} AS aqi,
       CASE WHEN avg_pm25 IS NULL THEN NULL WHEN avg_pm25 <= 15 THEN 'Sim' ELSE 'Não' END AS who_compliance,
       CASE WHEN x IS NULL THEN NULL WHEN x > 5 THEN 'worsening' WHEN x < -5 THEN 'improving'
            ELSE 'stable' END AS trend
FROM j
"""

ENVIRONMENTAL_GOALS_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
l AS (SELECT * FROM s WHERE snapshot_id = (SELECT max(batch_id) FROM readings)),
n AS (SELECT avg(avg_PM2_5) AS pm25, avg(avg_CO2) AS co2, avg(avg_O3) AS o3 FROM l),
g(pollutant, target, unit, ceiling, span, within, beyond) AS (VALUES
   ('pm25', 15, 'μg/m³', 15.0, 15.0, 'achieved', 'in_progress'),
   ('co2', 350, 'ppm', 450.0, 100.0, 'in_progress', 'critical'),
   ('o3', 60, 'μg/m³', 60.0, 60.0, 'achieved', 'in_progress')),
v AS (SELECT g.*, CASE g.pollutant WHEN 'pm25' THEN n.pm25 WHEN 'co2' THEN n.co2 ELSE n.o3 END AS current
      FROM g, n)
SELECT pollutant, current, CAST(target AS INTEGER) AS target, unit,
       CASE WHEN current IS NULL THEN NULL
            ELSE least(greatest((ceiling - current) / span * 100, 0), 100) END AS progress,
       CASE WHEN current IS NULL THEN NULL WHEN current <= ceiling THEN within ELSE beyond END AS status
FROM v
"""
