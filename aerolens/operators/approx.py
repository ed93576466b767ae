"""Approximate aggregates for dashboards over very large histories.

All of them are mergeable sketches computed in one pass with partial
aggregation, so a city or station holding a third of the rows adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.operators.cleaning import timed_readings


def approx_distinct_stations_by_city(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reporting stations per non-null city.

    Uses the DataSketches HLL sketch: it is exact while a sketch holds few
    items and has about 0.8 % relative standard error at ``lg_config_k=14``.
    Sketches merge, so per-day sketches can be kept and unioned later.
    """
    return (
        readings.filter(F.col("city").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("city")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_config_k)).alias("stations"))
    )


def approx_pm25_quantiles_by_city(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw PM2.5 per city.

    ``percentile_approx`` has rank error about ``1 / accuracy``; the exact count
    comes along in the same aggregation.
    """
    pm = nan_to_null("pm2_5")
    q = F.percentile_approx(pm, [0.5, 0.9, 0.99], accuracy)
    return (
        readings.filter(F.col("city").isNotNull() & pm.isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_heavy_stations(readings: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Stations sending at least ``min_share`` of all readings, with their row counts.

    Counting per station is one aggregation with map-side combining: each
    partition ships one row per station it saw, so the shuffle is bounded by
    stations, not readings, and the counts are exact (zero estimation error). The
    default share sits between the 1 % that must not be reported and the 2 %
    that must.
    """
    counts = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    # The total is the sum of the per-station counts (null id included): a small
    # job over the station_id column alone, evaluated once as a scalar subquery.
    total = counts.select(F.sum("rows_estimate")).scalar()
    return counts.filter(
        F.col("station_id").isNotNull() & (F.col("rows_estimate") >= total * F.lit(min_share))
    )


def station_sketches_by_city_day(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per city and UTC landing day: a mergeable HLL sketch of the reporting station ids.

    Written once per day, these small binary sketches let a dashboard
    estimate distinct stations over any range of days without rescanning the
    readings (see ``distinct_stations_from_sketches``).
    """
    return (
        readings.filter(F.col("city").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("city", F.to_date(F.timestamp_seconds("batch_id")).alias("day"))
        .agg(F.hll_sketch_agg("station_id", lg_config_k).alias("sketch"))
    )


def distinct_stations_from_sketches(sketches: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Estimated distinct stations per city over a range of days, by unioning daily sketches."""
    rows = sketches
    if first_day is not None:
        rows = rows.filter(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        rows = rows.filter(F.col("day") <= F.lit(last_day))
    return rows.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations"))


def station_sketches_by_event_day(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per city and day of measurement: a mergeable HLL sketch of the reporting station ids."""
    return (timed_readings(readings, need_station=False, need_city=True)
            .groupBy("city", F.to_date("t").alias("day"))
            .agg(F.hll_sketch_agg("station_id", lg_config_k).alias("sketch")))
