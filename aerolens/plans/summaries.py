"""Reports over any span of days, answered from stored daily summaries instead of readings.

Each summary table is partitioned by ``day`` and small: one row per group and
day, whatever the number of readings. Writing a day again replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.functions.timefmt import event_time
from aerolens.plans.jobs import replace_partitions
from aerolens.schema import POLLUTANTS

MEANS = {"co2": "avg_co2", "pm2_5": "avg_pm25", "o3": "avg_o3"}
TOTALS_DDL = "city string, station_id string, readings bigint, " + ", ".join(
    f"{c}_sum double, {c}_count bigint" for c in POLLUTANTS) + ", day date"
QUANTILES_DDL = "city string, sketch binary, day date"

SKETCH_K = 1000  # about 0.3 % rank error, also after merging


def _by_day(readings: DataFrame) -> DataFrame:
    return (readings.withColumn("t", event_time("reading_time")).filter("t is not null")
            .withColumns({"day": F.to_date("t"), **{c: nan_to_null(c) for c in POLLUTANTS}}))


def store_daily_totals(readings: DataFrame, path: str) -> None:
    """Store readings, sums and counts per day, city and station (as sent) for all days of ``readings``."""
    sums = [f(c).alias(f"{c}_{name}") for c in POLLUTANTS for name, f in (("sum", F.sum), ("count", F.count))]
    replace_partitions(_by_day(readings).groupBy("day", "city", "station_id").agg(F.count(F.lit(1)).alias("readings"), *sums)
                       .hint("rebalance", "day"), path, "day")


def pollution_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Station, city and network totals per day and for the whole span, from the stored totals in one pass.

    Means weigh every reading alike, so totals of the parts add up to their
    whole. ``day`` is null for the whole span; columns that a level does not
    use are null too.
    """
    totals = spark.read.schema(TOTALS_DDL).parquet(path)
    level = (F.when(F.grouping("station_id") == 0, "station").when(F.grouping("city") == 0, "city").otherwise("network"))
    city, station, day = F.col("city"), F.col("station_id"), F.col("day")
    report = totals.groupingSets([[day, city, station], [city, station], [day, city], [city], [day], []], day, city, station).agg(
        level.alias("level"), F.sum("readings").alias("readings"),
        *((F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_count"), F.lit(0))).alias(name) for c, name in MEANS.items()))
    # Without any stored day, the set of no columns still gives one row.
    return report.filter("readings > 0").select("level", "day", "city", "station_id", "readings", *MEANS.values())


def store_daily_quantiles(readings: DataFrame, path: str) -> None:
    """Store one mergeable sketch of the PM2.5 values per day and city."""
    values = _by_day(readings).filter("city is not null and pm2_5 is not null")
    replace_partitions(values.groupBy("day", "city").agg(F.kll_sketch_agg_double("pm2_5", SKETCH_K).alias("sketch"))
                       .hint("rebalance", "day"), path, "day")


def pm25_quantiles(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """PM2.5 median, 90th and 99th percentile per city over a range of days, both included, from the stored sketches.

    Each is a value that occurred; its rank is within 1 % of the one asked for.
    """
    days = spark.read.schema(QUANTILES_DDL).parquet(path).filter(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = days.groupBy("city").agg(F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))

    def quantile(q: float, name: str) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)

    return merged.select("city", F.kll_sketch_get_n_double("sketch").alias("n"), quantile(0.5, "p50"), quantile(0.9, "p90"), quantile(0.99, "p99"))


# Reference SQL (DuckDB) for the report over all readings.
POLLUTION_ROLLUP_SQL = """
WITH r AS (SELECT city, station_id, CAST(try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
                  CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm,
                  CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3
           FROM readings WHERE try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT CASE WHEN grouping(station_id) = 0 THEN 'station' WHEN grouping(city) = 0 THEN 'city' ELSE 'network' END AS level,
       day, city, station_id, count(*) AS readings, avg(co2) AS avg_co2, avg(pm) AS avg_pm25, avg(o3) AS avg_o3
FROM r GROUP BY GROUPING SETS ((day, city, station_id), (city, station_id), (day, city), (city), (day), ())
HAVING count(*) > 0
"""
