"""City-level statistics over station snapshot rows.

City and network means are unweighted means of station means: a station with
many readings weighs as much as one with few. Every aggregation runs within
one snapshot, so ``stations`` counts station rows of that snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.aqi import AQI_STRUCT_SQL_TEMPLATE, aqi, aqi_category
from aerolens.operators.snapshots import (
    ALERT_RULE_SQL, STATION_ROWS_SQL, is_alert, latest_batch_rows, station_batch_averages,
)


def city_statistics(station_rows: DataFrame, by=("snapshot_id",)) -> DataFrame:
    """Per snapshot and city (null city a group): counts, means of means, PM2.5 range."""
    return station_rows.groupBy(*by, "city").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("avg_PM2_5").alias("avg_pm25"),
        F.avg("avg_CO2").alias("avg_co2"),
        F.avg("avg_O3").alias("avg_o3"),
        F.max("avg_PM2_5").alias("max_pm25"),
        F.min("avg_PM2_5").alias("min_pm25"),
    )


def city_pm25_averages(station_rows: DataFrame) -> DataFrame:
    """Per snapshot and city: mean PM2.5 of station means, its index and station count."""
    return (
        station_rows.groupBy("snapshot_id", "city")
        .agg(F.avg("avg_PM2_5").alias("avg_pm25"), F.count(F.lit(1)).alias("stations"))
        .select("snapshot_id", "city", "avg_pm25", aqi("avg_pm25").alias("aqi"), "stations")
    )


def network_averages(station_rows: DataFrame) -> DataFrame:
    """Per snapshot: network means of station means and the station row count."""
    return station_rows.groupBy("snapshot_id").agg(
        F.avg("avg_PM2_5").alias("avg_pm25"),
        F.avg("avg_CO2").alias("avg_co2"),
        F.avg("avg_O3").alias("avg_o3"),
        F.count(F.lit(1)).alias("stations"),
    )


def _ranked_cities(station_rows: DataFrame, k: int, highest: bool, extra=()) -> DataFrame:
    means = (
        station_rows.filter(F.col("city").isNotNull())
        .groupBy("snapshot_id", "city")
        .agg(F.avg("avg_PM2_5").alias("avg_pm25"), *extra)
        .filter(F.col("avg_pm25").isNotNull())
    )
    order = [F.col("avg_pm25").desc(), F.col("city").desc()] if highest else [
        F.col("avg_pm25").asc(), F.col("city").asc()]
    # row_number <= k lets Spark insert a partial group limit before the shuffle.
    w = Window.partitionBy("snapshot_id").orderBy(*order)
    return means.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)


def best_cities(station_rows: DataFrame, k: int = 3) -> DataFrame:
    """Per snapshot: the k cities with the lowest mean PM2.5, cleanest first, ties by city."""
    return _ranked_cities(station_rows, k, highest=False).select(
        "snapshot_id", "position", "city", "avg_pm25")


def worst_cities(station_rows: DataFrame, k: int = 3) -> DataFrame:
    """Per snapshot: the k cities with the highest mean PM2.5, dirtiest first, ties by city desc."""
    return _ranked_cities(station_rows, k, highest=True).select(
        "snapshot_id", "position", "city", "avg_pm25")


def city_ranking(readings: DataFrame, k: int = 3) -> DataFrame:
    """Best and worst k cities of the latest snapshot, with index and station count."""
    return ranked_sides(station_batch_averages(latest_batch_rows(readings)), k)


def ranked_sides(rows: DataFrame, k: int = 3) -> DataFrame:
    """Best and worst k cities among one snapshot's station rows.

    City means are computed once; one window pass ranks them both ways and
    each city is exploded into the sides it belongs to, so both lists come
    from a single aggregation. A city may sit on both sides when there are
    fewer than 2k cities. The ranking window holds the latest snapshot's
    cities, a small set that does not grow with the readings.
    """
    means = (
        rows.filter(F.col("city").isNotNull())
        .groupBy("snapshot_id", "city")
        .agg(F.avg("avg_PM2_5").alias("avg_pm25"), F.count(F.lit(1)).alias("stations"))
        .filter(F.col("avg_pm25").isNotNull())
    )
    w = Window.partitionBy("snapshot_id")
    best = F.row_number().over(w.orderBy(F.col("avg_pm25").asc(), F.col("city").asc()))
    worst = F.row_number().over(w.orderBy(F.col("avg_pm25").desc(), F.col("city").desc()))
    ranked = means.withColumn("_best", best).withColumn("_worst", worst).filter(
        (F.col("_best") <= k) | (F.col("_worst") <= k))
    sides = F.array(
        F.when(F.col("_best") <= k, F.struct(F.lit("best").alias("side"), F.col("_best").alias("position"))),
        F.when(F.col("_worst") <= k, F.struct(F.lit("worst").alias("side"), F.col("_worst").alias("position"))),
    )
    exploded = ranked.select("*", F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("_s"))
    return exploded.select(
        F.col("_s.side").alias("side"), F.col("_s.position").alias("position"), "city", "avg_pm25",
        aqi("avg_pm25").alias("aqi"), "stations")


def city_list(readings: DataFrame) -> DataFrame:
    """Distinct cities of the latest snapshot, compared exactly; null is one row."""
    return latest_batch_rows(readings).select("city").distinct()


def aqi_category_distribution(station_rows: DataFrame) -> DataFrame:
    """Per city and AQI band: number of station snapshots and share of the city's banded rows."""
    counted = (
        station_rows.select("city", aqi_category("avg_PM2_5").alias("category"))
        .filter(F.col("category").isNotNull())
        .groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("station_snapshots"))
    )
    total = F.sum("station_snapshots").over(Window.partitionBy("city"))
    return counted.withColumn("share", F.col("station_snapshots") / total)


def alert_counts_by_city_day(station_rows: DataFrame) -> DataFrame:
    """Per city and UTC day of the batch: alert rows, alerting stations, alert snapshots."""
    alerts = station_rows.filter(is_alert()).withColumn(
        "day", F.to_date(F.timestamp_seconds("snapshot_id")))
    return alerts.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("snapshot_id").alias("snapshots"),
    )


def station_rank_in_city(readings: DataFrame) -> DataFrame:
    """Stations of the latest snapshot ranked within their city, most polluted first."""
    rows = station_batch_averages(latest_batch_rows(readings)).filter(
        F.col("avg_PM2_5").isNotNull())
    by_city = Window.partitionBy("city")
    return rows.select(
        "city", "station_id", "station_name", "latitude", "longitude", "avg_PM2_5",
        F.rank().over(by_city.orderBy(F.col("avg_PM2_5").desc())).alias("rank"),
        F.count(F.lit(1)).over(by_city).alias("stations_in_city"),
    )


CITY_STATISTICS_SQL = f"""
WITH s AS ({STATION_ROWS_SQL})
SELECT snapshot_id, city, count(*) AS stations, avg(avg_PM2_5) AS avg_pm25,
       avg(avg_CO2) AS avg_co2, avg(avg_O3) AS avg_o3,
       max(avg_PM2_5) AS max_pm25, min(avg_PM2_5) AS min_pm25
FROM s GROUP BY snapshot_id, city
"""

CITY_PM25_AVERAGES_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
c AS (SELECT snapshot_id, city, avg(avg_PM2_5) AS avg_pm25, count(*) AS stations
      FROM s GROUP BY snapshot_id, city)
SELECT snapshot_id, city, avg_pm25, {AQI_STRUCT_SQL_TEMPLATE.format(p='avg_pm25')} AS aqi, stations
FROM c
"""

NETWORK_AVERAGES_SQL = f"""
WITH s AS ({STATION_ROWS_SQL})
SELECT snapshot_id, avg(avg_PM2_5) AS avg_pm25, avg(avg_CO2) AS avg_co2,
       avg(avg_O3) AS avg_o3, count(*) AS stations
FROM s GROUP BY snapshot_id
"""

BEST_CITIES_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
c AS (SELECT snapshot_id, city, avg(avg_PM2_5) AS avg_pm25 FROM s
      WHERE city IS NOT NULL GROUP BY snapshot_id, city HAVING avg(avg_PM2_5) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY avg_pm25, city) AS position FROM c)
SELECT snapshot_id, CAST(position AS INTEGER) AS position, city, avg_pm25 FROM r WHERE position <= 3
"""

WORST_CITIES_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
c AS (SELECT snapshot_id, city, avg(avg_PM2_5) AS avg_pm25 FROM s
      WHERE city IS NOT NULL GROUP BY snapshot_id, city HAVING avg(avg_PM2_5) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY avg_pm25 DESC, city DESC) AS position FROM c)
SELECT snapshot_id, CAST(position AS INTEGER) AS position, city, avg_pm25 FROM r WHERE position <= 3
"""

CITY_RANKING_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
l AS (SELECT * FROM s WHERE snapshot_id = (SELECT max(batch_id) FROM readings)),
c AS (SELECT city, avg(avg_PM2_5) AS avg_pm25, count(*) AS stations FROM l
      WHERE city IS NOT NULL GROUP BY city HAVING avg(avg_PM2_5) IS NOT NULL),
b AS (SELECT 'best' AS side, row_number() OVER (ORDER BY avg_pm25, city) AS position, * FROM c),
w AS (SELECT 'worst' AS side, row_number() OVER (ORDER BY avg_pm25 DESC, city DESC) AS position, * FROM c),
u AS (SELECT * FROM b WHERE position <= 3 UNION ALL SELECT * FROM w WHERE position <= 3)
SELECT side, CAST(position AS INTEGER) AS position, city, avg_pm25,
       {AQI_STRUCT_SQL_TEMPLATE.format(p='avg_pm25')} AS aqi, stations
FROM u
"""

CITY_LIST_SQL = """
SELECT DISTINCT city FROM readings WHERE batch_id = (SELECT max(batch_id) FROM readings)
"""

AQI_CATEGORY_DISTRIBUTION_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
b AS (SELECT city, CASE WHEN avg_PM2_5 <= 12 THEN 'Bom' WHEN avg_PM2_5 <= 35.4 THEN 'Moderado'
                        WHEN avg_PM2_5 <= 55.4 THEN 'Insalubre para Grupos Sensíveis'
                        WHEN avg_PM2_5 <= 150.4 THEN 'Insalubre' ELSE 'Muito Insalubre' END AS category
      FROM s WHERE avg_PM2_5 IS NOT NULL),
g AS (SELECT city, category, count(*) AS station_snapshots FROM b GROUP BY city, category)
SELECT city, category, station_snapshots,
       station_snapshots / sum(station_snapshots) OVER (PARTITION BY city) AS share
FROM g
"""

ALERT_COUNTS_BY_CITY_DAY_SQL = f"""
WITH s AS ({STATION_ROWS_SQL})
SELECT city, CAST(to_timestamp(snapshot_id) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS alerts, count(DISTINCT station_id) AS stations,
       count(DISTINCT snapshot_id) AS snapshots
FROM s WHERE {ALERT_RULE_SQL}
GROUP BY ALL
"""

STATION_RANK_IN_CITY_SQL = f"""
WITH s AS ({STATION_ROWS_SQL}),
l AS (SELECT * FROM s WHERE snapshot_id = (SELECT max(batch_id) FROM readings) AND avg_PM2_5 IS NOT NULL)
SELECT city, station_id, station_name, latitude, longitude, avg_PM2_5,
       CAST(rank() OVER (PARTITION BY city ORDER BY avg_PM2_5 DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY city) AS stations_in_city
FROM l
"""
