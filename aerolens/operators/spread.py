"""How pollution moves between cities: the delay at which one city's PM2.5 follows another's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.operators.cleaning import timed_readings
from aerolens.operators.registry import EARTH_RADIUS_KM, nearest_stations

SAME = 1e-9  # correlations and levels closer than this count as equal


def nearest_cities(stations: DataFrame, count: int = 5) -> DataFrame:
    """(city, neighbour): each city's ``count`` nearest others, between the mean positions of their stations."""
    places = (stations.filter("city is not null").groupBy(F.col("city").alias("station_id"))
              .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")).dropna())
    anywhere = 3.2 * EARTH_RADIUS_KM  # just over half way round the earth
    return nearest_stations(places, count, anywhere).withColumnsRenamed({"station_id": "city", "neighbour_id": "neighbour"})


def hourly_city_excess(readings: DataFrame) -> DataFrame:
    """(city, hour, excess): hourly mean PM2.5 above the mean of all cities in that hour.

    Taking off the common level leaves what is particular to a city, so that
    the daily cycle, which all cities share, does not pass for pollution that
    moves. ``hour`` counts clock hours, so delays are plain differences.
    """
    hourly = (timed_readings(readings, need_station=False, need_city=True).filter("pm2_5 is not null")
              .groupBy("city", F.floor(F.unix_seconds("t") / 3600).alias("hour")).agg(F.avg("pm2_5").alias("pm25")))
    common = hourly.groupBy("hour").agg(F.avg("pm25").alias("common"))
    return hourly.join(common, "hour").select("city", "hour", (F.col("pm25") - F.col("common")).alias("excess"))


def pollution_spread(readings: DataFrame, stations: DataFrame, count: int = 5, max_lag: int = 12, min_hours: int = 24) -> DataFrame:
    """For each city and near neighbour: the delay in hours at which the neighbour best follows the city.

    Delays from 0 to ``max_lag`` are compared by the correlation of the city's
    excess with the neighbour's that many hours later. A delay needs
    ``min_hours`` such hours and values that vary on both sides; pairs without
    any have nulls. Readings are folded to a row per city and hour first.
    """
    near = nearest_cities(stations, count)
    excess = hourly_city_excess(readings)
    here = near.join(excess, "city").withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    there = excess.select(F.col("city").alias("neighbour"), F.col("hour").alias("later"), F.col("excess").alias("follows"))
    varies = (F.max("excess") - F.min("excess") > SAME) & (F.max("follows") - F.min("follows") > SAME)
    lags = (here.withColumn("later", F.col("hour") + F.col("lag_hours")).join(there, ["neighbour", "later"])
            .groupBy("city", "neighbour", "lag_hours")
            .agg(F.when(varies, F.corr("excess", "follows")).alias("correlation"), F.count(F.lit(1)).alias("hours"))
            .filter((F.col("hours") >= min_hours) & F.col("correlation").isNotNull()))
    greatest = F.max("correlation").over(Window.partitionBy("city", "neighbour"))
    best = (lags.withColumn("greatest", greatest).filter(F.col("correlation") >= F.col("greatest") - SAME)
            .groupBy("city", "neighbour").agg(F.min(F.struct("lag_hours", "correlation", "hours")).alias("best")))
    return near.join(best, ["city", "neighbour"], "left").select("city", "neighbour", "best.*")


POLLUTION_SPREAD_SQL = """
WITH p AS (SELECT city, avg(latitude) AS lat, avg(longitude) AS lon FROM stations WHERE city IS NOT NULL GROUP BY city),
n AS (SELECT a.city, b.city AS neighbour FROM p a JOIN p b ON a.city <> b.city
      QUALIFY row_number() OVER (PARTITION BY a.city ORDER BY
        asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), b.city) <= 5),
m AS (SELECT city, date_trunc('hour', try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS h, avg(pm2_5) AS pm
      FROM readings WHERE city IS NOT NULL AND NOT isnan(pm2_5)
        AND try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL),
v AS (SELECT city, h, pm - avg(pm) OVER (PARTITION BY h) AS v FROM m),
r AS (SELECT n.city, n.neighbour, k, corr(a.v, b.v) AS r, count(*) AS hours
      FROM n JOIN v a ON a.city = n.city CROSS JOIN range(13) AS lags(k)
      JOIN v b ON b.city = n.neighbour AND b.h = a.h + to_hours(k)
      GROUP BY ALL HAVING count(*) >= 24 AND max(a.v) - min(a.v) > 1e-9 AND max(b.v) - min(b.v) > 1e-9),
t AS (SELECT *, max(r) OVER (PARTITION BY city, neighbour) AS top FROM r),
b AS (SELECT * FROM t WHERE r >= top - 1e-9 QUALIFY row_number() OVER (PARTITION BY city, neighbour ORDER BY k) = 1)
SELECT n.city, n.neighbour, CAST(b.k AS INT) AS lag_hours, b.r AS correlation, b.hours
FROM n LEFT JOIN b ON b.city = n.city AND b.neighbour = n.neighbour
"""
