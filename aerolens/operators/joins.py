"""Joins of readings with the station registry and with the legacy feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.functions.timefmt import event_time
from aerolens.schema import POLLUTANTS, READINGS_COLUMNS


def attach_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the registry's name, city and position to every reading.

    A left join on ``station_id``: readings from unknown stations, or without
    an id, keep null registry attributes, and the output has exactly as many
    rows as the input. The registry grows with the network, so no broadcast is
    forced; AQE turns the join into a broadcast when the registry's measured
    size is under the threshold and splits skewed partitions otherwise.
    """
    reg = stations.select(
        F.col("station_id").alias("_reg_id"),
        F.col("station_name").alias("reg_name"),
        F.col("city").alias("reg_city"),
        F.col("latitude").alias("reg_latitude"),
        F.col("longitude").alias("reg_longitude"),
    )
    joined = readings.join(reg, readings["station_id"] == reg["_reg_id"], "left")
    return joined.select(*READINGS_COLUMNS, "reg_name", "reg_city", "reg_latitude", "reg_longitude")


ATTACH_STATION_SQL = """
SELECT r.file_name, CAST(timezone('UTC', r.file_time) AS TIMESTAMP) AS file_time, r.batch_id, r.reading_time, r.station_id, r.station_name,
       r.city, r.latitude, r.longitude, r.co2, r.pm2_5, r.o3,
       s.station_name AS reg_name, s.city AS reg_city,
       s.latitude AS reg_latitude, s.longitude AS reg_longitude
FROM readings r LEFT JOIN stations s ON r.station_id = s.station_id
"""


def latest_reading_before(legacy: DataFrame, readings: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add to each legacy measurement its station's latest reading at or before it, however old.

    ``legacy`` has typed rows (``reading_time`` a timestamp); every row stays.
    ``match_time`` is that reading's time, ``match_readings`` how many readings
    have it, and ``match_co2``, ``match_pm2_5`` and ``match_o3`` are their means.

    Both sides are cut into time buckets, so a station with very many readings
    is spread over tasks. A row whose own bucket holds no earlier reading gets
    the one carried over from the station's buckets before, one row for each.
    """
    def bucket(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / bucket_seconds)

    match = F.struct(F.col("t").alias("time"), F.col("n").alias("readings"), *POLLUTANTS)
    instants = (readings.withColumn("t", event_time("reading_time")).filter("t is not null and station_id is not null")
                .groupBy("station_id", "t").agg(F.count(F.lit(1)).alias("n"), *(F.avg(nan_to_null(c)).alias(c) for c in POLLUTANTS))
                .select("station_id", bucket("t").alias("bucket"), F.col("t").alias("at"), match.alias("match")))
    rows = F.struct(*legacy.columns).alias("row")
    asked = F.col("station_id").isNotNull() & F.col("reading_time").isNotNull()
    events = instants.unionByName(legacy.filter(asked).select(
        "station_id", bucket("reading_time").alias("bucket"), F.col("reading_time").alias("at"), rows), allowMissingColumns=True)
    # Readings come before legacy rows of the same time.
    in_bucket = Window.partitionBy("station_id", "bucket").orderBy("at", F.col("row").isNotNull())
    so_far = Window.partitionBy("station_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("station_id", "bucket").agg(F.max("match").alias("newest")).select(
        "station_id", "bucket", F.last("newest", ignorenulls=True).over(so_far).alias("carried"))
    found = (events.withColumn("match", F.last("match", ignorenulls=True).over(in_bucket)).filter("row is not null")
             .join(carried, ["station_id", "bucket"], "left").select("row", F.coalesce("match", "carried").alias("match")))
    found = found.unionByName(legacy.filter(~asked).select(rows), allowMissingColumns=True)
    return found.select("row.*", F.col("match.time").alias("match_time"), F.coalesce("match.readings", F.lit(0)).alias("match_readings"),
                        *(F.col(f"match.{c}").alias(f"match_{c}") for c in POLLUTANTS))


# Reference SQL (DuckDB) over readings and the typed legacy rows, as the view legacy.
LATEST_READING_BEFORE_SQL = """
WITH r AS (SELECT station_id, try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS t, count(*) AS n,
                  avg(CASE WHEN isnan(co2) THEN NULL ELSE co2 END) AS co2, avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS pm2_5,
                  avg(CASE WHEN isnan(o3) THEN NULL ELSE o3 END) AS o3
           FROM readings WHERE t IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL)
SELECT l.file_name, l.line_no, l.station_id, l.reading_time, l.co2, l.pm2_5, l.o3,
       r.t AS match_time, coalesce(r.n, 0) AS match_readings, r.co2, r.pm2_5, r.o3
FROM legacy l ASOF LEFT JOIN r ON l.station_id = r.station_id AND l.reading_time >= r.t
"""
