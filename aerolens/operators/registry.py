"""Readings and stations seen through the registry: recovered station ids and near neighbours."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerolens.operators.snapshots import mean_aggregates
from aerolens.operators.timeseries import hourly_station_averages
from aerolens.schema import POLLUTANTS, STATION_KEYS

POSITION_TOLERANCE = 0.0006  # degrees; covers positions rounded to three decimals
EARTH_RADIUS_KM = 6371.0
GRID_LEVELS = 12  # each level halves the cells of the one before


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    """Names in one Unicode composition, lower case and without surrounding blanks."""
    return names.map(lambda s: unicodedata.normalize("NFC", s).lower().strip(" "), na_action="ignore")


def recovered_ids(readings: DataFrame, stations: DataFrame, tolerance: float = POSITION_TOLERANCE) -> DataFrame:
    """The registered station behind each name and position that readings without an id were sent with.

    Returns station_name, latitude and longitude as sent, and registry_id. A
    combination is left out unless exactly one station has its name (ignoring
    case, surrounding blanks and Unicode composition) at its position, give or
    take ``tolerance`` degrees. Positions meet by cells, so a name that many
    stations share is never compared with all of them.
    """
    sent = ["station_name", "latitude", "longitude"]
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])

    def cell(c: str) -> Column:
        return F.floor(F.col(c) / (2 * tolerance))

    combos = (readings.filter(F.col("station_id").isNull()).select(*sent).dropna().distinct()
              .withColumn("name", _plain_name("station_name"))
              .withColumn("y", F.explode(F.transform(near, lambda i: cell("latitude") + i)))
              .withColumn("x", F.explode(F.transform(near, lambda i: cell("longitude") + i))))
    known = stations.select(
        F.col("station_id").alias("registry_id"), _plain_name("station_name").alias("name"),
        cell("latitude").alias("y"), cell("longitude").alias("x"),
        F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"))
    fits = (F.abs(F.col("latitude") - F.col("r_lat")) <= tolerance) & (F.abs(F.col("longitude") - F.col("r_lon")) <= tolerance)
    return (combos.join(known, ["name", "y", "x"]).filter(fits).groupBy(*sent)
            .agg(F.min("registry_id").alias("registry_id"), F.count(F.lit(1)).alias("n"))
            .filter("n = 1").drop("n"))


def station_snapshots_by_registry(readings: DataFrame, stations: DataFrame, recovered: DataFrame) -> DataFrame:
    """Means per landing batch and registered station, with the registry's name, city and position.

    What was sent along with a station id does not matter. Readings without
    one count for the station in ``recovered`` (see ``recovered_ids``).
    Readings are folded to one row per batch and id before they meet the registry.
    """
    values = ["batch_id", "station_id", *POLLUTANTS]
    unnamed = (readings.filter(F.col("station_id").isNull()).drop("station_id")
               .join(recovered, ["station_name", "latitude", "longitude"]).withColumnRenamed("registry_id", "station_id"))
    folded = (readings.filter(F.col("station_id").isNotNull()).select(*values).unionByName(unnamed.select(*values))
              .groupBy(F.col("batch_id").alias("snapshot_id"), "station_id")
              .agg(F.count(F.lit(1)).alias("readings"), *mean_aggregates()))
    return folded.join(stations, "station_id").select(
        "snapshot_id", *STATION_KEYS, "readings", "avg_CO2", "avg_PM2_5", "avg_O3")


def unassigned_readings(readings: DataFrame, stations: DataFrame, recovered: DataFrame) -> DataFrame:
    """Readings that belong to no registered station, unchanged."""
    unknown = readings.filter(F.col("station_id").isNotNull()).join(stations.select("station_id"), "station_id", "left_anti")
    unnamed = readings.filter(F.col("station_id").isNull()).join(
        recovered, ["station_name", "latitude", "longitude"], "left_anti")
    return unknown.select(*readings.columns).unionByName(unnamed.select(*readings.columns))


def _distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two positions in degrees (haversine formula)."""
    half_lat = F.radians(F.col(lat2) - F.col(lat1)) / 2
    half_lon = F.radians(F.col(lon2) - F.col(lon1)) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_stations(stations: DataFrame, count: int = 5, within_km: float = 25.0) -> DataFrame:
    """(station_id, neighbour_id): each station's ``count`` nearest others within ``within_km``.

    Equal distances go to the lesser id. Stations are laid into cubes in space,
    on several levels of size. A cube that holds more than ``count`` stations
    has all their neighbours within its diagonal, so each station searches
    only the cubes around it of the finest level that suffices. A dense city
    therefore never compares all its stations with each other.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = ["level", *axes]
    placed = (stations.select("station_id", "latitude", "longitude", *[(v * EARTH_RADIUS_KM).alias(f"{k}_km") for k, v in axes.items()])
              .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS)))))
    for k in axes:
        placed = placed.withColumn(k, F.floor(F.col(f"{k}_km") * F.pow(F.lit(2.0), "level") / within_km))
    full = placed.groupBy(*cube).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > count)
    # One level coarser, the cubes next to a station's own reach over the diagonal.
    level = (placed.join(full, cube, "left").groupBy("station_id")
             .agg(F.greatest(F.lit(0), F.max(F.when(F.col("n").isNotNull(), F.col("level"))) - 1).alias("level")))
    searching = placed.join(level, ["station_id", "level"])
    for k in axes:
        searching = searching.withColumn(k, F.explode(F.array(*[F.col(k) + i for i in (-1, 0, 1)])))
    others = placed.select(*cube, F.col("station_id").alias("neighbour_id"),
                           F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"))
    pairs = (searching.join(others, cube).filter("station_id <> neighbour_id")
             .withColumn("km", _distance_km("latitude", "longitude", "n_lat", "n_lon")).filter(F.col("km") <= within_km))
    nearest = Window.partitionBy("station_id").orderBy("km", "neighbour_id")
    return pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= count).select("station_id", "neighbour_id")


def hours_beside_neighbours(readings: DataFrame, near: DataFrame) -> DataFrame:
    """Hourly mean PM2.5 of each station in ``near`` beside the mean of its neighbours' hourly means.

    Only hours in which both exist.
    """
    hourly = hourly_station_averages(readings).filter(F.col("avg_pm25").isNotNull()).select("station_id", "hour", "avg_pm25")
    around = (near.join(hourly.withColumnsRenamed({"station_id": "neighbour_id", "avg_pm25": "near_pm25"}), "neighbour_id")
              .groupBy("station_id", "hour").agg(F.avg("near_pm25").alias("near_pm25")))
    return hourly.join(around, ["station_id", "hour"])


def sensor_neighbour_check(readings: DataFrame, stations: DataFrame, count: int = 5, within_km: float = 25.0) -> DataFrame:
    """Each registered station's PM2.5 against its nearest neighbours, to find drifting sensors.

    Hourly means are compared over the hours in which the station and at least
    one neighbour have one; neighbours count equally. Stations without such an
    hour have null means.
    """
    near = nearest_stations(stations, count, within_km)
    compared = hours_beside_neighbours(readings, near).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("avg_pm25").alias("pm25"), F.avg("near_pm25").alias("neighbour_pm25"))
    numbers = near.groupBy("station_id").agg(F.count(F.lit(1)).alias("neighbours"))
    return (stations.select("station_id").join(numbers, "station_id", "left").join(compared, "station_id", "left")
            .select("station_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                    F.coalesce("hours", F.lit(0)).alias("hours"), "pm25", "neighbour_pm25",
                    (F.col("pm25") - F.col("neighbour_pm25")).alias("difference")))


STATION_SNAPSHOTS_BY_REGISTRY_SQL = """
WITH r AS (SELECT row_number() OVER () AS i, * FROM readings),
f AS (SELECT r.i, min(s.station_id) AS found FROM r JOIN stations s
        ON lower(nfc_normalize(trim(r.station_name))) = lower(nfc_normalize(trim(s.station_name)))
       AND abs(r.latitude - s.latitude) <= 0.0006 AND abs(r.longitude - s.longitude) <= 0.0006
      WHERE r.station_id IS NULL GROUP BY r.i HAVING count(*) = 1)
SELECT r.batch_id AS snapshot_id, s.station_id, s.station_name, s.city, s.latitude, s.longitude, count(*) AS readings,
       avg(CASE WHEN isnan(co2) THEN NULL ELSE co2 END) AS avg_CO2,
       avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS avg_PM2_5,
       avg(CASE WHEN isnan(o3) THEN NULL ELSE o3 END) AS avg_O3
FROM r LEFT JOIN f USING (i) JOIN stations s ON s.station_id = coalesce(r.station_id, f.found)
GROUP BY ALL
"""

SENSOR_NEIGHBOUR_CHECK_SQL = """
WITH p AS (SELECT a.station_id, b.station_id AS other,
                  2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
           FROM stations a JOIN stations b ON a.station_id <> b.station_id),
n AS (SELECT * FROM p WHERE km <= 25 QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, other) <= 5),
h AS (SELECT station_id, date_trunc('hour', try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS hour, avg(pm2_5) AS pm
      FROM readings WHERE NOT isnan(pm2_5) AND try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL),
a AS (SELECT n.station_id, h.hour, avg(h.pm) AS near FROM n JOIN h ON h.station_id = n.other GROUP BY ALL),
c AS (SELECT h.station_id, count(*) AS hours, avg(h.pm) AS pm25, avg(a.near) AS near FROM h JOIN a USING (station_id, hour) GROUP BY ALL)
SELECT s.station_id, (SELECT count(*) FROM n WHERE n.station_id = s.station_id) AS neighbours,
       coalesce(c.hours, 0) AS hours, c.pm25, c.near AS neighbour_pm25, c.pm25 - c.near AS difference
FROM stations s LEFT JOIN c USING (station_id)
"""
