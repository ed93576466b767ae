"""Row-level preparation of readings: event time and pollutant cleaning."""

from __future__ import annotations

from aerolens.schema import FILE_TIME_SQL, READINGS_SELECT_SQL

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.functions.timefmt import event_time
from aerolens.schema import POLLUTANTS


def parse_event_time(readings: DataFrame, source: str = "reading_time",
                     target: str = "event_time") -> DataFrame:
    """Add ``event_time``, the parsed wall-clock time; null where unreadable."""
    return readings.withColumn(target, event_time(source))


def clean_pollutants(readings: DataFrame, columns=POLLUTANTS) -> DataFrame:
    """Turn NaN pollutant values into null; null and every other value pass through."""
    return readings.withColumns({c: nan_to_null(c) for c in columns})


def timed_readings(readings: DataFrame, need_station: bool = True,
                   need_city: bool = False) -> DataFrame:
    """Readings with a valid event time ``t`` and clean pollutants.

    Rows whose time cannot be read are dropped, as are rows without a station
    id (or city) when asked. The filters sit right above the scan, so
    ``isnotnull`` reaches the Parquet reader.
    """
    out = clean_pollutants(readings).withColumn("t", event_time("reading_time"))
    cond = F.col("t").isNotNull()
    if need_station:
        cond = cond & F.col("station_id").isNotNull()
    if need_city:
        cond = cond & F.col("city").isNotNull()
    return out.filter(cond)


PARSE_EVENT_TIME_SQL = f"""
SELECT {READINGS_SELECT_SQL}, try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS event_time
FROM readings
"""

CLEAN_POLLUTANTS_SQL = f"""
SELECT file_name, {FILE_TIME_SQL} AS file_time, batch_id, reading_time, station_id, station_name, city,
       latitude, longitude,
       CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2,
       CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
       CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3
FROM readings
"""
