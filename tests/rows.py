"""Builders for small hand-made readings used by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from aerolens.schema import READINGS_COLUMNS, READINGS_SCHEMA

_ORDER = [f.name for f in READINGS_SCHEMA.fields]


def reading(station_id="ST1", t="2026-03-02 10:00:00", pm=None, co2=None, o3=None, *,
            name="Estação A", city="Cidade", lat=-20.0, lon=-44.0, batch=1000,
            file="f1.csv", file_time=None):
    return {
        "file_name": file,
        "file_time": file_time or dt.datetime(2026, 3, 2, 13, 0, 0),
        "batch_id": batch,
        "reading_time": t,
        "station_id": station_id,
        "station_name": name,
        "latitude": lat,
        "longitude": lon,
        "city": city,
        "co2": co2,
        "pm2_5": pm,
        "o3": o3,
    }


def readings_df(spark, rows):
    data = [tuple(r[c] for c in _ORDER) for r in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA).select(*READINGS_COLUMNS)
