"""Near stations, the merged measurement history, notifications across restarts and the live station view."""

import pytest
from pyspark.sql import functions as F

from aerolens.operators.registry import nearest_stations
from aerolens.plans import dashboard, history, stream_queries, table_queries as tq
from aerolens.plans.history import MEASUREMENT, measurement_history_load
from aerolens.schema import LANDING_LINES_SCHEMA, STATIONS_SCHEMA
from aerolens.sources.tables import read_readings
from aerolens.streaming import notifications
from rows import reading, readings_df
from support import data_dir, diff, duck, duck_rows, spark_rows


def test_nearest_stations_in_a_dense_city_equal_brute_force(spark):
    # Made-up positions: a dense block, two stations at one place, a sparse ring and a lone one.
    places = [(-20 + i % 20 * 0.0007, -44 + i // 20 * 0.0011) for i in range(300)]
    places += [(-20.0, -44.0), (-20.1, -44.1), (-20.15, -44.0), (-19.85, -43.9), (10.0, 179.99), (10.0, -179.99), (60.0, 20.0)]
    stations = spark.createDataFrame([(f"S{i:04d}", "n", *p, "c") for i, p in enumerate(places)], STATIONS_SCHEMA).persist()
    con = duck(data_dir("sf0.001"))
    con.register("places", stations.toPandas())
    want = duck_rows(con, """
        WITH p AS (SELECT a.station_id, b.station_id AS other, 2 * 6371 * asin(least(1, sqrt(
                     pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
                     * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
                   FROM places a JOIN places b ON a.station_id <> b.station_id)
        SELECT station_id, round(km, 6) FROM p WHERE km <= 25
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, other) <= 5""")
    near = nearest_stations(stations).join(stations, "station_id").join(
        stations.select(F.col("station_id").alias("neighbour_id"), F.col("latitude").alias("y"), F.col("longitude").alias("x")), "neighbour_id")
    from aerolens.operators.registry import _distance_km

    got = near.select("station_id", F.round(_distance_km("latitude", "longitude", "y", "x"), 6))
    assert not diff(spark_rows(got), want)
    assert {r[0] for r in want} >= {"S0304", "S0305"} and "S0306" not in {r[0] for r in want}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_history_holds_each_measurement_of_both_feeds_once(spark, data):
    stored = tq.measurement_history_load(spark, data_dir(data)).persist()
    con = duck(data_dir(data))
    landed = duck_rows(con, """
        SELECT DISTINCT try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS t, station_id, station_name, city, latitude, longitude,
               CASE WHEN isnan(co2) THEN NULL ELSE co2 END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END,
               CASE WHEN isnan(o3) THEN NULL ELSE o3 END
        FROM readings WHERE t IS NOT NULL AND station_id IS NOT NULL""")
    legacy = set(spark_rows(tq.legacy_csv_ingest(spark, data_dir(data)).filter(
        "reading_time is not null and station_id is not null").select(*MEASUREMENT)))
    assert not diff(spark_rows(stored.filter("in_readings").select(*MEASUREMENT)), landed)
    assert not diff(spark_rows(stored.filter("in_legacy").select(*MEASUREMENT)), list(legacy))
    assert stored.count() == len(set(landed) | legacy)


def test_history_rerun_and_quarantine(spark, tmp_dir):
    # Made-up rows: one measurement in both feeds, one twice under two file names, and three bad ones.
    both = reading(pm=20.0, co2=400.0, o3=30.0, name="A", city="C")
    readings = readings_df(spark, [both, {**both, "file_name": "again.csv"}, reading(t="erro"), reading(station_id=None)])
    lines = spark.createDataFrame([
        (1, "g", 1, "timestamp,station_id,station_name,latitude,longitude,city,CO2,PM2_5,O3"),
        (2, "g", 2, "2026-03-02 10:00:00,ST1,A,-20,-44,C,400,20,30"), (3, "g", 3, "short,line")], LANDING_LINES_SCHEMA)
    for _ in range(2):
        rows = measurement_history_load(readings, lines, tmp_dir).collect()
        assert [(r.station_id, r.in_readings, r.in_legacy) for r in rows] == [("ST1", True, True)]
    reasons = history.rejected_records(spark, tmp_dir).read().select("feed", "reason").collect()
    assert sorted(map(tuple, reasons)) == [("legacy", "field_count"), ("readings", "bad_time"), ("readings", "no_station")]
    empty = measurement_history_load(readings.limit(0), lines.limit(0), f"{tmp_dir}/empty")
    assert empty.count() == 0


def test_live_view_shows_the_latest_closed_window(spark):
    data = data_dir("sf0.01")
    view = dashboard.station_view_from_stream(spark, data).collect()
    windows = stream_queries.stream_station_windows(spark, data)
    latest = windows.filter(F.col("window") == windows.select(F.max("window")).scalar()).collect()
    assert latest and sorted((r.station_id or "", r.avg_PM2_5 or 0) for r in view) == sorted(
        (r.station_id or "", r.avg_PM2_5 or 0) for r in latest)
    assert read_readings(spark, data).count() > len(view)
