"""The CSV-folder jobs, views over stored or streamed snapshots, and JSON folding."""

import datetime as dt
import glob
import gzip
import json
import math
import os
import time

from aerolens.functions.records import json_records
from aerolens.operators.snapshots import station_batch_averages
from aerolens.plans import views
from aerolens.sources.tables import read_readings
from rows import reading, readings_df
from support import data_dir

HEADER = "timestamp,station_id,station_name,latitude,longitude,city,CO2,PM2_5,O3\n"
AT = dt.datetime(2026, 3, 5, 12, 0, 0)


def _write_csv(path, lines, mtime):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(lines))
    os.utime(path, (mtime, mtime))


def test_keyed_summary_equals_the_summary_rows(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    payload = json.loads(views.city_summary_keyed(df).first()["payload"])
    rows = {r["city"]: r for r in views.city_summary(df).collect() if r["city"] is not None}
    assert set(payload) == set(rows)
    for city, member in payload.items():
        row = rows[city]
        assert member["stations"] == row["stations"]
        assert math.isclose(member["avg_pm25"], row["avg_pm25"], rel_tol=1e-9)
        assert member["aqi"] == row["aqi"].asDict()
        assert member["who_compliance"] == row["who_compliance"]
        assert member["trend"] == row["trend"]


def test_missing_metric_column_counts_as_zero(spark):
    snaps = station_batch_averages(readings_df(spark, [reading("A", pm=10.0, co2=400.0, o3=30.0)]))
    got = views.station_view(snaps.drop("avg_PM2_5")).first()
    assert got["avg_PM2_5"] == 0.0 and got["aqi"]["value"] == 0
    nulls = views.station_view(station_batch_averages(readings_df(spark, [reading("A", pm=None)])))
    assert nulls.first()["aqi"] is None


def test_json_records_keep_nested_aqi_and_nulls(spark):
    df = views.latest_station_view(readings_df(spark, [reading("A", pm=20.0)]))
    obj = json.loads(json_records(df).first()["json"])
    assert obj["aqi"]["category"] == "Moderado" and obj["trend"] is None


def test_ranking_and_goals_payloads(spark):
    from aerolens.functions.records import json_grouped, json_keyed
    from aerolens.operators.cities import city_ranking

    df = read_readings(spark, data_dir("sf0.001"))
    ranking = city_ranking(df)
    payload = json.loads(json_grouped(ranking, "side", "position").first()["payload"])
    rows = {(r["side"], r["position"]): r["city"] for r in ranking.collect()}
    assert set(payload) == {"best", "worst"}
    for side, items in payload.items():
        assert [i["city"] for i in items] == [rows[(side, p)] for p in range(1, len(items) + 1)]
    goals = json.loads(json_keyed(views.environmental_goals(df), "pollutant").first()["payload"])
    assert set(goals) == {"pm25", "co2", "o3"} and goals["co2"]["target"] == 350


def test_csv_report_without_mark(spark, tmp_dir):
    from aerolens.plans.reports import report_rows, write_csv_report

    rows = report_rows(readings_df(spark, [reading("A", pm=20.0)]), AT)
    back = write_csv_report(rows, f"{tmp_dir}/plain", single_file=True, bom=False)
    raw = open(glob.glob(f"{tmp_dir}/plain/*.csv")[0], "rb").read()
    assert raw.startswith(b"station_id,") and back.count() == 1
