"""Approximate aggregates within their error bounds, and learned models on held-out hours."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.operators import approx
from aerolens.operators.cleaning import timed_readings
from aerolens.plans import models
from aerolens.sources.tables import read_readings
from support import data_dir


def test_distinct_stations_within_bounds(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    got = {r["city"]: r["stations"] for r in approx.approx_distinct_stations_by_city(df).collect()}
    exact = {r[0]: r[1] for r in df.filter("city is not null and station_id is not null")
             .groupBy("city").agg(F.count_distinct("station_id")).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert got[city] == n if n <= 20 else abs(got[city] - n) <= round(0.05 * n)


def test_quantiles_within_rank_error(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    got = approx.approx_pm25_quantiles_by_city(df).collect()
    values = df.select("city", nan_to_null("pm2_5").alias("v")).filter("city is not null and v is not null")
    by_city = {}
    for r in values.collect():
        by_city.setdefault(r["city"], []).append(r["v"])
    for r in got:
        vs = sorted(by_city[r["city"]])
        assert r["n"] == len(vs)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            share = sum(x <= v for x in vs) / len(vs)
            assert abs(share - q) <= 0.01 + 1 / len(vs)


def test_heavy_stations_cover_the_hot_station(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    got = {r["station_id"]: r["rows_estimate"] for r in approx.approx_heavy_stations(df).collect()}
    total = df.count()
    exact = {r[0]: r[1] for r in df.groupBy("station_id").count().collect() if r[0] is not None}
    assert "KT0000001" in got
    for sid, n in exact.items():
        if n / total >= 0.02:
            assert sid in got
        if n / total < 0.01:
            assert sid not in got
    for sid, est in got.items():
        assert abs(est - exact[sid]) <= 0.01 * total


def test_forecaster_beats_persistence_on_held_out_hours(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    model, _, test = models.fit_forecaster(df, holdout_hours=12)
    scored = model.transform(test)
    rmse = RegressionEvaluator(labelCol="next_pm25", metricName="rmse").evaluate(scored)
    naive = RegressionEvaluator(labelCol="next_pm25", predictionCol="pm25", metricName="rmse").evaluate(
        scored)
    assert test.count() > 0 and rmse < naive


def test_every_station_with_a_mean_is_scored(spark):
    df = read_readings(spark, data_dir("sf0.001"))
    stations = timed_readings(df).filter("pm2_5 is not null").select("station_id").distinct().count()
    for result in (models.pm25_next_hour_forecast(df), models.alert_risk_classifier(df)):
        assert result.count() >= stations and result.select("station_id").distinct().count() == result.count()


def test_alert_classifier_ranks_held_out_hours(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    model, _, test = models.fit_alert_classifier(df, holdout_hours=12)
    auc = BinaryClassificationEvaluator(labelCol="next_alert").evaluate(model.transform(test))
    assert auc > 0.75


def test_clusters_cover_every_station(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    got = models.station_profile_clusters(df, k=3).collect()
    stations = df.filter("station_id is not null").select("station_id").distinct().count()
    assert 0 < len(got) <= stations and len({r["cluster"] for r in got}) <= 3
    assert all(0 <= r["peak_hour"] < 24 for r in got)


def test_daily_sketches_merge_to_the_whole_range(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    sketches = approx.station_sketches_by_city_day(df)
    merged = {r["city"]: r["stations"] for r in approx.distinct_stations_from_sketches(sketches).collect()}
    direct = {r["city"]: r["stations"] for r in approx.approx_distinct_stations_by_city(df).collect()}
    assert merged == direct
    days = sorted(r["day"] for r in sketches.select("day").distinct().collect())
    one_day = approx.distinct_stations_from_sketches(sketches, days[0], days[0]).collect()
    exact = {r[0]: r[1] for r in df.filter("city is not null and station_id is not null")
             .filter(F.to_date(F.timestamp_seconds("batch_id")) == F.lit(days[0]))
             .groupBy("city").agg(F.count_distinct("station_id")).collect()}
    assert {r["city"]: r["stations"] for r in one_day} == exact


def test_alert_risk_without_any_breach_in_training(spark):
    from rows import reading, readings_df

    # Made-up clean readings: no hour ever breaches a limit.
    rows = [reading("A", t=f"2026-03-0{2 + h // 24} {h % 24:02d}:{m:02d}:00", pm=10.0 + h % 5,
                    co2=400.0, o3=30.0) for h in range(40) for m in (5, 35)]
    got = models.alert_risk_classifier(readings_df(spark, rows)).collect()
    assert len(got) == 1 and got[0]["alert_expected"] is False and 0.0 <= got[0]["risk"] <= 1.0
    # A station with ten hours, or only one, is scored as well.
    for n in (20, 1):
        short = readings_df(spark, rows[:n])
        assert models.alert_risk_classifier(short).first()["alert_expected"] is False
        assert 8.0 < models.pm25_next_hour_forecast(short).first()["pm25_forecast"] < 16.0
