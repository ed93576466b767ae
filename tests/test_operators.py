"""Operators on small hand-made readings, including the odd cases the tables may hold."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolens.operators import (
    anomalies, cities, filters, joins, quality, snapshots, timeseries,
)
from aerolens.plans import views
from rows import reading, readings_df


def test_city_means_are_means_of_station_means(spark):
    rows = [reading("A", pm=10.0) for _ in range(3)] + [reading("B", name="B", pm=40.0)]
    st = snapshots.station_batch_averages(readings_df(spark, rows))
    r = cities.city_statistics(st).first()
    assert (r["avg_pm25"], r["stations"], r["min_pm25"], r["max_pm25"]) == (25.0, 2, 10.0, 40.0)


def test_repeated_rows_count_and_nan_is_skipped(spark):
    rows = [reading("A", pm=10.0), reading("A", pm=10.0), reading("A", pm=float("nan")),
            reading("A", pm=None, co2=500.0)]
    r = snapshots.station_batch_averages(readings_df(spark, rows)).first()
    assert r["avg_PM2_5"] == 10.0 and r["avg_CO2"] == 500.0 and r["avg_O3"] is None


def test_null_keys_form_their_own_groups(spark):
    rows = [reading(None, pm=10.0), reading(None, pm=20.0), reading("A", city=None, pm=5.0)]
    got = snapshots.station_averages(readings_df(spark, rows)).collect()
    assert sorted((r["station_id"], r["city"], r["avg_PM2_5"]) for r in got if r["station_id"]) == [
        ("A", None, 5.0)]
    assert [r["avg_PM2_5"] for r in got if r["station_id"] is None] == [15.0]


def test_best_and_worst_break_ties_by_city(spark):
    rows = [reading(c, city=c, name=c, pm=p) for c, p in
            (("A", 10.0), ("B", 10.0), ("C", 20.0), ("D", 30.0))]
    st = snapshots.station_batch_averages(readings_df(spark, rows))
    best = [r["city"] for r in cities.best_cities(st).orderBy("position").collect()]
    worst = [r["city"] for r in cities.worst_cities(st).orderBy("position").collect()]
    assert best == ["A", "B", "C"] and worst == ["D", "C", "B"]


def test_city_ranking_keeps_overlap_and_skips_null_means(spark):
    rows = [reading(c, city=c, name=c, pm=p) for c, p in (("A", 10.0), ("B", 20.0), ("N", None))]
    got = cities.city_ranking(readings_df(spark, rows)).collect()
    sides = {(r["side"], r["position"]): r["city"] for r in got}
    assert sides == {("best", 1): "A", ("best", 2): "B", ("worst", 1): "B", ("worst", 2): "A"}


def test_filter_city_is_exact_and_all_turns_off(spark):
    df = readings_df(spark, [reading(city="Évora"), reading(city="évora"), reading(city=None)])
    assert filters.filter_city(df, "all").count() == 3
    assert filters.filter_city(df, "").count() == 3
    assert filters.filter_city(df, "Évora").count() == 1


def test_search_is_unicode_case_insensitive_without_normalization(spark):
    nfd = "Évora"
    df = readings_df(spark, [reading(name="Évora"), reading(name="Porto"), reading(name=None),
                             reading(name=nfd)])
    assert [r["station_name"] for r in filters.search_stations(df, "évora").collect()] == ["Évora"]
    assert [r["station_name"] for r in filters.search_stations(df, "^p.r").collect()] == ["Porto"]
    assert filters.search_stations(df, "").count() == 4
    with pytest.raises(Exception):
        filters.search_stations(df, "(").collect()


def test_attach_station_keeps_unknown_and_null_ids(spark):
    df = readings_df(spark, [reading("A"), reading("ZZ"), reading(None), reading("A")])
    reg = spark.createDataFrame([("A", "Reg A", -1.0, -2.0, "Cidade")],
                                "station_id string, station_name string, latitude double, "
                                "longitude double, city string")
    out = joins.attach_station(df, reg).collect()
    assert len(out) == 4
    assert sorted((r["station_id"] or "", r["reg_name"] or "") for r in out) == [
        ("", ""), ("A", "Reg A"), ("A", "Reg A"), ("ZZ", "")]


def test_latest_alerts_default_and_chosen_snapshot(spark):
    rows = [reading("A", pm=80.0, batch=1), reading("A", pm=10.0, batch=2)]
    df = readings_df(spark, rows)
    assert [r["snapshot_id"] for r in snapshots.latest_alerts(df).collect()] == [1]
    assert snapshots.latest_alerts(df, 2).count() == 0
    counts = snapshots.snapshot_counts(df).first()
    assert (counts["processed_files"], counts["alert_files"]) == (2, 1)


def test_snapshot_counts_on_empty_input(spark):
    r = snapshots.snapshot_counts(readings_df(spark, [])).first()
    assert (r["processed_files"], r["alert_files"]) == (0, 0)


def test_environmental_goals_rows_exist_for_empty_input(spark):
    got = views.environmental_goals(readings_df(spark, [])).collect()
    assert sorted(r["pollutant"] for r in got) == ["co2", "o3", "pm25"]
    assert all(r["current"] is None and r["status"] is None for r in got)


def test_station_view_trend_against_previous_snapshot(spark):
    rows = [reading("A", pm=p, batch=b) for b, p in ((1, 20.0), (2, 30.0), (3, 30.0), (4, 15.0))]
    got = views.latest_station_view(readings_df(spark, rows)).first()
    assert (got["trend"], got["trend_percentage"], got["aqi"]["value"]) == ("down", -50.0, 57)


def test_hourly_history_has_24_rows_with_nulls(spark):
    rows = [reading(t="2026-03-02 10:15:00", pm=10.0), reading(t="2026-03-02 12:30:00", pm=20.04),
            reading(t="2026-03-02 12:45:00", pm=20.0), reading(t="junk", pm=99.0)]
    got = timeseries.hourly_history(readings_df(spark, rows)).collect()
    assert len(got) == 24
    assert got[-1]["timestamp"] == "12:00" and got[-1]["avg_pm25"] == 20.0
    assert got[-3]["full_timestamp"] == "2026-03-02T10:00:00" and got[-3]["avg_pm25"] == 10.0
    assert sum(r["avg_pm25"] is None for r in got) == 22


def test_gaps_across_midnight_and_within_a_day(spark):
    times = ["2026-03-02 23:50:00", "2026-03-03 00:10:00", "2026-03-03 00:50:00",
             "2026-03-03 00:50:00", "2026-03-05 01:00:00"]
    df = readings_df(spark, [reading("A", t=t) for t in times])
    got = sorted((str(r["gap_start"]), r["gap_minutes"]) for r in
                 quality.station_reporting_gaps(df).collect())
    assert got == [("2026-03-03 00:10:00", 40.0), ("2026-03-03 00:50:00", 2890.0)]


def test_interpolation_fills_between_neighbours(spark):
    rows = [reading("A", t="2026-03-02 10:05:00", pm=10.0), reading("A", t="2026-03-02 13:05:00", pm=40.0),
            reading("A", t="2026-03-02 11:05:00", pm=None)]
    got = [(r["pm25"], r["filled"]) for r in
           timeseries.missing_hour_interpolation(readings_df(spark, rows)).orderBy("hour").collect()]
    assert got == [(10.0, False), (20.0, True), (30.0, True), (40.0, False)]


def test_episodes_split_on_missing_or_clean_hours(spark):
    pm = {"10": 60.0, "11": 70.0, "12": 40.0, "13": 55.0, "15": 80.0}
    df = readings_df(spark, [reading("A", t=f"2026-03-02 {h}:00:00", pm=v) for h, v in pm.items()])
    got = sorted((str(r["start"]), r["hours"], r["peak_pm25"]) for r in
                 timeseries.alert_episodes(df).collect())
    assert got == [("2026-03-02 10:00:00", 2, 70.0), ("2026-03-02 13:00:00", 1, 55.0),
                   ("2026-03-02 15:00:00", 1, 80.0)]


def test_anomalies_match_a_brute_force_median(spark):
    values = [10.0, 11.0, 12.0, 10.5, 11.5, 500.0, -1.0, 11.0, 12.0, 10.0]
    df = readings_df(spark, [reading("A", t=f"2026-03-02 10:{i:02d}:00", pm=v)
                             for i, v in enumerate(values)])
    got = sorted((r["pm2_5"], r["reason"], r["day_median"], r["day_mad"])
                 for r in anomalies.reading_anomalies(df).collect())
    s = pd.Series(values)
    m = s.median()
    d = (s - m).abs().median()
    expected = sorted((v, "negative" if v < 0 else "outlier", m, d) for v in values
                      if v < 0 or (d > 0 and abs(v - m) > 10 * d))
    assert got == expected


def test_station_latest_reading_averages_rows_at_last_time(spark):
    rows = [reading("A", t="2026-03-02 10:00:00", pm=1.0), reading("A", t="2026-03-02 11:00:00", pm=2.0),
            reading("A", t="2026-03-02 11:00:00", pm=4.0), reading("A", t="bad", pm=100.0)]
    r = quality.station_latest_reading(readings_df(spark, rows)).first()
    assert (str(r["last_time"]), r["rows_at_last"], r["pm2_5"]) == ("2026-03-02 11:00:00", 2, 3.0)


def test_quality_counts_repeats_with_nan_equal(spark):
    rows = [reading("A", pm=float("nan")), reading("A", pm=float("nan")), reading("A", pm=-1.0),
            reading("A", t="x", pm=1.0)]
    r = quality.reading_quality_by_station(readings_df(spark, rows)).first()
    assert (r["rows"], r["bad_time"], r["pm25_missing"], r["negative_values"], r["repeated_rows"]) == (
        4, 1, 2, 1, 1)


def test_repartitioning_changes_nothing(spark):
    import os
    from support import data_dir
    from aerolens.sources.tables import read_readings

    df = read_readings(spark, data_dir("sf0.001"))
    a = sorted(map(tuple, cities.city_statistics(snapshots.station_batch_averages(df)).collect()),
               key=str)
    b = sorted(map(tuple, cities.city_statistics(
        snapshots.station_batch_averages(df.repartition(7, "station_id"))).collect()), key=str)
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert all(abs((x[3] or 0) - (y[3] or 0)) < 1e-9 for x, y in zip(a, b))
    assert os.path.isdir(data_dir("sf0.001"))


def test_silent_stations_include_never_and_long_quiet(spark):
    rows = [reading("A", t="2026-03-02 00:00:00"), reading("B", t="2026-03-02 09:00:00"),
            reading(None, t="2026-03-02 12:00:00")]
    reg = spark.createDataFrame(
        [("A", "Estação A", -1.0, -2.0, "Cidade"), ("B", "Estação B", -1.0, -2.0, "Cidade"),
         ("C", "Estação C", -1.0, -2.0, "Cidade")],
        "station_id string, station_name string, latitude double, longitude double, city string")
    got = {r["station_id"]: r["last_time"] for r in
           quality.silent_stations(readings_df(spark, rows), reg).collect()}
    assert set(got) == {"A", "C"} and got["C"] is None


@pytest.mark.parametrize("lookback", [None, 0, 1, 10_000])
def test_previous_snapshot_lookup_is_exact_for_any_lookback(spark, lookback):
    rows = [reading("A", pm=20.0, batch=100), reading("A", pm=40.0, batch=5000),
            reading("B", name="B", pm=10.0, batch=100), reading("A", pm=30.0, batch=9000),
            reading("B", name="B", pm=30.0, batch=9000), reading("C", name="C", pm=5.0, batch=9000)]
    snaps = snapshots.station_batch_averages(readings_df(spark, rows))
    got = {r["station_id"]: (r["trend_percentage"], r["trend"]) for r in
           views.station_view(snaps, lookback=lookback).collect()}
    assert got == {"A": (-25.0, "down"), "B": (200.0, "up"), "C": (None, None)}


def test_stored_snapshot_helpers(spark):
    rows = [reading("A", pm=80.0, batch=1), reading("A", pm=10.0, batch=2), reading("B", name="B", city="X", batch=2)]
    snaps = snapshots.station_batch_averages(readings_df(spark, rows))
    alerts = snapshots.threshold_alerts(snaps)
    assert {r["snapshot_id"] for r in snapshots.latest_snapshot(snaps).collect()} == {2}
    assert [r["snapshot_id"] for r in snapshots.latest_alert_snapshot(alerts).collect()] == [1]
    assert snapshots.latest_alert_snapshot(alerts, 2).count() == 0
    assert sorted(r["city"] for r in snapshots.distinct_cities(snapshots.latest_snapshot(snaps)).collect()) == [
        "Cidade", "X"]
    assert snapshots.distinct_cities(snaps.drop("city")).count() == 0
    c = snapshots.stored_snapshot_counts(snaps, alerts).first()
    assert (c["processed_files"], c["alert_files"]) == (2, 1)


def test_hourly_history_as_of_ignores_later_readings(spark):
    import datetime as dt

    rows = [reading(t="2026-03-02 10:15:00", pm=10.0), reading(t="2026-03-02 10:45:00", pm=30.0),
            reading(t="2026-03-02 12:30:00", pm=99.0)]
    df = readings_df(spark, rows)
    for as_of in ("2026-03-02 10:30:00", dt.datetime(2026, 3, 2, 10, 30)):
        got = timeseries.hourly_history(df, as_of=as_of).collect()
        assert len(got) == 24 and got[-1]["timestamp"] == "10:00" and got[-1]["avg_pm25"] == 10.0
