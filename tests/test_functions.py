"""Scalar functions: AQI bands, alert rule, compliance, goals, time parsing, rounding."""

import math

import pytest
from pyspark.sql import functions as F

from aerolens.functions.aqi import aqi, who_compliance
from aerolens.functions.goals import goal_progress, goal_status
from aerolens.functions.numeric import change_label, percent_change, round_tenths
from aerolens.functions.pollutants import breaches, nan_to_null
from aerolens.functions.timefmt import event_time

AQI_CASES = [
    (-1.0, -4, "Bom"), (0.0, 0, "Bom"), (12.0, 50, "Bom"),
    (12.05, 50, "Moderado"), (12.1, 51, "Moderado"), (25.0, 78, "Moderado"), (35.4, 99, "Moderado"),
    (35.45, 100, "Insalubre para Grupos Sensíveis"), (35.5, 101, "Insalubre para Grupos Sensíveis"),
    (55.4, 150, "Insalubre para Grupos Sensíveis"),
    (55.45, 150, "Insalubre"), (55.5, 151, "Insalubre"), (100.0, 197, "Insalubre"),
    (150.4, 250, "Insalubre"),
    (150.45, 200, "Muito Insalubre"), (150.5, 201, "Muito Insalubre"), (1000.0, 770, "Muito Insalubre"),
]


def test_aqi_bands(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in AQI_CASES] + [(None,)], "p double")
    got = {r["p"]: r["a"] for r in df.select("p", aqi("p").alias("a")).collect()}
    for p, value, category in AQI_CASES:
        assert got[p]["value"] == value, p
        assert got[p]["category"] == category, p
    assert got[None] is None


def test_alert_rule_is_strict_and_null_safe(spark):
    cases = [
        (50.0, 450.0, 80.0, False), (50.01, 400.0, 40.0, True), (20.0, 450.01, 40.0, True),
        (20.0, 400.0, 80.01, True), (None, 500.0, 40.0, True), (None, 400.0, 40.0, False),
    ]
    df = spark.createDataFrame(cases, "pm double, co2 double, o3 double, expected boolean")
    for r in df.select(breaches("pm", "co2", "o3").alias("got"), "expected").collect():
        assert r["got"] == r["expected"]


def test_who_compliance(spark):
    df = spark.createDataFrame([(15.0,), (15.01,), (None,)], "p double")
    assert [r[0] for r in df.select(who_compliance("p")).collect()] == ["Sim", "Não", None]


@pytest.mark.parametrize("current,ceiling,span,within,beyond,progress,status", [
    (7.5, 15, 15, "achieved", "in_progress", 50.0, "achieved"),
    (15.0, 15, 15, "achieved", "in_progress", 0.0, "achieved"),
    (20.0, 15, 15, "achieved", "in_progress", 0.0, "in_progress"),
    (340.0, 450, 100, "in_progress", "critical", 100.0, "in_progress"),
    (400.0, 450, 100, "in_progress", "critical", 50.0, "in_progress"),
    (450.0, 450, 100, "in_progress", "critical", 0.0, "in_progress"),
    (451.0, 450, 100, "in_progress", "critical", 0.0, "critical"),
    (30.0, 60, 60, "achieved", "in_progress", 50.0, "achieved"),
    (61.0, 60, 60, "achieved", "in_progress", 0.0, "in_progress"),
    (None, 60, 60, "achieved", "in_progress", None, None),
])
def test_goal_progress_and_status(spark, current, ceiling, span, within, beyond, progress, status):
    df = spark.createDataFrame([(current,)], "c double")
    c = F.col("c")
    row = df.select(
        goal_progress(c, F.lit(float(ceiling)), F.lit(float(span))).alias("p"),
        goal_status(c, F.lit(float(ceiling)), F.lit(within), F.lit(beyond)).alias("s"),
    ).first()
    assert row["p"] == progress
    assert row["s"] == status


def test_event_time_parses_or_nulls(spark):
    texts = ["2026-03-02 00:00:46", " 2026-03-02 00:00:46 ", "", "n/a", "--", "NULL",
             "2026-02-30 12:00:00", None, "01/03/2026 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(event_time("s")).collect()]
    assert str(got[0]) == "2026-03-02 00:00:46"
    assert got[1] == got[0]
    assert got[2:] == [None] * 7


def test_nan_to_null_and_negative_kept(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (-0.5,), (12.25,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, None, -0.5, 12.25]


def test_round_tenths_half_up(spark):
    df = spark.createDataFrame([(2.25,), (2.35,), (-1.25,), (None,)], "x double")
    got = [r[0] for r in df.select(round_tenths("x")).collect()]
    assert got[:3] == [math.floor(2.25 * 10 + 0.5) / 10, math.floor(2.35 * 10 + 0.5) / 10, -1.2]
    assert got[3] is None


def test_trend_labels_on_successive_means(spark):
    pairs = [(20.0, None), (30.0, 20.0), (30.0, 30.0), (15.0, 30.0), (10.0, 0.0)]
    df = spark.createDataFrame(pairs, "cur double, prev double")
    pct = percent_change(F.col("cur"), F.col("prev"))
    got = [(r[0], r[1]) for r in df.select(
        round_tenths(pct), change_label(pct, 5.0, "up", "down")).collect()]
    assert got == [(None, None), (50.0, "up"), (0.0, "stable"), (-50.0, "down"), (None, None)]


def test_display_rounding_with_lower_bound(spark):
    from aerolens.functions.numeric import display_rounding
    df = spark.createDataFrame([(3.0,), (7.25,), (None,)], "x double")
    assert [r[0] for r in df.select(display_rounding("x", 5.0)).collect()] == [5.0, 7.3, None]


def test_time_labels(spark):
    import datetime as dt
    from aerolens.functions.timefmt import time_labels
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 7, 5, 9),)], "ts timestamp")
    r = df.select(*time_labels("ts")).first()
    assert (r["hour_label"], r["iso"], r["report_time"], r["batch_label"]) == (
        "07:05", "2026-03-02T07:05:09", "2026-03-02 07:05:09", "20260302_070509")
    assert r["epoch_seconds"] == 1772435109


def test_cast_pollutants_from_text(spark):
    from aerolens.operators.prepare import cast_pollutants

    # Made-up gateway text values, including junk.
    df = spark.createDataFrame([("400.5", "NaN", "x"), ("", " 12.25 ", None)], "CO2 string, PM2_5 string, O3 string")
    got = [tuple(r) for r in cast_pollutants(df).collect()]
    assert got == [(400.5, None, None), (None, 12.25, None)]


def test_stamp_and_annotate_use_one_clock(spark):
    import datetime as dt

    from aerolens.operators.prepare import stamp_processing_time
    from aerolens.plans.reports import annotate_report

    at = dt.datetime(2026, 3, 5, 12, 0, 1)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    stamped = stamp_processing_time(df, at).collect()
    assert {r["processing_time"] for r in stamped} == {at}
    live = stamp_processing_time(df).select("processing_time").distinct().count()
    assert live == 1
    note = annotate_report(df, "Sistema X", at).first()
    assert (note["data_relatorio"], note["sistema"]) == ("2026-03-05 12:00:01", "Sistema X")
