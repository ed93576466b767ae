"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from aerolens.plans import table_queries as tq
from support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

TABLE_QUERIES = [
    "station_averages", "station_batch_averages", "threshold_alerts", "latest_alerts", "city_statistics",
    "city_ranking", "latest_station_view", "city_summary", "environmental_goals", "hourly_history",
    "hourly_city_history", "rolling_24h_station_pm25", "missing_hour_interpolation", "alert_episodes",
    "reading_quality_by_station", "registry_mismatches", "station_reporting_gaps", "station_uptime_daily",
    "silent_stations", "station_latest_reading", "reading_anomalies", "late_aware_window_averages",
    "approx_distinct_stations_by_city", "approx_pm25_quantiles_by_city", "network_status",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(tq, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_station_means_aggregate_before_the_shuffle(spark):
    plan = _plan(tq.station_batch_averages(spark, data_dir("sf0.001")))
    assert "partial_avg" in plan
    assert plan.index("Exchange hashpartitioning") < plan.rindex("partial_avg")


def test_city_filter_reaches_the_scan(spark):
    plan = _plan(tq.filter_city(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,São Lírio)]" in plan


def test_latest_batch_filter_reaches_the_scan(spark):
    plan = _plan(tq.city_ranking(spark, data_dir("sf0.001")))
    assert "EqualTo(batch_id,ScalarSubquery" in plan


def test_hourly_means_read_only_needed_columns(spark):
    plan = _plan(tq.hourly_station_averages(spark, data_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert "file_name" not in schema and "station_name" not in schema


def test_gap_windows_are_split_by_day(spark):
    plan = _plan(tq.station_reporting_gaps(spark, data_dir("sf0.001")))
    assert "Exchange hashpartitioning(station_id#" in plan and ", day#" in plan


@pytest.mark.parametrize("name", ["repeated_readings", "reading_quality_by_station"])
def test_whole_rows_are_counted_after_their_shuffle(spark, name):
    plan = _plan(getattr(tq, name)(spark, data_dir("sf0.001")))
    below = plan[plan.rindex("Exchange hashpartitioning(file_name#"):]
    assert "HashAggregate" not in below and plan.count("Exchange hashpartitioning(file_name#") == 1
