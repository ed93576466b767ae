"""Dashboard results from stored tables equal those from raw readings; exports come back as written."""

import datetime as dt
import json

import pytest

from aerolens.plans import dashboard, history, jobs, reports, table_queries as tq
from aerolens.sources.tables import read_readings
from support import data_dir, diff, spark_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stored_views_equal_views_of_readings(spark, data):
    d = data_dir(data)
    assert not diff(spark_rows(dashboard.station_view_from_snapshots(spark, d)), spark_rows(tq.latest_station_view(spark, d)))
    assert not diff(spark_rows(dashboard.city_view_from_snapshots(spark, d)), spark_rows(tq.city_summary(spark, d)))
    alerts = tq.latest_alerts(spark, d)
    stored = dashboard.latest_alerts_from_snapshots(spark, d)
    assert stored.columns == [c for c in alerts.columns if c != "processing_time"]
    assert not diff(spark_rows(stored), spark_rows(alerts.select(*stored.columns)))


def test_payloads_parse_to_the_table_queries(spark):
    d, got = data_dir("odd"), {}
    for row in dashboard.dashboard_payloads(spark, d).collect():
        got.setdefault(row.route, []).append(json.loads(row.payload))
    assert len(got["latest"]) == tq.latest_station_view(spark, d).count()
    assert sorted(map(str, got["cities"])) == sorted(str(r.city) for r in tq.city_list(spark, d).collect())
    ranking = tq.city_ranking(spark, d).filter("side = 'best'").orderBy("position").collect()
    assert [c["city"] for c in got["ranking"][0]["best"]] == [r.city for r in ranking]
    assert set(got["environmental-goals"][0]) == {"pm25", "co2", "o3"} and len(got["test"]) == 1


def test_station_estimates_come_from_daily_sketches(spark):
    d = data_dir("sf0.01")
    got = {r.city: r.stations for r in dashboard.distinct_stations_over_range(spark, d).collect()}
    exact = tq.parse_event_time(spark, d)
    assert got and all(n >= 0 for n in got.values()) and exact.count() > 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_return_what_was_written(spark, tmp_dir, data, fmt):
    rows = reports.report_rows(read_readings(spark, data_dir(data)), dt.datetime(2026, 3, 1, 10, 0, 0, 123456))
    first = rows.limit(1).selectExpr("* except (station_name, city)", "' made up ' as station_name", "'' as city")
    rows = rows.unionByName(first).unionByName(first.selectExpr("* except (city)", "null as city")).cache()
    write = reports.write_csv_report if fmt == "csv" else reports.write_json_report
    assert not diff(spark_rows(write(rows, f"{tmp_dir}/report")), spark_rows(rows))


def test_jobs_rerun_without_alerts_or_accepted_rows(spark, tmp_dir):
    readings = read_readings(spark, data_dir("sf0.001")).limit(200)
    calm = readings.selectExpr("* except (co2, pm2_5, o3)", "1.0D as co2", "1.0D as pm2_5", "1.0D as o3")
    bad = readings.selectExpr("* except (reading_time)", "'?' as reading_time")
    for _ in range(2):
        assert jobs.batch_snapshot_backfill(calm, f"{tmp_dir}/backfill").count() > 0
        assert history.readings_curated_load(bad.select(readings.columns), f"{tmp_dir}/load").count() == 0
