"""The two feeds side by side, how stations report, and reports from stored daily summaries."""

import pytest
from pyspark.sql import functions as F

from aerolens.operators import joins
from aerolens.operators.legacy_csv import parse_landing_lines
from aerolens.plans import stream_queries, summaries, table_queries as tq
from aerolens.sources.tables import read_landing_lines
from aerolens.streaming import cross_check
from rows import reading, readings_df
from support import data_dir, diff, duck, duck_rows, spark_rows

ALARMS = "station_id string, last_time timestamp, alarm_time timestamp"


@pytest.mark.parametrize("run,sql", [(tq.legacy_reading_asof, joins.LATEST_READING_BEFORE_SQL),
                                     (stream_queries.stream_feed_cross_check, cross_check.FEED_CROSS_CHECK_SQL)])
def test_legacy_rows_meet_their_readings(spark, run, sql):
    data = data_dir("odd")
    con = duck(data)
    con.register("legacy", parse_landing_lines(read_landing_lines(spark, data))[0].toArrow())
    assert not diff(spark_rows(run(spark, data)), duck_rows(con, sql))


def test_readings_are_carried_over_empty_buckets(spark):
    readings = readings_df(spark, [reading("A", t="2026-03-01 00:00:00", pm=5.0), reading("A", t="2026-03-01 00:00:00", pm=7.0),
                                   reading("A", t="2026-03-02 10:30:00", pm=9.0), reading("B", t="2026-03-09 00:00:00", pm=1.0)])
    asked = [(0, "A", "2026-02-28 23:00:00"), (1, "A", "2026-03-01 00:00:00"), (2, "A", "2026-03-02 10:29:59"),
             (3, "A", "2026-03-02 10:30:00"), (4, "A", "2027-01-01 00:00:00"), (5, "B", "2026-03-08 23:59:59"), (6, None, "2026-03-09 00:00:00"), (7, "A", None)]
    legacy = spark.createDataFrame(asked, "line_no int, station_id string, t string").withColumn("reading_time", F.to_timestamp("t")).drop("t")
    got = {r.line_no: (r.match_readings, r.match_pm2_5) for r in joins.latest_reading_before(legacy, readings).collect()}
    assert got == {0: (0, None), 1: (2, 6.0), 2: (2, 6.0), 3: (1, 9.0), 4: (1, 9.0), 5: (0, None), 6: (0, None), 7: (0, None)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles_of_a_range_stay_within_their_error(spark, data):
    got = {r.city: r for r in tq.pm25_quantiles_over_range(spark, data_dir(data)).collect()}
    values = duck_rows(duck(data_dir(data)), """
        SELECT city, list(pm2_5) FROM readings
        WHERE CAST(try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN '2026-03-03' AND '2026-03-04'
          AND city IS NOT NULL AND NOT isnan(pm2_5) GROUP BY city""")
    assert len(values) == len(got)
    for city, known in values:
        r = got[city]
        assert r.n == len(known)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in known and sum(v < value for v in known) <= (q + 0.01) * r.n <= sum(v <= value for v in known) + 0.02 * r.n


def test_summaries_of_no_readings(spark, tmp_dir):
    none = readings_df(spark, [reading(t="erro", pm=1.0)])
    summaries.store_daily_totals(none, f"{tmp_dir}/totals")
    summaries.store_daily_quantiles(none, f"{tmp_dir}/quantiles")
    assert summaries.pollution_rollup(spark, f"{tmp_dir}/totals").count() == 0
    assert summaries.pm25_quantiles(spark, f"{tmp_dir}/quantiles", "2026-01-01", "2026-12-31").count() == 0
