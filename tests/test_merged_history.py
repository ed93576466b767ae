"""Histories that grow load by load: any split, order or repetition gives the table of one whole load."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolens.plans import history
from aerolens.sources import merged_table
from aerolens.sources.tables import read_landing_lines, read_readings
from rows import reading, readings_df
from support import data_dir, diff, spark_rows


def parts_of(df, n, seed):
    return [df.filter(F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(n)) == k) for k in range(n)]


def add(readings, root):
    history.add_readings(readings, root)
    return history.reading_history(readings.sparkSession, root).read()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_loads_in_parts_equal_one_load(spark, data, tmp_dir):
    readings = read_readings(spark, data_dir(data)).persist()
    lines = read_landing_lines(spark, data_dir(data)).persist()
    files = lines.select("file_name").distinct()
    whole = {"history": add(readings, f"{tmp_dir}/one"), "curated": history.readings_curated_load(readings, f"{tmp_dir}/two"),
             "feeds": history.measurement_history_load(readings, lines, f"{tmp_dir}/three")}
    want = {name: spark_rows(df) for name, df in whole.items()}
    rejected = spark_rows(history.rejected_readings(spark, f"{tmp_dir}/one").read())
    assert len(rejected) == readings.count() - len(spark_rows(history._split(readings.withColumn("t", history.event_time("reading_time")))[0]))
    for n in (2, 5):
        parts = parts_of(readings, n, seed=n)
        order = [*range(n), 0]
        random.Random(n).shuffle(order)  # one part is loaded twice
        for k in order:
            stored = add(parts[k], f"{tmp_dir}/a{n}")
        assert not diff(spark_rows(stored), want["history"])
        if n > 2:
            continue
        for k in order:
            curated = history.readings_curated_load(parts[k], f"{tmp_dir}/b{n}")
            some = lines.join(parts_of(files, n, seed=9)[k], "file_name", "left_semi")
            feeds = history.measurement_history_load(parts[k], some.select(lines.columns), f"{tmp_dir}/c{n}")
        assert not diff(spark_rows(curated), want["curated"]) and not diff(spark_rows(feeds), want["feeds"])


def test_failed_and_overtaken_loads_leave_the_last_good_table(spark, tmp_dir, monkeypatch):
    first = readings_df(spark, [reading("A", pm=1.0), reading("A", t="2026-03-03 00:00:00", pm=2.0)])
    more = readings_df(spark, [reading("A", pm=1.0, batch=5), reading("B", pm=3.0)])
    before = spark_rows(add(first, tmp_dir))
    # A value that cannot be computed stops the write after it began.
    broken = more.withColumn("pm2_5", F.when(F.col("station_id") == "B", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("pm2_5")))
    with pytest.raises(PySparkException, match="made-up failure"):
        history.add_readings(broken, tmp_dir)
    assert spark_rows(history.reading_history(spark, tmp_dir).read()) == before
    table = history.reading_history(spark, tmp_dir)
    monkeypatch.setattr(table, "_version", lambda seen=table._version(): (seen[0] - 1, seen[1]))
    with pytest.raises(merged_table.LoadConflict):
        table.merge(table.read(), lambda rows: rows)
    monkeypatch.undo()
    assert spark_rows(history.reading_history(spark, tmp_dir).read()) == before
    got = {(r.station_id, r.reading_date.day): (r.first_batch, r.last_batch) for r in add(more, tmp_dir).collect()}
    assert got == {("A", 2): (5, 1000), ("A", 3): (1000, 1000), ("B", 2): (1000, 1000)}


def test_a_load_touches_only_its_days(spark, tmp_dir):
    days = [readings_df(spark, [reading("A", t=f"2026-03-0{d} 10:00:00", pm=float(d))]) for d in (1, 2, 3)]
    for day in (*days, days[1]):
        stored = add(day, tmp_dir)
    assert stored.count() == 3 and add(days[0].limit(0), tmp_dir).count() == 3
    version, held = history.reading_history(spark, tmp_dir)._version()
    assert version == 4 and len(set(held.values())) == 3
    assert len(history.reading_history(spark, tmp_dir).unused_loads()) == 1


def test_a_load_is_combined_and_laid_out_by_one_shuffle(spark, tmp_dir):
    plans = []

    def combine(rows):
        plans.append(rows.dropDuplicates()._jdf.queryExecution().executedPlan().toString())
        return rows.dropDuplicates()

    table = merged_table.MergedTable(spark, tmp_dir, "station_id string, pm2_5 double, day date", "day")
    rows = spark.sql("SELECT 'A' AS station_id, double(id % 3) AS pm2_5, DATE'2026-03-02' AS day FROM range(9)")
    table.merge(rows, combine)
    table.merge(rows, combine)
    assert table.read().count() == 3
    assert all(plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1 for plan in plans)


def test_large_loads_are_merged_in_more_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(merged_table, "ROWS_PER_TASK", 100)
    table = merged_table.MergedTable(spark, f"{tmp_dir}/table", "k bigint, day date", "day")
    rows = spark.range(1000).selectExpr("id as k", "date'2026-03-02' as day")
    for _ in range(2):
        table.merge(rows, lambda both: both.dropDuplicates())
    assert table.read().count() == 1000
    sizes = sorted(len(list(load.rglob("*.parquet"))) for load in Path(tmp_dir, "table", "loads").iterdir())
    assert sizes[0] >= 8 and sizes[1] >= 16, sizes
