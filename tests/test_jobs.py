"""Jobs that write tables: round trips, idempotent reruns, legacy CSV parsing, reports."""

import csv
import datetime as dt
import glob
import io
import json

from pyspark.sql import functions as F

from aerolens.operators.legacy_csv import parse_landing_lines
from aerolens.plans import history, jobs, reports
from aerolens.sources.tables import read_landing_lines, read_readings
from rows import reading, readings_df
from support import data_dir

AT = dt.datetime(2026, 3, 5, 12, 0, 0)


def test_batch_cycle_writes_snapshot_and_alerts_once(spark, tmp_dir):
    t0 = dt.datetime(2026, 3, 2, 13, 0)
    rows = [reading("A", pm=80.0, file="a", file_time=t0, batch=1),
            reading("B", name="B", pm=10.0, file="b", file_time=t0 + dt.timedelta(minutes=5), batch=2),
            reading("C", name="C", pm=90.0, file="b", file_time=t0 + dt.timedelta(minutes=5), batch=2)]
    df = readings_df(spark, rows)
    out = jobs.batch_snapshot_cycle(df, tmp_dir, AT)
    assert sorted(r["station_id"] for r in out.collect()) == ["B", "C"]
    jobs.batch_snapshot_cycle(df, tmp_dir, AT)
    assert spark.read.parquet(f"{tmp_dir}/averages").count() == 2
    alerts = spark.read.parquet(f"{tmp_dir}/alerts").collect()
    assert [(r["snapshot_id"], r["station_id"], r["processing_time"]) for r in alerts] == [(2, "C", AT)]


def test_batch_cycle_without_alerts_writes_no_partition(spark, tmp_dir):
    df = readings_df(spark, [reading("A", pm=10.0, batch=7)])
    jobs.batch_snapshot_cycle(df, tmp_dir, AT)
    assert glob.glob(f"{tmp_dir}/alerts/snapshot_id=*") == []


def test_backfill_rerun_replaces_and_clears_stale_alerts(spark, tmp_dir):
    jobs.batch_snapshot_backfill(readings_df(spark, [reading("A", pm=90.0, batch=0)]), tmp_dir, AT)
    first = readings_df(spark, [reading("A", pm=80.0, batch=1), reading("A", pm=10.0, batch=2), reading("A", pm=70.0, batch=3)])
    jobs.batch_snapshot_backfill(first, tmp_dir, AT)
    assert spark.read.parquet(f"{tmp_dir}/alerts").count() == 3
    fixed = readings_df(spark, [reading("A", pm=20.0, batch=1), reading("A", pm=10.0, batch=2), reading("A", pm=20.0, batch=3)])
    out = jobs.batch_snapshot_backfill(fixed, tmp_dir, AT)
    assert out.count() == 3
    assert spark.read.parquet(f"{tmp_dir}/averages").count() == 4
    assert [r.snapshot_id for r in spark.read.parquet(f"{tmp_dir}/alerts").collect()] == [0]


def test_curated_load_is_idempotent_and_quarantines(spark, tmp_dir):
    rows = [reading("A", pm=1.0), reading("A", pm=1.0), reading("A", t="n/a"), reading(None),
            reading("A", t="2026-03-03 00:00:01", pm=float("nan"))]
    df = readings_df(spark, rows)
    first = sorted(map(str, history.readings_curated_load(df, tmp_dir).collect()))
    second = sorted(map(str, history.readings_curated_load(df, tmp_dir).collect()))
    assert first == second and len(first) == 2
    reasons = sorted(r["reason"] for r in history.rejected_readings(spark, tmp_dir).read().collect())
    assert reasons == ["bad_time", "no_station"]
    folders = {folder.rsplit("/", 1)[1] for folder in glob.glob(f"{tmp_dir}/curated/loads/*/reading_date=*")}
    assert folders == {"reading_date=2026-03-02", "reading_date=2026-03-03"}


def _python_parse(lines):
    """Brute-force parse with Python's csv module, one file at a time."""
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    typed, bad = {}, set()
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        clean = {r["line_no"]: r["line"].lstrip("﻿").removesuffix("\r") for r in rows}
        header = [h.strip() for h in next(csv.reader(io.StringIO(clean[1])))]
        for no, text in clean.items():
            if no == 1 or text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header):
                bad.add((name, no))
                continue
            rec = dict(zip(header, fields))
            typed[(name, no)] = (rec["station_id"] or None, rec["PM2_5"], rec["timestamp"])
    return typed, bad


def test_legacy_lines_match_python_csv(spark):
    lines = read_landing_lines(spark, data_dir("odd"))
    typed, quarantine = parse_landing_lines(lines)
    exp_typed, exp_bad = _python_parse(lines.collect())
    got_bad = {(r["file_name"], r["line_no"]) for r in quarantine.collect()}
    assert got_bad == exp_bad
    got = {(r["file_name"], r["line_no"]): r for r in typed.collect()}
    assert set(got) == set(exp_typed)
    for key, (sid, pm, ts) in exp_typed.items():
        assert got[key]["station_id"] == sid
        try:
            v = float(pm)
            expected_pm = None if v != v else v
        except ValueError:
            expected_pm = None
        assert got[key]["pm2_5"] == expected_pm


def test_legacy_quoted_fields_and_reordered_header(spark):
    # Made-up lines: a reordered header with a BOM, a quoted name with a comma and quotes.
    lines = spark.createDataFrame([
        (1, "g/a.csv", 1, "﻿station_name,timestamp,station_id,latitude,longitude,city,O3,CO2,PM2_5"),
        (2, "g/a.csv", 2, '"Praça ""Nova"", Centro",2026-03-02 10:00:00,ST1,-1.5,-2.5,Cidade,40,400,NaN\r'),
        (3, "g/a.csv", 3, ""),
        (4, "g/a.csv", 4, "short,line"),
    ], "line_id bigint, file_name string, line_no int, line string")
    typed, quarantine = parse_landing_lines(lines)
    r = typed.first()
    assert (r["station_name"], r["station_id"], r["o3"], r["co2"], r["pm2_5"]) == (
        'Praça "Nova", Centro', "ST1", 40.0, 400.0, None)
    assert [(q["line_no"], q["reason"]) for q in quarantine.collect()] == [(4, "field_count")]


def test_csv_report_has_bom_and_reads_back(spark, tmp_dir):
    df = read_readings(spark, data_dir("sf0.001"))
    back = reports.export_report(df, f"{tmp_dir}/csv", "csv", AT, single_file=True)
    rows = reports.report_rows(df, AT)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    part = glob.glob(f"{tmp_dir}/csv/*.csv")[0]
    raw = open(part, "rb").read()
    assert raw.startswith(b"\xef\xbb\xbf")
    accented = [r["station_name"] for r in back.collect() if any(ord(ch) > 127 for ch in r["station_name"] or "")]
    assert accented and all(name.encode("utf-8") in raw for name in accented)
    assert back.filter(F.col("data_relatorio") != "2026-03-05 12:00:00").count() == 0


def test_json_report_keeps_nulls(spark, tmp_dir):
    rows = [reading("A", pm=None, co2=400.0)]
    back = reports.export_report(readings_df(spark, rows), f"{tmp_dir}/json", "json", AT)
    line = open(glob.glob(f"{tmp_dir}/json/*.json")[0], encoding="utf-8").readline()
    assert json.loads(line)["avg_PM2_5"] is None and "avg_O3" in json.loads(line)
    assert back.count() == 1


def test_backfill_tables_equal_the_snapshot_grain(spark, tmp_dir):
    from aerolens.operators.snapshots import station_batch_averages, threshold_alerts

    df = read_readings(spark, data_dir("sf0.001"))
    out = jobs.batch_snapshot_backfill(df, tmp_dir, AT).drop("processing_time")
    expected = station_batch_averages(df)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    alerts = spark.read.parquet(f"{tmp_dir}/alerts").drop("processing_time").select(*expected.columns)
    want = threshold_alerts(expected)
    assert alerts.exceptAll(want).count() == 0 and want.exceptAll(alerts).count() == 0
