"""Results stay exact when one station sends a third of all rows, spread over many partitions."""

import random

import pandas as pd

from aerolens.operators import anomalies, quality, snapshots, timeseries
from rows import reading, readings_df


def _skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Made-up readings: station HOT sends a third of them.
        sid = "HOT" if i % 3 == 0 else f"S{rng.randrange(40)}"
        minute = rng.randrange(6 * 60)
        t = f"2026-03-02 {minute // 60:02d}:{minute % 60:02d}:{rng.randrange(60):02d}"
        rows.append(reading(sid, t=t, pm=round(rng.uniform(0, 120), 2), co2=round(rng.uniform(380, 480), 2),
                            o3=None if i % 17 == 0 else round(rng.uniform(10, 90), 2),
                            batch=1000 + minute // 5 * 300, name=sid))
    df = readings_df(spark, rows).repartition(16)
    pdf = pd.DataFrame(rows)
    pdf["t"] = pd.to_datetime(pdf["reading_time"])
    return df, pdf


def test_hot_station_hourly_means_and_latest_reading(spark):
    df, pdf = _skewed(spark)
    got = {(r["station_id"], r["hour"].hour): (r["readings"], r["avg_pm25"])
           for r in timeseries.hourly_station_averages(df).collect()}
    pdf["h"] = pdf["t"].dt.hour
    exp = pdf.groupby(["station_id", "h"]).agg(n=("pm2_5", "size"), m=("pm2_5", "mean"))
    assert len(got) == len(exp)
    for (sid, h), row in exp.iterrows():
        n, m = got[(sid, h)]
        assert n == row["n"] and abs(m - row["m"]) < 1e-9
    latest = {r["station_id"]: r for r in quality.station_latest_reading(df).collect()}
    for sid, grp in pdf.groupby("station_id"):
        top = grp[grp["t"] == grp["t"].max()]
        assert latest[sid]["rows_at_last"] == len(top)
        assert abs(latest[sid]["pm2_5"] - top["pm2_5"].mean()) < 1e-9


def test_hot_station_snapshot_means_and_gaps(spark):
    df, pdf = _skewed(spark)
    got = {(r["snapshot_id"], r["station_id"]): r["avg_O3"] for r in snapshots.station_batch_averages(df).collect()}
    exp = pdf.groupby(["batch_id", "station_id"])["o3"].mean()
    assert len(got) == len(exp)
    for key, m in exp.items():
        assert (got[key] is None and pd.isna(m)) or abs(got[key] - m) < 1e-9
    gaps = {(r["station_id"], str(r["gap_start"])) for r in quality.station_reporting_gaps(df).collect()}
    brute = set()
    for sid, grp in pdf.groupby("station_id"):
        ts = sorted(set(grp["t"]))
        brute |= {(sid, str(a.to_pydatetime())) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 1800}
    assert gaps == brute


def test_tasks_of_the_anomaly_search_follow_the_number_of_readings(spark, monkeypatch):
    df, _ = _skewed(spark)
    want = sorted(anomalies.reading_anomalies(df, factor=1.5).collect())
    monkeypatch.setattr(anomalies, "ROWS_PER_TASK", 100)
    found = anomalies.reading_anomalies(df, factor=1.5)
    assert want and sorted(found.collect()) == want
    shuffles = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    assert shuffles and all(line.endswith(", 30") for line in shuffles), shuffles
