"""Level shifts of sensors, robust daily baselines and pollution that moves between cities (all values made up)."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.operators import baseline, level_shifts, registry, spread
from aerolens.operators.cleaning import timed_readings
from aerolens.schema import STATIONS_SCHEMA
from aerolens.sources.tables import read_readings, read_stations
from rows import reading, readings_df
from support import data_dir

START = dt.datetime(2026, 3, 2)


def at(hour, minute=0):
    return (START + dt.timedelta(hours=hour, minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")


def stations_df(spark, places):
    order = [f.name for f in STATIONS_SCHEMA.fields]
    rows = [{"station_id": i, "station_name": i, "city": c, "latitude": lat, "longitude": lon} for i, c, lat, lon in places]
    return spark.createDataFrame([tuple(r[c] for c in order) for r in rows], STATIONS_SCHEMA)


def split_cost(x, starts, penalty=2.0):
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(x, starts[1:]))


def cheapest_split(x, shortest):
    """Least cost over every allowed choice of cuts, tried one by one."""
    n = len(x)
    cuts = [c for k in range(n // shortest) for c in itertools.combinations(range(1, n), k)]
    allowed = [[0, *c] for c in cuts if not c or np.diff([0, *c, n]).min() >= shortest]
    return min(split_cost(x, starts) for starts in allowed)


def test_segments_cost_least_of_all_splits():
    rng = np.random.default_rng(5)
    for n in (1, 2, 5, 6, 9, 14, 17):
        for _ in range(12):
            x = rng.normal(0, 0.7, n) + np.repeat(rng.normal(0, 2, n), rng.integers(1, 8, n))[:n]
            starts = level_shifts.segment_starts(x, 3, 2.0)
            assert n < 6 or np.diff([*starts, n]).min() >= 3
            assert math.isclose(split_cost(x, starts), 2.0 + ((x - x.mean()) ** 2).sum() if n < 6 else cheapest_split(x, 3),
                                abs_tol=1e-9)


def full_search_cost(x, shortest=6, penalty=2.0):
    """Least cost by weighing every earlier cut at every position."""
    cost = [0.0] + [math.inf] * len(x)
    for end in range(shortest, len(x) + 1):
        cost[end] = min(cost[s] + ((x[s:end] - x[s:end].mean()) ** 2).sum() + penalty for s in range(end - shortest + 1))
    return cost[-1]


def test_giving_up_cuts_changes_nothing_in_long_series():
    rng = np.random.default_rng(6)
    for noise in (0.1, 0.6, 1.5):
        x = rng.normal(0, noise, 400) + np.repeat(rng.normal(0, 1, 40), 10)
        assert math.isclose(split_cost(x, level_shifts.segment_starts(x, 6, 2.0)), full_search_cost(x), abs_tol=1e-8)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_level_shifts_of_the_whole_table(spark, data):
    readings, stations = read_readings(spark, data_dir(data)), read_stations(spark, data_dir(data))
    hours = registry.hours_beside_neighbours(readings, registry.nearest_stations(stations)).orderBy("station_id", "hour").toPandas()
    hours = hours[(hours.avg_pm25 > 0) & (hours.near_pm25 > 0)]
    got = level_shifts.sensor_level_shifts(readings, stations).orderBy("station_id", "start").toPandas()
    assert set(got.station_id) == set(hours.station_id)
    for station, mine in hours.groupby("station_id"):
        x, found = np.log(mine.avg_pm25 / mine.near_pm25).to_numpy(), got[got.station_id == station]
        starts = np.append(0, np.cumsum(found.hours))
        assert starts[-1] == len(x) and list(found.start) == list(mine.hour.iloc[starts[:-1]])
        assert np.allclose(found.ratio, [np.exp(part.mean()) for part in np.split(x, starts[1:-1])])
        if len(x) >= 12:
            assert math.isclose(split_cost(x, list(starts[:-1])), full_search_cost(x), abs_tol=1e-8)


def test_a_drifting_sensor_starts_a_segment(spark):
    places = [(f"S{i}", "Cidade", -20.0 - i / 1000, -44.0) for i in range(4)]
    rows = [reading(s, at(h), 20 + 10 * math.sin(h) + i + (15 if s == "S2" and h >= 30 else 0))
            for i, (s, *_) in enumerate(places) for h in range(60)]
    rows += [reading("S0", at(61), 0.0), reading("S1", at(61), 5.0), reading("unregistered", at(3), 900.0)]
    got = level_shifts.sensor_level_shifts(readings_df(spark, rows), stations_df(spark, places)).filter("station_id = 'S2'")
    assert [(r.start, r.hours) for r in got.orderBy("start").collect()] == [(START, 30), (START + dt.timedelta(hours=30), 30)]
    empty = level_shifts.sensor_level_shifts(readings_df(spark, []), stations_df(spark, places))
    assert empty.count() == 0


def exact_baseline(seconds, values, bend=5.0):
    """Minimiser over single readings by plain reweighting until it stands still."""
    waves = baseline.daily_cycle(np.asarray(seconds) / 86400)
    fit = np.linalg.lstsq(waves, values, rcond=None)[0]
    for _ in range(20000):
        w = np.minimum(1, bend / np.maximum(np.abs(values - waves @ fit), 1e-12))
        new = np.linalg.solve(waves.T @ (waves * w[:, None]), waves.T @ (w * values))
        if np.abs(new - fit).max() < 1e-10:
            break
        fit = new
    return baseline.daily_cycle(np.arange(24) / 24) @ fit


def test_baselines_equal_the_fit_to_single_readings(spark):
    readings = read_readings(spark, data_dir("sf0.01"))
    got = baseline.robust_daily_baseline(readings).orderBy("station_id", "hour_of_day").toPandas()
    rows = timed_readings(readings).filter("pm2_5 is not null").select(
        "station_id", "pm2_5", (F.unix_seconds("t") % 86400).alias("seconds")).toPandas()
    enough = rows.groupby("station_id").seconds.agg(lambda s: (s // 3600).nunique()) >= 12
    assert set(got.station_id) == set(enough[enough].index)
    for station, mine in rows[rows.station_id.isin(got.station_id)].groupby("station_id"):
        found = got[got.station_id == station]
        assert list(found.hour_of_day) == list(range(24))
        assert np.allclose(found.baseline, exact_baseline(mine.seconds, mine.pm2_5.to_numpy()), rtol=1e-3)


def test_spikes_barely_move_a_baseline(spark):
    def cycle(h):
        return 30 + 8 * math.sin(2 * math.pi * h / 24)

    clean = [reading("A", at(h, m), cycle(h + m / 60)) for h in range(48) for m in range(0, 60, 10)]
    spikes = [reading("A", at(h), 5000.0) for h in range(0, 48, 9)]
    faulty = [reading("A", at(1), v) for v in (None, math.nan, math.inf)] + [reading("A", "n/a", 1.0), reading(None, at(1), 1.0)]
    short = [reading("B", at(h), 10.0) for h in range(11)]
    got = baseline.robust_daily_baseline(readings_df(spark, clean + spikes + faulty + short)).collect()
    assert {r.station_id for r in got} == {"A"} and len(got) == 24
    assert all(abs(r.baseline - cycle(r.hour_of_day)) < 0.5 for r in got)
    assert baseline.robust_daily_baseline(readings_df(spark, [])).count() == 0


def test_pollution_arrives_later_in_the_next_city(spark):
    rng = np.random.default_rng(3)
    smoke, others = rng.normal(0, 10, 100), rng.normal(0, 1, (2, 100))
    levels = {"West": 50 + smoke[10:90], "East": 50 + smoke[6:86], "North": 50 + others[0, :80], "South": 50 + others[1, :80]}
    places = [("S1", "West", -20.0, -45.0), ("S2", "East", -20.0, -44.5), ("S3", "North", -19.0, -44.7),
              ("S4", "South", -21.0, -44.7), ("S5", "Silent", -22.0, -44.7)]
    rows = [reading(None, at(h), float(v[h]), city=city) for city, v in levels.items() for h in range(80)]
    got = {(r.city, r.neighbour): r for r in spread.pollution_spread(readings_df(spark, rows), stations_df(spark, places)).collect()}
    assert len(got) == 20
    # Each city is a quarter of the common level that is taken off, so 0.9 is what to expect.
    assert got["West", "East"].lag_hours == 4 and abs(got["West", "East"].correlation - 0.9) < 0.05 and got["West", "East"].hours == 76
    assert got["West", "Silent"].lag_hours is None and got["West", "Silent"].hours is None
    few = spread.pollution_spread(readings_df(spark, [r for r in rows if r["reading_time"] < at(23)]), stations_df(spark, places))
    assert few.filter("correlation is not null").count() == 0 and few.count() == 20
