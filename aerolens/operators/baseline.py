"""Each station's normal PM2.5 level through the day, hardly moved by spikes and faulty values."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.cleaning import timed_readings

SLOT_SECONDS = 300  # cells of the time of day
VALUE_STEP = 0.1  # cells of the value: this wide near 0, and half a per cent of the value from 20 on
ROUNDS = 200  # far more than the fit needs


def daily_cycle(day_share: np.ndarray) -> np.ndarray:
    """One row per time of day, a share of 24 hours: constant, daily and half-daily waves."""
    angle = 2 * np.pi * np.asarray(day_share, dtype=float)
    return np.column_stack([np.ones_like(angle), np.sin(angle), np.cos(angle), np.sin(2 * angle), np.cos(2 * angle)])


def robust_fit(waves: np.ndarray, values: np.ndarray, weights: np.ndarray, bend: float) -> np.ndarray:
    """Coefficients with the least sum of Huber losses: squares up to ``bend``, straight lines beyond.

    Each round solves least squares with far values weighted down, which never
    makes the sum greater. It also tries the solution that holds if the same
    values stay within the bend, which ends the search once they do.
    """
    def loss(c: np.ndarray) -> float:
        e = np.abs(values - waves @ c)
        return float(weights @ np.where(e <= bend, e * e / 2, bend * e - bend * bend / 2))

    def solve(w: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(waves.T @ (waves * w[:, None]), waves.T @ target, rcond=None)[0]

    best = solve(weights, weights * values)
    for _ in range(ROUNDS):
        e = values - waves @ best
        far = np.abs(e) > bend
        reweighted = weights * np.where(far, bend / np.maximum(np.abs(e), bend), 1.0)
        steps = [solve(reweighted, reweighted * values),
                 best + solve(weights * ~far, weights * np.clip(e, -bend, bend))]
        better = min(steps, key=loss)
        if np.abs(better - best).max() < 1e-9 * (1 + np.abs(best).max()):
            return better
        best = better
    return best


def _baseline(bend: float, min_hours: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_station(cells: pd.DataFrame) -> pd.DataFrame:
        if (cells["seconds"] // 3600).nunique() < min_hours:
            return pd.DataFrame()
        fit = robust_fit(daily_cycle(cells["seconds"] / 86400), cells["value"].to_numpy(), cells["n"].to_numpy(dtype=float), bend)
        hours = np.arange(24)
        return pd.DataFrame({"station_id": cells["station_id"].iloc[0], "hour_of_day": hours, "baseline": daily_cycle(hours / 24) @ fit})
    return of_station


def robust_daily_baseline(readings: DataFrame, bend: float = 5.0, min_hours: int = 12) -> DataFrame:
    """24 rows per station: its normal PM2.5 at the start of each hour of the day.

    Values more than ``bend`` from the baseline pull on it no harder than
    those at that distance. Stations with values in fewer than ``min_hours``
    hours of the day are left out, and so are infinite values.

    Readings are read once and folded into cells of nearly equal time of day
    and value. A cell counts as that many readings at its mean, which is exact
    but for cells that the bend passes through. Their number per station does
    not follow its readings, so a station that sends a third of all rows fits
    into a task like any other.
    """
    seconds = F.hour("t") * 3600 + F.minute("t") * 60 + F.second("t")
    value_cell = F.round(F.asinh(F.col("value") / 20) * (20 / VALUE_STEP)).cast("bigint")
    cells = (timed_readings(readings).withColumnsRenamed({"pm2_5": "value"}).filter(F.abs("value") < float("inf"))
             .withColumn("seconds", seconds)
             .groupBy("station_id", F.floor(F.col("seconds") / SLOT_SECONDS), value_cell)
             .agg(F.count(F.lit(1)).alias("n"), F.avg("seconds").alias("seconds"), F.avg("value").alias("value"))
             .select("station_id", "n", "seconds", "value"))
    return cells.groupBy("station_id").applyInPandas(
        _baseline(bend, min_hours), "station_id string, hour_of_day int, baseline double")
