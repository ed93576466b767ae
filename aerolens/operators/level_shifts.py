"""When a sensor began to drift: shifts of its PM2.5 level against its neighbours."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.registry import hours_beside_neighbours, nearest_stations


def segment_starts(x: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the segments begin that split ``x`` at the least total cost.

    A segment costs its squared differences from its mean plus ``penalty`` and
    has at least ``shortest`` values; fewer than twice as many stay whole. The
    best split up to each position builds on the best ones before it. A
    position is given up as last cut once a later one is at least as good for
    all that follows, which keeps long series near linear.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    x = x - x.mean()
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    previous = np.zeros(n + 1, dtype=np.int64)
    given_up = np.full(n + 1, n + 1)  # the end from which on a cut is of no more use
    cuts = np.empty(0, dtype=np.int64)
    for end in range(shortest, n + 1):
        cuts = np.append(cuts[given_up[cuts] > end], end - shortest)
        total = cost[cuts] + squares[end] - squares[cuts] - (sums[end] - sums[cuts]) ** 2 / (end - cuts)
        best = int(np.argmin(total))
        cost[end], previous[end] = total[best] + penalty, cuts[best]
        # A cut at ``end`` can serve only segments that end ``shortest`` values later.
        worse = cuts[total > cost[end]]
        given_up[worse] = np.minimum(given_up[worse], end + shortest)
    starts, at = [], n
    while at > 0:
        at = int(previous[at])
        starts.append(at)
    return starts[::-1]


def _segments(shortest: int, penalty: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_station(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour")
        x = hours["x"].to_numpy()
        starts = segment_starts(x, shortest, penalty)
        sizes = np.diff([*starts, len(x)])
        return pd.DataFrame({"station_id": hours["station_id"].iloc[0], "start": hours["hour"].iloc[starts].to_numpy(),
                             "hours": sizes, "ratio": np.exp(np.add.reduceat(x, starts) / sizes)})
    return of_station


def sensor_level_shifts(readings: DataFrame, stations: DataFrame, count: int = 5, within_km: float = 25.0,
                        shortest: int = 6, penalty: float = 2.0) -> DataFrame:
    """Each registered station's history in segments of steady level against its neighbours.

    One row per segment: its first hour, its number of hours, and the typical
    ratio of the station's hourly PM2.5 to its neighbours' mean. A sensor that
    drifts starts a new segment; weather and episodes, which neighbours share,
    do not. Hours without a value above 0 on both sides are left out, and
    stations without any other hour have no row. A task holds one station's
    hourly means, never its readings.
    """
    hours = hours_beside_neighbours(readings, nearest_stations(stations, count, within_km))
    compared = (hours.filter("avg_pm25 > 0 and near_pm25 > 0")
                .select("station_id", "hour", F.log(F.col("avg_pm25") / F.col("near_pm25")).alias("x")))
    return compared.groupBy("station_id").applyInPandas(
        _segments(shortest, penalty), "station_id string, start timestamp, hours bigint, ratio double")
