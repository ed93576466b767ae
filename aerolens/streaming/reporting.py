"""How stations report, as streams: unbroken runs of reports, and alarms when a station falls silent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerolens.functions.pollutants import nan_to_null
from aerolens.streaming.jobs import timed_stream

SILENCE_MINUTES = 30


def reporting_sessions(stream: DataFrame, gap_minutes: int = SILENCE_MINUTES, delay: str = "24 hours") -> DataFrame:
    """One row per run of a station's readings that are at most ``gap_minutes`` apart.

    Open runs are kept as session windows, which Spark merges when a late
    reading connects them. A run is final, and returned, once the watermark is
    ``gap_minutes`` past its last reading; readings may be late by ``delay``.
    """
    pm25 = nan_to_null("pm2_5")
    return (timed_stream(stream.filter(F.col("station_id").isNotNull()), delay)
            .groupBy(F.session_window("t", f"{gap_minutes} minutes").alias("session"), "station_id")
            .agg(F.max("t").alias("last_time"), F.count(F.lit(1)).alias("readings"),
                 F.avg(pm25).alias("avg_pm25"), F.max(pm25).alias("max_pm25"))
            .select("station_id", F.col("session.start").alias("first_time"), "last_time", "readings", "avg_pm25", "max_pm25"))


def _watch(silence_ms: int):
    """Keep the times after which a station may turn out silent, and wake up when the first of them is certain."""
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        open_times = np.array(state.get[0] if state.exists else [], np.int64)
        if not state.hasTimedOut:
            for frame in frames:
                open_times = np.union1d(open_times, frame["at"].to_numpy(np.int64))
        # A time that the next one follows soon enough can never begin a silence.
        open_times = open_times[np.append(np.diff(open_times) > silence_ms, True)]
        certain = open_times + silence_ms < state.getCurrentWatermarkMs()
        waiting = open_times[~certain]
        if len(waiting):
            state.update((waiting.tolist(),))
            state.setTimeoutTimestamp(int(waiting[0]) + silence_ms)
        elif state.exists:
            state.remove()
        if certain.any():
            last = pd.to_datetime(open_times[certain], unit="ms")
            yield pd.DataFrame({"station_id": key[0], "last_time": last, "alarm_time": last + pd.Timedelta(silence_ms, "ms")})

    return run


def silence_alarms(stream: DataFrame, silence_minutes: int = SILENCE_MINUTES, delay: str = "1 minute") -> DataFrame:
    """One alarm per silence of more than ``silence_minutes``, raised while no reading of the station arrives.

    Each station's state is a timer and the few times that it waits for. The
    timer runs on event time: it fires when the watermark, which all stations
    move on together, has passed the end of the allowed silence.
    """
    times = (timed_stream(stream.filter(F.col("station_id").isNotNull()), delay)
             .select("station_id", "t", F.unix_millis("t").alias("at")))
    return times.groupBy("station_id").applyInPandasWithState(
        _watch(silence_minutes * 60_000), "station_id string, last_time timestamp, alarm_time timestamp",
        "times array<bigint>", "append", GroupStateTimeout.EventTimeTimeout)


# Reference SQL (DuckDB): the closed runs of a drained stream that admitted every row at once.
REPORTING_SESSIONS_SQL = """
WITH r AS (SELECT station_id, try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS t,
                  CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm FROM readings),
k AS (SELECT *, lag(t) OVER (PARTITION BY station_id ORDER BY t) AS previous FROM r WHERE t IS NOT NULL AND station_id IS NOT NULL),
s AS (SELECT *, count(*) FILTER (previous IS NULL OR t > previous + INTERVAL 30 MINUTE)
                OVER (PARTITION BY station_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS run FROM k)
SELECT station_id, min(t) AS first_time, max(t) AS last_time, count(*) AS readings, avg(pm) AS avg_pm25, max(pm) AS max_pm25
FROM s GROUP BY station_id, run
HAVING max(t) + INTERVAL 30 MINUTE <= (SELECT max(t) FROM k) - INTERVAL 24 HOUR
"""
