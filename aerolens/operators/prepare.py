"""Typing and stamping of raw station CSV rows, where every column arrives as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.functions.timefmt import utc_clock

CSV_POLLUTANTS = ("CO2", "PM2_5", "O3")


def cast_pollutants(df: DataFrame, columns=CSV_POLLUTANTS) -> DataFrame:
    """Text pollutant values to doubles; unreadable text and NaN become null, never an error."""
    return df.withColumns({c: nan_to_null(F.col(c).try_cast("double")) for c in columns})


def stamp_processing_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``processing_time``: the given clock, or the query's (or micro-batch's) clock."""
    clock = F.lit(utc_clock(at)).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("processing_time", clock)
