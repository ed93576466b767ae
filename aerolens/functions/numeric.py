"""Numeric helpers: display rounding and relative change labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_tenths(x: Column | str) -> Column:
    """Round half up to one decimal as ``floor(x * 10 + 0.5) / 10``.

    Plain double arithmetic, so every engine gives the same value.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.floor(x * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)


# Lower bounds the dashboard applied before display, per pollutant. Off by
# default: they would alter real measurements.
DISPLAY_MINIMUMS = {"pm25": 5.0, "co2": 350.0, "o3": 20.0}


def display_rounding(x: Column | str, minimum: float | None = None) -> Column:
    """Round to one decimal after an optional lower bound; null stays null."""
    x = F.col(x) if isinstance(x, str) else x
    if minimum is not None:
        x = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x, F.lit(float(minimum))))
    return round_tenths(x)


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; null for a null or zero previous."""
    return F.try_divide(current - previous, F.when(previous != 0, previous)) * F.lit(100.0)


def change_label(pct: Column, stable_pct: float, rising: str, falling: str,
                 steady: str = "stable") -> Column:
    """``rising`` above +stable_pct, ``falling`` below -stable_pct, else ``steady``."""
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct > F.lit(float(stable_pct)), F.lit(rising))
        .when(pct < F.lit(-float(stable_pct)), F.lit(falling))
        .otherwise(F.lit(steady))
    )
