"""Pollutant value cleaning and the alert rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert limits: mean PM2.5 and O3 in ug/m3, mean CO2 in ppm. A mean strictly
# above its limit is a breach.
ALERT_LIMITS = {"pm25": 50.0, "co2": 450.0, "o3": 80.0}


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes null so it never compares above a limit; all else passes."""
    value = F.col(value) if isinstance(value, str) else value
    return F.nanvl(value, F.lit(None).cast("double"))


def breaches(avg_pm25: Column | str, avg_co2: Column | str, avg_o3: Column | str,
             pm25: float = ALERT_LIMITS["pm25"], co2: float = ALERT_LIMITS["co2"],
             o3: float = ALERT_LIMITS["o3"]) -> Column:
    """True when any mean is strictly above its limit.

    A null mean never breaches, but another breaching mean still makes the row
    an alert, so the result is never null.
    """
    def above(c, limit):
        c = F.col(c) if isinstance(c, str) else c
        return F.coalesce(c > F.lit(float(limit)), F.lit(False))

    return above(avg_pm25, pm25) | above(avg_co2, co2) | above(avg_o3, o3)
