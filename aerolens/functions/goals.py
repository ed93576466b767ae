"""Environmental goals: progress and status of a network mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Goals per pollutant: (pollutant, target shown, unit, ceiling judged against,
# span of the progress scale, status at or below the ceiling, status above).
# CO2 shows a target of 350 but is judged against 450, so it is never achieved.
GOALS = [
    ("pm25", 15, "μg/m³", 15.0, 15.0, "achieved", "in_progress"),
    ("co2", 350, "ppm", 450.0, 100.0, "in_progress", "critical"),
    ("o3", 60, "μg/m³", 60.0, 60.0, "achieved", "in_progress"),
]

GOALS_DDL = (
    "pollutant string, target int, unit string, ceiling double, span double, "
    "within string, beyond string"
)


def goals_frame(spark: SparkSession, goals=GOALS) -> DataFrame:
    """The goals table as a three-row DataFrame."""
    return spark.createDataFrame(list(goals), GOALS_DDL)


def goal_progress(current: Column, ceiling: Column, span: Column) -> Column:
    """``(ceiling - current) / span * 100`` clamped to [0, 100]; null for null."""
    raw = (ceiling - current) / span * F.lit(100.0)
    clamped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    return F.when(current.isNull(), F.lit(None).cast("double")).otherwise(clamped)


def goal_status(current: Column, ceiling: Column, within: Column, beyond: Column) -> Column:
    """``within`` when current is at or below the ceiling, else ``beyond``; null for null."""
    return F.when(current.isNull(), F.lit(None).cast("string")).when(
        current <= ceiling, within
    ).otherwise(beyond)
