"""Robust outlier detection with the median absolute deviation.

Exact medians are computed from value histograms rather than by collecting a
group's values: readings fold into (station, day, value, count), and a running
count over each group's sorted distinct values finds the middle ones. A group's
window holds its distinct values, which the two-decimal sensor resolution
bounds; a station that sends a third of all rows is split by value before that.
The number of tasks follows the number of readings, so a task's memory does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.operators.cleaning import timed_readings
from aerolens.operators.timeseries import TIMED_SQL
from aerolens.session import tasks_for

ROWS_PER_TASK = 250_000
VALUE_SHARES = 64  # parts into which a station's day is split by value


def histogram_median(hist: DataFrame, keys: list[str], value: str, weight: str,
                     alias: str = "median") -> DataFrame:
    """Add each group's exact median to every (keys, value, weight) histogram row.

    A running count over the group's sorted distinct values locates the
    middle one (or the two middle ones, averaged, for an even count). The
    median is a window aggregate, so it lands on every histogram row of the
    group without a join.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hi = F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = hist.withColumn("_hi", hi).withColumn("_n", F.sum(weight).over(whole))
    lo = F.col("_hi") - F.col(weight) + 1
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1

    def at(k):
        return F.max(F.when((lo <= k) & (k <= F.col("_hi")), F.col(value))).over(whole)

    return ranked.withColumn(alias, (at(k1) + at(k2)) / 2).drop("_hi", "_n")


def reading_anomalies(readings: DataFrame, factor: float = 10.0) -> DataFrame:
    """PM2.5 readings far from their station's median that day, or negative.

    A reading is an outlier when the day's MAD ``d`` is positive and
    ``|pm2_5 - median| > factor * d``; a negative reading is always flagged.
    The medians are taken over distinct values and their counts; readings are
    then compared with them only where a value of their share was flagged.
    Counts the readings first, to size the shuffles.
    """
    keys, shares = ["station_id", "day"], ["station_id", "day", "share"]
    tasks = tasks_for(readings.sparkSession, readings.count(), ROWS_PER_TASK)
    base = (
        timed_readings(readings).filter(F.col("pm2_5").isNotNull())
        .select("station_id", F.to_date("t").alias("day"), "t", "pm2_5",
                F.pmod(F.xxhash64("pm2_5"), F.lit(VALUE_SHARES)).cast("int").alias("share"))
        .repartition(tasks, *shares)
    )
    hist = base.groupBy(*shares, "pm2_5").agg(F.count(F.lit(1)).alias("c")).repartition(tasks, *keys)
    with_median = histogram_median(hist, keys, "pm2_5", "c", "day_median")
    with_mad = histogram_median(
        with_median.withColumn("dev", F.abs(F.col("pm2_5") - F.col("day_median"))), keys, "dev", "c", "day_mad")
    anomalous = (F.col("pm2_5") < 0) | (
        (F.col("day_mad") > 0) & (F.abs(F.col("pm2_5") - F.col("day_median")) > F.lit(factor) * F.col("day_mad")))
    flagged = with_mad.filter(anomalous).select(*shares, "day_median", "day_mad").distinct()
    return base.join(flagged, shares).filter(anomalous).select(
        "station_id", F.col("t").alias("event_time"), "pm2_5", "day_median", "day_mad",
        F.when(F.col("pm2_5") < 0, F.lit("negative")).otherwise(F.lit("outlier")).alias("reason"),
    )


READING_ANOMALIES_SQL = f"""
WITH r AS (SELECT station_id, t, c_pm AS pm2_5, CAST(t AS DATE) AS day FROM ({TIMED_SQL})
           WHERE t IS NOT NULL AND station_id IS NOT NULL AND c_pm IS NOT NULL),
m AS (SELECT station_id, day, median(pm2_5) AS day_median FROM r GROUP BY ALL),
d AS (SELECT r.station_id, r.day, median(abs(r.pm2_5 - m.day_median)) AS day_mad
      FROM r JOIN m USING (station_id, day) GROUP BY ALL)
SELECT r.station_id, r.t AS event_time, r.pm2_5, m.day_median, d.day_mad,
       CASE WHEN r.pm2_5 < 0 THEN 'negative' ELSE 'outlier' END AS reason
FROM r JOIN m USING (station_id, day) JOIN d USING (station_id, day)
WHERE r.pm2_5 < 0 OR (d.day_mad > 0 AND abs(r.pm2_5 - m.day_median) > 10 * d.day_mad)
"""
