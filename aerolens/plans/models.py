"""Learned models over hourly station series, trained and scored with Spark ML.

Features come from one row per station and hour with readings and use only
values known by that hour, so the feature table grows with stations x hours,
not with readings. Training and
scoring run as distributed Spark ML jobs; only model coefficients or
cluster centres reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.pollutants import ALERT_LIMITS
from aerolens.operators.cleaning import timed_readings
from aerolens.session import cut_lineage

LAGS = (1, 2, 5, 23)  # hours before the scored one
POLLUTANTS = ("pm25", "co2", "o3")
FEATURES = [f"{p}{part}" for p in POLLUTANTS for part in (
    "_now", "_level", *(f"_lag{k}" for k in LAGS), *(f"_missing{k}" for k in LAGS))] + ["hour_sin", "hour_cos"]


def hourly_features(readings: DataFrame) -> DataFrame:
    """Per station and hour with readings: what was known by then, and the next hour's targets.

    For each pollutant: its latest mean, the station's mean so far, and the
    latest value that was at least 1, 2, 5 and 23 hours old. Where a station has
    none yet, the latest mean stands in and a flag says so; a pollutant never
    measured is 0. ``next_pm25`` is the next hour's mean and ``next_alert``
    whether that hour breaches any alert limit; both are null without readings in it.
    """
    hourly = timed_readings(readings).groupBy("station_id", F.date_trunc("hour", "t").alias("hour")).agg(
        F.avg("pm2_5").alias("pm25"), F.avg("co2").alias("co2"), F.avg("o3").alias("o3"))
    hourly = hourly.filter(F.coalesce(*POLLUTANTS).isNotNull()).withColumn("at", F.unix_seconds("hour"))
    by_hour = Window.partitionBy("station_id").orderBy("at")
    so_far = by_hour.rangeBetween(Window.unboundedPreceding, 0)
    columns = {}
    for p in POLLUTANTS:
        now = F.coalesce(F.last(p, ignorenulls=True).over(so_far), F.lit(0.0))
        columns |= {f"{p}_now": now, f"{p}_level": F.coalesce(F.avg(p).over(so_far), F.lit(0.0))}
        for k in LAGS:
            old = F.last(p, ignorenulls=True).over(by_hour.rangeBetween(Window.unboundedPreceding, -3600 * k))
            columns |= {f"{p}_lag{k}": F.coalesce(old, now), f"{p}_missing{k}": old.isNull().cast("double")}
    angle = F.hour("hour") * F.lit(2 * math.pi / 24)
    follows = F.lead("at").over(by_hour) == F.col("at") + 3600
    breach = F.lit(False)
    for p in POLLUTANTS:
        breach = breach | F.coalesce(F.lead(p).over(by_hour) > ALERT_LIMITS[p], F.lit(False))
    return hourly.select(
        "station_id", "hour", *POLLUTANTS, *(c.alias(name) for name, c in columns.items()),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        F.when(follows, F.lead("pm25").over(by_hour)).alias("next_pm25"),
        F.when(follows, breach.cast("double")).alias("next_alert"))


def _assembled(features: DataFrame) -> DataFrame:
    """Feature vectors, checkpointed: iterative fits pass over them many times.

    The checkpoint in the shared folder keeps each iteration from re-running
    the aggregation and window lineage, and survives the loss of an executor.
    """
    return cut_lineage(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features))


def _split_by_time(rows: DataFrame, holdout_hours: int):
    """Train on hours before the last ``holdout_hours`` of the series, evaluate on the rest."""
    cutoff = rows.select(F.max("hour")).scalar() - F.make_interval(hours=F.lit(holdout_hours))
    return rows.filter(F.col("hour") < cutoff), rows.filter(F.col("hour") >= cutoff)


def fit_forecaster(readings: DataFrame, holdout_hours: int = 0, rows: DataFrame | None = None):
    """Fit next-hour PM2.5 regression; returns (model, assembled rows, test rows)."""
    rows = rows if rows is not None else _assembled(hourly_features(readings).filter(F.col("pm25").isNotNull()))
    labelled = rows.filter(F.col("next_pm25").isNotNull())
    train, test = _split_by_time(labelled, holdout_hours) if holdout_hours else (labelled, None)
    model = LinearRegression(featuresCol="features", labelCol="next_pm25", regParam=0.01,
                             elasticNetParam=0.0).fit(train)
    return model, rows, test


def _too_little_history(rows: DataFrame, label: str) -> bool:
    """True when no station hour has a next-hour label."""
    return rows.filter(F.col(label).isNotNull()).isEmpty()


def pm25_next_hour_forecast(readings: DataFrame) -> DataFrame:
    """Each station's predicted PM2.5 mean for the hour after its last hour of data.

    When no station has two hours in a row to learn from, the last mean is the forecast.
    """
    rows = _assembled(hourly_features(readings).filter(F.col("pm25").isNotNull()))
    last = rows.withColumn("_last", F.max("hour").over(Window.partitionBy("station_id"))).filter(
        F.col("hour") == F.col("_last"))
    if _too_little_history(rows, "next_pm25"):
        scored = last.withColumn("prediction", F.col("pm25"))
    else:
        scored = fit_forecaster(readings, rows=rows)[0].transform(last)
    return scored.select(
        "station_id",
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        F.col("pm25").alias("last_pm25"),
        F.col("prediction").alias("pm25_forecast"),
    )


def fit_alert_classifier(readings: DataFrame, holdout_hours: int = 0, rows: DataFrame | None = None):
    """Fit next-hour alert logistic regression; returns (model, assembled rows, test rows)."""
    rows = rows if rows is not None else _assembled(hourly_features(readings))
    labelled = rows.filter(F.col("next_alert").isNotNull())
    train, test = _split_by_time(labelled, holdout_hours) if holdout_hours else (labelled, None)
    model = LogisticRegression(featuresCol="features", labelCol="next_alert", regParam=0.01,
                               maxIter=50, family="binomial").fit(train)
    return model, rows, test


def alert_risk_classifier(readings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Risk that each station's next hourly mean breaches a limit, scored on its latest hour.

    When no station has two hours in a row to learn from, the risk is 1 while a limit is breached, else 0.
    """
    rows = _assembled(hourly_features(readings))
    last = rows.withColumn("_last", F.max("hour").over(Window.partitionBy("station_id"))).filter(
        F.col("hour") == F.col("_last"))
    if _too_little_history(rows, "next_alert"):
        scored = last
        breached = [F.coalesce(F.col(name) > ALERT_LIMITS[name], F.lit(False)) for name in POLLUTANTS]
        p = (breached[0] | breached[1] | breached[2]).cast("double")
    else:
        scored = fit_alert_classifier(readings, rows=rows)[0].transform(last)
        probs = vector_to_array("probability")
        # A model trained without any breaching hour knows a single class.
        p = F.when(F.size(probs) > 1, probs[1]).otherwise(F.lit(0.0))
    return scored.select(
        "station_id",
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("scored_hour"),
        p.alias("risk"),
        (p >= F.lit(threshold)).alias("alert_expected"),
    )


def station_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by their daily PM2.5 profile (mean per hour of day) with k-means.

    Profiles are pivoted to one row per station with 24 columns; hours of day
    a station never reported take the station's overall mean. Profiles are
    standardized so every hour of day weighs the same.
    """
    timed = timed_readings(readings).filter(F.col("pm2_5").isNotNull())
    profile = timed.withColumn("hod", F.hour("t")).groupBy("station_id").pivot(
        "hod", list(range(24))).agg(F.avg("pm2_5"))
    hours = [str(h) for h in range(24)]
    level = timed.groupBy("station_id").agg(F.avg("pm2_5").alias("mean_pm25"))
    filled = profile.join(level, "station_id").select(
        "station_id", "mean_pm25",
        *[F.coalesce(F.col(h), F.col("mean_pm25")).alias(f"h{h}") for h in hours])
    vec = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="raw").transform(filled)
    vec = cut_lineage(vec)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    k_eff = max(1, min(k, scaled.count()))
    model = KMeans(k=k_eff, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    arr = vector_to_array("raw")
    peak = F.array_position(arr, F.array_max(arr)) - 1
    return model.transform(scaled).select(
        "station_id", F.col("cluster").cast("int").alias("cluster"), "mean_pm25",
        peak.cast("int").alias("peak_hour"))
