"""What the dashboard shows, computed from the stored snapshot tables instead of raw readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.records import JSON_OPTIONS, json_keyed, json_records
from aerolens.operators import approx, cities, snapshots
from aerolens.operators.timeseries import hourly_history
from aerolens.plans import views
from aerolens.plans.jobs import batch_snapshot_backfill, stored_snapshots
from aerolens.plans.stream_queries import stream_station_windows
from aerolens.schema import STATION_KEYS
from aerolens.session import run_dir
from aerolens.sources.tables import read_readings

ALERT_COLUMNS = ["snapshot_id", *STATION_KEYS, "avg_CO2", "avg_PM2_5", "avg_O3"]


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Averages and alerts tables, written from the landed readings."""
    root = run_dir(spark, "dashboard_snapshots")
    batch_snapshot_backfill(read_readings(spark, data_dir), root)
    return stored_snapshots(spark, root)


def station_view_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station rows with trend and index, read from the stored averages."""
    return views.station_view(_stored(spark, data_dir)[0])


def station_view_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station rows with trend and index, read from the windows that the streaming job has stored."""
    return views.station_view(views.snapshots_from_windows(stream_station_windows(spark, data_dir)))


def city_view_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """City summary of the latest snapshot, read from the stored averages."""
    return views.city_view(_stored(spark, data_dir)[0])


def latest_alerts_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows of the newest snapshot that has any, read from the stored alerts."""
    return snapshots.latest_alert_snapshot(_stored(spark, data_dir)[1]).select(*ALERT_COLUMNS)


def distinct_stations_over_range(spark: SparkSession, data_dir: str, first_day: str = "2026-03-03",
                                 last_day: str = "2026-03-04") -> DataFrame:
    """Estimated distinct stations per city over a range of days, answered from stored daily sketches."""
    path = run_dir(spark, "station_sketches")
    approx.station_sketches_by_event_day(read_readings(spark, data_dir)).write.parquet(path)
    sketches = spark.read.schema("city string, day date, sketch binary").parquet(path)
    return approx.distinct_stations_from_sketches(sketches, first_day, last_day)


def _ranking_payload(ranking: DataFrame) -> DataFrame:
    """One object with the lists ``best`` and ``worst``, each in position order; both may be empty."""
    def side(name: str):
        rows = F.collect_list(F.when(F.col("side") == name, F.struct("position", F.struct("city", "avg_pm25", "aqi", "stations").alias("row"))))
        return F.transform(F.array_sort(rows), lambda r: r["row"]).alias(name)

    return json_records(ranking.agg(side("best"), side("worst")), "payload")


def dashboard_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """(route, payload): every dashboard response that takes no parameter, as JSON text.

    All come from the stored averages and alerts; only the hourly history reads the readings.
    """
    averages, alerts = _stored(spark, data_dir)
    latest = snapshots.latest_snapshot(averages)
    # A one-element JSON array without its brackets is a JSON string, or null.
    name = F.to_json(F.array("city"), JSON_OPTIONS)
    payloads = {
        "latest": json_records(views.station_view(averages), "payload"),
        "alerts": json_records(snapshots.latest_alert_snapshot(alerts).select(*ALERT_COLUMNS), "payload"),
        "history": json_records(hourly_history(read_readings(spark, data_dir)), "payload"),
        "cities": latest.select("city").distinct().select(F.substring(name, F.lit(2), F.length(name) - 2).alias("payload")),
        "statistics/city": json_keyed(views.city_view(averages), "city"),
        "ranking": _ranking_payload(cities.ranked_sides(latest)),
        "environmental-goals": json_keyed(views.goals_view(latest), "pollutant"),
        "test": json_records(snapshots.stored_snapshot_counts(averages, alerts), "payload"),
    }
    return reduce(DataFrame.unionByName, (df.select(F.lit(route).alias("route"), "payload") for route, df in payloads.items()))
