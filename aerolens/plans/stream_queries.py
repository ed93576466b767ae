"""Ready-to-run streaming jobs: each streams a table from ``data_dir`` to completion.

The whole table is admitted (``availableNow``), the stream drains, and the
function returns the job's output table read back from storage. Output and
checkpoints go to a fresh folder below the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.session import run_dir
from aerolens.streaming import cross_check, jobs, notifications, reporting
from aerolens.streaming.sources import landing_lines_stream, readings_stream


def _read_sink(spark: SparkSession, stream: DataFrame, path: str) -> DataFrame:
    """Read an append sink's table back with the stream's schema, so an empty table reads too."""
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def stream_station_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The averages of the station window job (see ``jobs.start_stored_window_job``)."""
    root = run_dir(spark, "stream_station_windows")
    jobs.drain(jobs.start_stored_window_job(readings_stream(spark, data_dir), f"{root}/out", f"{root}/chk"))
    return jobs.read_stored_windows(spark, f"{root}/out")


def stream_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts of the station window job, with their own table and checkpoint."""
    root = run_dir(spark, "stream_window_alerts")
    jobs.drain(jobs.start_stored_window_job(readings_stream(spark, data_dir), f"{root}/out", f"{root}/chk"))
    return jobs.read_stored_windows(spark, f"{root}/out", "alerts")


def stream_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: one-minute city window means appended as windows close."""
    root = run_dir(spark, "stream_city_windows")
    windows = jobs.city_windows(readings_stream(spark, data_dir))
    jobs.drain(jobs.append_parquet(windows, f"{root}/out", f"{root}/chk"))
    return _read_sink(spark, windows, f"{root}/out")


def stream_hourly_station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: hourly station means with a ten-minute watermark."""
    root = run_dir(spark, "stream_hourly_station_averages")
    windows = jobs.hourly_station_windows(readings_stream(spark, data_dir))
    jobs.drain(jobs.append_parquet(windows, f"{root}/out", f"{root}/chk"))
    return _read_sink(spark, windows, f"{root}/out")


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: readings without exact repeats, state bounded by a watermark."""
    root = run_dir(spark, "stream_dedup_readings")
    jobs.drain(jobs.start_dedup_readings(readings_stream(spark, data_dir), f"{root}/out", f"{root}/chk"))
    return jobs.read_dedup_readings(spark, f"{root}/out")


def stream_alert_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: running count of alert windows per city."""
    root = run_dir(spark, "stream_alert_counts_by_city")
    q = jobs.start_alert_counts_by_city(readings_stream(spark, data_dir), f"{root}/out", f"{root}/chk")
    jobs.drain(q)
    return jobs.read_alert_counts_by_city(spark, f"{root}/out")


def stream_latest_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: a table holding each station's most recent measurement."""
    root = run_dir(spark, "stream_latest_station_state")
    q = jobs.start_latest_station_state(readings_stream(spark, data_dir), f"{root}/out", f"{root}/chk")
    jobs.drain(q)
    return jobs.read_latest_station_state(spark, f"{root}/out")


def stream_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: one event when a station enters alert and one when it leaves."""
    root = run_dir(spark, "stream_alert_notifications")
    q = notifications.start_alert_notifications(readings_stream(spark, data_dir), f"{root}/out", f"{root}/chk")
    jobs.drain(q)
    return notifications.read_alert_notifications(spark, f"{root}/out")


def stream_legacy_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: legacy CSV lines parsed as they land, with quarantine."""
    from aerolens.operators.legacy_csv import TYPED_COLUMNS, parse_landing_lines
    from aerolens.schema import LANDING_LINES_SCHEMA
    from aerolens.sources.storage import path_exists

    root = run_dir(spark, "stream_legacy_csv_ingest")
    q = jobs.start_legacy_csv_ingest(landing_lines_stream(spark, data_dir), f"{root}/out", f"{root}/chk")
    jobs.drain(q)
    typed = spark.read.parquet(f"{root}/out/typed") if path_exists(spark, f"{root}/out/typed") else None
    if typed is None:
        return spark.createDataFrame([], parse_landing_lines(
            spark.createDataFrame([], LANDING_LINES_SCHEMA))[0].schema)
    return typed.select(*TYPED_COLUMNS)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: each unbroken run of a station's reports as one row."""
    root = run_dir(spark, "stream_reporting_sessions")
    sessions = reporting.reporting_sessions(readings_stream(spark, data_dir))
    jobs.drain(jobs.append_parquet(sessions, f"{root}/out", f"{root}/chk"))
    return _read_sink(spark, sessions, f"{root}/out")


def stream_feed_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: readings paired with legacy lines of the same station and nearby time, summed up per station and day."""
    root = run_dir(spark, "stream_feed_cross_check")
    jobs.drain(jobs.start_legacy_csv_ingest(landing_lines_stream(spark, data_dir), f"{root}/legacy", f"{root}/chk/legacy"))
    jobs.drain(cross_check.start_cross_check(
        readings_stream(spark, data_dir), jobs.typed_legacy_stream(spark, f"{root}/legacy"), f"{root}/out", f"{root}/chk/pairs"))
    return cross_check.read_cross_check(spark, f"{root}/out")
