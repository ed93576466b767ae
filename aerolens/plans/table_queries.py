"""Ready-to-run queries: each reads the tables in ``data_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They only wire
sources to operators; the work lives in ``aerolens.operators`` and
``aerolens.plans.views``. Nothing runs until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.operators import (
    anomalies, approx, cities, cleaning, filters, joins, legacy_csv, quality, registry, snapshots, spread, timeseries,
    trends, windows,
)
from aerolens.plans import views
from aerolens.sources.tables import read_readings, read_stations


def _r(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir)


# Row-level preparation and filters.
def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its parsed measurement time; unreadable text gives null."""
    return cleaning.parse_event_time(_r(spark, data_dir))


def clean_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with NaN pollutant values turned into null."""
    return cleaning.clean_pollutants(_r(spark, data_dir))


def filter_city(spark: SparkSession, data_dir: str, city="São Lírio") -> DataFrame:
    """Readings of one city, matched exactly ('' or 'all' keeps all)."""
    return filters.filter_city(_r(spark, data_dir), city)


def search_stations(spark: SparkSession, data_dir: str, pattern="ipê|^praça") -> DataFrame:
    """Readings whose station name matches a case-insensitive regular expression."""
    return filters.search_stations(_r(spark, data_dir), pattern)


def attach_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the registry's name, city and position (null when unknown)."""
    return joins.attach_station(_r(spark, data_dir), read_stations(spark, data_dir))


def latest_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landing file modified last."""
    from aerolens.sources.files import latest_file_rows
    return latest_file_rows(_r(spark, data_dir))


# Snapshots and alerts.
def station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2, PM2.5 and O3 per station over all readings."""
    return snapshots.station_averages(_r(spark, data_dir))


def station_batch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2, PM2.5 and O3 per station and landing batch: the snapshot grain."""
    return snapshots.station_batch_averages(_r(spark, data_dir))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot station rows whose means breach a pollutant limit."""
    return snapshots.threshold_alerts(snapshots.station_batch_averages(_r(spark, data_dir)))


def latest_alerts(spark: SparkSession, data_dir: str, snapshot_id=None) -> DataFrame:
    """Alert rows of the newest snapshot holding any, or of a chosen snapshot."""
    return snapshots.latest_alerts(_r(spark, data_dir), snapshot_id)


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many snapshots exist and how many hold alerts."""
    return snapshots.snapshot_counts(_r(spark, data_dir))


# Cities.
def city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and city: station count, means of station means, PM2.5 range."""
    return cities.city_statistics(snapshots.station_batch_averages(_r(spark, data_dir)))


def city_pm25_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and city: mean PM2.5 of station means, its AQI, station count."""
    return cities.city_pm25_averages(snapshots.station_batch_averages(_r(spark, data_dir)))


def network_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: network means of station means."""
    return cities.network_averages(snapshots.station_batch_averages(_r(spark, data_dir)))


def best_cities(spark: SparkSession, data_dir: str, k=3) -> DataFrame:
    """Per snapshot: the k cities with the lowest mean PM2.5."""
    return cities.best_cities(snapshots.station_batch_averages(_r(spark, data_dir)), k)


def worst_cities(spark: SparkSession, data_dir: str, k=3) -> DataFrame:
    """Per snapshot: the k cities with the highest mean PM2.5."""
    return cities.worst_cities(snapshots.station_batch_averages(_r(spark, data_dir)), k)


def city_ranking(spark: SparkSession, data_dir: str, k=3) -> DataFrame:
    """Best and worst k cities of the latest snapshot, with AQI and station count."""
    return cities.city_ranking(_r(spark, data_dir), k)


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities of the latest snapshot."""
    return cities.city_list(_r(spark, data_dir))


def aqi_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how often station snapshots fall into each AQI band."""
    return cities.aqi_category_distribution(snapshots.station_batch_averages(_r(spark, data_dir)))


def alert_counts_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: alert rows, alerting stations and alert snapshots."""
    return cities.alert_counts_by_city_day(snapshots.station_batch_averages(_r(spark, data_dir)))


def station_rank_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot stations ranked within their city by mean PM2.5."""
    return cities.station_rank_in_city(_r(spark, data_dir))


# Trends and dashboard views.
def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station snapshot's PM2.5 change against its previous snapshot."""
    return trends.station_trend(snapshots.station_batch_averages(_r(spark, data_dir)))


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city snapshot labelled improving, worsening or stable."""
    return trends.city_trend(snapshots.station_batch_averages(_r(spark, data_dir)))


def latest_station_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot station rows with trend and AQI."""
    return views.latest_station_view(_r(spark, data_dir))


def filtered_station_view(spark: SparkSession, data_dir: str, city="Porto Anil", search="parque|estação") -> DataFrame:
    """The latest station view restricted by city and station-name pattern."""
    return views.filtered_station_view(_r(spark, data_dir), city, search)


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot city statistics with AQI, WHO compliance and trend."""
    return views.city_summary(_r(spark, data_dir))


def city_summary_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city summary as one JSON object keyed by city."""
    return views.city_summary_keyed(_r(spark, data_dir))


def environmental_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network progress towards the PM2.5, CO2 and O3 goals in the latest snapshot."""
    return views.environmental_goals(_r(spark, data_dir))


# Time series.
def hourly_station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and clock hour: reading count and pollutant means."""
    return timeseries.hourly_station_averages(_r(spark, data_dir))


def hourly_mean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station means that changed after publication because readings landed late."""
    return timeseries.hourly_mean_revisions(_r(spark, data_dir))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: reading count and mean, min and max of each pollutant."""
    return timeseries.station_daily_summary(_r(spark, data_dir))


def hourly_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Network means of the last 24 clock hours, oldest first."""
    return timeseries.hourly_history(_r(spark, data_dir), as_of)


def hourly_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-hour means per city over the whole span, empty hours as nulls."""
    return timeseries.hourly_city_history(_r(spark, data_dir))


def rolling_24h_station_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean PM2.5 per station and hour against the guideline."""
    return timeseries.rolling_24h_station_pm25(_r(spark, data_dir))


def missing_hour_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete hourly PM2.5 series per station, gaps filled by interpolation."""
    return timeseries.missing_hour_interpolation(_r(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours with station mean PM2.5 above the alert limit."""
    return timeseries.alert_episodes(_r(spark, data_dir))


def exceedance_hours_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: hours whose mean breached each limit."""
    return timeseries.exceedance_hours_by_station(_r(spark, data_dir))


def daily_city_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: mean of station day means and WHO compliance."""
    return timeseries.daily_city_compliance(_r(spark, data_dir))


def daily_environmental_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal progress per day and pollutant from station day means."""
    return timeseries.daily_environmental_goals(_r(spark, data_dir))


def minute_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute station window means over all readings, as a batch."""
    return windows.minute_window_averages(_r(spark, data_dir))


def late_aware_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute window means under the stream's late-data rule, batch by batch."""
    return windows.late_aware_window_averages(_r(spark, data_dir))


# Data quality and latency.
def reading_quality_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: unreadable times, missing, NaN and negative values, repeats."""
    return quality.reading_quality_by_station(_r(spark, data_dir))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that occur more than once, with their number of copies."""
    return quality.repeated_readings(_r(spark, data_dir))


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute combinations sent by registered stations that differ from the registry."""
    return quality.registry_mismatches(_r(spark, data_dir), read_stations(spark, data_dir))


def unregistered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids that send readings but are not registered."""
    return quality.unregistered_stations(_r(spark, data_dir), read_stations(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that landed more than ten minutes after measurement."""
    return quality.late_arrivals(_r(spark, data_dir))


def landing_latency_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: spread of write latency after measurement."""
    return quality.landing_latency_by_file(_r(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps longer than 30 minutes between a station's measurements."""
    return quality.station_reporting_gaps(_r(spark, data_dir))


def station_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered station and day: share of minutes with a report."""
    return quality.station_uptime_daily(_r(spark, data_dir), read_stations(spark, data_dir))


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered stations with no measurement in the last six hours of data."""
    return quality.silent_stations(_r(spark, data_dir), read_stations(spark, data_dir))


def station_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most recent measurement by measurement time."""
    return quality.station_latest_reading(_r(spark, data_dir))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 readings far from the station's daily median (MAD rule), or negative."""
    return anomalies.reading_anomalies(_r(spark, data_dir))


# Approximate aggregates.
def approx_distinct_stations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per city (HLL sketch)."""
    return approx.approx_distinct_stations_by_city(_r(spark, data_dir))


def approx_pm25_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PM2.5 median, 90th and 99th percentile per city."""
    return approx.approx_pm25_quantiles_by_city(_r(spark, data_dir))


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations sending a large share of all readings, with their counts."""
    return approx.approx_heavy_stations(_r(spark, data_dir))


# Jobs that write tables below the session's shared folder and return what they wrote.
def batch_snapshot_cycle(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Batch cycle on the newest landing file: write the snapshot and its alerts."""
    from aerolens.plans.jobs import batch_snapshot_cycle as job
    from aerolens.session import run_dir
    return job(_r(spark, data_dir), run_dir(spark, "batch_snapshot_cycle"), at)


def batch_snapshot_backfill(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Batch cycle for every landing batch: write all snapshots and alerts."""
    from aerolens.plans.jobs import batch_snapshot_backfill as job
    from aerolens.session import run_dir
    return job(_r(spark, data_dir), run_dir(spark, "batch_snapshot_backfill"), at)


def readings_curated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated, deduplicated, day-partitioned readings table with quarantine."""
    from aerolens.plans.history import readings_curated_load as job
    from aerolens.session import run_dir
    return job(_r(spark, data_dir), run_dir(spark, "readings_curated_load"))


def measurement_history_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct measurements, merged into one stored history landing day by landing day."""
    from aerolens.plans.history import measurement_history_increments as job
    from aerolens.session import run_dir
    return job(_r(spark, data_dir), run_dir(spark, "measurement_history_increments"))


def measurement_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings and legacy lines in one day-partitioned history without repeats, with quarantine."""
    from aerolens.plans.history import measurement_history_load as job
    from aerolens.session import run_dir
    from aerolens.sources.tables import read_landing_lines
    return job(_r(spark, data_dir), read_landing_lines(spark, data_dir), run_dir(spark, "measurement_history_load"))


def station_snapshots_by_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot means per registered station, however it was spelled; readings of no station go to a table."""
    from aerolens.session import run_dir
    readings, stations = _r(spark, data_dir), read_stations(spark, data_dir)
    root = run_dir(spark, "station_snapshots_by_registry")
    found = registry.recovered_ids(readings, stations)
    found.write.parquet(f"{root}/recovered")
    found = spark.read.schema(found.schema).parquet(f"{root}/recovered")
    registry.unassigned_readings(readings, stations, found).write.parquet(f"{root}/unassigned")
    return registry.station_snapshots_by_registry(readings, stations, found)


def legacy_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy CSV lines by each file's header; write typed rows and quarantine."""
    from aerolens.plans.jobs import legacy_csv_ingest as job
    from aerolens.session import run_dir
    from aerolens.sources.tables import read_landing_lines
    return job(read_landing_lines(spark, data_dir), run_dir(spark, "legacy_csv_ingest"))


def report_export_csv(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Write the latest snapshot report as CSV with a byte-order mark."""
    from aerolens.plans.reports import export_report
    from aerolens.session import run_dir
    return export_report(_r(spark, data_dir), run_dir(spark, "report_export_csv"), "csv", at)


def report_export_json(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Write the latest snapshot report as JSON lines with nulls kept."""
    from aerolens.plans.reports import export_report
    from aerolens.session import run_dir
    return export_report(_r(spark, data_dir), run_dir(spark, "report_export_json"), "json", at)


# Learned models.
def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of stations by their daily PM2.5 profile."""
    from aerolens.plans.models import station_profile_clusters as run
    return run(_r(spark, data_dir))


def pm25_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's forecast PM2.5 mean for its next hour."""
    from aerolens.plans.models import pm25_next_hour_forecast as run
    return run(_r(spark, data_dir))


def alert_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's risk that its next hourly mean breaches a limit."""
    from aerolens.plans.models import alert_risk_classifier as run
    return run(_r(spark, data_dir))


# Operations panels.
def sensor_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered station: hourly PM2.5 compared with its nearest neighbours."""
    return registry.sensor_neighbour_check(_r(spark, data_dir), read_stations(spark, data_dir))


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor's PM2.5 level shifted against its neighbours: one row per steady segment."""
    from aerolens.operators.level_shifts import sensor_level_shifts as run
    return run(_r(spark, data_dir), read_stations(spark, data_dir))


def robust_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's normal PM2.5 per hour of day, hardly moved by spikes and faulty values."""
    from aerolens.operators.baseline import robust_daily_baseline as run
    return run(_r(spark, data_dir))


def pollution_spread_between_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city and near neighbour: the delay at which the neighbour's PM2.5 best follows."""
    return spread.pollution_spread(_r(spark, data_dir), read_stations(spark, data_dir))


def network_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: readings, station rows, alerting rows and time span."""
    return snapshots.network_status(_r(spark, data_dir))


def pollutant_correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: correlation of PM2.5 with CO2 and O3."""
    return timeseries.pollutant_correlation_by_city(_r(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and hour of day: reading count and pollutant means."""
    return timeseries.diurnal_profile(_r(spark, data_dir))


# Reports from stored daily summaries.
def pollution_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, city and network totals per day and for the whole span, from stored daily sums."""
    from aerolens.plans import summaries
    from aerolens.session import run_dir
    path = run_dir(spark, "pollution_rollup_report")
    summaries.store_daily_totals(_r(spark, data_dir), path)
    return summaries.pollution_rollup(spark, path)


def pm25_quantiles_over_range(spark: SparkSession, data_dir: str, first_day: str = "2026-03-03", last_day: str = "2026-03-04") -> DataFrame:
    """Approximate PM2.5 median, 90th and 99th percentile per city over a range of days, from stored sketches."""
    from aerolens.plans import summaries
    from aerolens.session import run_dir
    path = run_dir(spark, "pm25_quantiles_over_range")
    summaries.store_daily_quantiles(_r(spark, data_dir), path)
    return summaries.pm25_quantiles(spark, path, first_day, last_day)


# Both feeds.
def legacy_reading_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy measurement with its station's latest reading at or before it."""
    from aerolens.sources.tables import read_landing_lines
    typed, _ = legacy_csv.parse_landing_lines(read_landing_lines(spark, data_dir))
    columns = ["file_name", "line_no", "station_id", "reading_time", "co2", "pm2_5", "o3"]
    return joins.latest_reading_before(typed.select(*columns), _r(spark, data_dir))
