"""Data-quality and latency reports on landed readings and the registry."""

from __future__ import annotations

from aerolens.schema import READINGS_SELECT_SQL

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.timefmt import LOCAL_OFFSET_SECONDS, event_time
from aerolens.operators.cleaning import timed_readings
from aerolens.operators.timeseries import TIMED_SQL
from aerolens.schema import READINGS_COLUMNS, STATION_KEYS


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(c)


def row_copies(readings: DataFrame) -> DataFrame:
    """Distinct readings with their number of ``copies``.

    Few rows repeat, so counting before the shuffle would fill a table with
    nearly every row of the input and spill it; rows are shuffled first.
    """
    return readings.repartition(*READINGS_COLUMNS).groupBy(*READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def reading_quality_by_station(readings: DataFrame) -> DataFrame:
    """Per station id (null a group): rows, unreadable times, missing values, negatives, repeats.

    Rows are first folded into distinct rows with their copy count (the shuffle
    key is the whole row, so a hot station spreads over all partitions); the
    per-station counts are then copy-weighted sums.
    """
    distinct = row_copies(readings)
    cp = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, cp).otherwise(0))

    negative = (F.col("co2") < 0) | (F.col("pm2_5") < 0) | (F.col("o3") < 0)
    return distinct.groupBy("station_id").agg(
        F.sum(cp).alias("rows"),
        weighted(event_time("reading_time").isNull()).alias("bad_time"),
        weighted(_missing("co2")).alias("co2_missing"),
        weighted(_missing("pm2_5")).alias("pm25_missing"),
        weighted(_missing("o3")).alias("o3_missing"),
        weighted(F.coalesce(negative, F.lit(False))).alias("negative_values"),
        F.sum(cp - 1).alias("repeated_rows"),
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Every reading that occurs more than once, with its number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return row_copies(readings).filter(F.col("copies") > 1)


def registry_mismatches(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Attribute combinations sent by registered stations that differ from the registry.

    Combinations are counted first (partial aggregation), so the join sees one
    row per combination instead of one per reading.
    """
    combos = readings.filter(F.col("station_id").isNotNull()).groupBy(*STATION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"))
    reg = stations.select(
        "station_id", F.col("station_name").alias("r_name"), F.col("city").alias("r_city"),
        F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"))
    joined = combos.join(reg, "station_id")

    def differs(a, b):
        return ~F.col(a).eqNullSafe(F.col(b))

    out = joined.select(
        *STATION_KEYS,
        differs("station_name", "r_name").alias("name_differs"),
        differs("city", "r_city").alias("city_differs"),
        (differs("latitude", "r_lat") | differs("longitude", "r_lon")).alias("position_differs"),
        "rows",
    )
    return out.filter(F.col("name_differs") | F.col("city_differs") | F.col("position_differs"))


def unregistered_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids that send readings but are missing from the registry.

    Readings are aggregated per id before the anti-join, so only one row per
    id meets the registry.
    """
    per_id = readings.filter(F.col("station_id").isNotNull()).withColumn(
        "t", event_time("reading_time")).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
        F.count_distinct("city").alias("cities"),
    )
    return per_id.join(stations.select("station_id"), "station_id", "left_anti")


def late_arrivals(readings: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Readings that landed more than ``threshold_seconds`` after measurement.

    Measurement times are local wall clock at UTC-03:00; lateness is the
    landing tick minus the measurement instant.
    """
    t = event_time("reading_time")
    lateness = F.col("batch_id") - (F.unix_seconds(t) + F.lit(LOCAL_OFFSET_SECONDS))
    return readings.select(
        "file_name", "batch_id", "station_id", t.alias("event_time"),
        lateness.alias("lateness_seconds"),
    ).filter(F.col("lateness_seconds") > threshold_seconds)


def landing_latency_by_file(readings: DataFrame) -> DataFrame:
    """Per landing file: rows, timed rows and the spread of write latency in seconds."""
    t = event_time("reading_time")
    latency = F.unix_micros("file_time") / F.lit(1e6) - (
        F.unix_seconds(t) + F.lit(LOCAL_OFFSET_SECONDS)).cast("double")
    rows = readings.select("file_name", t.alias("t"), latency.alias("lat"))
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("t").alias("timed_rows"),
        F.min("lat").alias("min_latency"),
        F.max("lat").alias("max_latency"),
        F.avg("lat").alias("avg_latency"),
    )


def station_reporting_gaps(readings: DataFrame, min_gap_minutes: float = 30.0) -> DataFrame:
    """Gaps longer than ``min_gap_minutes`` between consecutive measurement times of a station.

    Distinct times are ordered within (station, day) windows, whose size is
    bounded by the seconds of a day however hot the station; gaps that span a
    midnight come from a second window over one row per station and day.
    """
    times = (
        timed_readings(readings).select("station_id", "t").distinct()
        .withColumn("day", F.to_date("t"))
    )
    within = times.withColumn(
        "prev", F.lag("t").over(Window.partitionBy("station_id", "day").orderBy("t"))
    ).select("station_id", F.col("prev").alias("gap_start"), F.col("t").alias("gap_end"))
    days = times.groupBy("station_id", "day").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    across = days.withColumn(
        "prev", F.lag("last").over(Window.partitionBy("station_id").orderBy("day"))
    ).select("station_id", F.col("prev").alias("gap_start"), F.col("first").alias("gap_end"))
    gaps = within.unionByName(across).filter(F.col("gap_start").isNotNull())
    minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60e6)
    return gaps.withColumn("gap_minutes", minutes).filter(
        F.col("gap_minutes") > F.lit(float(min_gap_minutes)))


def station_uptime_daily(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered station and day of the span: distinct active minutes and uptime share."""
    timed = timed_readings(readings)
    active = (
        timed.select("station_id", F.date_trunc("minute", "t").alias("minute")).distinct()
        .groupBy("station_id", F.to_date("minute").alias("day"))
        .agg(F.count(F.lit(1)).cast("int").alias("active_minutes"))
    )
    all_t = readings.select(event_time("reading_time").alias("t"))
    span = all_t.select(F.struct(F.to_date(F.min("t")).alias("lo"), F.to_date(F.max("t")).alias("hi"))).scalar()
    grid = stations.select("station_id", F.explode(F.sequence(span["lo"], span["hi"])).alias("day"))
    return grid.join(active, ["station_id", "day"], "left").select(
        "station_id", "day",
        F.coalesce("active_minutes", F.lit(0)).alias("active_minutes"),
        (F.coalesce("active_minutes", F.lit(0)) / F.lit(1440.0)).alias("uptime"),
    )


def silent_stations(readings: DataFrame, stations: DataFrame, quiet_hours: int = 6) -> DataFrame:
    """Registered stations with no measurement in the last ``quiet_hours`` of data."""
    all_t = readings.select("station_id", event_time("reading_time").alias("t"))
    cutoff = all_t.select(F.max("t")).scalar() - F.make_interval(hours=F.lit(quiet_hours))
    timed = all_t.filter(F.col("t").isNotNull() & F.col("station_id").isNotNull())
    last = timed.groupBy("station_id").agg(F.max("t").alias("last_time"))
    quiet = last.filter(F.col("last_time") > cutoff)
    return (
        stations.join(quiet.select("station_id"), "station_id", "left_anti")
        .join(last, "station_id", "left")
        .select("station_id", "station_name", "city", "last_time")
    )


LATEST_STATS = ["n", "s_co2", "c_co2", "s_pm", "c_pm", "s_o3", "c_o3"]


def latest_instant_stats(timed: DataFrame) -> DataFrame:
    """Per station: its greatest event time ``t`` and row count and sums at that instant.

    ``rank() == 1`` over each station's rows, newest first, lets Spark keep
    only the rows at each partition's newest instant before the shuffle (a
    partial window group limit), so the exchange carries a few rows per
    station and partition however hot the station is.
    """
    newest = Window.partitionBy("station_id").orderBy(F.col("t").desc())
    at_last = timed.withColumn("_rank", F.rank().over(newest)).filter(F.col("_rank") == 1)
    return at_last.groupBy("station_id").agg(
        F.max("t").alias("last_time"),
        F.count(F.lit(1)).alias("n"),
        F.sum("co2").alias("s_co2"), F.count("co2").alias("c_co2"),
        F.sum("pm2_5").alias("s_pm"), F.count("pm2_5").alias("c_pm"),
        F.sum("o3").alias("s_o3"), F.count("o3").alias("c_o3"),
    )


def merge_latest_stats(previous: DataFrame, fresh: DataFrame) -> DataFrame:
    """Combine two latest-instant tables: a newer instant wins, equal instants add up.

    Each station has at most one row on each side, so the window holds two rows.
    """
    both = previous.select("station_id", "last_time", *LATEST_STATS).unionByName(
        fresh.select("station_id", "last_time", *LATEST_STATS))
    newest = F.max("last_time").over(Window.partitionBy("station_id"))
    kept = both.withColumn("_newest", newest).filter(F.col("last_time") == F.col("_newest"))
    return kept.groupBy("station_id", "last_time").agg(*[F.sum(c).alias(c) for c in LATEST_STATS])


def latest_stats_view(stats: DataFrame) -> DataFrame:
    """Latest-instant statistics as rows: count and means of the rows at the last time."""
    def mean(s, c):
        return F.col(s) / F.when(F.col(c) > 0, F.col(c))

    return stats.select(
        "station_id", "last_time", F.col("n").cast("long").alias("rows_at_last"),
        mean("s_co2", "c_co2").alias("co2"), mean("s_pm", "c_pm").alias("pm2_5"),
        mean("s_o3", "c_o3").alias("o3"),
    )


def station_latest_reading(readings: DataFrame) -> DataFrame:
    """Each station's most recent measurement by measurement time, with the rows at that time."""
    return latest_stats_view(latest_instant_stats(timed_readings(readings)))


REPEATED_READINGS_SQL = f"""
SELECT {READINGS_SELECT_SQL}, count(*) AS copies FROM readings GROUP BY ALL HAVING count(*) > 1
"""

READING_QUALITY_BY_STATION_SQL = f"""
WITH r AS ({TIMED_SQL}),
d AS (SELECT station_id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (t, c_co2, c_pm, c_o3) FROM r) GROUP BY ALL)
SELECT r.station_id, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS bad_time,
       count(*) FILTER (WHERE c_co2 IS NULL) AS co2_missing,
       count(*) FILTER (WHERE c_pm IS NULL) AS pm25_missing,
       count(*) FILTER (WHERE c_o3 IS NULL) AS o3_missing,
       count(*) FILTER (WHERE c_co2 < 0 OR c_pm < 0 OR c_o3 < 0) AS negative_values,
       count(*) - any_value(d.n) AS repeated_rows
FROM r JOIN d ON r.station_id IS NOT DISTINCT FROM d.station_id
GROUP BY r.station_id
"""

REGISTRY_MISMATCHES_SQL = """
WITH c AS (SELECT station_id, station_name, city, latitude, longitude, count(*) AS rows
           FROM readings WHERE station_id IS NOT NULL GROUP BY ALL),
j AS (SELECT c.*, c.station_name IS DISTINCT FROM s.station_name AS name_differs,
             c.city IS DISTINCT FROM s.city AS city_differs,
             (c.latitude IS DISTINCT FROM s.latitude OR c.longitude IS DISTINCT FROM s.longitude) AS position_differs
      FROM c JOIN stations s USING (station_id))
SELECT station_id, station_name, city, latitude, longitude, name_differs, city_differs, position_differs, rows
FROM j WHERE name_differs OR city_differs OR position_differs
"""

UNREGISTERED_STATIONS_SQL = f"""
WITH r AS ({TIMED_SQL})
SELECT station_id, count(*) AS rows, min(t) AS first_time, max(t) AS last_time,
       count(DISTINCT city) AS cities
FROM r WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS ({TIMED_SQL})
SELECT file_name, batch_id, station_id, t AS event_time,
       batch_id - (CAST(epoch(t) AS BIGINT) + 10800) AS lateness_seconds
FROM r WHERE t IS NOT NULL AND batch_id - (CAST(epoch(t) AS BIGINT) + 10800) > 600
"""

LANDING_LATENCY_BY_FILE_SQL = f"""
WITH r AS (SELECT file_name, t, epoch_us(file_time) / 1e6 - (epoch(t) + 10800) AS lat FROM ({TIMED_SQL}))
SELECT file_name, count(*) AS rows, count(t) AS timed_rows, min(lat) AS min_latency,
       max(lat) AS max_latency, avg(lat) AS avg_latency
FROM r GROUP BY file_name
"""

STATION_REPORTING_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT station_id, t FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND station_id IS NOT NULL),
l AS (SELECT station_id, lag(t) OVER (PARTITION BY station_id ORDER BY t) AS gap_start, t AS gap_end FROM r)
SELECT station_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 60.0 AS gap_minutes
FROM l WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 1800
"""

STATION_UPTIME_DAILY_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL),
b AS (SELECT CAST(min(t) AS DATE) AS lo, CAST(max(t) AS DATE) AS hi FROM r),
g AS (SELECT s.station_id, CAST(x.day AS DATE) AS day FROM stations s, b,
      LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS day) x),
a AS (SELECT station_id, CAST(m AS DATE) AS day, count(*) AS n
      FROM (SELECT DISTINCT station_id, date_trunc('minute', t) AS m FROM r) GROUP BY ALL)
SELECT g.station_id, g.day, CAST(coalesce(a.n, 0) AS INTEGER) AS active_minutes, coalesce(a.n, 0) / 1440.0 AS uptime
FROM g LEFT JOIN a ON g.station_id = a.station_id AND g.day = a.day
"""

SILENT_STATIONS_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND station_id IS NOT NULL),
c AS (SELECT max(t) - INTERVAL 6 HOUR AS cutoff FROM ({TIMED_SQL})),
l AS (SELECT station_id, max(t) AS last_time FROM r GROUP BY 1)
SELECT s.station_id, s.station_name, s.city, l.last_time
FROM stations s LEFT JOIN l USING (station_id)
WHERE l.last_time IS NULL OR l.last_time <= (SELECT cutoff FROM c)
"""

STATION_LATEST_READING_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND station_id IS NOT NULL),
m AS (SELECT station_id, max(t) AS last_time FROM r GROUP BY 1)
SELECT m.station_id, m.last_time, count(*) AS rows_at_last, avg(c_co2) AS co2, avg(c_pm) AS pm2_5,
       avg(c_o3) AS o3
FROM r JOIN m ON r.station_id = m.station_id AND r.t = m.last_time
GROUP BY m.station_id, m.last_time
"""
