"""Hourly and daily series on measurement time.

Every operator first folds readings into one row per station (or city) and
clock hour or day with a partial/final aggregation. Windows then run over
those folded rows, partitioned by station: a partition holds one row per hour
of the span, never one row per reading, so a station that sends a third of
all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.aqi import who_compliance
from aerolens.functions.goals import GOALS, goal_progress, goal_status, goals_frame
from aerolens.functions.numeric import round_tenths
from aerolens.functions.timefmt import hour_label, iso_label, local_to_instant_seconds, utc_clock
from aerolens.operators.cleaning import timed_readings



def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def _hour(t: str = "t"):
    return F.date_trunc("hour", F.col(t))


def _means(prefix: str = "avg_", names=(("co2", "co2"), ("pm25", "pm2_5"), ("o3", "o3"))):
    return [F.avg(src).alias(f"{prefix}{dst}") for dst, src in names]


def hourly_station_averages(readings: DataFrame) -> DataFrame:
    """Per station and clock hour of measurement: reading count and pollutant means."""
    return (
        timed_readings(readings)
        .groupBy("station_id", _hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), *_means())
    )


def hourly_mean_revisions(readings: DataFrame, publish_minutes: int = 10) -> DataFrame:
    """Hourly station means that changed after publication, because readings landed late.

    An hour is published ``publish_minutes`` after it ends; readings of later
    landing batches are late. Returns each station and hour with any: readings
    and mean PM2.5 as first published, and with all readings.
    """
    published = local_to_instant_seconds(_hour()) + 3600 + publish_minutes * 60
    on_time = ~F.coalesce(F.col("batch_id") > published, F.lit(False))
    return (timed_readings(readings).withColumn("on_time", on_time)
            .groupBy("station_id", _hour().alias("hour"))
            .agg(F.count_if("on_time").alias("first_readings"), F.avg(F.when(F.col("on_time"), F.col("pm2_5"))).alias("first_pm25"),
                 F.count(F.lit(1)).alias("final_readings"), F.avg("pm2_5").alias("final_pm25"))
            .filter("final_readings > first_readings"))


def station_daily_summary(readings: DataFrame) -> DataFrame:
    """Per station and day: reading count and mean, minimum and maximum of each pollutant."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for name, src in (("co2", "co2"), ("pm25", "pm2_5"), ("o3", "o3")):
        aggs += [F.avg(src).alias(f"avg_{name}"), F.min(src).alias(f"min_{name}"),
                 F.max(src).alias(f"max_{name}")]
    return timed_readings(readings).groupBy("station_id", F.to_date("t").alias("day")).agg(*aggs)


def hourly_history(readings: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Network means of the last ``hours`` clock hours ending with the hour of ``as_of``.

    ``as_of`` defaults to the newest valid measurement time; later readings
    are ignored. Exactly ``hours`` rows, oldest first; empty hours give nulls.
    The hour grid is a fixed-size generated table, broadcast to the aggregate.
    """
    timed = timed_readings(readings, need_station=False)
    spark = readings.sparkSession
    if as_of is None:
        stop = timed.select(F.max("t")).scalar()
    elif isinstance(as_of, str):
        stop = F.lit(as_of).cast("timestamp")
    else:
        stop = F.lit(utc_clock(as_of)).cast("timestamp")
    last_hour = F.date_trunc("hour", stop)
    grid = spark.range(hours).select(
        (last_hour - F.make_interval(hours=F.lit(hours - 1) - F.col("id").cast("int"))).alias("hour"))
    first_hour = last_hour - F.make_interval(hours=F.lit(hours - 1))
    window_rows = timed.filter((F.col("t") >= first_hour) & (F.col("t") <= stop))
    hourly = window_rows.groupBy(_hour().alias("hour")).agg(
        F.avg("pm2_5").alias("pm"), F.avg("co2").alias("co"), F.avg("o3").alias("oz"))
    joined = grid.join(F.broadcast(hourly), "hour", "left")
    return joined.orderBy("hour").select(
        hour_label("hour").alias("timestamp"),
        iso_label("hour").alias("full_timestamp"),
        round_tenths("pm").alias("avg_pm25"),
        round_tenths("co").alias("avg_co2"),
        round_tenths("oz").alias("avg_o3"),
    )


def hourly_city_history(readings: DataFrame) -> DataFrame:
    """Hour-by-hour means per city over the whole measured span, empty hours as nulls.

    The grid is cities (a small set) times hours of the span, generated with
    ``explode(sequence(...))`` rather than a cross join.
    """
    timed = timed_readings(readings, need_station=False, need_city=True)
    hourly = timed.groupBy("city", _hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), *_means(names=(("pm25", "pm2_5"), ("co2", "co2"), ("o3", "o3"))))
    span = timed.select(F.struct(F.min(_hour()).alias("lo"), F.max(_hour()).alias("hi"))).scalar()
    grid = timed.select("city").distinct().select(
        "city", F.explode(F.sequence(span["lo"], span["hi"], _one_hour())).alias("hour"))
    return grid.join(hourly, ["city", "hour"], "left").select(
        "city", "hour", F.coalesce("readings", F.lit(0)).alias("readings"),
        "avg_pm25", "avg_co2", "avg_o3")


def rolling_24h_station_pm25(readings: DataFrame, guideline: float = 15.0) -> DataFrame:
    """Trailing 24-hour mean PM2.5 per station at each hour it reported."""
    hourly = timed_readings(readings).groupBy("station_id", _hour().alias("hour")).agg(
        F.sum("pm2_5").alias("s"), F.count("pm2_5").alias("c"))
    w = (Window.partitionBy("station_id").orderBy(F.unix_seconds("hour"))
         .rangeBetween(-23 * 3600, 0))
    total, count = F.sum("s").over(w), F.sum("c").over(w)
    mean = F.when(count > 0, total / count)
    return hourly.select(
        "station_id", "hour", mean.alias("mean_24h"), count.alias("values"),
    ).withColumn("above_guideline", F.col("mean_24h") > F.lit(guideline))


def _hourly_pm25(readings: DataFrame) -> DataFrame:
    return timed_readings(readings).groupBy("station_id", _hour().alias("hour")).agg(
        F.avg("pm2_5").alias("pm25"), F.count(F.lit(1)).alias("rows"))


def missing_hour_interpolation(readings: DataFrame) -> DataFrame:
    """Complete hourly PM2.5 series per station, empty hours filled by linear interpolation."""
    means = _hourly_pm25(readings).filter(F.col("pm25").isNotNull())
    w = Window.partitionBy("station_id").orderBy("hour")
    steps = means.select(
        "station_id", F.col("hour").alias("known"), "pm25",
        F.lead("hour").over(w).alias("next_known"), F.lead("pm25").over(w).alias("next_pm25"))
    # Every known hour also makes the empty hours up to the next one.
    last = F.coalesce(F.col("next_known") - _one_hour(), F.col("known"))
    series = steps.withColumn("hour", F.explode(F.sequence("known", last, _one_hour())))
    filled = F.col("hour") > F.col("known")
    passed, gap = ((F.unix_seconds(c) - F.unix_seconds("known")).cast("double") for c in ("hour", "next_known"))
    between = F.col("pm25") + (F.col("next_pm25") - F.col("pm25")) * passed / gap
    return series.select("station_id", "hour", F.when(filled, between).otherwise(F.col("pm25")).alias("pm25"),
                         filled.alias("filled"))


def alert_episodes(readings: DataFrame, limit: float = 50.0) -> DataFrame:
    """Maximal runs of consecutive clock hours whose station mean PM2.5 is above the limit.

    Gaps and islands: hour index minus row number is constant within a run.
    """
    hot = _hourly_pm25(readings).filter(F.col("pm25") > F.lit(limit))
    w = Window.partitionBy("station_id").orderBy("hour")
    islands = hot.withColumn(
        "grp", F.unix_seconds("hour") / 3600 - F.row_number().over(w))
    return islands.groupBy("station_id", "grp").agg(
        F.min("hour").alias("start"),
        (F.max("hour") + _one_hour()).alias("end"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.max("pm25").alias("peak_pm25"),
    ).drop("grp")


def exceedance_hours_by_station(readings: DataFrame) -> DataFrame:
    """Per station and day: hours with data and hours whose mean breached each limit."""
    hourly = timed_readings(readings).groupBy("station_id", _hour().alias("hour")).agg(*_means())

    def over(c, limit):
        return F.sum(F.when(F.col(c) > F.lit(limit), 1).otherwise(0)).cast("int")

    return hourly.groupBy("station_id", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours_with_data"),
        over("avg_pm25", 50.0).alias("pm25_hours"),
        over("avg_co2", 450.0).alias("co2_hours"),
        over("avg_o3", 80.0).alias("o3_hours"),
    )


def daily_city_compliance(readings: DataFrame, guideline: float = 15.0) -> DataFrame:
    """Per city and day: unweighted mean of station day means and WHO compliance.

    A station counts in every city it reported that day, with its day mean
    over all its rows of that day.
    """
    timed = timed_readings(readings, need_city=True).withColumn("day", F.to_date("t"))
    station_day = timed.groupBy("station_id", "day").agg(F.avg("pm2_5").alias("m"))
    membership = timed.select("city", "station_id", "day").distinct()
    per_city = membership.join(station_day, ["station_id", "day"]).groupBy("city", "day").agg(
        F.count("m").alias("stations"), F.avg("m").alias("avg_pm25"))
    return per_city.withColumn("who_compliance", who_compliance("avg_pm25", guideline))


def daily_environmental_goals(readings: DataFrame, goals=GOALS) -> DataFrame:
    """Goal progress per calendar day and pollutant from daily station means."""
    station_day = timed_readings(readings).groupBy("station_id", F.to_date("t").alias("day")).agg(
        F.avg("pm2_5").alias("pm25"), F.avg("co2").alias("co2"), F.avg("o3").alias("o3"))
    daily = station_day.groupBy("day").agg(
        F.avg("pm25").alias("pm25"), F.avg("co2").alias("co2"), F.avg("o3").alias("o3"))
    long = daily.unpivot(["day"], ["pm25", "co2", "o3"], "pollutant", "current")
    table = F.broadcast(goals_frame(readings.sparkSession, goals))
    cur = F.col("current")
    return long.join(table, "pollutant").select(
        "day", "pollutant", cur.alias("current"), "target",
        goal_progress(cur, F.col("ceiling"), F.col("span")).alias("progress"),
        goal_status(cur, F.col("ceiling"), F.col("within"), F.col("beyond")).alias("status"),
    )


# Reference SQL (DuckDB): valid measurement times and clean pollutant values.
TIMED_SQL = """
SELECT *, try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS t,
       CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS c_co2,
       CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS c_pm,
       CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS c_o3
FROM readings
"""

HOURLY_STATION_AVERAGES_SQL = f"""
WITH r AS ({TIMED_SQL})
SELECT station_id, date_trunc('hour', t) AS hour, count(*) AS readings,
       avg(c_co2) AS avg_co2, avg(c_pm) AS avg_pm25, avg(c_o3) AS avg_o3
FROM r WHERE t IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL
"""

HOURLY_MEAN_REVISIONS_SQL = f"""
WITH r AS ({TIMED_SQL}),
h AS (SELECT *, date_trunc('hour', t) AS hour, batch_id <= epoch(date_trunc('hour', t)) + 15000 AS on_time
      FROM r WHERE t IS NOT NULL AND station_id IS NOT NULL)
SELECT station_id, hour, count(*) FILTER (on_time) AS first_readings, avg(c_pm) FILTER (on_time) AS first_pm25,
       count(*) AS final_readings, avg(c_pm) AS final_pm25
FROM h GROUP BY station_id, hour HAVING NOT bool_and(on_time)
"""

STATION_DAILY_SUMMARY_SQL = f"""
WITH r AS ({TIMED_SQL})
SELECT station_id, CAST(t AS DATE) AS day, count(*) AS readings,
       avg(c_co2) AS avg_co2, min(c_co2) AS min_co2, max(c_co2) AS max_co2,
       avg(c_pm) AS avg_pm25, min(c_pm) AS min_pm25, max(c_pm) AS max_pm25,
       avg(c_o3) AS avg_o3, min(c_o3) AS min_o3, max(c_o3) AS max_o3
FROM r WHERE t IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL
"""

HOURLY_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL),
a AS (SELECT max(t) AS as_of FROM r),
g AS (SELECT date_trunc('hour', as_of) - INTERVAL (23 - i) HOUR AS hour
      FROM a, range(24) AS x(i)),
h AS (SELECT date_trunc('hour', t) AS hour, avg(c_pm) AS pm, avg(c_co2) AS co, avg(c_o3) AS oz
      FROM r, a WHERE t >= date_trunc('hour', as_of) - INTERVAL 23 HOUR AND t <= as_of GROUP BY 1)
SELECT strftime(g.hour, '%H:%M') AS timestamp, strftime(g.hour, '%Y-%m-%dT%H:%M:%S') AS full_timestamp,
       floor(pm * 10 + 0.5) / 10 AS avg_pm25, floor(co * 10 + 0.5) / 10 AS avg_co2,
       floor(oz * 10 + 0.5) / 10 AS avg_o3
FROM g LEFT JOIN h USING (hour) ORDER BY g.hour
"""

HOURLY_CITY_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND city IS NOT NULL),
b AS (SELECT date_trunc('hour', min(t)) AS lo, date_trunc('hour', max(t)) AS hi FROM r),
g AS (SELECT c.city, x.hour FROM (SELECT DISTINCT city FROM r) c, b,
      LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS hour) x),
h AS (SELECT city, date_trunc('hour', t) AS hour, count(*) AS readings, avg(c_pm) AS avg_pm25,
             avg(c_co2) AS avg_co2, avg(c_o3) AS avg_o3 FROM r GROUP BY ALL)
SELECT g.city, g.hour, coalesce(h.readings, 0) AS readings, h.avg_pm25, h.avg_co2, h.avg_o3
FROM g LEFT JOIN h ON g.city = h.city AND g.hour = h.hour
"""

ROLLING_24H_STATION_PM25_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND station_id IS NOT NULL),
h AS (SELECT station_id, date_trunc('hour', t) AS hour, sum(c_pm) AS s, count(c_pm) AS c FROM r GROUP BY ALL),
w AS (SELECT station_id, hour,
             sum(s) OVER win AS ts, sum(c) OVER win AS tc FROM h
      WINDOW win AS (PARTITION BY station_id ORDER BY hour
                     RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW))
SELECT station_id, hour, CASE WHEN tc > 0 THEN ts / tc END AS mean_24h, CAST(tc AS BIGINT) AS "values",
       CASE WHEN tc > 0 THEN ts / tc END > 15 AS above_guideline
FROM w
"""

MISSING_HOUR_INTERPOLATION_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND station_id IS NOT NULL),
m AS (SELECT station_id, date_trunc('hour', t) AS hour, avg(c_pm) AS pm25 FROM r GROUP BY ALL
      HAVING avg(c_pm) IS NOT NULL),
s AS (SELECT station_id, min(hour) AS lo, max(hour) AS hi FROM m GROUP BY 1),
g AS (SELECT s.station_id, x.hour FROM s,
      LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 HOUR)) AS hour) x),
j AS (SELECT g.station_id, g.hour, m.pm25 FROM g LEFT JOIN m USING (station_id, hour)),
n AS (SELECT *, epoch(hour) AS h,
         last_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
         last_value(CASE WHEN pm25 IS NOT NULL THEN epoch(hour) END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ha,
         first_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b,
         first_value(CASE WHEN pm25 IS NOT NULL THEN epoch(hour) END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS hb
      FROM j)
SELECT station_id, hour, coalesce(pm25, a + (b - a) * (h - ha) / (hb - ha)) AS pm25, pm25 IS NULL AS filled
FROM n
"""

ALERT_EPISODES_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND station_id IS NOT NULL),
m AS (SELECT station_id, date_trunc('hour', t) AS hour, avg(c_pm) AS pm25 FROM r GROUP BY ALL),
hot AS (SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY station_id ORDER BY hour) AS grp
        FROM m WHERE pm25 > 50)
SELECT station_id, min(hour) AS start, max(hour) + INTERVAL 1 HOUR AS "end",
       CAST(count(*) AS INTEGER) AS hours, max(pm25) AS peak_pm25
FROM hot GROUP BY station_id, grp
"""

EXCEEDANCE_HOURS_BY_STATION_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND station_id IS NOT NULL),
m AS (SELECT station_id, date_trunc('hour', t) AS hour, avg(c_pm) AS pm, avg(c_co2) AS co,
             avg(c_o3) AS oz FROM r GROUP BY ALL)
SELECT station_id, CAST(hour AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours_with_data,
       CAST(count(*) FILTER (WHERE pm > 50) AS INTEGER) AS pm25_hours,
       CAST(count(*) FILTER (WHERE co > 450) AS INTEGER) AS co2_hours,
       CAST(count(*) FILTER (WHERE oz > 80) AS INTEGER) AS o3_hours
FROM m GROUP BY ALL
"""

DAILY_CITY_COMPLIANCE_SQL = f"""
WITH r AS (SELECT *, CAST(t AS DATE) AS day FROM ({TIMED_SQL})
           WHERE t IS NOT NULL AND station_id IS NOT NULL AND city IS NOT NULL),
sd AS (SELECT station_id, day, avg(c_pm) AS m FROM r GROUP BY ALL),
mem AS (SELECT DISTINCT city, station_id, day FROM r),
c AS (SELECT city, day, count(m) AS stations, avg(m) AS avg_pm25
      FROM mem JOIN sd USING (station_id, day) GROUP BY ALL)
SELECT *, CASE WHEN avg_pm25 IS NULL THEN NULL WHEN avg_pm25 <= 15 THEN 'Sim' ELSE 'Não' END AS who_compliance
FROM c
"""

DAILY_ENVIRONMENTAL_GOALS_SQL = f"""
WITH r AS (SELECT *, CAST(t AS DATE) AS day FROM ({TIMED_SQL})
           WHERE t IS NOT NULL AND station_id IS NOT NULL),
sd AS (SELECT station_id, day, avg(c_pm) AS pm25, avg(c_co2) AS co2, avg(c_o3) AS o3 FROM r GROUP BY ALL),
d AS (SELECT day, avg(pm25) AS pm25, avg(co2) AS co2, avg(o3) AS o3 FROM sd GROUP BY day),
g(pollutant, target, ceiling, span, within, beyond) AS (VALUES
   ('pm25', 15, 15.0, 15.0, 'achieved', 'in_progress'),
   ('co2', 350, 450.0, 100.0, 'in_progress', 'critical'),
   ('o3', 60, 60.0, 60.0, 'achieved', 'in_progress')),
v AS (SELECT d.day, g.*, CASE g.pollutant WHEN 'pm25' THEN d.pm25 WHEN 'co2' THEN d.co2 ELSE d.o3 END AS current
      FROM d, g)
SELECT day, pollutant, current, CAST(target AS INTEGER) AS target,
       CASE WHEN current IS NULL THEN NULL ELSE least(greatest((ceiling - current) / span * 100, 0), 100) END AS progress,
       CASE WHEN current IS NULL THEN NULL WHEN current <= ceiling THEN within ELSE beyond END AS status
FROM v
"""


def pollutant_correlation_by_city(readings: DataFrame) -> DataFrame:
    """Per city and day: Pearson correlation of PM2.5 with CO2 and with O3 over raw readings.

    ``corr`` is a mergeable moment aggregate, so a city holding a third of the
    rows is combined partition by partition like any other. Null when fewer
    than two complete pairs or no variance.
    """
    timed = timed_readings(readings, need_station=False, need_city=True)
    return timed.groupBy("city", F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.corr("pm2_5", "co2").alias("pm25_co2"),
        F.corr("pm2_5", "o3").alias("pm25_o3"),
    )


POLLUTANT_CORRELATION_BY_CITY_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND city IS NOT NULL)
SELECT city, CAST(t AS DATE) AS day, count(*) AS readings,
       corr(c_pm, c_co2) AS pm25_co2, corr(c_pm, c_o3) AS pm25_o3
FROM r GROUP BY ALL
"""


def diurnal_profile(readings: DataFrame) -> DataFrame:
    """Per city and hour of day (0-23): reading count and mean of each pollutant.

    The daily cycle of each city, measured rather than assumed. One partial
    aggregation; at most 24 rows per city.
    """
    timed = timed_readings(readings, need_station=False, need_city=True)
    return timed.groupBy("city", F.hour("t").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), *_means(names=(("pm25", "pm2_5"), ("co2", "co2"), ("o3", "o3"))))


DIURNAL_PROFILE_SQL = f"""
WITH r AS (SELECT * FROM ({TIMED_SQL}) WHERE t IS NOT NULL AND city IS NOT NULL)
SELECT city, CAST(hour(t) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(c_pm) AS avg_pm25, avg(c_co2) AS avg_co2, avg(c_o3) AS avg_o3
FROM r GROUP BY ALL
"""
