"""Do both feeds report the same pollution? Pairs of readings and legacy gateway lines that lie close in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.functions.pollutants import nan_to_null
from aerolens.functions.timefmt import event_time
from aerolens.sources.storage import path_exists
from aerolens.streaming.jobs import VersionRetention, previous_version, write_version

NAMES = {"co2": "co2", "pm2_5": "pm25", "o3": "o3"}
PAIR_SCHEMA = "station_id string, reading_at timestamp, legacy_at timestamp, " + ", ".join(
    f"{feed}_{name} double" for name in NAMES.values() for feed in ("readings", "legacy"))


def _timed_rows(rows: DataFrame, feed: str, t: Column) -> DataFrame:
    """A feed's rows that can have partners, in the columns that both feeds share."""
    return rows.withColumn("t", t).filter("station_id is not null and t is not null").select(
        F.lit(feed).alias("feed"), "station_id", "t", *(nan_to_null(c).alias(n) for c, n in NAMES.items()))


def feed_pairs(rows: DataFrame, minutes: int = 5) -> DataFrame:
    """Pair every reading with the legacy rows of its station within ``minutes`` of it.

    ``rows`` holds both feeds; pairs of two ``known`` rows were found before and are left out.
    """
    # A time slot in the key spreads a busy station, and each row is compared with few others.
    width = 2 * 60 * minutes
    slots = F.array_distinct(F.array(*(F.floor((F.unix_seconds("t") + d) / width) for d in (-width // 2, width // 2))))

    def side(feed: str, at: str, slot: Column) -> DataFrame:
        return rows.filter(F.col("feed") == feed).select(
            "station_id", slot.alias("slot"), F.col("t").alias(at), F.col("known").alias(f"{feed}_known"),
            *(F.col(n).alias(f"{feed}_{n}") for n in NAMES.values()))

    left = side("readings", "reading_at", F.floor(F.unix_seconds("t") / width))
    near = F.expr(f"reading_at >= legacy_at - interval {minutes} minutes and reading_at <= legacy_at + interval {minutes} minutes")
    return left.join(side("legacy", "legacy_at", F.explode(slots)), ["station_id", "slot"]).filter(
        near & ~(F.col("readings_known") & F.col("legacy_known"))).select(
        "station_id", "reading_at", "legacy_at", *(f"{feed}_{n}" for n in NAMES.values() for feed in ("readings", "legacy")))


def start_cross_check(readings: DataFrame, legacy: DataFrame, output_root: str, checkpoint: str, minutes: int = 5,
                      delay: str = "24 hours", available_now: bool = True, keep_versions: int | None = 3) -> StreamingQuery:
    """Append every pair once to a table below ``output_root``, also across restarts.

    ``readings`` and ``legacy`` (typed lines, ``reading_time`` a timestamp) are
    streams whose rows may be late by ``delay``, counted from the newest time
    that both feeds had reached before; later ones are dropped. Every micro-batch
    stores its rows with the remembered ones that can still get a partner, and
    pairs them there. A replayed micro-batch overwrites its own output.
    """
    rows = _timed_rows(readings, "readings", event_time("reading_time")).unionByName(
        _timed_rows(legacy, "legacy", F.col("reading_time")))
    retention = VersionRetention(f"{output_root}/recent", keep_versions)

    def append_pairs(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = previous_version(spark, f"{output_root}/recent", epoch)
        recent = batch.withColumn("known", F.lit(False))
        if known is not None:
            reached = known.groupBy("feed").agg(F.max("t").alias("t")).select(
                F.when(F.count("*") == 2, F.min("t") - F.expr(f"interval {delay}"))).scalar()
            recent = recent.filter(F.coalesce(F.col("t") > reached, F.lit(True))).unionByName(
                known.withColumn("known", F.lit(True))
                .filter(F.coalesce(F.col("t") > reached - F.expr(f"interval {minutes} minutes"), F.lit(True))))
        write_version(recent, f"{output_root}/recent", epoch)
        stored = spark.read.schema(recent.schema).parquet(f"{output_root}/recent/version={epoch}")
        write_version(feed_pairs(stored, minutes), f"{output_root}/pairs", epoch)
        retention.wrote(spark, epoch)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_pairs)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_cross_check(spark: SparkSession, output_root: str) -> DataFrame:
    """Per station and day of the legacy row: the pairs so far, and both feeds' means where both have a value."""
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(f"{output_root}/pairs") if path_exists(spark, f"{output_root}/pairs") \
        else spark.createDataFrame([], PAIR_SCHEMA)

    def mean(feed: str, name: str):
        both = F.col(f"readings_{name}").isNotNull() & F.col(f"legacy_{name}").isNotNull()
        return F.avg(F.when(both, F.col(f"{feed}_{name}"))).alias(f"{feed}_{name}")

    return pairs.groupBy("station_id", F.to_date("legacy_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), *(mean(feed, n) for n in NAMES.values() for feed in ("readings", "legacy")))


# Reference SQL (DuckDB) over readings and the typed legacy rows, as the view legacy.
FEED_CROSS_CHECK_SQL = """
WITH r AS (SELECT station_id, try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS t,
                  CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
                  CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3 FROM readings)
SELECT l.station_id, CAST(l.reading_time AS DATE) AS day, count(*) AS pairs,
       avg(r.co2) FILTER (l.co2 IS NOT NULL), avg(l.co2) FILTER (r.co2 IS NOT NULL),
       avg(r.pm2_5) FILTER (l.pm2_5 IS NOT NULL), avg(l.pm2_5) FILTER (r.pm2_5 IS NOT NULL),
       avg(r.o3) FILTER (l.o3 IS NOT NULL), avg(l.o3) FILTER (r.o3 IS NOT NULL)
FROM legacy l JOIN r ON r.station_id = l.station_id AND r.t BETWEEN l.reading_time - INTERVAL 5 MINUTE AND l.reading_time + INTERVAL 5 MINUTE
GROUP BY l.station_id, day
"""
