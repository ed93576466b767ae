"""Alert notifications: one when a station enters alert and one when it leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.operators.snapshots import is_alert, mean_aggregates
from aerolens.streaming.jobs import VersionRetention, previous_version, timed_stream, write_version

NOTIFICATION_SCHEMA = ("station_id string, window struct<start:timestamp,end:timestamp>, event string, "
                       "avg_CO2 double, avg_PM2_5 double, avg_O3 double")


def start_alert_notifications(stream: DataFrame, output_root: str, checkpoint: str, size: str = "1 minute",
                              available_now: bool = True, keep_versions: int | None = 3) -> StreamingQuery:
    """Append a ``raised`` or ``cleared`` event whenever a station's closed windows change state.

    A station is not in alert before its first window. Windows close in time
    order, so each micro-batch only needs the state after the one before it:
    a table with one row per station, written as one version per micro-batch.
    A replayed micro-batch rewrites its own events and state, so no event is
    lost or repeated across restarts.
    """
    windows = (timed_stream(stream.filter(F.col("station_id").isNotNull()))
               .groupBy(F.window("t", size), "station_id").agg(*mean_aggregates()))
    states = f"{output_root}/states"
    retention = VersionRetention(states, keep_versions)
    in_order = Window.partitionBy("station_id").orderBy("window.start")

    def notify(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        closed = batch.withColumn("in_alert", is_alert()).persist()
        state = closed.groupBy("station_id").agg(F.max_by("in_alert", "window.start").alias("in_alert"))
        before = previous_version(spark, states, epoch)
        if before is None:
            known = closed.withColumn("was", F.lit(False))
        else:
            known = closed.join(before.withColumnRenamed("in_alert", "was"), "station_id", "left")
            state = state.unionByName(before.join(state, "station_id", "left_anti"))
        was = F.coalesce(F.lag("in_alert").over(in_order), F.col("was"), F.lit(False))
        events = known.withColumn("was", was).filter(F.col("in_alert") != F.col("was")).select(
            "station_id", "window", F.when(F.col("in_alert"), "raised").otherwise("cleared").alias("event"),
            "avg_CO2", "avg_PM2_5", "avg_O3")
        write_version(events, f"{output_root}/events", epoch)
        write_version(state, states, epoch)
        closed.unpersist()
        retention.wrote(spark, epoch)

    writer = windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(notify)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alert_notifications(spark: SparkSession, output_root: str) -> DataFrame:
    """All events written so far; fails if the job never ran a micro-batch."""
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(f"{output_root}/events").drop("version")


# Reference SQL (DuckDB) for the drained job: state changes between a station's closed windows.
STREAM_ALERT_NOTIFICATIONS_SQL = """
WITH r AS (SELECT *, try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') AS t, time_bucket(INTERVAL 1 MINUTE, t) AS ws
           FROM readings),
w AS (SELECT station_id, ws,
             avg(CASE WHEN isnan(co2) THEN NULL ELSE co2 END) AS avg_CO2,
             avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS avg_PM2_5,
             avg(CASE WHEN isnan(o3) THEN NULL ELSE o3 END) AS avg_O3
      FROM r WHERE t IS NOT NULL AND station_id IS NOT NULL GROUP BY station_id, ws
      HAVING ws + INTERVAL 1 MINUTE <= (SELECT max(t) FROM r WHERE station_id IS NOT NULL) - INTERVAL 1 MINUTE),
a AS (SELECT *, coalesce(avg_PM2_5 > 50, false) OR coalesce(avg_CO2 > 450, false) OR coalesce(avg_O3 > 80, false) AS alert FROM w),
c AS (SELECT *, lag(alert, 1, false) OVER (PARTITION BY station_id ORDER BY ws) AS was FROM a)
SELECT station_id, struct_pack(start := ws, "end" := ws + INTERVAL 1 MINUTE) AS window,
       CASE WHEN alert THEN 'raised' ELSE 'cleared' END AS event, avg_CO2, avg_PM2_5, avg_O3
FROM c WHERE alert <> was
"""
