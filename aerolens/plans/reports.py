"""Report exports of the latest snapshot: CSV with a byte-order mark, or JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.timefmt import report_label, utc_clock
from aerolens.operators.snapshots import latest_station_rows
from aerolens.schema import STATION_KEYS

REPORT_COLUMNS = [
    *STATION_KEYS, "avg_CO2", "avg_PM2_5", "avg_O3", "processing_time", "data_relatorio", "sistema",
]
REPORT_DDL = (
    "station_id string, station_name string, city string, latitude double, longitude double, "
    "avg_CO2 double, avg_PM2_5 double, avg_O3 double, processing_time timestamp, "
    "data_relatorio string, sistema string"
)
DEFAULT_SYSTEM = "Sistema de Monitoramento da Qualidade do Ar"
# Microsecond timestamps so a CSV round trip returns the exact instant.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
BOM = "﻿"
# Blanks around names stay, and an empty text differs from null (which is written as nothing).
CSV_OPTIONS = {
    "header": "true", "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def annotate_report(df: DataFrame, system: str = DEFAULT_SYSTEM, at=None) -> DataFrame:
    """Add ``data_relatorio`` (report time as text) and ``sistema`` (a constant label)."""
    clock = utc_clock(at)
    return df.withColumns({
        "data_relatorio": report_label(F.lit(clock).cast("timestamp")),
        "sistema": F.lit(system),
    })


def report_rows(readings: DataFrame, at=None, system: str = DEFAULT_SYSTEM,
                report_time=None) -> DataFrame:
    """Latest snapshot station means with the run clock, report time text and system label.

    ``at`` is the run's clock (``processing_time``); ``report_time``, shown as
    ``data_relatorio`` text, defaults to the same instant.
    """
    clock = utc_clock(at)
    stamp = F.lit(clock).cast("timestamp")
    shown = F.lit(utc_clock(report_time) if report_time else clock).cast("timestamp")
    return latest_station_rows(readings).select(
        *STATION_KEYS, "avg_CO2", "avg_PM2_5", "avg_O3",
        stamp.alias("processing_time"),
        report_label(shown).alias("data_relatorio"),
        F.lit(system).alias("sistema"),
    )


def write_csv_report(rows: DataFrame, path: str, single_file: bool = False,
                     bom: bool = True) -> DataFrame:
    """Write UTF-8 CSV with a header, by default starting with EF BB BF; return the rows read back.

    The mark is carried by the first header name, so every part file starts
    with it (spreadsheet tools then detect UTF-8); Spark's CSV reader drops it
    again on read.
    """
    first = rows.columns[0]
    out = rows.withColumnRenamed(first, BOM + first) if bom else rows
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return rows.sparkSession.read.schema(REPORT_DDL).options(**CSV_READ_OPTIONS).csv(path)


def write_json_report(rows: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write JSON lines, one object per row with null fields kept; return the rows read back."""
    out = rows.coalesce(1) if single_file else rows
    (out.write.mode("overwrite").option("ignoreNullFields", False)
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))
    return rows.sparkSession.read.schema(REPORT_DDL).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def export_report(readings: DataFrame, path: str, fmt: str = "csv", at=None,
                  system: str = DEFAULT_SYSTEM, single_file: bool = False,
                  report_time=None) -> DataFrame:
    """Export the latest snapshot report; any format other than exactly ``json`` gives CSV."""
    rows = report_rows(readings, at, system, report_time)
    if fmt == "json":
        return write_json_report(rows, path, single_file)
    return write_csv_report(rows, path, single_file)
