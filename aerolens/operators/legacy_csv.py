"""Parse raw CSV text lines from legacy gateways into typed readings.

Each landing file starts with a header naming its columns, and about one file
in ten uses its own column order, so fields are bound by the file's header
names, never by position. The header of every file is joined to its data
lines on ``file_name``; the header side holds one row per file, so AQE can
broadcast it once its size is known, and a file holding a third of all lines
is split by the skew-join handling rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.pollutants import nan_to_null
from aerolens.functions.timefmt import event_time

# Commas that separate fields: those followed by an even number of quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

TYPED_COLUMNS = [
    "file_name", "line_no", "reading_time", "station_id", "station_name", "city",
    "latitude", "longitude", "co2", "pm2_5", "o3",
]


def strip_line(line: Column) -> Column:
    """Remove a leading U+FEFF byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Split a CSV line at commas outside double quotes and unquote each field.

    Quotes around a field are removed and a doubled quote inside becomes one.
    """
    raw = F.split(text, FIELD_SEPARATOR, -1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def _text(record: Column, name: str) -> Column:
    return F.nullif(record[name], F.lit(""))


def _number(record: Column, name: str) -> Column:
    return nan_to_null(F.trim(record[name]).try_cast("double"))


def parse_landing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (typed readings, quarantined lines).

    Line 1 of each file is its header. Empty lines are skipped. A data line
    whose field count differs from its header's goes to quarantine with
    reason ``field_count``; a data line whose file has no header line goes
    there with reason ``no_header``.
    """
    return parse_lines(lines, F.col("line_no") == 1)


def parse_lines(lines: DataFrame, is_header: Column) -> tuple[DataFrame, DataFrame]:
    """Parse CSV text lines (``file_name``, ``line_no``, ``line``) bound by each file's header.

    ``is_header`` tells header lines from data lines; it may refer to
    ``_text``, the line without byte-order mark and carriage return.
    """
    clean = lines.withColumn("_text", strip_line(F.col("line")))
    headers = clean.filter(is_header).select(
        F.col("file_name").alias("_hfile"),
        F.transform(split_fields(F.col("_text")), lambda f: F.trim(f)).alias("_header"))
    data = clean.filter(~is_header & (F.col("_text") != "")).withColumn(
        "_fields", split_fields(F.col("_text")))
    joined = data.join(headers, data["file_name"] == headers["_hfile"], "left")
    no_header = F.col("_header").isNull()
    wrong_count = F.size("_fields") != F.size("_header")
    reason = F.when(no_header, F.lit("no_header")).when(wrong_count, F.lit("field_count"))
    tagged = joined.withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    rec = F.map_from_arrays(F.col("_header"), F.col("_fields"))
    good = tagged.filter(F.col("reason").isNull()).withColumn("_rec", rec)
    r = F.col("_rec")
    typed = good.select(
        "file_name", "line_no",
        event_time(r["timestamp"]).alias("reading_time"),
        _text(r, "station_id").alias("station_id"),
        _text(r, "station_name").alias("station_name"),
        _text(r, "city").alias("city"),
        _number(r, "latitude").alias("latitude"),
        _number(r, "longitude").alias("longitude"),
        _number(r, "CO2").alias("co2"),
        _number(r, "PM2_5").alias("pm2_5"),
        _number(r, "O3").alias("o3"),
    )
    return typed, quarantine
