"""Serialize small results as JSON the way the dashboard consumes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_records(df: DataFrame, column: str = "json") -> DataFrame:
    """One JSON object per row, nested structs (such as ``aqi``) kept nested, nulls written."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias(column))


def json_keyed(df: DataFrame, key: str, column: str = "payload") -> DataFrame:
    """Fold a small result into one JSON object keyed by ``key``; members hold the other columns.

    The fold is one group, so use it on bounded results (cities, ranking
    sides, pollutants), never on per-reading data. Null keys are left out.
    """
    members = [c for c in df.columns if c != key]
    folded = df.filter(F.col(key).isNotNull()).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.struct(*members)))).alias("m"))
    return folded.select(F.coalesce(F.to_json("m", JSON_OPTIONS), F.lit("{}")).alias(column))


def json_grouped(df: DataFrame, key: str, order_by: str, column: str = "payload") -> DataFrame:
    """Fold a small result into one JSON object mapping each ``key`` to a list of its rows.

    Lists are ordered by ``order_by`` (the ranking's ``position``), giving
    payloads such as ``{"best": [...], "worst": [...]}``. Like ``json_keyed``,
    use it on bounded results only.
    """
    members = [c for c in df.columns if c != key]
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("_o"), F.struct(*members).alias("_v"))))
        .alias("_rows"))
    entries = per_key.select(F.struct(F.col(key), F.transform("_rows", lambda r: r["_v"])).alias("e"))
    folded = entries.agg(F.map_from_entries(F.collect_list("e")).alias("m"))
    return folded.select(F.coalesce(F.to_json("m", JSON_OPTIONS), F.lit("{}")).alias(column))
