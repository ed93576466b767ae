"""Readers for the landed tables.

Every reader takes the folder that holds the tables; nothing here names a
particular location. Tables are Parquet, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.schema import (
    LANDING_LINES_SCHEMA, READINGS_COLUMNS, READINGS_SCHEMA, STATIONS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sensor readings: one row per reading as the gateway wrote it.

    Columns come back in the order of ``READINGS_COLUMNS`` (station keys
    together), which every row-preserving operator keeps.
    """
    df = spark.read.schema(READINGS_SCHEMA).parquet(table_path(data_dir, "readings"))
    return df.select(*READINGS_COLUMNS)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry: one row per registered station."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(table_path(data_dir, "stations"))


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text lines from legacy gateways."""
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(table_path(data_dir, "landing_lines"))
