"""Row filters on readings or station rows."""

from __future__ import annotations

from aerolens.schema import READINGS_SELECT_SQL

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of the city filter that turn it off.
ALL_CITIES = ("", "all")


def filter_city(df: DataFrame, city: str = "") -> DataFrame:
    """Keep rows whose city equals ``city`` exactly; ``''`` or ``'all'`` keeps every row.

    Case, accents, blanks and Unicode form all count, and a null city never
    matches. The equality reaches the Parquet scan as a pushed filter.
    """
    if city is None or city in ALL_CITIES:
        return df
    return df.filter(F.col("city") == F.lit(city))


def search_stations(df: DataFrame, pattern: str = "") -> DataFrame:
    """Keep rows whose ``station_name`` contains a match of the regular expression.

    Matching is unanchored unless the pattern anchors, case-insensitive with
    Unicode case folding (``(?iu)``, so ``ipê`` matches ``IPÊ``) and without
    Unicode normalization. A null name never matches; ``''`` keeps every row.
    Patterns are Java regular expressions; an invalid one raises.
    """
    if not pattern:
        return df
    return df.filter(F.coalesce(F.col("station_name").rlike("(?iu)" + pattern), F.lit(False)))


FILTER_CITY_SQL = f"""
SELECT {READINGS_SELECT_SQL} FROM readings WHERE city = 'São Lírio'
"""

SEARCH_STATIONS_SQL = f"""
SELECT {READINGS_SELECT_SQL} FROM readings WHERE regexp_matches(station_name, 'ipê|^praça', 'i')
"""
