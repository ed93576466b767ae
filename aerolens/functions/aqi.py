"""The PM2.5-based air-quality index used by the dashboard.

It is a simplified, piecewise-linear index: the first band whose bound is at
or above the PM2.5 value wins and ``value = trunc(base + (pm25 - origin) *
slope)``. It is not monotonic at band edges (150.4 gives 250, 150.45 gives
200), has no cap and can go negative; it is reproduced as defined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AQI bands: (upper bound of PM2.5, base, origin, slope, category, color).
# The last band has no upper bound.
AQI_BANDS = [
    (12.0, 0, 0.0, 4.17, "Bom", "#28a745"),
    (35.4, 51, 12.1, 2.1, "Moderado", "#ffc107"),
    (55.4, 101, 35.5, 2.5, "Insalubre para Grupos Sensíveis", "#fd7e14"),
    (150.4, 151, 55.5, 1.05, "Insalubre", "#dc3545"),
    (None, 201, 150.5, 0.67, "Muito Insalubre", "#6f42c1"),
]

# WHO 24-hour guideline for PM2.5 in ug/m3 and the compliance labels.
WHO_PM25_LIMIT = 15.0
WHO_COMPLIANT = "Sim"
WHO_NOT_COMPLIANT = "Não"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_band(pm25: Column, pick) -> Column:
    expr = None
    for band in AQI_BANDS:
        bound = band[0]
        value = pick(band)
        if bound is None:
            expr = expr.otherwise(value) if expr is not None else value
        elif expr is None:
            expr = F.when(pm25 <= F.lit(bound), value)
        else:
            expr = expr.when(pm25 <= F.lit(bound), value)
    return F.when(pm25.isNull(), F.lit(None)).otherwise(expr)


def aqi_value(pm25: Column | str) -> Column:
    """Integer index of a PM2.5 value, truncated toward zero; null in, null out."""
    pm25 = _col(pm25)
    raw = _by_band(
        pm25,
        lambda b: F.lit(float(b[1])) + (pm25 - F.lit(float(b[2]))) * F.lit(float(b[3])),
    )
    # Casting a double to int truncates toward zero; try_cast guards overflow.
    return raw.try_cast("int")


def aqi_category(pm25: Column | str) -> Column:
    """Band label of a PM2.5 value; null in, null out."""
    return _by_band(_col(pm25), lambda b: F.lit(b[4]))


def aqi_color(pm25: Column | str) -> Column:
    """Band colour of a PM2.5 value; null in, null out."""
    return _by_band(_col(pm25), lambda b: F.lit(b[5]))


def aqi(pm25: Column | str) -> Column:
    """``struct<value int, category string, color string>``, null for null PM2.5."""
    pm25 = _col(pm25)
    record = F.struct(
        aqi_value(pm25).alias("value"),
        aqi_category(pm25).alias("category"),
        aqi_color(pm25).alias("color"),
    )
    return F.when(pm25.isNull(), F.lit(None)).otherwise(record)


def who_compliance(pm25: Column | str, limit: float = WHO_PM25_LIMIT) -> Column:
    """``Sim`` when the mean is at or below the guideline, ``Não`` above, null for null."""
    pm25 = _col(pm25)
    return F.when(pm25.isNull(), F.lit(None).cast("string")).when(
        pm25 <= F.lit(float(limit)), F.lit(WHO_COMPLIANT)
    ).otherwise(F.lit(WHO_NOT_COMPLIANT))


# Reference SQL (DuckDB) for the index of a PM2.5 expression ``{p}``.
AQI_STRUCT_SQL_TEMPLATE = """CASE WHEN ({p}) IS NULL THEN NULL ELSE struct_pack(
  value := CAST(trunc(CASE WHEN ({p}) <= 12 THEN 0 + (({p}) - 0) * 4.17
                           WHEN ({p}) <= 35.4 THEN 51 + (({p}) - 12.1) * 2.1
                           WHEN ({p}) <= 55.4 THEN 101 + (({p}) - 35.5) * 2.5
                           WHEN ({p}) <= 150.4 THEN 151 + (({p}) - 55.5) * 1.05
                           ELSE 201 + (({p}) - 150.5) * 0.67 END) AS INTEGER),
  category := CASE WHEN ({p}) <= 12 THEN 'Bom' WHEN ({p}) <= 35.4 THEN 'Moderado'
                   WHEN ({p}) <= 55.4 THEN 'Insalubre para Grupos Sensíveis'
                   WHEN ({p}) <= 150.4 THEN 'Insalubre' ELSE 'Muito Insalubre' END,
  color := CASE WHEN ({p}) <= 12 THEN '#28a745' WHEN ({p}) <= 35.4 THEN '#ffc107'
                WHEN ({p}) <= 55.4 THEN '#fd7e14' WHEN ({p}) <= 150.4 THEN '#dc3545'
                ELSE '#6f42c1' END) END"""
