"""Table schemas and column groups shared by every module."""

from pyspark.sql import types as T

# The five attributes a station sends with every reading. Snapshot rows are
# keyed on all five, compared exactly, with null as a value of its own.
STATION_KEYS = ["station_id", "station_name", "city", "latitude", "longitude"]

# Pollutant columns of the landed readings table and the means derived from them.
POLLUTANTS = ["co2", "pm2_5", "o3"]
MEAN_COLUMNS = {"co2": "avg_CO2", "pm2_5": "avg_PM2_5", "o3": "avg_O3"}

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("co2", T.DoubleType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("o3", T.DoubleType()),
    ]
)

# Column order in which readings are returned by row-preserving operators.
READINGS_COLUMNS = [
    "file_name", "file_time", "batch_id", "reading_time", "station_id",
    "station_name", "city", "latitude", "longitude", "co2", "pm2_5", "o3",
]

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The station CSV as gateways write it: header names in this order.
STATION_CSV_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("CO2", T.DoubleType()),
        T.StructField("PM2_5", T.DoubleType()),
        T.StructField("O3", T.DoubleType()),
    ]
)

AQI_TYPE = T.StructType(
    [
        T.StructField("value", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

# Reference SQL (DuckDB): file_time as a plain UTC timestamp, and the readings
# columns in READINGS_COLUMNS order.
FILE_TIME_SQL = "CAST(timezone('UTC', file_time) AS TIMESTAMP)"
READINGS_SELECT_SQL = ", ".join(
    f"{FILE_TIME_SQL} AS file_time" if c == "file_time" else c for c in READINGS_COLUMNS)
