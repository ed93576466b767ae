"""aerolens: air-quality monitoring analytics on Apache Spark.

Sensor stations report CO2, PM2.5 and O3. The package turns landed readings
into per-station and per-window means, threshold alerts, a PM2.5 air-quality
index, city statistics and rankings, progress towards environmental goals,
data-quality reports, streaming jobs and exports.

Everything is a DataFrame -> DataFrame function over Spark's built-in
expressions, so Catalyst plans it and the same transforms serve batch tables
and Structured Streaming.
"""

__version__ = "0.1.0"
