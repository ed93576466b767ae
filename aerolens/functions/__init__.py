"""Column expressions: event-time parsing, NaN cleaning and the alert rule, the AQI
bands, WHO compliance, goals, rounding and trend labels, time labels, and JSON
folding of small results. All are built from Spark's native functions."""
