"""DataFrame -> DataFrame operators: station snapshots and alerts, city statistics
and rankings, trends, hourly and daily series, data quality and latency,
anomalies, event-time windows, approximate aggregates, legacy CSV parsing,
joins with the registry and row filters."""
