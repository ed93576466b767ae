"""Structured Streaming: sources over landing folders and the streaming jobs
(window means and alerts, city and hourly windows, deduplication, running
alert counts, latest station state, legacy CSV ingestion)."""
