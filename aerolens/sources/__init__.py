"""Readers: the landed Parquet tables, the newest landing file, station CSV files
(typed, text, or bound by each file's header), and small file-system helpers."""
