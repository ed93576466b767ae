"""Composed work: dashboard views, batch jobs that write tables, reports, the
CSV-folder pipelines, learned models, and the ready-to-run ``(spark, data_dir)``
queries in ``table_queries`` and ``stream_queries``."""
