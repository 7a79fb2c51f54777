"""Batch jobs and reports.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of ``<table>.parquet`` inputs
or a mapping from table name to DataFrame. Jobs that write tables also take ``out_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with DuckDB reference queries. The tests compare their results.
"""
