"""Structured Streaming jobs that update tables incrementally as feed files arrive.

Every job takes ``(spark, source, out_dir, every)``. By default it processes all available files, stops, and
returns its table; called again with the same ``out_dir``, it resumes from its checkpoint. If ``every`` is set to a
trigger interval, such as ``"1 minute"``, it runs until the query is stopped.

Agencies revise values years later, so jobs accept arbitrarily late data and set no watermark. State therefore grows
with the number of distinct keys, not the number of deliveries, and is kept on disk in RocksDB. Each micro-batch
writes only the rows it changes.
"""
