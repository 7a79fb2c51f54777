"""Labour-market panel analytics on Apache Spark.

The package contains column expressions (``functions``), DataFrame transformations (``operators``), readers and
writers (``sources``), batch jobs built from them (``plans``), and streaming jobs for incoming feeds (``streaming``).
"""

__version__ = "0.1.0"
