"""Read input tables with their declared schemas."""

import logging
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labourpanel.schemas import INPUT_SCHEMAS
from labourpanel.sources import files

log = logging.getLogger(__name__)

Source = str | os.PathLike | Mapping[str, DataFrame]
"""A directory with one ``<table>.parquet`` file or directory per table, or a mapping of table names to DataFrames."""

# Limit the files per micro-batch so that little work is lost if the stream stops while processing a backlog.
FILES_PER_BATCH = 10_000


class MissingInput(FileNotFoundError):
    """Raised when a required table or delivery does not exist."""


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise :class:`MissingInput` if it does not exist."""
    if not files.exists(spark, path):
        raise MissingInput(f"Input {path} is unavailable.")
    return path


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimiser prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def read_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if isinstance(source, Mapping):
        if name not in source:
            raise MissingInput(f"Input {name} is unavailable.")
        return source[name]
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        require_path(spark, f"{source}/{name}.parquet")
    )


def read_available(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables, logging and skipping any that are missing. An empty table does not count as missing."""
    tables = {}
    for name in names:
        try:
            tables[name] = read_input(spark, source, name)
        except MissingInput as error:
            log.warning("%s", error)
    return tables


def read_required(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Read all the named tables, or raise one error listing every missing table before the job writes anything."""
    tables = read_available(spark, source, *names)
    missing = [name for name in names if name not in tables]
    if missing:
        raise MissingInput(
            f"Required input tables are unavailable: {', '.join(missing)}."
        )
    return tables


def stream_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table as a file stream. If ``source`` is a mapping, it must supply streaming DataFrames."""
    if isinstance(source, Mapping):
        return read_input(spark, source, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # Spark streams only directories and globs. The braces make a glob that also matches a single file.
    return reader.parquet(f"{source}/{{{name}.parquet}}")
