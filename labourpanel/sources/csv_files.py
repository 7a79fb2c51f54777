"""Read and write CSV tables with headers, preserving strings exactly on a round trip."""

import csv
import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from labourpanel.session import materialise
from labourpanel.sources import files
from labourpanel.sources.inputs import MissingInput, empty_table, require_path

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

BYTE_ORDER_MARK = "\ufeff"

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
ROWS_PER_FILE = 1_000_000


class MissingColumnError(ValueError):
    """Raised when a delivery is missing a column declared in its schema."""


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on malformed rows and distinguishes empty strings (``""``) from nulls."""
    # Spark reads any field equal to nullValue as null. With a unique sentinel, only unquoted empty fields are null.
    return spark.read.format("csv").options(
        **DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )


def write_csv_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 CSV files with headers to a new directory, with at most ``ROWS_PER_FILE`` rows each."""
    rows.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).partitionBy(
        *partition_by
    ).csv(path)


def replace_csv_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the CSV table at ``path`` and return the rows read back from it.

    The output is staged and moved into place only once the write completes. The previous version is kept in a
    sibling ``_history`` directory.
    """
    spark, (parent, _, name) = rows.sparkSession, path.rpartition("/")
    history_prefix = f"{parent}/_history/{name}-{uuid.uuid4().hex}"
    write_csv_table(rows, f"{history_prefix}-draft", partition_by)
    if files.exists(spark, files.escape_glob(path)):
        files.move(spark, path, f"{history_prefix}-replaced")
    files.move(spark, f"{history_prefix}-draft", path)
    return (
        csv_reader(spark)
        .load(files.escape_glob(path), schema=rows.schema)
        .select(rows.columns)
    )


def _cast_field(field: StructField, text: Column) -> Column:
    if isinstance(field.dataType, StringType):
        return text
    value = F.when(~F.trim(text).isin("", "NaN"), text)
    if isinstance(field.dataType, IntegralType):
        value = value.cast("decimal(38,18)")
    return value.cast(field.dataType)


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file`` path and ``header`` line of each file in a delivery, read on the executors."""
    lines = spark.read.text(require_path(spark, path)).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    by_file = lines.withColumn("n", F.monotonically_increasing_id()).groupBy(
        F.col("_metadata.file_path").alias("file")
    )
    return materialise(by_file.agg(F.min_by("value", "n").alias("header")))


def _parse_header(header: str, file: str, expected_schema: StructType) -> list[str]:
    names = next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))
    missing = [name for name in expected_schema.names if name not in names]
    if missing:
        raise MissingColumnError(f"{file} lacks the columns {', '.join(missing)}.")
    return names


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a delivery (a file, directory or glob) with an explicit schema, matching each file's columns by name.

    Spark applies CSV schemas by position, which would silently swap the columns of a reordered file. Extra columns
    are ignored, and fractional values in integer columns are truncated toward zero.
    """
    expected_schema = StructType.fromDDL(schema)
    file_headers = _read_headers(spark, path)
    distinct_headers = file_headers.groupBy("header").agg(F.min("file")).collect()
    headers = {
        header: _parse_header(header, file, expected_schema)
        for header, file in distinct_headers
    }
    if not headers:
        raise MissingInput(f"Input {path} holds no CSV file.")

    column_counts = set(map(len, headers.values()))
    raw_schema = StructType(
        [
            StructField(f"field_{index}", StringType())
            for index in range(max(column_counts))
        ]
    )
    # If the files have different column counts, a short row is not necessarily malformed.
    raw_rows = csv_reader(spark).load(
        path,
        schema=raw_schema,
        mode="FAILFAST" if len(column_counts) == 1 else "PERMISSIVE",
    )
    if len(headers) == 1:
        raw_rows = raw_rows.withColumn("header", F.lit(*headers))
    else:
        raw_rows = raw_rows.withColumn("file", F.col("_metadata.file_path")).join(
            file_headers, "file"
        )

    def resolve_column(name: str) -> Column:
        column_by_header = {
            header: F.col(f"field_{names.index(name)}")
            for header, names in headers.items()
        }
        return F.coalesce(
            *(
                F.when(F.col("header") == header, column)
                for header, column in column_by_header.items()
            )
        )

    return raw_rows.select(
        *(
            _cast_field(field, resolve_column(field.name)).alias(field.name)
            for field in expected_schema
        )
    )


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like :func:`read_csv_table`, but log a warning and return an empty DataFrame if the delivery is missing."""
    try:
        return read_csv_table(spark, path, schema)
    except MissingInput:
        log.warning("Optional delivery %s is missing and was skipped.", path)
        return empty_table(spark, schema)


def read_deliveries(
    spark: SparkSession,
    schema: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read and union multiple deliveries of one table. Column order may differ between deliveries."""
    deliveries = [read_csv_table(spark, path, schema) for path in required]
    deliveries += [read_optional(spark, path, schema) for path in optional]
    return reduce(DataFrame.unionByName, deliveries)
