"""Append-only archive of raw agency responses, stored byte for byte whether or not they can be parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators.shaping import conform_to_schema
from labourpanel.schemas import INPUT_SCHEMAS
from labourpanel.session import materialise
from labourpanel.sources.inputs import require_path
from labourpanel.sources.store import Store, StoredTable

ARCHIVE_SCHEMA = (
    INPUT_SCHEMAS["responses"]
    + ", source_path string, body_bytes bigint, body_sha256 string"
)


def archive_table(store: Store) -> StoredTable:
    return store.table("archive/payloads", ARCHIVE_SCHEMA)


def _append_missing(
    store: Store, payloads: DataFrame, key_columns: list[str]
) -> StoredTable:
    table = archive_table(store)
    rows = payloads.withColumns(
        {"body_bytes": F.octet_length("body"), "body_sha256": F.sha2("body", 256)}
    )
    if table.exists():
        # Find already archived rows by key only. If the matches are small enough to broadcast, no body is shuffled.
        existing_keys = materialise(
            rows.select(*key_columns).join(table.read(), key_columns, "left_semi")
        )
        rows = rows.join(existing_keys, key_columns, "left_anti")
    table.append(conform_to_schema(rows, ARCHIVE_SCHEMA))
    return table


def archive_responses(store: Store, responses: DataFrame) -> StoredTable:
    """Append responses whose id is not yet archived, so overlapping, repeated or resumed loads are idempotent."""
    return _append_missing(store, responses, ["response_id"])


def read_payload_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read each non-empty file as one row, using its modification time as ``fetched_at``."""
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(require_path(spark, directory))
    )
    return binary_files.select(
        F.col("path").alias("source_path"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def archive_files(store: Store, directory: str) -> StoredTable:
    """Append whole payload files with their paths. A file is archived again if it has new content."""
    return _append_missing(
        store,
        read_payload_files(store.spark, directory),
        ["source_path", "body_sha256"],
    )
