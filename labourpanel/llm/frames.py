"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from labourpanel.operators.joins import split_by_keys
from labourpanel.session import materialise, observe_metrics

# Broadcast join threshold, in uncompressed bytes.
BROADCAST_BYTES = 32 << 20

# Bitmap size for `prefilter_by_bitmap`, in 64-bit words.
SCREEN_WORDS = 1 << 20


@dataclass(frozen=True)
class MaterialisedTable:
    """A table in shared storage, with the row count and estimated size collected during the write."""

    rows: DataFrame
    count: int
    bytes: int

    @property
    def side(self) -> DataFrame:
        """The table as the right side of a join: broadcast if small, otherwise shuffled with Spark handling skew."""
        return F.broadcast(self.rows) if self.bytes <= BROADCAST_BYTES else self.rows


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    base_size = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            base_size,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            ),
            base_size,
        )
    if isinstance(kind, StringType | BinaryType):
        return base_size + F.coalesce(F.octet_length(value), F.lit(0))
    return base_size


def materialise_with_stats(rows: DataFrame) -> MaterialisedTable:
    """Write ``rows`` to shared storage to survive executor loss, collecting row count and size in the same pass."""
    observed_df, observation = observe_metrics(
        rows,
        {
            "count": F.count("*"),
            "bytes": F.sum(_estimate_bytes(F.struct("*"), rows.schema)),
        },
    )
    materialised_df = materialise(observed_df)
    return MaterialisedTable(
        materialised_df, observation.get["count"], observation.get["bytes"] or 0
    )


def prefilter_by_bitmap(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` to those whose ``key`` may be in ``keys_df``, without shuffling ``rows``.

    False positives are possible, but false negatives are not. Keys are hashed into a fixed-size bitmap, so the
    broadcast size is bounded regardless of key count.
    """
    return split_by_keys(rows, keys_df, [key], SCREEN_WORDS)[0]


def document_key() -> Column:
    """Build a composite key that distinguishes documents with a null or duplicate ``doc_id``.

    Joins on this key are null-safe because null struct fields compare as equal.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unpack_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the columns in the ``row`` struct and append ``extra_columns``, which replace any of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *extra_columns
    )


def add_prefix_sum(
    rows: DataFrame, group_cols: Sequence[str], draw: str, value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group, ordered by the hash column ``draw``.

    A plain window would sort each group in one task. Instead, the leading hash bits split it into equal ranges,
    about one per shuffle partition. Each range is summed independently, and only the range totals are combined.
    """
    range_bits = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucketed_df = rows.withColumn("range", F.shiftright(draw, 64 - range_bits))
    keys = [*group_cols, "range"]

    def sum_preceding(
        amount: Column, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount).over(window) - amount

    totals_df = bucketed_df.groupBy(keys).agg(F.sum(value).alias("total"))
    offsets_df = totals_df.select(
        *keys, sum_preceding(F.col("total"), group_cols, "range").alias("range_offset")
    )
    summed_df = bucketed_df.withColumn("before", sum_preceding(value, keys, draw)).join(
        offsets_df, keys
    )
    return summed_df.select(
        *rows.columns, (F.col("before") + F.col("range_offset")).alias("before")
    )


def sample_by_hash(
    table: MaterialisedTable, size: int, *keys: str | Column
) -> DataFrame:
    """Sample the ``size`` rows with the lowest hashes of their unique ``keys``. Only about that many are shuffled."""
    key_hash = F.xxhash64(F.lit("sample"), *keys)
    fraction = (1.1 * size + 100) / max(table.count, 1)
    return (
        table.rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(size)
    )
