"""Joins between panels, dimension tables and panel aggregates.

The number of areas and series grows with the data, so no join here assumes that they are small. Spark broadcasts a
side only when its measured size allows, and otherwise shuffles both sides and splits skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys that prefilter_by_keys will broadcast.
MAX_BROADCAST_KEYS = 1_000_000

# Size of the split_by_keys bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 20

ARMS = ("treated", "control")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys, tolerating heavy skew (e.g. a third of the rows on one key).

    By default, Spark would reuse the aggregate's partitioning for the join, which prevents it from splitting skewed
    keys. The rebalance hint breaks that partitioning and exposes the summary's actual size: adaptive query execution
    then broadcasts it if it is small, and otherwise splits each skewed key across as many tasks as needed.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Use a broadcast semi-join to drop, at scan time, rows that a later inner join with ``lookup_df`` would drop.

    This is only an optimisation. Above ``limit`` keys, ``df`` is returned unchanged, to be aggregated first and
    joined afterwards, since shuffling the raw rows would cost more and send a skewed key to a single task.
    """
    keys_df = lookup_df.select(key)
    return (
        df.join(F.broadcast(keys_df), key, "left_semi")
        if keys_df.count() <= limit
        else df
    )


def split_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and rows that definitely do not.

    The keys, which must have the same types on both sides, are hashed into a fixed-size bitmap (a single-hash Bloom
    filter), so the broadcast size is bounded regardless of the number of keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        lookup_df.groupBy(word_index.alias("screen_word")).agg(
            F.bit_or(bit_mask).alias("screen_bits")
        )
    )
    is_set = (word_index == F.col("screen_word")) & (
        F.col("screen_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def filter_known_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep rows whose ``area`` exactly matches an ``area_name`` in ``areas``."""
    return df.join(areas.select(F.col("area_name").alias("area")), "area", "left_semi")


def areas_by_name(areas: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate areas by name, returning each ``area`` with its lowest ``area_id`` and that row's attributes."""
    first = F.min(F.struct("area_id", *attributes)).alias("first")
    return (
        areas.groupBy(F.col("area_name").alias("area"))
        .agg(first)
        .select("area", "first.*")
    )


def join_area_attributes(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``area_id``, ``country`` and ``is_treated``, dropping rows with an unknown area."""
    is_treated = F.col("control_area_id").isNotNull().alias("is_treated")
    return df.join(
        areas.select(
            F.col("area_name").alias("area"), "area_id", "country", is_treated
        ),
        "area",
    )


def pair_treated_with_control(
    metrics: DataFrame,
    areas: DataFrame,
    on: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Join each treated area's metrics to its control's, as the structs ``treated`` and ``control``.

    ``metrics`` has one row per ``area`` and ``on``. Aggregating first means that a control shared by many pairs
    is computed once, and only that row is replicated. ``keep_empty`` retains pairs with missing metrics.
    """
    value_cols = [name for name in metrics.columns if name not in ("area", *on)]
    area_lookup = areas.select(
        "area_id", "control_area_id", F.col("area_name").alias("area")
    )
    area_metrics = area_lookup.join(metrics, "area", "left" if keep_empty else "inner")
    treated = area_metrics.select(
        "area_id", "control_area_id", *on, F.struct(*value_cols).alias("treated")
    )
    control = area_metrics.select(
        F.col("area_id").alias("control_area_id"),
        *on,
        F.struct(*value_cols).alias("control"),
    )
    return treated.join(control, ["control_area_id", *on]).select(
        *treated.columns, "control"
    )


def align_panels(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner-join two aggregated panels on area, year and, if both have the column, industry."""
    join_keys = [
        name
        for name in ("area", "industry", "year")
        if name in left.columns and name in right.columns
    ]
    return left.join(right, join_keys)
