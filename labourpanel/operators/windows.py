"""Comparisons within a time series, across the industries of an area, and across areas.

Inputs have one row per ``keys`` and year (see ``aggregates``). ``value_col`` is a numeric column or a packed
``ExactFraction``. Results are packed exact values, so the caller decides whether and how to round.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from labourpanel.functions.arrays import count_below
from labourpanel.functions.exact import ExactFraction
from labourpanel.functions.pooled import FractionSum, SumRatio
from labourpanel.functions.units import percent_of
from labourpanel.operators.joins import join_summary
from labourpanel.session import materialise


def year_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("year")


def period_diff(yearly_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``previous``, the value for the previous available year, and the ``change`` from that value."""
    df = yearly_df.withColumn("previous", F.lag(value_col).over(year_window(keys)))
    return df.withColumn(
        "change",
        (ExactFraction.of(df, value_col) - ExactFraction.of(df, "previous")).pack(),
    )


def pct_growth(
    yearly_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str = "growth",
    fill: bool = False,
) -> DataFrame:
    """Add the percentage growth since the previous available year.

    If ``fill`` is set, null values are forward-filled first.
    """
    value = ExactFraction.of(yearly_df, value_col)
    level = F.when(value.approx.isNotNull(), value.pack())
    df = yearly_df.withColumn(
        "level",
        F.last(level, ignorenulls=True).over(year_window(keys)) if fill else level,
    )
    df = df.withColumn("last_level", F.lag("level").over(year_window(keys)))
    growth = (
        ExactFraction.unpack("level") / ExactFraction.unpack("last_level") - 1
    ) * 100
    return df.withColumn(output_col, growth.pack()).drop("level", "last_level")


def change_from_first(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ``change`` since the series' first year. If that baseline is null, every change is null."""
    df = yearly_df.withColumn("baseline", F.first(value_col).over(year_window(keys)))
    return df.withColumn(
        "change",
        (ExactFraction.of(df, value_col) - ExactFraction.of(df, "baseline")).pack(),
    )


def value_where(
    condition: Column, value_col: str | Column, keys: Sequence[str]
) -> Column:
    """Return a window expression for ``value_col`` in the partition's single matching row, or null if none matches."""
    column = F.col(value_col) if isinstance(value_col, str) else value_col
    return F.first(F.when(condition, column), ignorenulls=True).over(
        Window.partitionBy(*keys)
    )


def rebase_index(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str, base_year: int
) -> DataFrame:
    """Add ``index``, each value as a percentage of the series' ``base_year`` value, or null if that is missing."""
    df = yearly_df.withColumn(
        "base", value_where(F.col("year") == base_year, value_col, keys)
    )
    return df.withColumn(
        "index",
        percent_of(
            ExactFraction.of(df, value_col), ExactFraction.of(df, "base")
        ).pack(),
    )


def ratio_to_benchmark(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str, is_benchmark: Column
) -> DataFrame:
    """Add the ``benchmark`` value for the same ``keys`` and year, and each row's ``ratio`` to it.

    The benchmark is an input row, such as the all-industry total, and is never recomputed from the other rows.
    """
    df = yearly_df.withColumn(
        "benchmark",
        value_where(
            is_benchmark, ExactFraction.of(yearly_df, value_col).pack(), [*keys, "year"]
        ),
    )
    return df.withColumn(
        "ratio",
        (ExactFraction.of(df, value_col) / ExactFraction.unpack("benchmark")).pack(),
    )


def index_vs_mean(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``index``, a packed ``SumRatio`` giving each value as a percentage of its ``keys`` group's unweighted mean.

    Each group (a year, for example) spans all areas, so it is aggregated and joined back instead of using a window.
    """
    value = ExactFraction.of(df, value_col)
    by_denominator = df.groupBy(*keys, value.bottom.value.alias("bottom"))
    totals = by_denominator.agg(
        F.sum(value.top.value).alias("top"), F.count(value.approx).alias("figures")
    )
    mean = FractionSum.mean(
        ExactFraction.fraction(F.col("top"), F.col("bottom")), weight=F.col("figures")
    )
    group_mean = FractionSum.unpack("group_mean")
    means = (
        totals.groupBy(*keys)
        .agg(mean.pack().alias("group_mean"))
        .withColumn("mean_sign", group_mean.sign())
    )
    index = SumRatio(FractionSum.of(value * 100), group_mean, F.col("mean_sign"))
    return join_summary(df, means, keys).select(
        *df.columns, index.pack().alias("index")
    )


def quantile_buckets(keys: Sequence[str], value_col: str, num_buckets: int) -> Column:
    """Return a window expression assigning a series' rows to quantile buckets, ordered by ``value_col``, then year."""
    return F.ntile(num_buckets).over(
        Window.partitionBy(*keys).orderBy(value_col, "year")
    )


def adjacent_difference(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``difference``: ``value_col`` minus the previous row's value, sorted globally by the unique ``order_col``.

    A global ``lag`` would run in one task, so rows are split into ranges using one uniformly sampled boundary key per
    shuffle partition. Each boundary row is copied into the next range to supply the ``lag`` for that range's first row.
    """
    df = materialise(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled_keys = sorted(
        row[0]
        for row in df.select(order_col)
        .orderBy(F.xxhash64(order_col))
        .take(num_partitions)
    ) or [None]
    boundaries = F.lit(sampled_keys)
    range_id = F.col("home")
    is_boundary = F.get(boundaries, range_id).eqNullSafe(F.col(order_col))
    ranged_df = df.withColumn("home", count_below(boundaries, F.col(order_col)))
    ranged_df = ranged_df.withColumn(
        "range", F.explode(F.sequence(range_id, range_id + is_boundary.cast("int")))
    )
    difference = F.col(value_col) - F.lag(value_col).over(
        Window.partitionBy("range").orderBy(order_col)
    )
    return (
        ranged_df.withColumn("difference", difference)
        .filter(F.col("range") == range_id)
        .drop("home", "range")
    )
