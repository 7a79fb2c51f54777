"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. Here each target rank is
instead tracked by a *bracket*: a range of values, with the number of rows below and inside it. Each pass over the
data builds a histogram within the brackets and keeps only the bins that contain a target rank. Once a bracket is
small enough, it is resolved with one bin per value. No task sees more than ``MAX_SORT_ROWS`` values of a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.session import materialise

MAX_SORT_ROWS = 200_000
BINS = 20_000

# Two or three passes suffice for a trillion rows. Stopping early can skew task sizes, but results remain exact.
MAX_PASSES = 10


def _quantile_rank(quantile: float) -> Column:
    return (F.col("n") - 1) * quantile


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("inside"))


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _bin_index(value: Column, bins: int) -> Column:
    """Return the bin index, using a log scale if the bracket spans orders of magnitude (e.g. due to unit errors)."""
    low, high = F.col("low"), F.col("high")
    log_span = _signed_log(high) - _signed_log(low)
    log_position = F.try_divide(_signed_log(value) - _signed_log(low), log_span)
    return F.floor(
        F.when(log_span > 1, log_position).otherwise(
            F.try_divide(value - low, high - low)
        )
        * bins
    )


def _narrow_brackets(
    values: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    bin_expr: Column,
    has_target_rank: Column,
) -> DataFrame:
    in_bracket = values.join(brackets, list(keys)).filter(
        F.col("value").between(F.col("low"), F.col("high"))
    )
    histogram = in_bracket.groupBy(
        *keys, "n", F.col("below").alias("start"), bin_expr.alias("bin")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("inside"),
    )
    cumulative_window = (
        Window.partitionBy(*keys, "start")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_below = (
        F.col("start") + F.sum("inside").over(cumulative_window) - F.col("inside")
    )
    return histogram.select(
        *keys, "n", "low", "high", "inside", count_below.alias("below")
    ).filter(has_target_rank)


def with_quantiles(
    summary: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sortable_rows: int = MAX_SORT_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Add exact, linearly interpolated quantiles of ``value_col`` to a per-group summary of ``df``.

    ``summary`` has one row per non-null ``keys`` with the ``n``, ``minimum`` and ``maximum`` of the finite values,
    so callers can compute those in the same pass as their other aggregates.
    """
    summary = materialise(summary)
    values = df.select(*keys, F.col(value_col).cast("double").alias("value"))
    brackets = summary.select(
        *keys,
        "n",
        F.col("minimum").alias("low"),
        F.col("maximum").alias("high"),
        F.col("n").alias("inside"),
        F.lit(0).cast("bigint").alias("below"),
    )
    target_ranks = [
        round_fn(_quantile_rank(quantile))
        for quantile in quantiles.values()
        for round_fn in (F.floor, F.ceil)
    ]
    has_target_rank = F.array_contains(
        F.array(*map(_contains_rank, target_ranks)), True
    )
    needs_narrowing = (F.col("inside") > sortable_rows) & (F.col("low") < F.col("high"))

    for _ in range(MAX_PASSES):
        if brackets.filter(needs_narrowing).isEmpty():
            break
        brackets = materialise(
            _narrow_brackets(
                values,
                brackets,
                keys,
                _bin_index(F.col("value"), bins),
                has_target_rank,
            )
        )
    final_brackets = _narrow_brackets(
        values, brackets, keys, F.col("value"), has_target_rank
    )

    def interpolate(quantile: float) -> Column:
        position = _quantile_rank(quantile)
        lower, upper = (
            F.max(F.when(_contains_rank(round_fn(position)), F.col("low")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position % 1)

    quantiles_df = final_brackets.groupBy(*keys).agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )
    return summary.join(quantiles_df, list(keys), "left")
