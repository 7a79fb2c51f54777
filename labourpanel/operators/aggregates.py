"""Means and summary statistics of panel series.

Panels may contain any number of duplicates per key. Jobs therefore start with :func:`average_duplicates` or a
related function, which partially aggregates duplicates before the shuffle. Downstream steps see one row per series
and year, so a series' window partition is bounded by the number of years.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.functions.exact import (
    ExactFraction,
    decimal_places,
    to_unrounded_double,
)
from labourpanel.functions.pooled import FractionSum
from labourpanel.functions.units import percent_change
from labourpanel.operators.shaping import in_years
from labourpanel.study import YearRange


def exact_mean(df: DataFrame, value_col: str) -> ExactFraction:
    """Return an aggregate expression for the exact mean of a numeric column's non-null values.

    Spark's ``avg`` rounds decimals to four extra places, and its result for doubles depends on row order.
    """
    return ExactFraction.quotient(
        F.sum(value_col),
        F.count(value_col),
        decimal_places(df.schema[value_col].dataType),
    )


def average_duplicates(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the packed exact mean of ``value_col`` per ``keys`` and year, or null if all values are null."""
    return df.groupBy(*keys, "year").agg(
        exact_mean(df, value_col).pack().alias(value_col)
    )


def yearly_means(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Average ``value_col`` per ``keys`` and year into the double ``output_col``, omitting all-null groups."""
    mean = to_unrounded_double(exact_mean(df, value_col))
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, "year")
        .agg(mean.alias(output_col))
    )


def annual_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sum (``total``) and non-null count (``figures``) of ``value`` per ``keys`` and year.

    Totals can be re-aggregated later, so raw rows can be reduced to one per key before any join.
    """
    return df.groupBy(*keys, "year").agg(
        F.sum("value").alias("total"), F.count("value").alias("figures")
    )


def annual_mean(totals: DataFrame, condition: Column | None = None) -> ExactFraction:
    """Return an aggregate expression for the unweighted mean of the values underlying :func:`annual_totals` rows."""
    total, count = (
        F.sum(name if condition is None else F.when(condition, F.col(name)))
        for name in ("total", "figures")
    )
    return ExactFraction.quotient(
        total, count, decimal_places(totals.schema["total"].dataType)
    )


def pivot_measures(measures: Sequence[str]) -> list[Column]:
    """Return sum (``<measure>_total``) and count (``<measure>_figures``) aggregates of ``value`` per ``measure``."""
    values = {
        name: F.when(F.col("measure") == name, F.col("value")) for name in measures
    }
    agg_funcs = {"total": F.sum, "figures": F.count}
    return [
        agg_funcs[suffix](value).alias(f"{name}_{suffix}")
        for name, value in values.items()
        for suffix in agg_funcs
    ]


def measure_mean(pivoted: DataFrame, measure: str) -> ExactFraction:
    """Return the unweighted mean of one measure in a :func:`pivot_measures` row, or null if it has no values."""
    total_col = f"{measure}_total"
    count_col = f"{measure}_figures"
    return ExactFraction.quotient(
        F.col(total_col),
        F.col(count_col),
        decimal_places(pivoted.schema[total_col].dataType),
    )


def period_means(
    yearly: DataFrame,
    keys: Sequence[str],
    value_col: str,
    periods: Mapping[str, YearRange],
) -> DataFrame:
    """Return the ``mean`` and count of non-null ``years``, one row per group and ``period``, including empty ones."""
    value = ExactFraction.of(yearly, value_col).approx

    def summarise_period(period: str, years: YearRange) -> Column:
        period_value = F.when(in_years(years), value)
        return F.struct(
            F.lit(period).alias("period"),
            F.count(period_value).alias("years"),
            F.avg(period_value).alias("mean"),
        )

    wide = yearly.groupBy(*keys).agg(
        F.array(*(summarise_period(*item) for item in periods.items())).alias("periods")
    )
    return wide.select(*keys, F.inline("periods"))


def period_change(value: ExactFraction, pre: YearRange, post: YearRange) -> FractionSum:
    """Return an aggregate expression over yearly rows for the mean in ``post`` minus the mean in ``pre``."""
    return FractionSum.mean(value, in_years(post)) - FractionSum.mean(
        value, in_years(pre)
    )


def median_vs_mean(yearly: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each series' ``median`` and ``mean`` across years, and mean minus median as the packed sum ``excess``."""
    value = ExactFraction.of(yearly, value_col)
    series_window = Window.partitionBy(*keys)
    rank = F.row_number().over(series_window.orderBy(value.approx.asc_nulls_last()))
    ranked = yearly.withColumn(
        "in_middle",
        F.abs(2 * rank - 1 - F.count(value.approx).over(series_window)) <= 1,
    )
    return ranked.groupBy(*keys).agg(
        F.avg(F.when(F.col("in_middle"), value.approx)).alias("median"),
        F.avg(value.approx).alias("mean"),
        (FractionSum.mean(value) - FractionSum.mean(value, F.col("in_middle")))
        .pack()
        .alias("excess"),
    )


def group_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n``, ``mean``, sample ``std``, ``minimum`` and ``maximum`` of each group's non-null values."""
    value = F.col(value_col).cast("double")
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )


def endpoint_growth(
    yearly: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``growth_pct`` between each series' first and last year, without skipping null endpoints."""
    value = ExactFraction.of(yearly, value_col).approx
    endpoints = yearly.groupBy(*keys).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by(value, "year").alias("first_value"),
        F.max_by(value, "year").alias("last_value"),
    )
    return endpoints.withColumn(
        "growth_pct", percent_change(F.col("last_value"), F.col("first_value"))
    )
