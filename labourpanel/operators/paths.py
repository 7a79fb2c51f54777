"""Helpers for *paths*: arrays holding a series' values over a fixed range of years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.operators.shaping import filter_period
from labourpanel.study import YearRange, expand_year_range


def build_complete_paths(
    yearly: DataFrame, keys: Sequence[str], value_col: str, years: YearRange
) -> DataFrame:
    """Build the ``path`` array for each series that has a value for every year in the range."""
    year_values = [
        F.max(F.when(F.col("year") == year, F.col(value_col)))
        for year in expand_year_range(years)
    ]
    series = (
        filter_period(yearly, years)
        .groupBy(*keys)
        .agg(F.array(*year_values).alias("path"), F.count(value_col).alias("n"))
    )
    return series.filter(F.col("n") == len(year_values)).drop("n")


def coordinates(path_col: str, length: int) -> list[Column]:
    """Return one column per path element. Unlike higher-order array functions, arithmetic on these uses codegen."""
    return [F.col(path_col)[i] for i in range(length)]


def squared_distance(left: Sequence[Column], right: Sequence[Column | float]) -> Column:
    diffs = [a - b for a, b in zip(left, right, strict=True)]
    return sum(diff * diff for diff in diffs)
