"""Outlier detection based on distance from the group mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.functions.exact import ExactFraction, round_half_up
from labourpanel.functions.wholes import BIG_INTEGER_TYPE
from labourpanel.functions.verdicts import NORMAL, classify_outlier
from labourpanel.operators.aggregates import group_moments
from labourpanel.operators.joins import join_summary


def flag_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, deviations: float
) -> DataFrame:
    """Return only the outlier rows, with their group's ``mean`` and ``std`` and a ``classification``.

    Supports groups of any size. Groups whose minimum and maximum are not outliers are filtered out before the join.
    """

    def classify(col_name: str) -> Column:
        return classify_outlier(
            F.col(col_name).cast("double"), F.col("mean"), F.col("std"), deviations
        )

    moments = group_moments(df, keys, value_col)
    groups_with_outliers = moments.filter(
        (classify("minimum") != NORMAL) | (classify("maximum") != NORMAL)
    )
    joined = join_summary(df, groups_with_outliers.select(*keys, "mean", "std"), keys)
    return joined.withColumn("classification", classify(value_col)).filter(
        F.col("classification") != NORMAL
    )


def attach_group_stats(
    yearly: DataFrame,
    keys: Sequence[str],
    value_col: str,
    places: int,
    deviations: float,
) -> DataFrame:
    """Add the series' ``mean`` and sample ``std``, and an outlier ``classification``, to each yearly row.

    ``value_col`` is rounded to ``places`` decimals. Both statistics are output with the same rounding, but the
    classification uses their unrounded values.
    """
    series_window = Window.partitionBy(*keys)
    units = F.col("units")
    n = F.col("n")
    total = F.col("total")
    sums = yearly.withColumn(
        "units",
        F.rint(F.col(value_col) * 10**places).cast("bigint").cast(BIG_INTEGER_TYPE),
    ).withColumns(
        {
            "n": F.count(units).over(series_window),
            "total": F.sum(units).over(series_window),
            "squares": F.sum(units * units).over(series_window),
        }
    )
    mean = ExactFraction.fraction(total, n)
    std = F.sqrt(
        ExactFraction.fraction(n * F.col("squares") - total * total, n * (n - 1)).approx
    )
    return sums.select(
        *yearly.columns,
        (round_half_up(mean) / 10**places).alias("mean"),
        (F.round(std) / 10**places).alias("std"),
        classify_outlier(units.cast("double"), mean.approx, std, deviations).alias(
            "classification"
        ),
    )
