"""Classical multiplicative seasonal adjustment of monthly series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonally_adjust(monthly: DataFrame) -> DataFrame:
    """Add ``trend``, ``seasonal_factor`` and ``adjusted``. Expects one positive value per series, year and month.

    The trend is the centred 2x12 moving average and requires all 13 months. A month's factor is its mean ratio to
    the trend, normalised so that the twelve factors average 1; series missing any factor are dropped. All windows
    share one shuffle and one sort, and hold at most twelve rows per year.
    """
    month_index = F.col("year").cast("bigint") * 12 + F.col("month")
    df = monthly.select(
        "series_id",
        "year",
        "month",
        F.col("value").cast("double"),
        month_index.alias("clock"),
    )
    series_window = Window.partitionBy("series_id")
    ordered_window = series_window.orderBy("clock")

    is_contiguous = (
        F.lead("clock", 6).over(ordered_window) - F.lag("clock", 6).over(ordered_window)
        == 12
    )
    endpoint_sum = F.lag("value", 6).over(ordered_window) + F.lead("value", 6).over(
        ordered_window
    )
    weighted_sum = (
        F.sum("value").over(ordered_window.rowsBetween(-6, 6)) - endpoint_sum / 2
    )
    df = df.withColumn("trend", F.when(is_contiguous, weighted_sum / 12))

    ratio = F.col("value") / F.col("trend")
    raw_factors = [
        F.avg(F.when(F.col("month") == month, ratio)).over(series_window)
        for month in range(1, 13)
    ]
    df = df.withColumns(
        {f"raw_{month}": factor for month, factor in enumerate(raw_factors, 1)}
    )
    factor_cols = [f"raw_{month}" for month in range(1, 13)]
    factor = F.element_at(F.array(*factor_cols), F.col("month")) / (
        sum(map(F.col, factor_cols)) / 12
    )
    adjusted = df.withColumns(
        {"seasonal_factor": factor, "adjusted": F.col("value") / factor}
    )
    return adjusted.filter(F.col("seasonal_factor").isNotNull()).drop(
        "clock", *factor_cols
    )
