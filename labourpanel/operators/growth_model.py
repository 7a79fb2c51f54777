"""A partially pooled wage growth model, in which short series borrow strength from similar ones.

A series' growth rate is the overall median, corrected in turn at the country-industry, area and series levels.
Each correction is the mean residual from the previous stage, shrunk toward zero when there are few observations.
The level is the median of the last three growth-adjusted wages, which makes it robust to a single outlier.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.operators.joins import join_summary
from labourpanel.operators.windows import year_window
from labourpanel.session import materialise

SERIES = ("area", "industry")

# Shrinkage priors: a correction is halved when estimated from this many year-over-year changes.
POOLED_PRIOR = 20
OWN_PRIOR = 5

# Growth rates more than this many interquartile ranges from the median are excluded as outliers.
OUTLIER_RANGE_MULTIPLIER = 6
LEVEL_YEARS = 3


def fit_growth_model(training: DataFrame) -> DataFrame:
    """Fit the parameters for :func:`predicted_wage`, returning one row per series.

    ``training`` must contain ``(area, industry, country, year, wage)`` rows with positive wages.
    """
    is_consecutive = F.lag("year").over(year_window(SERIES)) == F.col("year") - 1
    log_growth = F.when(
        is_consecutive, F.log(F.col("wage") / F.lag("wage").over(year_window(SERIES)))
    )
    is_recent = F.lead("year", LEVEL_YEARS).over(year_window(SERIES)).isNull()
    growth_rates = materialise(
        training.withColumns({"step": log_growth, "is_recent": is_recent})
    )

    # Rounding to 0.01% bounds the histogram needed for exact quartiles, which do not depend on partitioning.
    quartiles = growth_rates.agg(
        F.percentile(F.rint(F.col("step") * 1e4) / 1e4, [0.25, 0.5, 0.75])
    ).first()[0]
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    deviation = F.col("step") - median
    df = growth_rates.withColumn(
        "step",
        F.when(F.abs(deviation) <= OUTLIER_RANGE_MULTIPLIER * (q3 - q1), F.col("step")),
    )

    pooled_growth = df.groupBy("country", "industry").agg(
        (
            median
            + F.zeroifnull(F.sum(deviation)) / (F.count(deviation) + POOLED_PRIOR)
        ).alias("growth")
    )
    df = join_summary(df, pooled_growth, ["country", "industry"])
    residual = F.col("step") - F.col("growth")
    for window, prior in (
        (Window.partitionBy("area"), POOLED_PRIOR),
        (Window.partitionBy(*SERIES), OWN_PRIOR),
    ):
        correction = F.zeroifnull(F.sum(residual).over(window)) / (
            F.count(residual).over(window) + prior
        )
        df = df.withColumn("growth", F.col("growth") + correction)

    return (
        df.filter("is_recent")
        .groupBy(*SERIES)
        .agg(
            F.max("growth").alias("growth"),
            F.median(F.log("wage") - F.col("growth") * F.col("year")).alias("level"),
            F.max("year").alias("last_year"),
            F.max_by("wage", "year").alias("last_wage"),
            F.lit(median).alias("median_growth"),
        )
    )


def predicted_wage(year: Column) -> Column:
    return F.exp(F.col("level") + F.col("growth") * year)


def baseline_wage(year: Column) -> Column:
    """Return the baseline forecast: the last wage extrapolated at the overall median growth rate."""
    return F.col("last_wage") * F.exp(
        F.col("median_growth") * (year - F.col("last_year"))
    )
