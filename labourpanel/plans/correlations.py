"""Correlations between an industry's workforce share and the unemployment rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators import inference, regression
from labourpanel.operators.aggregates import yearly_means
from labourpanel.operators.joins import align_panels
from labourpanel.operators.shaping import filter_period
from labourpanel.plans import figures
from labourpanel.plans.figures import AREA_KEY, SERIES_KEY
from labourpanel.sources.inputs import Source, read_input
from labourpanel.study import FOCUS_INDUSTRY, PANEL_YEARS, SHARE, TOTAL, YearRange


def share_vs_unemployment(
    spark: SparkSession,
    source: Source,
    years: YearRange = PANEL_YEARS,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Test the correlation between the focus industry's share and unemployment over time, for each area."""
    observations = filter_period(
        figures.read_shares_and_rates(spark, source, focus), years
    )
    results = inference.pearson_test(observations, AREA_KEY, "share", "rate")
    return results.select(
        "area", "n", "slope", "intercept", "r", "p_value", "significant"
    )


def regression_line(
    spark: SparkSession,
    source: Source,
    years: YearRange = PANEL_YEARS,
    focus: str = FOCUS_INDUSTRY,
    points: int = 100,
) -> DataFrame:
    """Return points for plotting each area's regression line of unemployment on the focus industry's share."""
    observations = filter_period(
        figures.read_shares_and_rates(spark, source, focus), years
    )
    line = regression.regression_line(
        regression.fit_line(observations, AREA_KEY, "share", "rate"), points
    )
    return line.select(
        "area", "step", F.col("x").alias("share"), F.col("y").alias("fitted_rate")
    )


def pearson_test(spark: SparkSession, source: Source) -> DataFrame:
    """Test the correlation between workforce share and unemployment across areas, for each industry and year."""
    industry_employment = read_input(spark, source, "employment_panel").filter(
        F.col("industry") != TOTAL
    )
    observations = align_panels(
        yearly_means(industry_employment, SERIES_KEY, SHARE, "share"),
        figures.rates(spark, source),
    )
    results = inference.pearson_test(
        observations, ["industry", "year"], "share", "rate"
    )
    return results.select("industry", "year", "n", "r", "p_value", "significant")


def detrended_correlation(
    spark: SparkSession, source: Source, focus: str = FOCUS_INDUSTRY
) -> DataFrame:
    """Compute each area's correlation after removing time trends, which can cause spurious correlation.

    Requires at least four years, because the residuals from three are always perfectly correlated.
    """
    observations = figures.read_shares_and_rates(spark, source, focus)
    return regression.detrended_correlation(
        observations, AREA_KEY, "share", "rate"
    ).filter(F.col("n") >= 4)
