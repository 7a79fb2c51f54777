"""Analyses of monthly observations before annual aggregation: revisions, outliers, peaks and seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.parsing import ANNUAL_AVERAGE, MONTHS
from labourpanel.operators import outliers, revisions
from labourpanel.operators.joins import prefilter_by_keys
from labourpanel.operators.revisions import (
    collect_latest_by_year,
    explode_periods,
    month_mean,
    with_month_totals,
)
from labourpanel.operators.seasonal import seasonally_adjust
from labourpanel.operators.shaping import filter_monthly_observations
from labourpanel.sources.inputs import Source, read_input


def _read_series_for_measures(
    spark: SparkSession, source: Source, *measures: str
) -> DataFrame:
    catalog = read_input(spark, source, "series_catalog")
    return catalog.filter(F.col("measure").isin(*measures)).select(
        "series_id", "area_id", "measure"
    )


def flag_outliers(
    spark: SparkSession, source: Source, deviations: float = 3
) -> DataFrame:
    """Flag raw monthly values that are far from their series mean, such as factor-of-ten errors."""
    points = filter_monthly_observations(
        read_input(spark, source, "series_points")
    ).filter(F.col("value").isNotNull())
    return outliers.flag_outliers(points, ["series_id"], "value", deviations).select(
        "series_id",
        "year",
        "period",
        "fetched_at",
        "value",
        F.col("mean").alias("series_mean"),
        F.col("std").alias("series_stddev"),
        "classification",
    )


def annual_average_check(
    spark: SparkSession, source: Source, tolerance_pct: int = 1
) -> DataFrame:
    """Reconcile the mean of each year's latest monthly values with the agency's published annual average."""
    latest_by_year = collect_latest_by_year(
        read_input(spark, source, "series_points"), [*MONTHS, ANNUAL_AVERAGE]
    )
    published = F.col("latest")[len(MONTHS)]["value"]
    # Compare totals rather than means to keep the comparison in exact decimal arithmetic.
    expected_total = published * len(MONTHS)
    exceeds_tolerance = (
        F.abs(F.col("total") - expected_total) * 100
        > F.abs(expected_total) * tolerance_pct
    )
    status = (
        F.when(F.col("figures") < len(MONTHS), "incomplete")
        .when(exceeds_tolerance, "mismatch")
        .otherwise("ok")
    )
    return with_month_totals(latest_by_year.filter(published.isNotNull())).select(
        "series_id",
        "year",
        published.cast("double").alias("published"),
        F.col("figures").alias("months"),
        month_mean().alias("computed"),
        status.alias("verdict"),
    )


def revision_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much each series was revised between its first and latest fetch."""
    return revisions.revision_summary(read_input(spark, source, "series_points"))


def monthly_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak monthly unemployment rate per series and year, and its excess over the annual mean."""
    catalog = _read_series_for_measures(spark, source, "unemployment")
    latest_by_year = collect_latest_by_year(
        prefilter_by_keys(
            read_input(spark, source, "series_points"), catalog, "series_id"
        )
    )
    peak = F.array_max("latest.value")
    peaks = with_month_totals(latest_by_year).select(
        "series_id",
        "year",
        F.col("figures").alias("months"),
        month_mean().alias("annual_mean"),
        peak.cast("double").alias("peak_rate"),
        F.array_position("latest.value", peak).cast("int").alias("peak_month"),
    )
    excess = (F.col("peak_rate") - F.col("annual_mean")).alias("hidden_excess")
    return (
        peaks.filter(F.col("months") > 0)
        .join(catalog, "series_id")
        .select(
            "series_id",
            "year",
            "area_id",
            "months",
            "annual_mean",
            "peak_rate",
            "peak_month",
            excess,
        )
    )


def youth_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare youth and overall unemployment per area and year, using only months that have both rates."""
    measures = {"youth_rate": "youth_unemployment", "overall_rate": "unemployment"}
    catalog = _read_series_for_measures(spark, source, *measures.values())
    latest_by_year = collect_latest_by_year(
        prefilter_by_keys(
            read_input(spark, source, "series_points"), catalog, "series_id"
        )
    )

    def average_month_rates(month_index: int) -> Column:
        rate_cols = {
            name: F.when(F.col("measure") == measure, F.col("rates")[month_index])
            for name, measure in measures.items()
        }
        return F.struct(*(F.avg(rate).alias(name) for name, rate in rate_cols.items()))

    monthly_rates = (
        latest_by_year.select(
            "series_id",
            "year",
            F.col("latest.value").cast("array<double>").alias("rates"),
        )
        .join(catalog, "series_id")
        .groupBy("area_id", "year")
        .agg(F.array(*map(average_month_rates, range(len(MONTHS)))).alias("months"))
    )
    annual_rates = (
        monthly_rates.select("area_id", "year", F.inline("months"))
        .dropna()
        .groupBy("area_id", "year")
        .agg(
            F.count("*").cast("int").alias("months"),
            *(F.avg(name).alias(name) for name in measures)
        )
    )
    youth, overall = map(F.col, measures)
    return annual_rates.withColumns(
        {"gap": youth - overall, "ratio": F.try_divide(youth, overall)}
    )


def seasonal_adjustment(spark: SparkSession, source: Source) -> DataFrame:
    """Remove the seasonal component from every monthly series without smoothing out its peaks."""
    # Repartition by series before exploding, so the shuffle moves only one row per series and year.
    latest_by_year = collect_latest_by_year(
        read_input(spark, source, "series_points")
    ).repartition("series_id")
    return seasonally_adjust(explode_periods(latest_by_year).filter(F.col("value") > 0))
