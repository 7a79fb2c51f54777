"""Fitted models used as robustness checks on the study's simple estimates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators.bootstrap import bootstrap_means
from labourpanel.operators.clustering import k_means
from labourpanel.operators.fixed_effects import two_way_fixed_effects
from labourpanel.operators.growth_model import (
    baseline_wage,
    fit_growth_model,
    predicted_wage,
)
from labourpanel.operators.inference import diff_in_diff
from labourpanel.operators.joins import areas_by_name, join_area_attributes
from labourpanel.operators.nearest import find_approximate_neighbours
from labourpanel.operators.paths import build_complete_paths, coordinates
from labourpanel.operators.robust import huber_trend
from labourpanel.operators.shaping import filter_period
from labourpanel.operators.synthetic import synthetic_gaps
from labourpanel.plans import figures
from labourpanel.plans.figures import AREA_KEY, SERIES_KEY
from labourpanel.session import materialise
from labourpanel.sources.inputs import Source, read_input
from labourpanel.study import (
    POST_SHOCK,
    PRE_SHOCK,
    SHOCK_AND_RECOVERY,
    YearRange,
    expand_year_range,
)

log = logging.getLogger(__name__)

HELD_OUT_YEARS: YearRange = (2022, 2024)


def _rate_paths(spark: SparkSession, source: Source, years: YearRange) -> DataFrame:
    return build_complete_paths(
        figures.read_plausible_rates(spark, source), AREA_KEY, "rate", years
    )


def bootstrap_did(
    spark: SparkSession,
    source: Source,
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of each country's mean difference-in-differences."""
    areas = read_input(spark, source, "areas")
    pairs = diff_in_diff(
        figures.read_plausible_rates(spark, source), areas, "rate", pre, post
    )
    effects = (
        pairs.select("area_id", "did_estimate")
        .dropna()
        .join(areas.select("area_id", "country"), "area_id")
    )
    country_stats = bootstrap_means(
        materialise(effects), "country", "area_id", "did_estimate", resamples, seed
    )
    return country_stats.filter(F.col("n") >= 2).withColumnRenamed("mean", "mean_did")


def match_controls(
    spark: SparkSession, source: Source, pre: YearRange = PRE_SHOCK
) -> DataFrame:
    """Match each treated area to its approximate nearest untreated neighbour by pre-shock unemployment path."""
    area_paths = join_area_attributes(
        _rate_paths(spark, source, pre), read_input(spark, source, "areas")
    )
    paths = materialise(
        area_paths.select(F.col("area_id").alias("id"), "is_treated", "path")
    )
    treated = paths.filter(F.col("is_treated"))
    untreated = paths.filter(~F.col("is_treated"))
    matches = find_approximate_neighbours(
        treated, untreated, dimensions=len(expand_year_range(pre)), extent=100
    )
    return matches.toDF("area_id", "matched_area_id", "distance")


def fixed_effects_did(
    spark: SparkSession,
    source: Source,
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
) -> DataFrame:
    """Estimate the pooled treatment effect of the safety net, with area and year fixed effects."""
    years = (pre[0], post[1])
    rates = join_area_attributes(
        filter_period(figures.read_plausible_rates(spark, source), years),
        read_input(spark, source, "areas"),
    )
    panel = rates.select(
        "area_id",
        "year",
        "rate",
        (F.col("is_treated") & (F.col("year") >= post[0])).alias("exposed"),
    )
    return two_way_fixed_effects(panel, "area_id", "rate", "exposed", years)


def robust_wage_trend(
    spark: SparkSession,
    source: Source,
    centre_year: int = 2017,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit a wage trend per area and industry with Huber regression, which is robust to unit errors and zeros."""
    trends = huber_trend(
        figures.wages(spark, source), SERIES_KEY, "wage", centre_year, tolerance
    )
    return trends.withColumnRenamed("level", f"level_{centre_year}")


def synthetic_control(
    spark: SparkSession,
    source: Source,
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
    ridge: float = 0.1,
) -> DataFrame:
    """Estimate each treated area's effect against a synthetic control of untreated countries, fitted on pre-shock years.

    Paths are centred on their pre-shock mean, so the control has to match an area's shape but not its level.
    """
    years = (pre[0], post[1])
    n_years, n_pre, n_post = (
        len(expand_year_range(year_range)) for year_range in (years, pre, post)
    )
    rates = coordinates("path", n_years)
    pre_mean = sum(rates[:n_pre]) / n_pre
    centred = _rate_paths(spark, source, years).withColumn(
        "path", F.array(*(rate - pre_mean for rate in rates))
    )
    paths = join_area_attributes(centred, read_input(spark, source, "areas"))

    treated = paths.filter(F.col("is_treated"))
    untreated = paths.filter(~F.col("is_treated"))
    area_gaps = synthetic_gaps(
        treated, "area_id", untreated, "country", n_years, n_pre, ridge
    )
    gaps = coordinates("gaps", n_years)
    return area_gaps.select(
        "area_id",
        F.sqrt(sum(gap * gap for gap in gaps[:n_pre]) / n_pre).alias("pre_rmse"),
        (sum(gaps[-n_post:]) / n_post).alias("effect"),
    )


def learned_wage_forecast(
    spark: SparkSession, source: Source, held_out: YearRange = HELD_OUT_YEARS
) -> DataFrame:
    """Train one wage model on the years before ``held_out``, and predict the held-out years for every series.

    The model is deterministic. Its median relative error is logged along with that of a naive baseline.
    """
    wages = figures.read_positive_wages(spark, source)
    countries = areas_by_name(read_input(spark, source, "areas"), "country").drop(
        "area_id"
    )
    model = fit_growth_model(
        wages.filter(F.col("year") < held_out[0]).join(countries, "area")
    )

    year = F.col("year")
    predictions = model.withColumn(
        "year", F.explode(F.lit(list(expand_year_range(held_out))))
    ).select(
        *SERIES_KEY,
        "year",
        predicted_wage(year).alias("predicted_wage"),
        baseline_wage(year).alias("baseline_wage"),
    )
    actual = filter_period(wages, held_out).withColumnRenamed("wage", "actual_wage")
    scored = materialise(predictions.join(actual, [*SERIES_KEY, "year"], "left"))

    errors = (
        F.abs(F.col(name) / F.col("actual_wage") - 1)
        for name in ("predicted_wage", "baseline_wage")
    )
    model_error, baseline_error = scored.agg(
        *(F.percentile_approx(error, 0.5) for error in errors)
    ).first()
    log.info(
        "Median relative error on held-out years: model %s, baseline %s.",
        model_error,
        baseline_error,
    )
    return scored.drop("baseline_wage")


def cluster_shock_paths(
    spark: SparkSession,
    source: Source,
    years: YearRange = SHOCK_AND_RECOVERY,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster areas with k-means on their unemployment changes relative to the first year of ``years``."""
    later_years = expand_year_range(years)[1:]
    base_rate, *later_rates = coordinates("path", len(later_years) + 1)
    paths = _rate_paths(spark, source, years).withColumn(
        "path", F.array(*(rate - base_rate for rate in later_rates))
    )
    assignments, fitted_clusters = k_means(
        materialise(paths), "area", len(later_rates), clusters, seed
    )
    for cluster in fitted_clusters:
        log.info(
            "Cluster %d has %d areas around %s.",
            cluster.cluster,
            cluster.size,
            cluster.centre,
        )
    changes = (
        F.col("path")[index].alias(f"change_{year}")
        for index, year in enumerate(later_years)
    )
    return assignments.select("area", *changes, "cluster", "distance")
