"""Natural experiment analyses of the shock, comparing treated areas (those with a strong safety net) with controls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators import inference
from labourpanel.operators.aggregates import yearly_means
from labourpanel.operators.inference import compare_pre_post, sample_summary
from labourpanel.operators.joins import (
    ARMS,
    pair_treated_with_control,
    join_area_attributes,
)
from labourpanel.operators.shaping import filter_period
from labourpanel.operators.windows import value_where
from labourpanel.plans import figures
from labourpanel.plans.figures import AREA_KEY, SERIES_KEY
from labourpanel.sources.inputs import Source, read_input
from labourpanel.study import HEADCOUNT, POST_SHOCK, PRE_SHOCK, YearRange

# Equal growth rates can give slightly different log changes. Pooled variance below this is floating-point noise.
LOG_NOISE_VARIANCE = 1e-12


def diff_in_diff(
    spark: SparkSession,
    source: Source,
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
) -> DataFrame:
    """Compute the difference-in-differences estimate of unemployment for each treated/control pair."""
    return inference.diff_in_diff(
        figures.rates(spark, source),
        read_input(spark, source, "areas"),
        "rate",
        pre,
        post,
    )


def two_sample_ttest(
    spark: SparkSession, source: Source, post: YearRange = POST_SHOCK
) -> DataFrame:
    """Run a two-sample t-test on unemployment rates in the ``post`` period for each treated/control pair."""
    sample_stats = (
        filter_period(figures.rates(spark, source), post)
        .groupBy("area")
        .agg(*sample_summary(F.col("rate")))
    )
    results = inference.two_sample_ttest(
        pair_treated_with_control(sample_stats, read_input(spark, source, "areas"))
    )
    return results.drop("difference")


def _compute_pair_gaps(
    yearly: DataFrame, areas: DataFrame, on: list[str], value: str
) -> DataFrame:
    arm_columns = (F.col(f"{arm}.{value}").alias(f"{arm}_{value}") for arm in ARMS)
    gaps = inference.add_control_gap(yearly, areas, on, value)
    return gaps.select(
        "area_id", "control_area_id", *on, *arm_columns, "gap", "gap_pct", "direction"
    )


def entity_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the control-minus-treated wage gap per pair, industry and year."""
    return _compute_pair_gaps(
        figures.wages(spark, source),
        read_input(spark, source, "areas"),
        ["industry", "year"],
        "wage",
    )


def unemployment_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the control-minus-treated unemployment gap per pair and year."""
    return _compute_pair_gaps(
        figures.rates(spark, source),
        read_input(spark, source, "areas"),
        ["year"],
        "rate",
    )


def industry_did(
    spark: SparkSession,
    source: Source,
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
) -> DataFrame:
    """Run a difference-in-differences test on log employment per industry, comparing treated areas with all others."""
    positive_employment = read_input(spark, source, "employment_panel").filter(
        F.col(HEADCOUNT) > 0
    )
    headcounts = yearly_means(positive_employment, SERIES_KEY, HEADCOUNT, "persons")
    log_changes = compare_pre_post(
        headcounts, SERIES_KEY, 100 * F.log("persons"), pre, post
    )
    changes = join_area_attributes(log_changes, read_input(spark, source, "areas"))
    arm_filters = {"treated": F.col("is_treated"), "control": ~F.col("is_treated")}
    sample_stats = changes.groupBy("industry").agg(
        *(
            F.struct(*sample_summary(F.when(in_arm, F.col("change")))).alias(arm)
            for arm, in_arm in arm_filters.items()
        )
    )
    return inference.two_sample_ttest(
        sample_stats, least_variance=LOG_NOISE_VARIANCE
    ).select(
        "industry",
        "n_treated",
        "n_control",
        F.col("difference").alias("did_estimate"),
        "t_stat",
        "p_value",
    )


def event_study(
    spark: SparkSession, source: Source, base_year: int = PRE_SHOCK[1]
) -> DataFrame:
    """Compute the mean treated-minus-control unemployment gap per year, relative to the gap in ``base_year``.

    Pre-shock estimates near zero support parallel trends; post-shock estimates show the treatment effect over time.
    """
    base_rate = value_where(F.col("year") == base_year, "rate", AREA_KEY)
    rate_changes = figures.read_plausible_rates(spark, source).select(
        "area", "year", (F.col("rate") - base_rate).alias("move")
    )
    effect = F.col("treated.move") - F.col("control.move")
    return (
        pair_treated_with_control(
            rate_changes.dropna(), read_input(spark, source, "areas"), ["year"]
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(effect).alias("mean_effect"),
            (F.stddev_samp(effect) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
