"""The key metrics scorecard and the job that writes all dashboard extracts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.exact import ExactFraction, to_unrounded_double
from labourpanel.functions.pooled import FractionSum
from labourpanel.functions.units import percent_change
from labourpanel.functions.verdicts import format_metric
from labourpanel.operators.aggregates import period_change
from labourpanel.operators.joins import pair_treated_with_control
from labourpanel.operators.profiling import table_counts
from labourpanel.operators.shaping import filter_period, union_tables
from labourpanel.plans import charts, correlations, experiments, figures, trends
from labourpanel.session import cached, run_concurrently
from labourpanel.sources.inputs import Source, read_input, read_required
from labourpanel.sources.store import OutDir, Store
from labourpanel.study import (
    FOCUS_INDUSTRY,
    PANELS,
    POST_SHOCK,
    PRE_SHOCK,
    RATE,
    SHARE,
    DISPLAY_YEARS,
    WAGE,
    YearRange,
)


def _area_scores(
    spark: SparkSession,
    source: Source,
    focus: str,
    year: int,
    pre: YearRange,
    post: YearRange,
) -> DataFrame:
    """Return one row of scorecard metrics per area. The panels are unioned to avoid joins."""
    shares = figures.read_exact_focus_shares(spark, source, focus).filter(
        F.col("year") == year
    )
    rates = filter_period(figures.read_exact_rates(spark, source), (pre[0], post[1]))
    yearly = union_tables(
        [rates, figures.read_exact_focus_wages(spark, source, focus), shares]
    )

    def value_for_year(column: str, target_year: int) -> Column:
        return F.first(
            F.when(F.col("year") == target_year, F.col(column)), ignorenulls=True
        )

    wage_year = F.when(F.col(WAGE).isNotNull(), F.col("year"))
    return yearly.groupBy("area").agg(
        value_for_year(WAGE, year).alias("wage"),
        value_for_year(SHARE, year).alias("share"),
        value_for_year(RATE, post[0]).alias("rate"),
        period_change(ExactFraction.unpack(RATE), pre, post).pack().alias("change"),
        percent_change(
            F.max_by(to_unrounded_double(WAGE), wage_year),
            F.min_by(to_unrounded_double(WAGE), wage_year),
        ).alias("growth"),
    )


def key_metrics(
    spark: SparkSession,
    source: Source,
    focus: str = FOCUS_INDUSTRY,
    year: int = DISPLAY_YEARS[1],
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
) -> DataFrame:
    """Build the scorecard for each treated/control pair, with formatted display strings.

    Includes the control-minus-treated gaps in focus-industry wages in ``year`` and in unemployment in the shock year,
    the difference-in-differences estimate, and each area's employment share and wage growth over its full history.
    """
    area_metrics = _area_scores(spark, source, focus, year, pre, post)
    pairs = pair_treated_with_control(
        area_metrics, read_input(spark, source, "areas"), keep_empty=True
    ).withColumns(
        {
            "wage_gap": (
                ExactFraction.unpack("control.wage")
                - ExactFraction.unpack("treated.wage")
            ).pack(),
            "did": (
                FractionSum.unpack("treated.change")
                - FractionSum.unpack("control.change")
            ).pack(),
        }
    )
    did = FractionSum.unpack("did")
    share_text_parts = (
        format_metric("treated.share", "percent"),
        F.lit(" vs "),
        format_metric("control.share", "percent"),
    )
    return pairs.select(
        "area_id",
        "control_area_id",
        to_unrounded_double("wage_gap").alias("wage_gap"),
        (
            to_unrounded_double("control.rate") - to_unrounded_double("treated.rate")
        ).alias("rate_gap"),
        to_unrounded_double(did).alias("did_estimate"),
        to_unrounded_double("treated.share").alias("treated_share"),
        to_unrounded_double("control.share").alias("control_share"),
        F.col("treated.growth").alias("treated_growth"),
        F.col("control.growth").alias("control_growth"),
        format_metric("wage_gap", "dollars").alias("wage_gap_text"),
        format_metric(did, "points").alias("did_text"),
        F.concat(*share_text_parts).alias("share_text"),
    )


def dashboard_extracts(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    years: YearRange | None = None,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Overwrite the fifteen dashboard extracts and return their row counts.

    ``years`` overrides each chart's default year range. It does not affect the scorecard, the experiment
    or the forecasts. Nothing is written if an input is missing.
    """
    tables = read_required(spark, source, *PANELS, "areas")
    store = Store(spark, out_dir)
    year_kwargs = {"years": years} if years else {}
    extracts = {
        "key_metrics": partial(key_metrics, focus=focus),
        "two_sample_ttest": experiments.two_sample_ttest,
        "diff_in_diff": experiments.diff_in_diff,
        "parallel_trends": charts.parallel_trends,
        "period_means": charts.period_means,
        "wage_outlook": partial(trends.wage_outlook, focus=focus),
        "projected_gap": trends.projected_gap,
        "baseline_change": partial(charts.baseline_change, **year_kwargs),
        "panel_premium": partial(charts.panel_premium, **year_kwargs),
        "latest_wages": partial(charts.latest_wages, **year_kwargs),
        "wage_trend": partial(trends.wage_trend, focus=focus, **year_kwargs),
        "wage_growth_series": partial(
            charts.wage_growth_series, focus=focus, **year_kwargs
        ),
        "employment_view": partial(charts.employment_view, focus=focus, **year_kwargs),
        "share_vs_unemployment": partial(
            correlations.share_vs_unemployment, focus=focus, **year_kwargs
        ),
        "regression_line": partial(
            correlations.regression_line, focus=focus, **year_kwargs
        ),
    }

    def write_extract(name: str) -> DataFrame:
        return store.replace(
            f"dashboard/{name}", extracts[name](spark, tables)
        ).select()

    # Cache the three tables shared by eleven of the extracts. Spark reuses them by matching query plans.
    with (
        cached(figures.read_exact_rates(spark, tables)),
        cached(figures.read_exact_focus_wages(spark, tables, focus)),
        cached(figures.read_exact_focus_shares(spark, tables, focus)),
    ):
        written = run_concurrently(
            spark, *(partial(write_extract, name) for name in extracts)
        )
    return table_counts(dict(zip(extracts, written)), "extract_name")
