"""Descriptive chart data from the flat panels. Area names are used as written, including unrecognised ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourpanel.functions.exact import (
    round_half_even,
    round_half_up,
    to_unrounded_double,
)
from labourpanel.operators import aggregates, windows
from labourpanel.operators.aggregates import yearly_means
from labourpanel.operators.joins import align_panels
from labourpanel.operators.shaping import (
    filter_period,
    in_latest_year,
    in_years,
    filter_latest_year,
)
from labourpanel.plans import figures
from labourpanel.plans.figures import AREA_KEY, SERIES_KEY
from labourpanel.sources.inputs import Source, read_input
from labourpanel.study import (
    FOCUS_INDUSTRY,
    HEADCOUNT,
    POST_SHOCK,
    PRE_SHOCK,
    RATE,
    SHARE,
    DISPLAY_YEARS,
    TOTAL,
    WAGE,
    YearRange,
)


def baseline_change(
    spark: SparkSession, source: Source, years: YearRange = DISPLAY_YEARS
) -> DataFrame:
    """Compute the unemployment change since each area's first recorded year. ``years`` only filters the output."""
    changes = windows.change_from_first(
        figures.read_exact_rates(spark, source), AREA_KEY, RATE
    )
    return filter_period(changes, years).select(
        "area",
        "year",
        to_unrounded_double(RATE).alias(RATE),
        round_half_up("change", 2).alias("change_from_baseline"),
    )


def panel_premium(
    spark: SparkSession,
    source: Source,
    years: YearRange = DISPLAY_YEARS,
    places: int = 3,
) -> DataFrame:
    """Compute the ratio of each industry's wage to the all-industry wage for the same area and year."""
    is_total = F.col("industry") == TOTAL
    ratios = windows.ratio_to_benchmark(
        filter_period(figures.read_exact_wages(spark, source), years),
        AREA_KEY,
        WAGE,
        is_total,
    )
    return ratios.filter(~is_total & F.col("benchmark").isNotNull()).select(
        "area",
        "industry",
        "year",
        to_unrounded_double(WAGE).alias("wage"),
        to_unrounded_double("benchmark").alias("avg_wage"),
        round_half_up("ratio", places).alias("premium_ratio"),
    )


def wage_growth_series(
    spark: SparkSession,
    source: Source,
    years: YearRange = DISPLAY_YEARS,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Compute year-over-year wage growth for the focus industry, with and without forward-filling missing wages.

    Growth is computed over the full history before filtering to ``years``, so the first year shown has a value.
    """
    unfilled_growth = windows.pct_growth(
        figures.read_exact_focus_wages(spark, source, focus), AREA_KEY, WAGE, "plain"
    )
    growth = windows.pct_growth(
        unfilled_growth, AREA_KEY, WAGE, "padded", fill=True
    ).select(
        "area",
        "year",
        to_unrounded_double(WAGE).alias(WAGE),
        to_unrounded_double("plain").alias("yoy_growth"),
        to_unrounded_double("padded").alias("yoy_growth_padded"),
    )
    return filter_period(growth, years).dropna(subset=["yoy_growth_padded"])


def parallel_trends(
    spark: SparkSession, source: Source, pre: YearRange = PRE_SHOCK
) -> DataFrame:
    """Index pre-shock unemployment to the period's first year to check for parallel trends across areas."""
    indexed = windows.rebase_index(
        filter_period(figures.read_exact_rates(spark, source), pre),
        AREA_KEY,
        RATE,
        pre[0],
    )
    return indexed.select(
        "area",
        "year",
        to_unrounded_double(RATE).alias(RATE),
        round_half_even("index", 1).alias("indexed"),
    )


def period_means(
    spark: SparkSession,
    source: Source,
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
) -> DataFrame:
    """Compute each area's mean unemployment rate before and during the shock, with one row per period."""
    rates = filter_period(figures.read_exact_rates(spark, source), (pre[0], post[1]))
    return aggregates.period_means(
        rates, AREA_KEY, RATE, {"pre": pre, "post": post}
    ).withColumnRenamed("mean", "mean_rate")


def latest_wages(
    spark: SparkSession, source: Source, years: YearRange = DISPLAY_YEARS
) -> DataFrame:
    """Return wages by area and industry for the latest year in ``years`` that has rows for any industry."""
    industry_wages = filter_period(
        read_input(spark, source, "wage_panel"), years
    ).filter(F.col("industry") != TOTAL)
    return filter_latest_year(industry_wages).select("area", "year", "industry", WAGE)


def employment_view(
    spark: SparkSession,
    source: Source,
    years: YearRange = DISPLAY_YEARS,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Return data for three employment charts: the latest composition, and the focus industry's trend and latest year."""
    panel = read_input(spark, source, "employment_panel").select(
        "area", "year", "industry", HEADCOUNT, SHARE
    )
    is_display_year = in_years(years)
    is_focus = F.col("industry") == focus
    view_conditions = {
        "composition": in_latest_year(panel, is_display_year)
        & (F.col("industry") != TOTAL),
        "focus_trend": is_focus & is_display_year,
        "focus_latest": is_focus & in_latest_year(panel, is_focus),
    }
    tagged = panel.withColumn(
        "views",
        F.array(
            *(F.when(condition, name) for name, condition in view_conditions.items())
        ),
    )
    return tagged.select(F.explode("views").alias("view_name"), *panel.columns).dropna(
        subset=["view_name"]
    )


def endpoint_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute wage growth for each area and industry between that series' first and last year."""
    growth = aggregates.endpoint_growth(
        figures.read_exact_wages(spark, source), SERIES_KEY, WAGE
    )
    return growth.withColumnsRenamed(
        {"first_value": "first_wage", "last_value": "last_wage"}
    )


def country_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each country's employment-weighted wage with the cross-country mean, by industry and year."""
    headcounts = yearly_means(
        read_input(spark, source, "employment_panel"), SERIES_KEY, HEADCOUNT, "persons"
    )
    wages_with_headcounts = align_panels(
        figures.wages(spark, source), headcounts.filter(F.col("persons") > 0)
    )
    countries = read_input(spark, source, "areas").select(
        F.col("area_name").alias("area"), "country"
    )
    totals = (
        wages_with_headcounts.join(countries.distinct(), "area")
        .groupBy("country", "industry", "year")
        .agg(
            F.count("*").alias("areas"),
            F.sum("persons").alias("employment"),
            (F.sum(F.col("persons") * F.col("wage")) / F.sum("persons")).alias(
                "weighted_wage"
            ),
        )
    )
    cross_country_mean = F.avg("weighted_wage").over(
        Window.partitionBy("industry", "year")
    )
    return totals.withColumn(
        "index_vs_average", F.try_divide("weighted_wage", cross_country_mean) * 100
    )
