"""The standard warehouse reports. They cover known areas only and use SQL rounding (ties away from zero)."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.exact import (
    ExactFraction,
    round_half_up,
    to_unrounded_double,
)
from labourpanel.functions.pooled import FractionSum, SumRatio
from labourpanel.operators import windows
from labourpanel.operators.aggregates import median_vs_mean, period_change
from labourpanel.operators.joins import filter_known_areas
from labourpanel.operators.outliers import attach_group_stats
from labourpanel.operators.profiling import table_counts
from labourpanel.operators.shaping import (
    conform_to_schema,
    filter_period,
    in_years,
    filter_latest_year,
    slice_panel,
    union_with_table_name,
)
from labourpanel.operators.star import as_panels
from labourpanel.plans import figures
from labourpanel.plans.figures import AREA_KEY
from labourpanel.plans.warehouse import read_warehouse, refresh_warehouse
from labourpanel.session import cached, run_concurrently
from labourpanel.sources.database import run_sql
from labourpanel.sources.inputs import Source, read_input, read_required
from labourpanel.sources.store import OutDir, Store
from labourpanel.study import (
    FOCUS_INDUSTRY,
    PANEL_YEARS,
    PANELS,
    POST_SHOCK,
    PRE_SHOCK,
    RATE,
    SHARE,
    SHOCK_AND_RECOVERY,
    DISPLAY_YEARS,
    TOTAL,
    WAGE,
    YearRange,
)

HEADLINE_RATES = """
SELECT year, area AS area_name, unemployment_rate
FROM unemployment_panel LEFT SEMI JOIN areas ON area = area_name
WHERE year BETWEEN :start_year AND :end_year
ORDER BY year, area_name
"""


def _filter_known_areas(
    spark: SparkSession, source: Source, rows: DataFrame
) -> DataFrame:
    return filter_known_areas(rows, read_input(spark, source, "areas"))


def _read_known_area_rates(spark: SparkSession, source: Source) -> DataFrame:
    return _filter_known_areas(spark, source, figures.read_exact_rates(spark, source))


def _read_known_area_focus_wages(
    spark: SparkSession, source: Source, focus: str
) -> DataFrame:
    return _filter_known_areas(
        spark, source, figures.read_exact_focus_wages(spark, source, focus)
    )


def _area_name() -> Column:
    return F.col("area").alias("area_name")


def employment_share_trend(
    spark: SparkSession, source: Source, focus: str = FOCUS_INDUSTRY
) -> DataFrame:
    """Return the focus industry's share of each area's workforce, and its change from the previous available year."""
    shares = windows.period_diff(
        _filter_known_areas(
            spark, source, figures.read_exact_focus_shares(spark, source, focus)
        ),
        AREA_KEY,
        SHARE,
    )
    return shares.select(
        "year",
        _area_name(),
        to_unrounded_double(SHARE).alias(SHARE),
        to_unrounded_double("previous").alias("prev_year_pct"),
        round_half_up("change", 2).alias("yoy_change"),
    ).orderBy("year", "area_name")


def wage_index(
    spark: SparkSession, source: Source, focus: str = FOCUS_INDUSTRY
) -> DataFrame:
    """Index each area's focus-industry wage against that year's unweighted mean across areas (mean = 100)."""
    indexed = windows.index_vs_mean(
        _read_known_area_focus_wages(spark, source, focus), ["year"], WAGE
    )
    index = round_half_up(SumRatio.unpack("index"), 1).alias("index_vs_average")
    return indexed.select(
        "year", _area_name(), to_unrounded_double(WAGE).alias(WAGE), index
    ).orderBy("year", "area_name")


def shock_impact(
    spark: SparkSession, source: Source, years: YearRange = SHOCK_AND_RECOVERY
) -> DataFrame:
    """Return the change in unemployment during the shock, relative to each area's earliest rate within ``years``."""
    changes = windows.change_from_first(
        filter_period(_read_known_area_rates(spark, source), years), AREA_KEY, RATE
    )
    change = round_half_up("change", 2).alias(f"change_from_{years[0]}_baseline")
    return changes.select(
        "year", _area_name(), to_unrounded_double(RATE).alias(RATE), change
    ).orderBy("year", "area_name")


def industry_composition(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """List each area's workforce shares by known industry for ``year`` (default: the latest year across all areas)."""
    industry_names = read_input(spark, source, "industries").select(
        F.col("common_name").alias("industry")
    )
    shares = _filter_known_areas(
        spark, source, read_input(spark, source, "employment_panel")
    ).join(industry_names, "industry", "left_semi")
    year_shares = (
        filter_latest_year(shares)
        if year is None
        else shares.filter(F.col("year") == F.lit(year))
    )
    return (
        year_shares.filter(F.col("industry") != TOTAL)
        .select(_area_name(), "industry", SHARE)
        .orderBy("area_name", F.desc_nulls_first(SHARE))
    )


def wage_premium(
    spark: SparkSession, source: Source, focus: str = FOCUS_INDUSTRY
) -> DataFrame:
    """Compare the focus industry's wage with the all-industry wage of the same area and year."""
    wages = _filter_known_areas(
        spark,
        source,
        figures.read_exact_wages(spark, source).filter(
            F.col("industry").isin(focus, TOTAL)
        ),
    )
    ratios = windows.ratio_to_benchmark(
        wages, AREA_KEY, WAGE, F.col("industry") == TOTAL
    )
    return (
        slice_panel(ratios.filter(F.col("benchmark").isNotNull()), industry=focus)
        .select(
            "year",
            _area_name(),
            to_unrounded_double(WAGE).alias("tech_wage_ppp"),
            to_unrounded_double("benchmark").alias("avg_wage_ppp"),
            round_half_up("ratio", 2).alias("tech_premium_ratio"),
        )
        .orderBy("year", "area_name")
    )


def did_table(
    spark: SparkSession,
    source: Source,
    pre: YearRange = PRE_SHOCK,
    post: YearRange = POST_SHOCK,
) -> DataFrame:
    """Return each area's pre/post change in mean unemployment, and the difference from the previous area's change.

    Areas are ordered by name, regardless of treatment. ``experiments.diff_in_diff`` compares treated/control pairs.
    """
    rates = _read_known_area_rates(spark, source).filter(in_years(pre) | in_years(post))
    changes = rates.groupBy(_area_name()).agg(
        period_change(ExactFraction.unpack(RATE), pre, post).pack().alias("change")
    )
    deltas = changes.select(
        "area_name", round_half_up(FractionSum.unpack("change"), 3).alias("delta")
    )
    return (
        windows.adjacent_difference(deltas, "area_name", "delta")
        .select("area_name", "delta", F.round("difference", 3).alias("did_estimate"))
        .orderBy("area_name")
    )


def _rounded_growth(spark: SparkSession, source: Source, focus: str) -> DataFrame:
    growth = windows.pct_growth(
        _read_known_area_focus_wages(spark, source, focus), AREA_KEY, WAGE
    )
    non_null_growth = growth.filter(to_unrounded_double("growth").isNotNull())
    return non_null_growth.select(
        _area_name(), "year", round_half_up("growth", 2).alias("yoy_growth_pct")
    )


def wage_growth_quartiles(
    spark: SparkSession, source: Source, focus: str = FOCUS_INDUSTRY
) -> DataFrame:
    """Assign each area's years to quartiles of focus-industry wage growth, where 4 is the fastest."""
    quartile = windows.quantile_buckets(["area_name"], "yoy_growth_pct", 4)
    return (
        _rounded_growth(spark, source, focus)
        .withColumn("growth_quartile", quartile)
        .orderBy("area_name", "year")
    )


def wage_median(
    spark: SparkSession, source: Source, focus: str = FOCUS_INDUSTRY
) -> DataFrame:
    """Compare each area's median and mean focus-industry wage over all years; a large difference indicates skewness."""
    return median_vs_mean(
        _read_known_area_focus_wages(spark, source, focus), AREA_KEY, WAGE
    ).select(
        _area_name(),
        F.col("median").alias("median_tech_wage_ppp"),
        F.col("mean").alias("mean_tech_wage_ppp"),
        round_half_up(FractionSum.unpack("excess")).alias("mean_minus_median"),
    )


def wage_growth_outliers(
    spark: SparkSession,
    source: Source,
    focus: str = FOCUS_INDUSTRY,
    deviations: float = 1,
) -> DataFrame:
    """Flag years in which focus-industry wage growth is an outlier relative to the area's mean."""
    growth = _rounded_growth(spark, source, focus)
    return (
        attach_group_stats(
            growth, ["area_name"], "yoy_growth_pct", places=2, deviations=deviations
        )
        .withColumnsRenamed({"mean": "area_mean", "std": "area_stddev"})
        .orderBy("area_name", "year")
    )


def unemployment_series(
    spark: SparkSession,
    source: Source,
    years: YearRange = PANEL_YEARS,
    sql: str = HEADLINE_RATES,
) -> DataFrame:
    """Run a SQL query for the annual headline rates, with ``:start_year`` and ``:end_year`` as bind parameters."""
    tables = read_required(spark, source, "unemployment_panel", "areas")
    return run_sql(spark, sql, tables, start_year=years[0], end_year=years[1])


def analyst_reports(
    spark: SparkSession,
    source: Source,
    focus: str = FOCUS_INDUSTRY,
    years: YearRange = PANEL_YEARS,
    year: int = DISPLAY_YEARS[1],
) -> DataFrame:
    """Union the five standard analyst reports into one table with ``report``, ``value`` and ``comparison`` columns.

    ``years`` bounds the unemployment series, and ``year`` selects the year of the industry composition.
    """

    def conform_report(
        df: DataFrame, value_col: str, comparison_col: str | None = None
    ) -> DataFrame:
        schema = "year int, area_name string, industry string, value double, comparison double"
        return conform_to_schema(
            df,
            schema,
            value=F.col(value_col),
            comparison=F.col(comparison_col) if comparison_col else F.lit(None),
        )

    composition = industry_composition(spark, source, year).withColumn(
        "year", F.lit(year)
    )
    reports = {
        "employment_share_trend": conform_report(
            employment_share_trend(spark, source, focus), SHARE, "yoy_change"
        ),
        "wage_index": conform_report(
            wage_index(spark, source, focus), WAGE, "index_vs_average"
        ),
        "wage_premium": conform_report(
            wage_premium(spark, source, focus), "tech_wage_ppp", "tech_premium_ratio"
        ),
        "unemployment_series": conform_report(
            unemployment_series(spark, source, years), RATE
        ),
        "industry_composition": conform_report(composition, SHARE),
    }
    return union_with_table_name(reports, "report")


def report_suite(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Run the nine standard reports, overwrite their output tables, and return row and area counts for each."""
    store = Store(spark, out_dir)
    tables = read_required(spark, source, *PANELS, "areas", "industries")
    reports = {
        "employment_share_trend": partial(employment_share_trend, focus=focus),
        "wage_index": partial(wage_index, focus=focus),
        "shock_impact": shock_impact,
        "industry_composition": industry_composition,
        "wage_premium": partial(wage_premium, focus=focus),
        "did_table": did_table,
        "wage_growth_quartiles": partial(wage_growth_quartiles, focus=focus),
        "wage_median": partial(wage_median, focus=focus),
        "wage_growth_outliers": partial(wage_growth_outliers, focus=focus),
    }

    def write_report(name: str) -> DataFrame:
        return store.replace(f"reports/{name}", reports[name](spark, tables)).select(
            "area_name"
        )

    # Cache the two DataFrames that six of the reports start from. Spark reuses them by matching their query plans.
    with cached(_read_known_area_focus_wages(spark, tables, focus)), cached(
        _read_known_area_rates(spark, tables)
    ):
        outputs = run_concurrently(
            spark, *(partial(write_report, name) for name in reports)
        )
    return table_counts(
        dict(zip(reports, outputs)),
        "report",
        F.count_distinct("area_name").alias("areas"),
    )


def warehouse_report_suite(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Reload the star schema and run the nine reports on it, so that rejected rows cannot distort them."""
    store_path = Store(spark, out_dir).path
    refresh_warehouse(spark, source, store_path)
    return report_suite(
        spark, as_panels(read_warehouse(spark, store_path)), store_path, focus
    )
