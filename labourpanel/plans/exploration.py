"""Exploratory analysis and data profiling of the panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators import profiling
from labourpanel.operators.shaping import union_with_table_name
from labourpanel.plans.figures import SERIES_KEY
from labourpanel.sources.inputs import Source, read_input, read_required
from labourpanel.study import (
    PANEL_VALUE_COLUMNS,
    PANEL_YEARS,
    PANELS,
    RATE,
    TOTAL,
    WAGE,
    YearRange,
)

CATEGORY_COLUMNS = {
    "wage_panel": ("industry", "industry_code", "wage_local_currency"),
    "employment_panel": ("industry", "industry_code"),
}


def profile_panels(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each panel column: data type, null count, distinct count and year range."""
    panels = read_required(spark, source, *PANELS)
    return union_with_table_name(
        {name: profiling.profile_columns(panel) for name, panel in panels.items()},
        "table_name",
    )


def describe_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the wage panel's numeric columns for each industry, with exact quartiles."""
    panel = read_input(spark, source, "wage_panel")
    return profiling.describe_numeric(panel, ["industry"], ["year", "wage_local", WAGE])


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each industry, code and unit in the panels, most frequent first, to help find inconsistent spellings."""
    counts = {
        name: profiling.value_counts(read_input(spark, source, name), columns)
        for name, columns in CATEGORY_COLUMNS.items()
    }
    return union_with_table_name(counts, "table_name").orderBy(
        "table_name", "column_name", F.desc("frequency"), "category"
    )


def preview(spark: SparkSession, source: Source, rows: int = 8) -> DataFrame:
    """Return the first rows of the unemployment panel, sorted by year, area and rate as storage order is arbitrary."""
    panel = read_input(spark, source, "unemployment_panel").select("area", "year", RATE)
    return panel.orderBy("year", "area", F.asc_nulls_last(RATE)).limit(rows)


def coverage_gaps(
    spark: SparkSession, source: Source, years: YearRange = PANEL_YEARS
) -> DataFrame:
    """Report each range of consecutive missing years per panel series, without interpolating."""
    panels = read_required(spark, source, *PANELS)
    panels["unemployment_panel"] = panels["unemployment_panel"].withColumn(
        "industry", F.lit(TOTAL)
    )
    gaps = {
        name: profiling.coverage_gaps(
            panel, SERIES_KEY, PANEL_VALUE_COLUMNS[name], years
        )
        for name, panel in panels.items()
    }
    return union_with_table_name(gaps, "panel")
