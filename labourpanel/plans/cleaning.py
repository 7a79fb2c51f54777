"""Cleaning stage: transform raw cube and series tables into three comparable annual panels."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators import cleaners, harmonise
from labourpanel.operators.shaping import (
    conform_to_schema,
    filter_period,
    slice_panel,
    union_with_table_name,
    union_tables,
)
from labourpanel.schemas import CLEAN_PANEL_SCHEMAS
from labourpanel.session import materialise, observe_metrics, run_concurrently
from labourpanel.sources.inputs import (
    Source,
    empty_table,
    read_available,
    read_input,
    read_required,
)
from labourpanel.sources.store import StagedWrite, OutDir, Store, StoredTable
from labourpanel.study import (
    PANEL_VALUE_COLUMNS,
    PANEL_BY_FACT,
    PANEL_YEARS,
    RATE,
    YearRange,
)

log = logging.getLogger(__name__)

ALL_PANELS = (
    "panel string, area string, year int, industry_code string, industry string, unemployment_rate double, "
    "wage_local double, wage_local_currency string, wage_annual_usd_ppp double, employment_count bigint, "
    "employment_pct double"
)

# Minimum number of source types (cube, series) per panel. The unemployment panel compares them, so it needs both.
SOURCES_NEEDED = {"unemployment_panel": 2, "wage_panel": 1, "employment_panel": 1}


class UnreadableYears(ValueError):
    """Raised in strict mode when a cell's year cannot be parsed."""


def _panel_table(store: Store, name: str) -> StoredTable:
    return store.csv_table(f"panels/{name}", CLEAN_PANEL_SCHEMAS[name])


def read_panels(spark: SparkSession, out_dir: OutDir) -> dict[str, DataFrame]:
    """Read the panels written by :func:`build_panels` for use in a job's ``source``."""
    tables = {
        name: _panel_table(Store(spark, out_dir), name) for name in CLEAN_PANEL_SCHEMAS
    }
    return {name: table.read() for name, table in tables.items() if table.exists()}


def _quarantine_unparseable_years(store: Store, cells: DataFrame, strict: bool) -> None:
    count = store.quarantine("unreadable_years", cleaners.unreadable_years(cells))
    if count and strict:
        raise UnreadableYears(
            f"{count} cells have an unreadable year; see {store.path}/quarantine."
        )


def _series_years(
    spark: SparkSession, source: Source, **series_labels: str
) -> DataFrame:
    points, catalog, areas = read_required(
        spark, source, "series_points", "series_catalog", "areas"
    ).values()
    return cleaners.aggregate_series_by_year(
        points, slice_panel(catalog, **series_labels), areas
    )


def clean_annual_rate(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    years: YearRange = PANEL_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Extract headline unemployment rates from annual cube cells, keeping null rates and logging their count.

    Cells with an unparseable year are quarantined. If ``strict`` is set, they also fail the job.
    """
    cells, areas = read_required(spark, source, "cube_cells", "areas").values()
    rates = cleaners.clean_annual_rate(cells, areas, years)
    quarantine_task = partial(
        _quarantine_unparseable_years,
        Store(spark, out_dir),
        cleaners.filter_headline_rate_cells(cells),
        strict,
    )
    _, null_count = run_concurrently(
        spark, quarantine_task, rates.filter(F.col(RATE).isNull()).count
    )
    log.info("%d annual unemployment rates are missing.", null_count)
    return rates


def clean_monthly_rate(
    spark: SparkSession, source: Source, years: YearRange = PANEL_YEARS
) -> DataFrame:
    """Average monthly unemployment rates into annual panel rows."""
    return cleaners.clean_monthly_rate(
        filter_period(_series_years(spark, source, measure="unemployment"), years)
    )


def wages_from_wage_bill(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    years: YearRange = PANEL_YEARS,
) -> DataFrame:
    """Derive annual wages per person from wage bills and headcounts. Measure labels matching both are quarantined."""
    cells, *lookups = read_required(
        spark, source, "cube_cells", "areas", "industry_labels", "ppp_factors"
    ).values()
    totals = materialise(cleaners.aggregate_cell_totals(cells, "wages"))
    Store(spark, out_dir).quarantine(
        "ambiguous_measures", cleaners.ambiguous_measures(totals)
    )
    return cleaners.wages_from_wage_bill(totals, *lookups, years)


def wages_from_hourly(
    spark: SparkSession, source: Source, years: YearRange = PANEL_YEARS
) -> DataFrame:
    """Convert monthly observations of hourly USD wages to annual wage rows."""
    hourly_totals = _series_years(
        spark, source, measure="wages", unit=cleaners.HOURLY_DOLLARS
    )
    return cleaners.wages_from_hourly(filter_period(hourly_totals, years))


def employment_from_breakdown(
    spark: SparkSession, source: Source, years: YearRange = PANEL_YEARS
) -> DataFrame:
    """Derive headcounts and workforce shares from annual industry breakdowns that include a total row."""
    cells, *lookups = read_required(
        spark, source, "cube_cells", "areas", "industry_labels"
    ).values()
    return cleaners.employment_from_breakdown(
        cleaners.aggregate_cell_totals(cells, "employment"), *lookups, years
    )


def employment_from_monthly(
    spark: SparkSession, source: Source, years: YearRange = PANEL_YEARS
) -> DataFrame:
    """Convert monthly headcounts to annual counts and shares of a separately sourced workforce total."""
    totals = filter_period(_series_years(spark, source, measure="employment"), years)
    return cleaners.employment_from_monthly(
        totals, read_input(spark, source, "workforce_totals")
    )


def normalise_wages(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise wage series with mixed currencies and pay periods to annual PPP-adjusted USD."""
    totals = _series_years(spark, source, measure="wages")
    return cleaners.normalise_wages(totals, read_input(spark, source, "ppp_factors"))


def complete_employment(spark: SparkSession, source: Source) -> DataFrame:
    """Fill in the employment panel's missing shares, counts and total rows using the workforce totals."""
    tables = read_required(
        spark, source, "employment_panel", "areas", "workforce_totals"
    )
    return cleaners.complete_employment(*tables.values())


def harmonise_labels(
    spark: SparkSession, source: Source, max_distance: int = 3
) -> DataFrame:
    """Audit the industry crosswalk: report each agency label's mapping and suggest matches for unmapped labels."""
    cells, crosswalk = read_required(
        spark, source, "cube_cells", "industry_labels"
    ).values()
    label_counts = materialise(
        cells.filter(F.col("industry").isNotNull())
        .groupBy(F.col("industry").alias("label"))
        .agg(F.count("*").alias("cells"), F.count_distinct("area_id").alias("areas"))
    )
    labels = harmonise.harmonise_labels(label_counts, "label", crosswalk)
    suggestions = harmonise.suggest_labels(
        labels.filter(~F.col("mapped")), crosswalk, max_distance
    )
    return labels.join(suggestions, "label", "left").select(
        "label",
        "mapped",
        "industry",
        "cells",
        "areas",
        "suggested_industry",
        "distance",
    )


def _clean_cube_panels(
    spark: SparkSession, source: Source, store: Store, years: YearRange, strict: bool
) -> dict[str, DataFrame]:
    tables = read_required(
        spark, source, "cube_cells", "areas", "industry_labels", "ppp_factors"
    )
    cells, areas, crosswalk, ppp_factors = tables.values()

    def aggregate_and_quarantine() -> DataFrame:
        totals = materialise(
            cleaners.aggregate_cell_totals(cells, "wages", "employment")
        )
        store.quarantine("ambiguous_measures", cleaners.ambiguous_measures(totals))
        return totals

    _, totals = run_concurrently(
        spark,
        partial(_quarantine_unparseable_years, store, cells, strict),
        aggregate_and_quarantine,
    )
    return {
        "unemployment_panel": cleaners.clean_annual_rate(cells, areas, years),
        "wage_panel": cleaners.wages_from_wage_bill(
            totals, areas, crosswalk, ppp_factors, years
        ),
        "employment_panel": cleaners.employment_from_breakdown(
            totals, areas, crosswalk, years
        ),
    }


def _clean_series_panels(
    spark: SparkSession, source: Source, years: YearRange
) -> dict[str, DataFrame]:
    # series_points is the largest table. Materialise its totals so the three cleaners share a single scan.
    totals = materialise(filter_period(_series_years(spark, source), years))
    return {
        "unemployment_panel": cleaners.clean_monthly_rate(totals),
        "wage_panel": cleaners.wages_from_hourly(totals),
        "employment_panel": cleaners.employment_from_monthly(
            totals, read_input(spark, source, "workforce_totals")
        ),
    }


def clean_panels(
    store: Store, source: Source, years: YearRange = PANEL_YEARS, strict: bool = False
) -> dict[str, DataFrame]:
    """Clean the available raw tables and return the panels that have enough sources."""
    spark = store.spark
    cleaners_by_table = {
        "cube_cells": partial(_clean_cube_panels, spark, source, store, years, strict),
        "series_points": partial(_clean_series_panels, spark, source, years),
    }
    source_panels = run_concurrently(
        spark,
        *(
            cleaners_by_table[name]
            for name in read_available(spark, source, *cleaners_by_table)
        ),
    )
    panel_names = [
        name
        for name, min_sources in SOURCES_NEEDED.items()
        if len(source_panels) >= min_sources
    ]
    return {
        name: union_tables(panels[name] for panels in source_panels)
        for name in panel_names
    }


def write_panels(
    store: Store, source: Source, years: YearRange = PANEL_YEARS, strict: bool = False
) -> Mapping[str, StoredTable]:
    """Overwrite the panels that have enough sources. All writes are staged before any is published."""
    panels = clean_panels(store, source, years, strict)
    tables = {name: _panel_table(store, name) for name in panels}
    for name in SOURCES_NEEDED.keys() - tables.keys():
        log.warning("%s was not written, for lack of a raw table.", name)

    def stage_panel(name: str) -> StagedWrite:
        metrics = {
            "rows": F.count("*"),
            "missing": F.count_if(F.col(PANEL_VALUE_COLUMNS[name]).isNull()),
        }
        observed_df, observation = observe_metrics(panels[name], metrics)
        staged_write = tables[name].stage(observed_df)
        log.info(
            "%s has %d rows, %d of them missing their figure.",
            name,
            observation.get["rows"],
            observation.get["missing"],
        )
        return staged_write

    staged_writes = run_concurrently(
        store.spark, *(partial(stage_panel, name) for name in tables)
    )
    run_concurrently(
        store.spark, *(staged_write.publish for staged_write in staged_writes)
    )
    return tables


def build_panels(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    years: YearRange = PANEL_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Run all six cleaners, write one CSV table per panel, and return the written rows tagged with their panel name."""
    tables = write_panels(Store(spark, out_dir), source, years, strict)
    if not tables:
        return empty_table(spark, ALL_PANELS)
    written_panels = {
        fact: tables[name].read()
        for fact, name in PANEL_BY_FACT.items()
        if name in tables
    }
    return conform_to_schema(union_with_table_name(written_panels, "panel"), ALL_PANELS)
