"""Publish panels as SQL tables, export them to CSV and ingest CSV deliveries."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators.shaping import filter_period, union_with_table_name
from labourpanel.schemas import CLEAN_PANEL_SCHEMAS
from labourpanel.session import run_concurrently
from labourpanel.sources.csv_files import read_deliveries, replace_csv_table
from labourpanel.sources.database import publish_table
from labourpanel.sources.inputs import (
    MissingInput,
    Source,
    read_available,
    read_required,
)
from labourpanel.sources.store import OutDir, Store
from labourpanel.study import PANEL_VALUE_COLUMNS, PANELS, DISPLAY_YEARS, YearRange

log = logging.getLogger(__name__)

EXPORT_COLUMNS = (
    "area",
    "year",
    "industry_code",
    "industry",
    "unemployment_rate",
    "wage_local",
    "wage_local_currency",
    "wage_annual_usd_ppp",
    "employment_count",
    "employment_pct",
)


def publish_panels(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Overwrite one SQL table per panel for ad hoc queries, and return control totals per panel and year.

    The ``_panel`` suffix avoids name collisions with the fact tables. A missing panel's table is left unchanged.
    """
    store = Store(spark, out_dir)
    panels = read_available(spark, source, *PANELS)
    if not panels:
        raise MissingInput("There is no panel to publish.")

    def publish(name: str) -> DataFrame:
        table = store.table(f"published/{name}")
        table.replace(panels[name])
        return publish_table(table, name).select(
            "year", "area", F.col(PANEL_VALUE_COLUMNS[name]).alias("figure")
        )

    published = run_concurrently(spark, *(partial(publish, name) for name in panels))
    return (
        union_with_table_name(dict(zip(panels, published)), "panel")
        .groupBy("panel", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("area").alias("areas"),
            F.sum("figure").cast("decimal(28,2)").alias("figure_sum"),
        )
    )


def export_range(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    years: YearRange = DISPLAY_YEARS,
) -> DataFrame:
    """Export a year range of each panel to CSV, replacing the previous export, and return the rows read back."""
    store = Store(spark, out_dir)
    panels = read_required(spark, source, *PANELS)

    def export(name: str) -> DataFrame:
        path = f"{store.path}/exports/{name}"
        exported_panel = replace_csv_table(filter_period(panels[name], years), path)
        log.info("Exported %s to %s.", name, path)
        return exported_panel

    exported = run_concurrently(spark, *(partial(export, name) for name in panels))
    return union_with_table_name(dict(zip(panels, exported)), "panel").select(
        "panel", *EXPORT_COLUMNS
    )


def read_panel_deliveries(
    spark: SparkSession,
    panel: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    area_column: str = "area",
) -> DataFrame:
    """Read a panel's CSV deliveries, matching columns by name. Missing optional deliveries are logged and skipped.

    ``area_column`` is the name of the area column in the source files, such as ``country``.
    """
    schema = f"`{area_column}`" + CLEAN_PANEL_SCHEMAS[panel].removeprefix("area")
    return read_deliveries(spark, schema, required, optional).withColumnRenamed(
        area_column, "area"
    )
