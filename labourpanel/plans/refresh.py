"""Entry point for the end-to-end refresh: responses to raw tables, to panels, to the star schema.

Each stage reads the previous stage's stored output, and replaces its own tables only once they are fully written,
so the refresh is always safe to rerun. Rerunning with the same ``run_id`` also skips completed stages.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.parsing import DECIMAL_TYPE, month_to_period
from labourpanel.operators.shaping import (
    conform_to_schema,
    create_literal_df,
    union_tables,
)
from labourpanel.plans.cleaning import read_panels, write_panels
from labourpanel.plans.ingest import (
    load_cube_feed,
    load_series_feed,
    raw_annual_table,
    raw_monthly_table,
)
from labourpanel.plans.warehouse import (
    publish_warehouse,
    reload_star_schema,
    warehouse_table,
)
from labourpanel.session import run_concurrently
from labourpanel.sources import files
from labourpanel.sources.archive import archive_responses
from labourpanel.sources.inputs import Source, empty_table, read_input, read_required
from labourpanel.sources.store import OutDir, Store
from labourpanel.study import PANEL_VALUE_COLUMNS, PANEL_BY_FACT, PANEL_YEARS, YearRange

log = logging.getLogger(__name__)

LOOKUPS = (
    "series_catalog",
    "areas",
    "industries",
    "industry_labels",
    "ppp_factors",
    "workforce_totals",
)

LOADED = "loaded"

LOADED_FACTS = (
    "fact string, area_id bigint, industry_id bigint, year int, value decimal(12,2), employment_count bigint, "
    "source string"
)


def _run_stage(
    store: Store, run_id: str | None, stage: str, work: Callable[[], object]
) -> None:
    """Call ``work`` unless the stage already has a completion marker for this run."""
    marker = f"{store.path}/runs/{run_id}/{stage}"
    if run_id and files.exists(store.spark, files.escape_glob(marker)):
        log.info("Run %s has already finished stage %s.", run_id, stage)
        return
    work()
    if run_id:
        files.create(store.spark, marker)


def _try_load_feed(
    store: Store, run_id: str | None, feed: str, load: Callable[[], object]
) -> dict[str, str]:
    """Load a feed and return its status. All errors are caught so that one agency's failure cannot block the other."""
    try:
        _run_stage(store, run_id, f"{feed}_feed", load)
    except Exception as error:
        log.exception("The %s feed failed. Its earlier raw tables stay in use.", feed)
        return {
            "feed": feed,
            "status": "failed",
            "error": str(error).partition("\n")[0],
        }
    return {"feed": feed, "status": LOADED, "error": ""}


def _read_raw_tables(store: Store) -> dict[str, DataFrame]:
    """Read the stored raw tables, with the names and schemas that the cleaning jobs expect."""
    annual = raw_annual_table(store)
    monthly = raw_monthly_table(store)
    tables = {}
    if annual.exists():
        tables["cube_cells"] = annual.read()
    if monthly.exists():
        period = month_to_period(F.col("month")).alias("period")
        value = F.col("value").cast(DECIMAL_TYPE)
        tables["series_points"] = monthly.read().select(
            "series_id", "year", period, value
        )
    return tables


def _load_warehouse(store: Store, lookups: dict[str, DataFrame], strict: bool) -> None:
    panels = read_panels(store.spark, store.path)
    for counts in reload_star_schema(store, lookups | panels, strict).collect():
        log.info(
            "Table %s holds %d of %d rows read.",
            counts.table_name,
            counts.rows_loaded,
            counts.rows_read,
        )


def read_loaded_facts(store: Store) -> DataFrame:
    """Union the three fact tables, with each table's primary measure as ``value``."""
    tables = {
        fact: warehouse_table(store, fact).read_or_empty() for fact in PANEL_BY_FACT
    }
    return union_tables(
        conform_to_schema(
            df,
            LOADED_FACTS,
            fact=F.lit(fact),
            value=F.col(PANEL_VALUE_COLUMNS[PANEL_BY_FACT[fact]]),
        )
        for fact, df in tables.items()
    )


def full_refresh(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    load_warehouse: bool = True,
    run_id: str | None = None,
    years: YearRange = PANEL_YEARS,
    strict: bool = False,
    catalog: str | None = None,
) -> DataFrame:
    """Archive and decode the landed responses, rebuild the panels, reload the star schema, and return its facts.

    If a feed fails, the error is logged and its existing raw tables are used; any other error aborts the run. The
    ``feed_status`` table records each feed's outcome. If ``load_warehouse`` is false, the run stops after the panels
    and returns an empty DataFrame. ``catalog`` names the schema to publish the star schema to.
    """
    store = Store(spark, out_dir)
    lookups = read_required(spark, source, *LOOKUPS)
    responses = read_input(spark, source, "responses")

    load_cubes = partial(load_cube_feed, store, responses, since=years[0])
    load_series = partial(
        load_series_feed, store, responses, lookups["series_catalog"], years
    )
    _, *feed_results = run_concurrently(
        spark,
        partial(
            _run_stage,
            store,
            run_id,
            "archive",
            partial(archive_responses, store, responses),
        ),
        partial(_try_load_feed, store, run_id, "cube", load_cubes),
        partial(_try_load_feed, store, run_id, "series", load_series),
    )

    # Stages built on stale raw tables are not marked complete, so a resumed run rebuilds them.
    marker_run_id = (
        run_id if all(result["status"] == LOADED for result in feed_results) else None
    )
    rebuild_panels = partial(
        write_panels, store, lookups | _read_raw_tables(store), years, strict
    )
    run_concurrently(
        spark,
        partial(
            store.table("feed_status").replace, create_literal_df(spark, feed_results)
        ),
        partial(_run_stage, store, marker_run_id, "panels", rebuild_panels),
    )
    if not load_warehouse:
        return empty_table(spark, LOADED_FACTS)
    _run_stage(
        store,
        marker_run_id,
        "warehouse",
        partial(_load_warehouse, store, lookups, strict),
    )
    if catalog:
        publish_warehouse(store, catalog)
    return read_loaded_facts(store)
