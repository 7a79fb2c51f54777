"""Incremental warehouse refresh that reprocesses only the areas affected by a new delivery.

Affected areas are marked stale before any raw row changes, and cleared only after their facts have been replaced.
If a run is interrupted, the next run therefore reloads the pending areas, even if it processes a different delivery.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators.joins import join_summary
from labourpanel.operators.revisions import CUBE_KEY, resolve_snapshot_actions
from labourpanel.operators.shaping import union_with_table_name
from labourpanel.plans.cleaning import clean_panels
from labourpanel.plans.ingest import CUBE_SELECTIONS
from labourpanel.plans.merges import (
    current_series_points,
    detect_point_changes,
    start_point_table,
)
from labourpanel.plans.refresh import LOOKUPS, read_loaded_facts
from labourpanel.plans.warehouse import reload_areas, reload_star_schema
from labourpanel.schemas import INPUT_SCHEMAS
from labourpanel.session import cached, materialise, run_concurrently
from labourpanel.sources import jsonstat
from labourpanel.sources.inputs import (
    MissingInput,
    Source,
    empty_table,
    read_input,
    read_required,
)
from labourpanel.sources.store import OutDir, Store, StoredTable
from labourpanel.study import PANEL_YEARS

log = logging.getLogger(__name__)


def _cell_table(store: Store) -> StoredTable:
    return store.table(
        "current/selected_cells", INPUT_SCHEMAS["cube_cells"], key=CUBE_KEY
    )


def _stale_areas_table(store: Store) -> StoredTable:
    """Return the table of areas whose facts may be out of date. It exists only after the initial load completes."""
    return store.table("current/stale_areas", "area_id bigint")


def _run_initial_load(
    store: Store, source: Source, lookups: Mapping[str, DataFrame]
) -> None:
    cell_table = _cell_table(store)
    run_concurrently(
        store.spark,
        partial(cell_table.replace, read_input(store.spark, source, "cube_cells")),
        partial(start_point_table, store, source),
    )
    raw_tables = {
        "cube_cells": cell_table.read(),
        "series_points": current_series_points(store.spark, store.path),
    }
    reload_star_schema(
        store, {**lookups, **clean_panels(store, {**lookups, **raw_tables})}
    )
    _stale_areas_table(store).replace(empty_table(store.spark, "area_id bigint"))


def _select_newer_cells(store: Store, responses: DataFrame) -> DataFrame:
    """Return the selected cells of the latest cube that has any, per area and dataset, if newer than the stored cube."""
    with cached(jsonstat.parse_cubes(responses)) as cubes:
        cells = materialise(
            jsonstat.slice_cube(cubes, CUBE_SELECTIONS, str(PANEL_YEARS[0]))
        )
        incoming_snapshots = materialise(
            cells.groupBy(*jsonstat.RESPONSE).agg(F.count("*").alias("cells"))
        )
        rejected = cubes.select(*jsonstat.RESPONSE, "problem").join(
            incoming_snapshots, list(jsonstat.RESPONSE), "left_anti"
        )
        store.quarantine(
            "delivered_cubes",
            jsonstat.filter_rejected_cubes(
                rejected.fillna({"problem": "no_selected_cells"})
            ),
        )
    stored_by_cube = _cell_table(store).read().groupBy(*CUBE_KEY)
    stored_snapshots = stored_by_cube.agg(
        F.max("fetched_at").alias("stored_at"), F.count("*").alias("stored_cells")
    )
    return materialise(
        cells.join(
            resolve_snapshot_actions(stored_snapshots, incoming_snapshots),
            "response_id",
            "left_semi",
        )
    )


def _reload_stale_areas(store: Store, lookups: Mapping[str, DataFrame]) -> None:
    stale_table = _stale_areas_table(store)
    areas = lookups["areas"]
    # Panels are keyed by area name, so areas that share a name must be reloaded together.
    stale_names = areas.join(stale_table.read(), "area_id", "left_semi").select(
        "area_name"
    )
    affected_areas = materialise(
        areas.join(stale_names, "area_name", "left_semi").select("area_id")
    )
    log.info("%d areas are cleaned and loaded again.", count := affected_areas.count())
    if count:
        raw_tables = {
            "cube_cells": join_summary(
                _cell_table(store).read(), affected_areas, ["area_id"], "left_semi"
            ),
            "series_catalog": lookups["series_catalog"].join(
                affected_areas, "area_id", "left_semi"
            ),
            "series_points": current_series_points(store.spark, store.path),
        }
        reload_areas(
            store,
            {**lookups, **clean_panels(store, {**lookups, **raw_tables})},
            affected_areas,
        )
        stale_table.replace(affected_areas.limit(0))


def apply_delivery(
    spark: SparkSession,
    out_dir: OutDir,
    responses: DataFrame,
    lookups: Mapping[str, DataFrame],
) -> None:
    """Apply responses to the raw tables and the warehouse that :func:`incremental_refresh` maintains in ``out_dir``.

    ``lookups`` are the tables named in ``refresh.LOOKUPS``, unchanged since the initial load. An older fetch never
    overwrites a newer one, so applying a delivery is idempotent.
    """
    store = Store(spark, out_dir)
    if not _stale_areas_table(store).exists():
        raise MissingInput(f"{store.path} holds no incrementally kept warehouse.")
    point_table = start_point_table(store, {})
    cells, points = run_concurrently(
        spark,
        partial(_select_newer_cells, store, responses),
        lambda: materialise(detect_point_changes(store, responses)),
    )
    changed_series = lookups["series_catalog"].join(
        points.select("series_id").distinct(), "series_id", "left_semi"
    )
    _stale_areas_table(store).append(
        cells.select("area_id").union(changed_series.select("area_id")).distinct()
    )
    run_concurrently(
        spark,
        partial(_cell_table(store).upsert, cells),
        partial(point_table.upsert, points),
    )
    _reload_stale_areas(store, lookups)


def incremental_refresh(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Apply landed responses to the warehouse, reloading only affected areas, and compare the facts before and after.

    The first run builds the warehouse from ``cube_cells`` and ``series_points``. Returns each distinct fact with
    its row counts before and after the delivery, as ``rows_before`` and ``rows_after``.
    """
    store = Store(spark, out_dir)
    lookups = read_required(spark, source, *LOOKUPS)
    responses = read_input(spark, source, "responses")
    if not _stale_areas_table(store).exists():
        _run_initial_load(store, source, lookups)
    facts_before = read_loaded_facts(store)
    apply_delivery(spark, store.path, responses, lookups)
    return (
        union_with_table_name(
            {"before": facts_before, "after": read_loaded_facts(store)}, "state"
        )
        .groupBy("fact", "area_id", "industry_id", "year", "value", "employment_count")
        .agg(
            *(
                F.count_if(F.col("state") == state).alias(f"rows_{state}")
                for state in ("before", "after")
            )
        )
    )
