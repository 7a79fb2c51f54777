"""Incremental updates of stored tables.

Each job initialises its table from the stored input on the first run, and then writes only the upserted rows. An
interrupted job leaves the table unchanged, and rerunning a job does not change any data values.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.exact import to_unrounded_double
from labourpanel.functions.parsing import DECIMAL_TYPE, MONTHS
from labourpanel.operators.aggregates import annual_mean, average_duplicates
from labourpanel.operators.joins import prefilter_by_keys, split_by_keys
from labourpanel.operators.revisions import (
    CUBE_KEY,
    INSERTED,
    KEPT,
    PACKED_ROW_KEY,
    pack_latest_values,
    collect_latest_by_year,
    explode_observations,
    detect_observation_changes,
    resolve_snapshot_actions,
    with_month_totals,
)
from labourpanel.operators.shaping import conform_to_schema, slice_panel
from labourpanel.schemas import INPUT_SCHEMAS
from labourpanel.session import cached, materialise, run_concurrently
from labourpanel.sources import jsonstat, series
from labourpanel.sources.inputs import Source, read_input, read_required
from labourpanel.sources.store import OutDir, Store, StoredTable
from labourpanel.study import RATE

CURRENT_CELLS = INPUT_SCHEMAS["cube_cells"] + ", response_id bigint, cell bigint"
CURRENT_POINTS = (
    "series_id string, year int, first_period string, filled int, "
    f"fetched_at array<timestamp>, value array<{DECIMAL_TYPE}>, action array<string>"
)
CURRENT_RATES = "area string, year int, unemployment_rate double, previous_rate double, action string"


def _cell_table(store: Store) -> StoredTable:
    return store.table("current/cube_cells", CURRENT_CELLS, key=CUBE_KEY)


def _is_cell() -> Column:
    """Return a predicate that excludes placeholder rows, which only record the fetch of an empty cube."""
    return F.col("response_id").isNull() | F.col("cell").isNotNull()


def current_cube_cells(spark: SparkSession, out_dir: OutDir) -> DataFrame:
    """Read the cells stored by :func:`replace_cube_snapshots` as ``cube_cells`` input for the cleaning jobs."""
    return _cell_table(Store(spark, out_dir)).read().filter(_is_cell())


def replace_cube_snapshots(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Replace each area's stored cubes with newer valid snapshots, and return the action taken for each cube.

    A failed or late-arriving fetch never deletes cells, because stale data is preferable to missing data.
    """
    store = Store(spark, out_dir)
    table = _cell_table(store)

    def create_if_missing() -> None:
        if not table.exists():
            table.replace(
                conform_to_schema(
                    read_input(spark, source, "cube_cells"), CURRENT_CELLS
                )
            )

    parsed = jsonstat.parse_cubes(read_input(spark, source, "responses"))
    with cached(
        jsonstat.flag_cubes(parsed, F.col("dataset").isNull(), "no_dataset")
    ) as cubes:
        run_concurrently(
            spark,
            create_if_missing,
            partial(
                store.quarantine, "snapshots", jsonstat.filter_rejected_cubes(cubes)
            ),
        )
        cells_by_cube = table.read().groupBy(*CUBE_KEY)
        stored_stats = cells_by_cube.agg(
            F.max("fetched_at").alias("stored_at"),
            F.count_if(_is_cell()).alias("stored_cells"),
        )
        decisions = store.replace(
            "current/cube_decisions",
            resolve_snapshot_actions(stored_stats, jsonstat.filter_valid_cubes(cubes)),
        )
        cubes_to_upsert = cubes.join(decisions, "response_id", "left_semi")
        table.upsert(
            jsonstat.with_empty_cubes(
                jsonstat.slice_cube(cubes_to_upsert), cubes_to_upsert
            )
        )
    return decisions


def current_points_table(store: Store) -> StoredTable:
    """Return the table of current values as packed rows. :func:`current_series_points` gives one row per observation."""
    return store.table("current/series_sheets", CURRENT_POINTS, key=PACKED_ROW_KEY)


def current_series_points(spark: SparkSession, out_dir: OutDir) -> DataFrame:
    """Read the values stored by :func:`merge_series_revisions` as ``series_points`` input for the cleaning jobs."""
    return explode_observations(current_points_table(Store(spark, out_dir)).read())


def start_point_table(store: Store, source: Source) -> StoredTable:
    """Return the table of current values, initialising it from the stored points if it does not exist.

    If the store still has the legacy row-per-observation table ``current/series_points``, migrate from that instead.
    """
    table = current_points_table(store)
    legacy_table_name = "current/series_points"
    if not table.exists():
        has_legacy_table = store.table(legacy_table_name).exists()
        points = (
            store.read(legacy_table_name)
            if has_legacy_table
            else read_input(store.spark, source, "series_points")
        )
        table.replace(conform_to_schema(pack_latest_values(points), CURRENT_POINTS))
    return table


def detect_point_changes(store: Store, responses: DataFrame) -> DataFrame:
    """Return the packed rows that have new or more recently fetched observations. Quarantine invalid observations."""
    with cached(series.parse_bundles(responses)) as bundles:
        flattened = series.flatten_series(bundles)
        incoming = series.valid_observations(flattened).withColumn(
            "value", F.col("value").cast(DECIMAL_TYPE)
        )
        quarantine_rejected = partial(
            store.quarantine, "revisions", series.rejected_observations(flattened)
        )
        incoming_packed, _ = run_concurrently(
            store.spark,
            partial(materialise, pack_latest_values(incoming)),
            quarantine_rejected,
        )
    stored_matches, _ = split_by_keys(
        current_points_table(store).read(), incoming_packed, PACKED_ROW_KEY
    )
    return detect_observation_changes(stored_matches, incoming_packed)


def merge_series_revisions(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Upsert newly landed observations into the table of current values, and return that table.

    Revisions overwrite older values; out-of-order fetches do not. ``action`` records the last action applied to a row.
    """
    store = Store(spark, out_dir)
    table = start_point_table(store, source)
    table.upsert(detect_point_changes(store, read_input(spark, source, "responses")))
    return current_series_points(spark, store.path).withColumn(
        "value", F.col("value").cast("double")
    )


def _rates_of_complete_years(spark: SparkSession, source: Source) -> DataFrame:
    points, catalog, areas = read_required(
        spark, source, "series_points", "series_catalog", "areas"
    ).values()
    unemployment_catalog = slice_panel(catalog, measure="unemployment")
    latest_by_year = collect_latest_by_year(
        prefilter_by_keys(points, unemployment_catalog, "series_id")
    )
    complete_years = with_month_totals(latest_by_year).filter(
        F.col("figures") == len(MONTHS)
    )
    with_areas = complete_years.join(unemployment_catalog, "series_id").join(
        areas, "area_id"
    )
    return with_areas.groupBy(F.col("area_name").alias("area"), "year").agg(
        to_unrounded_double(annual_mean(with_areas)).alias(RATE)
    )


def upsert_unemployment_panel(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Upsert annual means of the latest monthly rates into the stored unemployment panel, for complete years only.

    Returns the panel, including each row's previous rate and the last action applied to it.
    """
    updates = _rates_of_complete_years(spark, source)
    table = Store(spark, out_dir).table(
        "current/unemployment_panel", CURRENT_RATES, key=["area", "year"]
    )
    if not table.exists():
        panel = average_duplicates(
            read_input(spark, source, "unemployment_panel"), ["area"], RATE
        )
        rate = to_unrounded_double(RATE)
        table.replace(
            conform_to_schema(
                panel,
                CURRENT_RATES,
                unemployment_rate=rate,
                previous_rate=rate,
                action=F.lit(KEPT),
            )
        )

    stored_rates = table.read().select(
        *table.key, F.col(RATE).alias("previous_rate"), F.lit("updated").alias("action")
    )
    table.upsert(
        updates.join(stored_rates, list(table.key), "left").fillna({"action": INSERTED})
    )
    return table.read()
