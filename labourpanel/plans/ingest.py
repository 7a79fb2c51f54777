"""Ingestion jobs that archive and audit landed agency responses and decode them into raw tables for cleaning."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.parsing import parse_double
from labourpanel.operators.joins import join_summary
from labourpanel.operators.shaping import filter_period, filter_monthly_observations
from labourpanel.schemas import RAW_ANNUAL_SCHEMA, RAW_MONTHLY_SCHEMA
from labourpanel.session import cached, materialise, observe_metrics, run_concurrently
from labourpanel.sources import jsonstat, series
from labourpanel.sources.archive import archive_files, archive_responses
from labourpanel.sources.inputs import Source, empty_table, read_input, read_required
from labourpanel.sources.jsonstat import Selections
from labourpanel.sources.store import OutDir, Store, StoredTable
from labourpanel.study import PANEL_YEARS, YearRange

log = logging.getLogger(__name__)

# Category codes to keep: the unemployment rate of all persons aged 15 to 74, wage bills, and headcounts.
CUBE_SELECTIONS: Selections = {
    "unemployment": {"Sex": ["0"], "Age": ["15-74"], "Contents": ["Rate"]},
    "wages": {"Contents": ["Bill", "Heads"]},
    "employment": {"Contents": ["Heads"]},
}

# Cell count above which decoding a cube is distributed across multiple tasks.
VAST_CUBE = 1_000_000


class FeedOutageError(RuntimeError):
    """Raised when a delivery contains no usable responses. Existing raw tables are left unchanged."""


def raw_annual_table(store: Store) -> StoredTable:
    """Return the decoded cube table: CSV with headers, partitioned by dataset and overwritten as a whole."""
    return store.csv_table("raw/annual", RAW_ANNUAL_SCHEMA, partition_by=["dataset"])


def raw_monthly_table(store: Store) -> StoredTable:
    """Return the decoded series table: CSV with headers, partitioned by measure and overwritten as a whole."""
    return store.csv_table("raw/monthly", RAW_MONTHLY_SCHEMA, partition_by=["measure"])


def _overwrite_raw_table(
    table: StoredTable, parsed: DataFrame, rows: DataFrame, parts: Sequence[str]
) -> None:
    """Overwrite a raw table and log row counts per partition. Raise ``FeedOutageError`` if the whole feed failed."""
    (partition_column,) = table.partition_by
    rows, metrics = observe_metrics(
        rows,
        {
            "rows": F.array(
                *(
                    F.count_if(F.col(partition_column) == partition)
                    for partition in parts
                )
            )
        },
    )
    staged = table.stage(rows)
    is_outage = (
        not any(metrics.get["rows"])
        and parsed.filter(F.col("problem").isNull()).isEmpty()
    )
    if not (is_outage and table.exists()):
        staged.publish()
    if is_outage:
        raise FeedOutageError(f"No usable response arrived for {table.csv_copy}.")
    for partition, count in zip(parts, metrics.get["rows"]):
        log.info(
            "Wrote %d raw rows for %s %s to %s.",
            count,
            partition_column,
            partition,
            table.csv_copy,
        )


def load_cube_feed(
    store: Store,
    responses: DataFrame,
    selections: Selections = CUBE_SELECTIONS,
    since: int = PANEL_YEARS[0],
) -> StoredTable:
    """Load selected cells into the raw annual table; quarantine cubes that failed, are invalid or lack a time dimension."""
    table = raw_annual_table(store)
    parsed = jsonstat.flag_cubes(
        jsonstat.parse_cubes(responses),
        jsonstat.time_axis().isNull(),
        "no_time_dimension",
    )
    with cached(parsed) as cubes:
        cells = jsonstat.slice_cube(cubes, selections, str(since))
        run_concurrently(
            store.spark,
            partial(_overwrite_raw_table, table, cubes, cells, list(selections)),
            partial(store.quarantine, "cubes", jsonstat.filter_rejected_cubes(cubes)),
        )
    return table


def _log_bundle_warnings(bundles: DataFrame) -> None:
    unsuccessful_count, empty_series_count = (
        series.audit_responses(bundles)
        .agg(
            F.count_if(
                (F.col("outcome") == series.WARNING) & (F.col("series_pos") <= 0)
            ),
            F.count_if((F.col("series_pos") >= 0) & (F.col("observations") == 0)),
        )
        .first()
    )
    if unsuccessful_count:
        log.warning(
            "%d responses have a status other than %s; audit_responses lists them.",
            unsuccessful_count,
            series.SUCCEEDED,
        )
    if empty_series_count:
        log.warning(
            "%d series came back empty; audit_responses lists them.", empty_series_count
        )


def load_series_feed(
    store: Store,
    responses: DataFrame,
    catalog: DataFrame,
    years: YearRange = PANEL_YEARS,
) -> StoredTable:
    """Load monthly observations into the raw monthly table by measure; quarantine unparseable records."""
    table = raw_monthly_table(store)
    # Safe to collect: measure is a low-cardinality partition column.
    measures = [row.measure for row in catalog.select("measure").distinct().collect()]
    with cached(series.parse_bundles(responses)) as bundles:
        flattened = series.flatten_series(bundles)
        monthly = filter_monthly_observations(
            filter_period(series.valid_observations(flattened), years)
        )
        run_concurrently(
            store.spark,
            partial(
                _overwrite_raw_table,
                table,
                bundles,
                series.route_series(monthly, catalog),
                measures,
            ),
            partial(
                store.quarantine, "series", series.rejected_observations(flattened)
            ),
            partial(_log_bundle_warnings, bundles),
        )
    return table


def _ingest(
    store: Store,
    responses: DataFrame,
    load_feed: Callable[[], StoredTable],
    schema: str,
) -> DataFrame:
    """Archive and load a delivery. Return its raw rows, or an empty DataFrame if it has no usable responses."""
    try:
        rows = run_concurrently(
            store.spark, partial(archive_responses, store, responses), load_feed
        )[1].read()
    except FeedOutageError as exc:
        log.warning("%s Any earlier raw tables stay in use.", exc)
        rows = empty_table(store.spark, schema)
    return rows.withColumn("value", parse_double(F.col("value")))


def ingest_cube_feed(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    selections: Selections = CUBE_SELECTIONS,
) -> DataFrame:
    """Ingest landed unemployment, wage and employment cubes into the raw annual table, and return its rows."""
    store = Store(spark, out_dir)
    responses = read_input(spark, source, "responses").filter(
        F.col("feed") == jsonstat.FEED
    )
    return _ingest(
        store,
        responses,
        partial(load_cube_feed, store, responses, selections),
        RAW_ANNUAL_SCHEMA,
    )


def ingest_series_feed(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    years: YearRange = PANEL_YEARS,
) -> DataFrame:
    """Ingest landed series bundles into the raw monthly table, partitioned by measure, and return its rows."""
    store = Store(spark, out_dir)
    all_responses, catalog = read_required(
        spark, source, "responses", "series_catalog"
    ).values()
    responses = all_responses.filter(F.col("feed") == series.FEED)
    return _ingest(
        store,
        responses,
        partial(load_series_feed, store, responses, catalog, years),
        RAW_MONTHLY_SCHEMA,
    )


def archive_payloads(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    payload_folder: str | None = None,
) -> DataFrame:
    """Archive a delivery of responses, and optionally a folder of payload files, and return the archive index.

    The index has each payload's size and SHA-256, and the ID of the first response with an identical body.
    """
    store = Store(spark, out_dir)
    archive = archive_responses(store, read_input(spark, source, "responses"))
    if payload_folder:
        archive_files(store, payload_folder)
    index = archive.read().drop("body", "source_path")
    first_responses = index.groupBy("body_sha256").agg(
        F.min("response_id").alias("first_response_id")
    )
    return join_summary(index, first_responses, ["body_sha256"], "left").select(
        *index.columns, "first_response_id"
    )


def decode_jsonstat(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Decode valid cubes into a long-format table of cells. Invalid cubes are listed in ``quarantine/unsound_cubes``."""
    parsed, metrics = observe_metrics(
        jsonstat.parse_cubes(read_input(spark, source, "responses")),
        {"cells": F.max("cells")},
    )
    cubes = materialise(parsed)
    Store(spark, out_dir).quarantine(
        "unsound_cubes", jsonstat.filter_rejected_cubes(cubes)
    )
    cells = jsonstat.decode_jsonstat(
        cubes, spread=(metrics.get["cells"] or 0) > VAST_CUBE
    )
    return cells.select("response_id", "cell", "dimensions", "codes", "labels", "value")


def unsound_cubes(spark: SparkSession, source: Source) -> DataFrame:
    """List the cube responses that cannot be decoded, with the reason, so that they can be fetched again."""
    return jsonstat.filter_rejected_cubes(
        jsonstat.parse_cubes(read_input(spark, source, "responses"))
    )


def cube_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """List the codes and labels of each cube dimension, for building selections and detecting label drift."""
    responses = read_input(spark, source, "responses").filter(
        F.col("dataset").isNotNull()
    )
    return (
        jsonstat.cube_categories(jsonstat.parse_cubes(responses, need_positions=False))
        .groupBy("dataset", "dimension", "code", "label")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("area_id").alias("areas"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def flatten_series(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten series bundles into one row per observation, flagging those that cannot be parsed."""
    flattened = series.flatten_series(
        series.parse_bundles(read_input(spark, source, "responses"))
    )
    return flattened.filter(F.col("obs_pos").isNotNull()).select(
        "response_id",
        "series_pos",
        "obs_pos",
        "series_id",
        "year",
        "period",
        "period_name",
        F.col("value").cast("double"),
        F.col("problem").isNull().alias("is_valid"),
    )


def audit_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Report the outcome of each series request and the observation count per series, including empty series."""
    return series.audit_responses(
        series.parse_bundles(read_input(spark, source, "responses"))
    )
