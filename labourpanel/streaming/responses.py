"""Streaming jobs that update tables from incoming agency responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.parsing import DECIMAL_TYPE, period_to_month
from labourpanel.operators.revisions import CUBE_KEY, get_latest_cubes
from labourpanel.operators.shaping import union_tables
from labourpanel.session import cached, run_concurrently
from labourpanel.sources import jsonstat, series
from labourpanel.sources.inputs import Source, read_input, stream_input
from labourpanel.sources.payloads import HTTP_ERROR, UNREADABLE, parse_responses
from labourpanel.sources.store import OutDir, Store
from labourpanel.streaming.distinct import deduplicate_stream
from labourpanel.streaming.runner import upsert_stream, run_stream

OBSERVATIONS = "series_id string, year int, month int, value double, area_id bigint, measure string, released boolean"
SNAPSHOT_CELLS = "area_id bigint, dataset string, cell bigint, response_id bigint, codes array<string>, value double"
SNAPSHOT_HEADS = "area_id bigint, dataset string, newest struct<fetched_at: timestamp, response_id: bigint, cells: bigint>"


def stream_series_ingest(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and append the monthly observations of catalogued series.

    A revised value counts as a new observation. Unreadable responses and malformed observations are quarantined.

    The catalog is reloaded for every batch. Observations of uncatalogued series are stored as pending in the null
    measure partition. Once the series is catalogued, a single atomic append adds them under their measure and marks
    them as ``released`` in the null partition, so a restart can neither lose nor duplicate them.
    """
    store = Store(spark, out_dir)
    table = store.table("live/observations", OBSERVATIONS, partition_by=["measure"])
    quarantine = store.table("quarantine/live_series")

    # Keep valid and rejected rows in one stream so that each body is parsed only once.
    flattened = series.flatten_series(
        series.parse_bundles(stream_input(spark, source, "responses"))
    )
    observations = flattened.select(
        "series_id",
        "year",
        period_to_month(F.col("period")).alias("month"),
        F.col("value").cast(DECIMAL_TYPE),
        F.when(
            F.col("problem").isNotNull(), F.to_json(series.quarantine_record())
        ).alias("reject"),
    )
    is_rejected = F.col("reject").isNotNull()
    rejected_record = F.from_json(
        "reject", series.rejected_observations(flattened).schema
    )

    def release_pending() -> None:
        if table.exists():
            grouped = (
                table.read()
                .filter(F.col("measure").isNull())
                .groupBy("series_id", "year", "month", "value")
            )
            pending = grouped.agg(F.bool_or("released").alias("released")).filter(
                "NOT released"
            )
            ready = series.route_series(
                pending, read_input(spark, source, "series_catalog")
            )
            if not ready.isEmpty():
                table.append(
                    union_tables([ready, ready.drop("area_id", "measure")]).withColumn(
                        "released", F.lit(True)
                    )
                )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        release_pending()
        catalog = read_input(spark, source, "series_catalog")
        routed = series.route_series(
            batch.filter(~is_rejected), catalog, keep_unlisted=True
        )
        # The label makes the appends idempotent if the batch is replayed after a restart.
        label = f"batch-{batch_id}"
        with cached(batch):
            quarantine.append(
                batch.filter(is_rejected).select(F.inline(F.array(rejected_record))),
                label,
            )
            table.append(routed.withColumn("released", F.lit(False)), label)

    release_pending()
    deduplicated = deduplicate_stream(
        observations.filter(is_rejected | F.col("month").isNotNull())
    )
    run_stream(
        deduplicated.writeStream.foreachBatch(write_batch), store, "observations", every
    )
    return table.read_or_empty().filter(F.col("measure").isNotNull()).drop("released")


def stream_cube_snapshots(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the decoded cells of the latest valid cube per area and dataset, fully replacing superseded cubes.

    The small ``cube_heads`` table tracks the source response of each stored cube. It is updated after the cells, so
    a failure between the two writes only causes the replayed batch to rewrite the same cells.
    """
    store = Store(spark, out_dir)
    cells = store.table("live/cube_cells", SNAPSHOT_CELLS, key=CUBE_KEY)
    heads = store.table("live/cube_heads", SNAPSHOT_HEADS, key=CUBE_KEY)
    quarantine = store.table("quarantine/live_cubes", key=["response_id"])

    def write_batch(responses: DataFrame, _batch_id: int) -> None:
        parsed = jsonstat.flag_cubes(
            jsonstat.parse_cubes(responses), F.col("dataset").isNull(), "no_dataset"
        )
        stored_heads = heads.read_or_empty().withColumnRenamed("newest", "stored")
        candidates = get_latest_cubes(jsonstat.filter_valid_cubes(parsed)).join(
            stored_heads, list(CUBE_KEY), "left"
        )
        new_heads = candidates.filter(
            F.col("stored").isNull() | (F.col("newest") > F.col("stored"))
        )
        with cached(parsed), cached(new_heads):
            new_cubes = parsed.join(
                new_heads.select("newest.response_id"), "response_id", "left_semi"
            )
            run_concurrently(
                spark,
                partial(
                    cells.upsert,
                    jsonstat.with_empty_cubes(
                        jsonstat.decode_jsonstat(new_cubes), new_cubes
                    ),
                ),
                partial(quarantine.upsert, jsonstat.filter_rejected_cubes(parsed)),
            )
            heads.upsert(new_heads)

    run_stream(
        stream_input(spark, source, "responses").writeStream.foreachBatch(write_batch),
        store,
        "cube_cells",
        every,
    )
    return cells.read_or_empty().filter(F.col("cell").isNotNull())


def stream_feed_health(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly per-feed counts of responses, HTTP errors, unreadable bodies, refused requests and bytes."""
    responses = stream_input(spark, source, "responses").withColumn(
        "bytes", F.coalesce(F.octet_length("body"), F.lit(0))
    )
    problem = F.col("problem")
    is_warning = (
        problem.isNull()
        & (F.col("feed") == series.FEED)
        & series.is_refusal(F.col("document.status"))
    )
    hourly_metrics = (
        parse_responses(responses, "struct<status: string>")
        .groupBy(
            "feed", F.window("fetched_at", "1 hour")["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(problem == HTTP_ERROR).alias("http_errors"),
            F.count_if(problem == UNREADABLE).alias("unreadable"),
            F.count_if(is_warning).alias("warnings"),
            F.sum("bytes").alias("body_bytes"),
        )
    )
    return upsert_stream(
        hourly_metrics,
        Store(spark, out_dir),
        "feed_health",
        ["feed", "window_start"],
        every,
    )
