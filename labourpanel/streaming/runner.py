"""Run checkpointed streaming queries that write to stored tables and can stop and resume at any point."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from labourpanel.session import is_local_mode
from labourpanel.sources.store import Store

# Applied unless overridden in the session. Spark's default state store keeps all state on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Configuration is session-wide, so query startup is serialised across threads.
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query retains the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    writer: DataStreamWriter, store: Store, name: str, every: str | None = None
) -> None:
    """Run a query from its checkpoint until all available data is processed.

    If ``every`` is set, trigger at that interval until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = dict(ROCKSDB_STATE_CONF)
    if is_local_mode(store.spark):
        # Every shuffle partition opens its own state stores, and adaptive query execution cannot coalesce them.
        settings["spark.sql.shuffle.partitions"] = str(
            store.spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, _temporary_conf_defaults(store.spark, settings):
        query = (
            writer.option("checkpointLocation", f"{store.path}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    changes: DataFrame, store: Store, name: str, key: Sequence[str], every: str | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into ``live/<name>``, and return that table.

    Upserts are idempotent, so replaying a batch after a restart is safe.
    """
    table = store.table(f"live/{name}", changes.schema, key=key)
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, _batch_id: table.upsert(batch)
    )
    run_stream(writer, store, name, every)
    return table.read_or_empty()
