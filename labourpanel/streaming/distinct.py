"""Deduplication for streams in which a row may have an unbounded number of duplicates."""

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, on first arrival. Columns must not be nested; nulls compare equal.

    Streaming deduplication shuffles every row to the task that holds its key. Deduplicating each Arrow batch first
    prevents a heavily duplicated row from overloading that task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
