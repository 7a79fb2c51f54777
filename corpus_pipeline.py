"""Corpus pipeline: toxicity filtering, deduplication, benchmark decontamination, data mixing and sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
preserve the schema of ``docs``, including extra columns. See each operator for how it handles nulls, empty texts,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.llm import near_duplicates, phrase_index, queries, sharding, toxicity
from labourpanel.llm.frames import pack_columns, unpack_columns
from labourpanel.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled examples. Duplicate rows get the same result."""
    return toxicity.drop_toxic(
        docs, queries.standard_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Null and empty texts form one cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return phrase_index.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the standard mixture weights. Documents from upsampled sources appear once per epoch."""
    packed_df = pack_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "lang", "source")}
    )
    return unpack_columns(queries.standard_mixture(packed_df))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard``, ``slot`` and ``capacity`` to each row. Identical texts share a shard."""
    return sharding.assign_shards(
        queries.with_record_sizes(docs), queries.SHARDS, F.col("text"), F.col("size")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
