"""Corpus operators applied to their standard tables with production settings, as jobs taking ``(spark, source)``.

``source`` is a directory of ``<table>.parquet`` inputs, or a mapping from table name to DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.llm import (
    language_model,
    mixing,
    near_duplicates,
    permutation_index,
    personal_data,
    phrase_index,
    sharding,
    site_templates,
    toxicity,
    url_filter,
)
from labourpanel.session import materialise
from labourpanel.sources.inputs import Source

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

# Every row whose id is a multiple of this is a search query.
QUERY_STRIDE = 50

# Documents are assigned to folds by id. Each model holds out one fold for evaluation.
FOLDS = 5
TOXICITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1

TOXICITY_THRESHOLD = 0.5

SHARDS = 24

# Bytes that each document takes in a shard in addition to its text.
RECORD_OVERHEAD = 8

# The standard mixture. Unlisted sources default to the "web" domain, and sources within a language are equally weighted.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.25, "reference": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.05
MIXTURE_SHARE = 0.8
MIXTURE_EPOCHS = 2


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return (
        source[name]
        if isinstance(source, Mapping)
        else spark.read.parquet(f"{source}/{name}.parquet")
    )


def _is_in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        fold
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each page's main text, with the site template removed, and its length in code points."""
    extracted = site_templates.extract_main_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the five nearest other embeddings by cosine similarity for each id divisible by ``QUERY_STRIDE``."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    neighbours = permutation_index.find_nearest_neighbours(
        permutation_index.build_index(embeddings), queries
    )
    return neighbours.orderBy("query_id", "rank")


def duplicate_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document to a class of exact and near duplicates (five-word shingles, similarity of at least 0.8)."""
    return near_duplicates.find_near_duplicate_classes(
        read_table(spark, source, "documents")
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's log10 probability under a log-bilinear model, with ``LANGUAGE_MODEL_FOLD`` held out."""
    return language_model.score_documents(
        read_table(spark, source, "documents"), _is_in_fold(LANGUAGE_MODEL_FOLD)
    )


def standard_toxicity_model(
    spark: SparkSession, source: Source
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents outside ``TOXICITY_FOLD``."""
    labels = read_table(spark, source, "labels").filter(~_is_in_fold(TOXICITY_FOLD))
    return toxicity.fit_model(read_table(spark, source, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's toxicity score, with its cue words and nearest labelled examples."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(
        documents, standard_toxicity_model(spark, source)
    ).select(
        "doc_id",
        _is_in_fold(TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "cue_words",
        "evidence",
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Count and locate the e-mail addresses, IP addresses, card numbers and phone numbers in each document.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` hashes that list for the four counted kinds.
    """
    detected = personal_data.find_personal_data(
        read_table(spark, source, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*personal_data.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page's URL by ``URL_RULES``, falling back to character models trained on their verdicts."""
    verdicts = url_filter.filter_urls(
        read_table(spark, source, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.drop("url")


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarise the matching items."""
    documents = read_table(spark, source, "documents")
    items = read_table(spark, source, "benchmark")
    sorted_item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return phrase_index.measure_contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def with_record_sizes(documents: DataFrame) -> DataFrame:
    """Add each document's record ``size`` in bytes and its ``text_crc32`` checksum. Null text is treated as empty."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = F.octet_length(content).cast("long") + RECORD_OVERHEAD
    return documents.withColumns({"size": size, "text_crc32": F.crc32(content)})


def shard_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Assign documents to ``SHARDS`` shards of similar byte size, keeping identical texts in the same shard.

    ``law`` records that shards are balanced by bytes. Adding a shard recomputes all split points, so ``grown_shard``
    cannot be determined in advance and is null.
    """
    sized = with_record_sizes(read_table(spark, source, "documents"))
    records = materialise(
        sized.select(
            "doc_id", "size", "text_crc32", F.xxhash64("text").alias("text_hash")
        )
    )
    return sharding.assign_shards(
        records, SHARDS, F.col("text_hash"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "capacity",
    )


def _source_domain() -> Column:
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))


def standard_mixture(documents: DataFrame) -> DataFrame:
    """Apply ``mixing.mix_sources`` with the standard weights, budget and epochs."""
    levels = [
        mixing.MixtureLevel(_source_domain(), DOMAIN_WEIGHTS),
        mixing.MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.MixtureLevel("source"),
    ]
    return mixing.mix_sources(
        documents, levels, budget_share=MIXTURE_SHARE, max_epochs=MIXTURE_EPOCHS
    )


def source_mixture(spark: SparkSession, source: Source) -> DataFrame:
    """Return the standard mixture, with one row for each time a document is sampled."""
    mixed = standard_mixture(read_table(spark, source, "documents"))
    return mixed.select(
        "doc_id",
        _source_domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
        "draw",
    )
