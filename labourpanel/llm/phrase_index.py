"""Benchmark contamination detection in training documents, using a positional inverted index.

The index is a materialised table of postings: ``term``, ``doc`` and ``position``. A phrase search starts from the
rarest term: subtracting its offset in the phrase from its positions gives every candidate start position. Candidates
are intersected with the postings of the second rarest term, and the few that remain with those of all other terms.

Frequent words therefore never start a search, and their postings are joined on document and position, which avoids
join key skew. The implementation uses only DataFrame operations.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.llm.frames import (
    MaterialisedTable,
    document_key,
    pack_columns,
    prefilter_by_bitmap,
    materialise_with_stats,
    unpack_columns,
)
from labourpanel.session import materialise

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Sentinel term indexed once after each document's last word. Its position equals the word count.
END = "."


def words(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z. Null text produces an empty array."""
    normalised = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")


def build_index(documents: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Materialise and return the postings of every document.

    If a ``vocabulary`` of ``term`` rows is given, the index may omit other words and only supports phrases made up of
    vocabulary terms.
    """
    terms = F.concat(words(F.col("text")), F.array(F.lit(END)))
    keyed_docs = documents.select(document_key().alias("doc"), "text")
    postings = keyed_docs.select("doc", F.posexplode(terms).alias("position", "term"))
    if vocabulary is not None:
        sentinel = documents.sparkSession.range(1).select(F.lit(END))
        postings = prefilter_by_bitmap(
            postings, vocabulary.select("term").union(sentinel), "term"
        )
    return materialise(postings)


def extract_item_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    """Return each ``item_id`` with its distinct word n-grams as ``phrase``.

    A non-empty item with fewer than ``ngram_size`` words produces a single phrase.
    """
    tokens = F.col("tokens")
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - ngram_size + 1, F.lit(1)))
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice(tokens, start, ngram_size), " ")
    )
    tokenised = items.select("item_id", words(F.col("text")).alias("tokens")).filter(
        F.size(tokens) > 0
    )
    return tokenised.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> MaterialisedTable:
    """Return each phrase's ``term`` at each ``offset``, with its ``rarity`` rank (1 is the rarest).

    Phrases with any term missing from the index are dropped.
    """
    terms = phrases.select(
        "phrase_id", F.posexplode(F.split("phrase", " ")).alias("offset", "term")
    )
    term_counts = terms.join(
        index.groupBy("term").count().hint("rebalance"), "term", "left"
    )
    phrase_window = Window.partitionBy("phrase_id")
    ranked = term_counts.withColumns(
        {
            "rarity": F.row_number().over(phrase_window.orderBy("count", "offset")),
            "length": F.count("*").over(phrase_window),
            "occurring": F.count("count").over(phrase_window),
        }
    )
    return materialise_with_stats(
        ranked.filter(F.col("occurring") == F.col("length")).drop("count", "occurring")
    )


def _intersect_postings(
    candidates: DataFrame,
    index: DataFrame,
    terms: MaterialisedTable,
    rank_filter: Column,
    slop: int,
) -> DataFrame:
    """Match the terms selected by ``rank_filter``, updating each candidate's span, ``distance`` and ``found`` count."""
    key_cols = ["phrase_id", "doc", "origin", "length"]
    expected_terms = candidates.select(key_cols).join(
        terms.side.filter(rank_filter).drop("length"), "phrase_id"
    )
    shifted = expected_terms.withColumn(
        "shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    )
    probes = shifted.withColumn(
        "position", F.col("origin") + F.col("offset") + F.col("shift")
    )
    postings = prefilter_by_bitmap(
        prefilter_by_bitmap(index, candidates, "doc"),
        terms.rows.filter(rank_filter),
        "term",
    )
    matches = probes.join(
        postings, ["doc", "position", "term"], "left_semi"
    ).withColumn("distance", F.abs("shift"))
    if slop:
        nearest = F.min(F.struct("distance", "position")).alias("nearest")
        matches = (
            matches.groupBy(*key_cols, "offset")
            .agg(nearest)
            .select(*key_cols, "nearest.*")
        )
    match_spans = matches.withColumns(
        {"start": F.col("position"), "end": F.col("position") + 1, "found": F.lit(1)}
    )
    return (
        candidates.unionByName(match_spans.select(candidates.columns))
        .groupBy(key_cols)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("distance").alias("distance"),
            F.sum("found").alias("found"),
        )
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of each ``phrase``, given as words separated by single spaces.

    Returns ``phrase``, ``doc``, the word positions ``start`` and exclusive ``end``, and ``distance``. Each word may be
    up to ``slop`` positions from its expected position relative to the rarest word, which matches passages with
    inserted or swapped words. ``distance`` is the largest displacement of any word, so 0 means an exact match.
    """
    phrases_with_ids = materialise_with_stats(
        phrases.select("phrase")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    terms = _rank_terms_by_rarity(index, phrases_with_ids.rows)
    rarity = F.col("rarity")
    match_count = F.col("found")
    phrase_length = F.col("length")
    candidates = index.join(terms.side.filter(rarity == 1), "term").select(
        "phrase_id",
        "doc",
        (F.col("position") - F.col("offset")).alias("origin"),
        "length",
        F.col("position").alias("start"),
        (F.col("position") + 1).alias("end"),
        F.lit(0).alias("distance"),
        F.lit(1).alias("found"),
    )
    partial_matches = _intersect_postings(
        materialise(candidates.distinct()), index, terms, rarity == 2, slop
    )
    remaining_candidates = materialise(
        partial_matches.filter(match_count == F.least(phrase_length, F.lit(2)))
    )
    full_matches = _intersect_postings(
        remaining_candidates, index, terms, rarity > 2, slop
    ).filter(match_count == phrase_length)
    return full_matches.join(phrases_with_ids.side, "phrase_id").select(
        "phrase", "doc", "start", "end", "distance"
    )


def _search(
    documents: DataFrame, items: DataFrame, ngram_size: int, slop: int
) -> tuple[DataFrame, MaterialisedTable, DataFrame]:
    """Return the document index, the benchmark items' n-grams, and their occurrences in the documents."""
    ngrams = materialise_with_stats(extract_item_ngrams(items, ngram_size))
    index = build_index(
        documents, ngrams.rows.select(F.explode(F.split("phrase", " ")).alias("term"))
    )
    return index, ngrams, find_phrases(index, ngrams.rows, slop)


def measure_contamination(
    documents: DataFrame, items: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any item's n-grams) and ``item_ids``.

    The output has one row per input row, including duplicate rows and rows with null or duplicate ids. Texts are never
    truncated. Null or empty text has no words, so such items have no n-grams. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``. If there are no items, nothing matches. Other columns are ignored.
    """
    index, ngrams, occurrences = _search(documents, items, ngram_size, slop)
    occurrences = materialise(occurrences)
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    coverage = (
        occurrences.withColumn("unseen", added_coverage)
        .groupBy("doc")
        .agg(F.sum("unseen").alias("n_hit"))
    )
    matched_items = (
        occurrences.select("doc", "phrase").distinct().join(ngrams.side, "phrase")
    )
    contamination = coverage.join(
        matched_items.groupBy("doc").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids")
        ),
        "doc",
    )
    return (
        index.filter(F.col("term") == END)
        .join(materialise_with_stats(contamination).side, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("position").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns.

    Rows with null or empty text and duplicate uncontaminated rows are kept.
    """
    _, _, occurrences = _search(documents, items, ngram_size, slop)
    contaminated_docs = materialise_with_stats(occurrences.select("doc").distinct())
    return unpack_columns(
        pack_columns(documents, doc=document_key()).join(
            contaminated_docs.side, "doc", "left_anti"
        )
    )
