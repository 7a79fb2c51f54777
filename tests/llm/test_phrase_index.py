import hashlib
import re

from pyspark.sql import functions as F

from labourpanel.llm import phrase_index, queries
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_words, text
from tests.support import assert_rows_equal, create_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def words(content):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (content or "").encode().lower())


def brute_force_phrase_matches(doc_id, content, items):
    doc_words = words(content)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        len(sorted_ids),
        hashlib.sha256(",".join(sorted_ids).encode()).hexdigest(),
        bool(matched_positions),
    )


def test_contamination_matches_brute_force(spark, without_broadcasts):
    items = [
        (2, text(1, 25)),
        (10, text(1, 12)),
        (10, text(1, 12)),
        (3, "Solo"),
        (4, "two-words"),
        (5, "la " * 12),
    ]
    items += [
        (6, None),
        (7, "?"),
        (None, text(9011, 11)),
        (8, " ".join(generate_words(9006, 30_000)[-10:])),
        (9, "never seen"),
    ]
    items += [(11, text(9009, 10)), (12, text(9008, 10)), (13, "àb")]
    texts = [
        f"x {text(1, 25)} y {text(1, 10)}",
        "_".join(generate_words(1, 11)).title(),
        text(1, 9),
        "SOLO, solo",
        "two words",
    ]
    texts += ["words two", "la " * 15, "la " * 9]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    tables = {
        "documents": documents(spark, rows).withColumn("term", F.lit(1)),
        "benchmark": create_dataframe(spark, ITEMS_SCHEMA, items),
    }
    assert_rows_equal(
        queries.benchmark_contamination(spark, tables),
        [brute_force_phrase_matches(*row[:2], items) for row in rows],
    )


def test_slop_matches_phrases_with_inserted_or_swapped_words(spark):
    texts = [
        "x a b c d",
        "a b x c d",
        "b a c d",
        "a b x x x c d",
        "a b d",
        "a a a b b b d d d",
    ]
    index = phrase_index.build_index(documents(spark, list(enumerate(texts))))
    matches_df = phrase_index.find_phrases(
        index, create_dataframe(spark, "phrase string", [("a b c d",)]), slop=1
    )
    assert_rows_equal(
        matches_df.select("doc.doc_id", "start", "end", "distance"),
        [(0, 1, 5, 0), (1, 0, 5, 1), (2, 0, 4, 1)],
    )
