import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourpanel.llm import block_max, queries, toxicity
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_words, text
from tests.support import create_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grobnik", "snarfle", "blagger", "drivvel", "mukwit", "zornak"]


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.random((6000, 30)) * (rng.random((6000, 30)) < 0.1)
    dense = np.unique(dense[dense.any(axis=1)], axis=0)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    sparse_vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = block_max.BlockMaxIndex(sparse_vectors, 30)
    original_spans = block_max._spans
    scored_counts = []
    total_postings = 0

    def record_spans(starts, selected, values):
        positions, repeated_values = original_spans(starts, selected, values)
        scored_counts.append(len(positions) * (starts is index.piece_starts))
        return positions, repeated_values

    monkeypatch.setattr(block_max, "_spans", record_spans)
    for query_id in range(0, len(dense), 40):
        rows, dot_products = index.nearest(sparse_vectors[query_id], 5)
        assert dot_products == pytest.approx(np.sort(dense @ dense[query_id])[:-6:-1])
        assert dot_products == pytest.approx(dense[rows] @ dense[query_id])
        total_postings += np.count_nonzero(dense[:, sparse_vectors[query_id][0]])
    assert sum(scored_counts) < 0.9 * total_postings


def build_labelled_corpus():
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(900):
        words = generate_words(doc_id, rng.choice([20, 300]))
        if is_toxic := doc_id % 7 == 0:
            for toxic_word in rng.sample(TOXIC_WORDS, 2):
                words.insert(rng.randrange(len(words)), toxic_word.title() + "!")
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


def test_classifies_held_out_documents_without_label_leakage(spark):
    rows, labels = build_labelled_corpus()
    # Near duplicates of one toxic text must not cause its neutral words to be scored as toxic.
    rows += [(1001 + 7 * n, f"{text(5000, 300)} grobnik {n}") for n in range(300)]
    labels += [(1001 + 7 * n, 1) for n in range(300)]
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_labels_df = create_dataframe(spark, LABELS_SCHEMA, labels).withColumn(
        "toxic", F.abs(F.col("toxic") - is_held_out.cast("int"))
    )
    scored = queries.toxicity_scores(
        spark, {"documents": documents(spark, rows), "labels": flipped_labels_df}
    ).collect()
    assert len(scored) == 1200 and 200 < sum(row.held_out for row in scored) < 280
    assert all(row.predicted == (row.doc_id % 7 == 0) for row in scored)
    assert (
        np.mean([(row.score - row.predicted) ** 2 for row in scored if row.held_out])
        < 0.01
    )
    assert all(set(row.cue_words) <= set(TOXIC_WORDS) for row in scored)
    assert all(row.evidence[0].doc_id % 7 == 0 for row in scored if row.predicted)


def test_sampling_deduplicates_only_verified_near_duplicates_with_same_label(spark):
    shared_passage_rows = [(n, f"{text(1, 60)} {text(100 + n, 30)}") for n in range(40)]
    near_duplicate_rows = [(n, f"{text(2, 200)} {n}") for n in range(40, 46)]
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < 43)) for n in range(46)]
    )
    examples_df = toxicity._sample_examples(
        documents(spark, shared_passage_rows + near_duplicate_rows), labels_df, 100
    )
    assert sorted(row.doc_id for row in examples_df.collect()) == [*range(40), 40, 43]


def test_shared_passage_drops_no_examples_and_aggregates_one_row_per_text(
    spark, tallies
):
    rows = [(n, f"{text(1, 100)} {text(100 + n, 20)}") for n in range(300)]
    labels_df = create_dataframe(spark, LABELS_SCHEMA, [(n, 1) for n in range(300)])
    examples_df = toxicity._sample_examples(documents(spark, rows), labels_df, 1000)
    assert sorted(row.doc_id for row in examples_df.collect()) == [*range(300)]
    ((num_summed_rows, num_texts),) = tallies
    assert num_summed_rows == num_texts > 100


def test_handles_edge_case_rows_and_labels_with_low_example_and_posting_limits(spark):
    rows, labels = build_labelled_corpus()
    labels += [(None, 1), (9001, None), (9002, 0), (9009, 0), (7, 0), (7, 1)]
    model = toxicity.fit_model(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        create_dataframe(spark, LABELS_SCHEMA, labels),
        max_examples=500,
        max_postings=20,
    )
    assert len(model.index.rows) <= 20
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, text(1, 50_000) + " zornak")]
    ).withColumn("score", F.lit("mine"))
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert [tuple(row) for row in non_toxic_df.collect()] == [
        (*row, "mine") for row in EDGE_CASE_DOCUMENTS
    ]
