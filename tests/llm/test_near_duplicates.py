import random
import re
from collections import Counter
from functools import reduce
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourpanel.llm import darts, near_duplicates
from labourpanel.llm.text import splitmix64
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_words, text
from tests.support import assert_rows_equal


@pytest.mark.parametrize("size", [1, 7, 3000])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    elements = splitmix64(np.arange(1, size + 1, dtype=np.uint64))
    left_weights, right_weights = rng.uniform(0.1, 3, (2, size))
    match_rate = np.mean(
        darts.compute_minhash_signature(elements, left_weights, 4096)
        == darts.compute_minhash_signature(elements[::-1], right_weights[::-1], 4096)
    )
    assert match_rate == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.03,
    )


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["one", "two"])
    return " ".join(words)


def brute_force_duplicate_clusters(rows):
    def count_shingles(content):
        words = re.findall(r"[^\W_]+", (content or "").replace("İ", "i").lower())
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        )

    shingle_counts = [count_shingles(row[1]) for row in rows]
    clusters = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = sum(
            min(shingle_counts[i][key], shingle_counts[j][key])
            for key in shingle_counts[i].keys() & shingle_counts[j].keys()
        )
        is_near_duplicate = overlap and 9 * overlap >= 4 * (
            shingle_counts[i].total() + shingle_counts[j].total()
        )
        if is_near_duplicate or (rows[i][1] or "") == (rows[j][1] or ""):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    cluster_doc_ids = (
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    )
    return [
        (row[0], min(doc_ids, default=None), len(members))
        for row, doc_ids, members in zip(rows, cluster_doc_ids, clusters)
    ]


def test_clusters_match_brute_force_on_edge_cases_and_at_threshold(spark):
    distinct_words = [f"w{n}" for n in range(104)]
    texts = [
        " ".join(distinct_words),
        " ".join(distinct_words[:84]).upper(),
        " ".join(distinct_words[21:]),
        "Hi, there!",
        "hi there",
    ]
    texts += ["la " * 100, "la " * 90, "la " * 30, *[text(5)] * 30, text(9006, 29_000)]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    expected = brute_force_duplicate_clusters(rows)
    assert [row[1] for row in expected[:8]] == [0, 0, 2, 3, 3, 5, 5, 7]
    assert_rows_equal(
        near_duplicates.find_near_duplicate_classes(documents(spark, rows)).drop(
            "is_representative"
        ),
        expected,
    )


def test_splitting_candidate_groups_into_blocks_preserves_clusters(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_duplicates, "HUB_BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    texts = [apply_random_edits(generate_words(1, 200), seed, 1) for seed in range(60)]
    texts += [apply_random_edits(generate_words(2, 120), seed, 2) for seed in range(70)]
    texts += [f"{text(3, 100)} {text(100 + n // 2, 30)} {n}" for n in range(60)]
    rows = list(enumerate(texts))
    expected = brute_force_duplicate_clusters(rows)
    assert 30 < len({row[1] for row in expected}) < 100
    assert_rows_equal(
        near_duplicates.find_near_duplicate_classes(documents(spark, rows)).drop(
            "is_representative"
        ),
        expected,
    )


def test_finds_edge_when_tile_has_non_matching_text_from_same_cluster():
    for tile in permutations(
        [(1, np.arange(10)), (2, np.arange(9)), (2, np.arange(20, 30))]
    ):
        labels, shingle_sets = zip(*tile)
        edges = near_duplicates._find_spanning_edges(
            np.array(labels), shingle_sets, 0.8
        )
        assert edges.to_pylist() == [{"label": 2, "smallest": 1}]


def test_chains_sharing_one_document_stay_connected_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HUB_BLOCK_SHINGLES", 512)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 768)

    def build_variant(group, edited_passages):
        return " ".join(
            f"g{group}{'x' if n // 24 in edited_passages and n % 24 >= 10 else 'w'}{n}"
            for n in range(204)
        )

    # Texts are near duplicates if they differ in one passage, but not if they differ in two.
    variants = [(), *((n,) for n in range(4)), *((n, n + 4) for n in range(4))]
    rows = list(
        enumerate(
            build_variant(group, edited_passages)
            for group in range(30)
            for edited_passages in variants
        )
    )
    expected = brute_force_duplicate_clusters(rows)
    assert {row[2] for row in expected} == {len(variants)}
    # Short LSH bands put all variants of a text in one candidate group, so no smaller group also finds their edges.
    clusters_df = near_duplicates.find_near_duplicate_classes(
        documents(spark, rows), near_duplicates.SimilarityConfig(bands=6, band_size=1)
    )
    assert_rows_equal(clusters_df.drop("is_representative"), expected)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (4, text(1)),
        (2, text(1) + " more"),
        (None, text(1)),
        (3, text(2)),
        (3, text(2)),
        (None, text(3)),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"key": F.lit("k"), "row": F.create_map(F.lit(1), F.lit(2))}
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*rows[n], "k") for n in (1, 3, 5)],
    )


def test_shared_shingles_are_looked_up_once_per_chunk_and_counted_for_every_text(
    spark, monkeypatch
):
    passage = " ".join(f"p{n}" for n in range(24))
    rows = [(node, node // 100, f"{passage} class{node // 100}") for node in range(300)]
    texts_df = spark.createDataFrame(
        rows, "node long, label long, text string"
    ).coalesce(1)
    join_row_counts = []
    original_join = type(texts_df).join

    def record_and_join(left, right, on=None, how=None):
        joined_df = original_join(left, right, on, how)
        if on == "shingle":
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(texts_df), "join", record_and_join)
    shared_counts = near_duplicates._count_cross_class_shingles(
        texts_df.drop("text"),
        texts_df.drop("label"),
        near_duplicates.SimilarityConfig(),
    )
    assert_rows_equal(shared_counts.rows, [(node, 20) for node in range(300)])
    assert join_row_counts == [20]


@pytest.mark.parametrize("holders, words", [(100, 24), (400, 204)])
def test_shared_passage_emits_one_row_per_text_regardless_of_length(
    spark, tallies, holders, words
):
    passage = " ".join(f"p{n}" for n in range(words))
    rows = [(node, node, f"{passage} own{node}") for node in range(holders)]
    texts_df = spark.createDataFrame(
        rows, "node long, label long, text string"
    ).coalesce(1)
    shared_counts = near_duplicates._count_cross_class_shingles(
        texts_df.drop("text"),
        texts_df.drop("label"),
        near_duplicates.SimilarityConfig(),
    )
    assert_rows_equal(
        shared_counts.rows, [(node, words - 4) for node in range(holders)]
    )
    assert tallies == [(holders, holders)]


def test_shared_shingle_counts_are_summed_across_tasks_and_batches(
    spark, settings, without_broadcasts
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (node, node // 4, f"{text(node // 6, 30)} {'la ' * node} {text(100 + node, 9)}")
        for node in range(40)
    ]

    def count_shingles(content):
        words = content.split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    def get_other_cluster_shingles(label):
        return reduce(
            Counter.__or__,
            (
                count_shingles(content)
                for _, other_label, content in rows
                if other_label != label
            ),
        )

    texts_df = spark.createDataFrame(rows, "node long, label long, text string")
    shared_counts = near_duplicates._count_cross_class_shingles(
        texts_df.drop("text"),
        texts_df.drop("label"),
        near_duplicates.SimilarityConfig(),
    )
    assert_rows_equal(
        shared_counts.rows,
        [
            (
                node,
                (count_shingles(content) & get_other_cluster_shingles(label)).total(),
            )
            for node, label, content in rows
        ],
    )
