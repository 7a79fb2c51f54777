import math

import numpy as np

from labourpanel.llm import permutation_index, queries
from tests.support import assert_rows_equal, create_dataframe, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"


def test_inverted_files_compute_spearman_footrule_distance():
    rng = np.random.default_rng(0)
    rankings = np.array([rng.permutation(12)[:5] for _ in range(40)])

    def get_pivot_ranks(ranking):
        return np.array(
            [
                list(ranking).index(pivot) if pivot in ranking else 5
                for pivot in range(12)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(ranking) - get_pivot_ranks(rankings[0])).sum()
        for ranking in rankings
    ]
    assert (
        permutation_index.InvertedFiles(rankings, 12).footrule(rankings[0]).tolist()
        == expected
    )


def test_recall_against_brute_force_on_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SEGMENT_ROWS", 1500)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 30)
    vectors = np.random.default_rng(1).normal(size=(4000, 48))
    vectors_df = create_dataframe(
        spark,
        VECTORS_SCHEMA,
        [(n, vector.tolist(), "clash") for n, vector in enumerate(vectors)],
    )
    index = permutation_index.build_index(vectors_df)
    neighbours = collect_tuples(
        permutation_index.find_nearest_neighbours(
            index, vectors_df.filter("vec_id % 50 = 0"), sample=20
        )
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 50)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert index.entries.count() == 4000 and len(neighbours) == len(ground_truth)
    assert len(ground_truth & {(row[0], row[2]) for row in neighbours}) >= 0.95 * len(
        ground_truth
    )
    assert all(
        math.isclose(score, unit_vectors[query_id] @ unit_vectors[vec_id])
        for query_id, _, vec_id, score, _ in neighbours
    )
    assert neighbours[0][-1] < 0.25


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [3e300, 4e300]),
        (3, [2.0]),
        (2, [5.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (9, [-1.0, 0.0]),
        (9, [0.0, 1.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    neighbours_df = queries.embedding_neighbours(
        spark,
        {
            "embeddings": create_dataframe(
                spark, VECTORS_SCHEMA, [(*row, None) for row in rows]
            )
        },
    )
    assert_rows_equal(
        neighbours_df.drop("reranked_share"),
        [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 7, 0.6), (0, 4, 9, 0.0)],
    )
