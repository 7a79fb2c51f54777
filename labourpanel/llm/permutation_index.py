"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots. Nearby vectors rank the pivots similarly, so the
Spearman footrule between two lists is a proxy for vector distance. Each pivot has an inverted file of the vectors
that list it. A query reads only the files of its own nearest pivots, and the top candidates by footrule distance are
reranked by exact cosine similarity.

The index is hash-partitioned by id and embedding into segments of bounded size, each with its own inverted files, so
popular pivots and heavily duplicated vectors do not cause task skew. Queries run against each segment in blocks.
The reranking depth is calibrated against brute-force search on a sample of the queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.llm.frames import (
    MaterialisedTable,
    sample_by_hash,
    materialise_with_stats,
)
from labourpanel.llm.text import concat_ranges
from labourpanel.session import materialise

# Target average number of vectors per segment and queries per block. A task holds one segment and one block.
SEGMENT_ROWS = 8192
BLOCK_QUERIES = 8192

# Minimum number of candidates each segment reranks per requested neighbour.
LEAST_RERANKED = 10

_FOUND = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
        ("depth", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors. Each indexed vector stores its ``prefix`` nearest pivots."""

    directions: np.ndarray
    prefix: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        common_dims = min(vectors.shape[1], self.directions.shape[1])
        similarities = vectors[:, :common_dims] @ self.directions[:, :common_dims].T
        return np.argsort(-similarities, axis=1, kind="stable")[
            :, : self.prefix
        ].astype(np.int32)


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose ``entries`` hold each vector's ``segment``, ``vec_id``, ``embedding`` and ``permutation`` prefix."""

    pivots: Pivots
    segments: int
    entries: DataFrame


class InvertedFiles:
    """Per-pivot posting lists for one segment: the rows listing the pivot, and its distance from each prefix's end."""

    def __init__(self, permutations: np.ndarray, num_pivots: int) -> None:
        self.size, self.prefix = permutations.shape
        order = np.argsort(permutations.ravel(), kind="stable")
        end_offsets = np.cumsum(np.bincount(permutations.ravel(), minlength=num_pivots))
        self.rows = np.split(order // self.prefix, end_offsets)
        self.margins = np.split(
            (self.prefix - order % self.prefix).astype(np.float64), end_offsets
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance to every row. Pivots missing from a prefix rank just past its end."""
        pivots = permutation.tolist()
        rows = np.concatenate([self.rows[pivot] for pivot in pivots])
        overlaps = np.concatenate(
            [
                np.minimum(self.margins[pivot], self.prefix - rank)
                for rank, pivot in enumerate(pivots)
            ]
        )
        return self.prefix * (self.prefix + 1) - 2 * np.bincount(
            rows, overlaps, self.size
        )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaled by powers of two to keep squares finite without changing cosines."""
    lengths = np.asarray(pc.list_value_length(embeddings), np.int64)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(lengths)] = (
        np.asarray(pc.list_flatten(embeddings))
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _filter_valid_vectors(vectors: DataFrame) -> MaterialisedTable:
    """Return the distinct rows with a non-null id and a finite, non-zero embedding."""
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return materialise_with_stats(
        typed_vectors.filter(
            is_finite & F.exists("embedding", lambda value: value != 0)
        ).distinct()
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).cast("int")


def build_index(
    vectors: DataFrame, num_pivots: int = 512, prefix: int = 64, seed: int = 0
) -> PermutationIndex:
    """Index every ``embedding`` by its ``vec_id``. Sampling is used only to select the pivots.

    Rows are skipped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Duplicate rows are indexed once, and shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = _to_scaled_matrix(
        sample_by_hash(
            valid_vectors, num_pivots, F.lit(seed), "vec_id", "embedding"
        ).toArrow()["embedding"]
    )
    directions = np.unique(
        sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0
    )
    pivots = Pivots(directions, min(prefix, len(directions)))

    def compute_permutations(embeddings: pa.Array) -> pa.Array:
        nearest = pivots.nearest(_to_scaled_matrix(embeddings))
        return pa.ListArray.from_arrays(
            np.arange(len(nearest) + 1, dtype=np.int32) * pivots.prefix, nearest.ravel()
        )

    num_segments = valid_vectors.count // SEGMENT_ROWS + 1
    index_columns = {
        "segment": _hash_partition_id(num_segments),
        "permutation": F.arrow_udf(compute_permutations, "array<int>")("embedding"),
    }
    return PermutationIndex(
        pivots, num_segments, materialise(valid_vectors.rows.withColumns(index_columns))
    )


def _search_segment(
    entries: pa.Table, queries: pa.Table, pivots: Pivots, k: int, share: float
) -> pa.Table:
    if not entries.num_rows or not queries.num_rows:
        return _FOUND.empty_table()
    ids = np.asarray(entries["vec_id"])
    vectors = _to_scaled_matrix(entries["embedding"])
    query_vectors = _to_scaled_matrix(queries["embedding"])
    permutations = np.asarray(pc.list_flatten(entries["permutation"])).reshape(
        len(ids), -1
    )
    inverted_files = InvertedFiles(permutations, len(pivots.directions))
    norms = np.linalg.norm(vectors, axis=1)
    common_dims = min(vectors.shape[1], query_vectors.shape[1])
    rerank_count = max(math.floor(share * len(ids)) + 1, LEAST_RERANKED * k)
    results = []
    for query_id, query, permutation in zip(
        queries["vec_id"].to_pylist(), query_vectors, pivots.nearest(query_vectors)
    ):
        distances = np.where(
            ids == query_id, np.inf, inverted_files.footrule(permutation)
        )
        sorted_distances = np.sort(distances)
        candidates = np.flatnonzero(
            (distances <= sorted_distances[:rerank_count][-1]) & (ids != query_id)
        )
        # Sum row by row, since matrix multiplication may round identical rows differently and break their tie.
        scores = (vectors[candidates, :common_dims] * query[:common_dims]).sum(
            axis=1
        ) / (norms[candidates] * np.linalg.norm(query))
        order = np.lexsort((ids[candidates], -scores))
        top_k = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        depths = np.searchsorted(sorted_distances, distances[candidates[top_k]]) / len(
            ids
        )
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                depths,
            )
        )
    return pa.table([np.concatenate(column) for column in zip(*results)], schema=_FOUND)


def _search(
    index: PermutationIndex, queries: MaterialisedTable, k: int, share: float
) -> DataFrame:
    """Return the top ``k`` neighbours, each with its ``depth``: the fraction of its segment closer by footrule."""
    num_blocks = queries.count // BLOCK_QUERIES + 1
    pivots = index.pivots
    entries = index.entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_blocks = queries.rows.withColumn("block", _hash_partition_id(num_blocks))
    query_blocks = query_blocks.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(index.segments - 1)))
    )
    candidates = entries.groupBy("segment", "block").cogroup(
        query_blocks.groupBy("segment", "block")
    )
    candidates = candidates.applyInArrow(
        lambda segment, block: _search_segment(segment, block, pivots, k, share),
        "query_id long, vec_id long, score double, depth double",
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), F.min("depth").alias("depth")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "depth"
    ).filter(F.col("rank") <= k)


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    sample: int = 200,
    share: float | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id`` (the query's ``vec_id``), ``rank``, ``vec_id``, cosine ``score`` and ``reranked_share``.

    Up to ``sample`` queries are first run by brute force to get the ground truth. All queries then rerank to 1.5 times
    the depth needed to reach ``recall`` on that sample, and ``reranked_share`` reports this fraction of the index.
    Passing ``share`` overrides the calibration, and 1 makes the search exact. All rows tied at the footrule cutoff are
    reranked.

    A query never matches its own id. Any other id appears at most once per query, scored by its nearest vector. Ties
    go to the smaller id. Queries are validated like indexed vectors, and invalid ones are skipped. The result is empty
    if there are no queries or no other vectors.
    """
    valid_queries = _filter_valid_vectors(queries)
    if share is None:
        ground_truth = _search(
            index,
            materialise_with_stats(
                sample_by_hash(valid_queries, sample, "vec_id", "embedding")
            ),
            k,
            share=1.0,
        )
        share = min(
            1.5 * (ground_truth.agg(F.percentile("depth", recall)).first()[0] or 0.0),
            1.0,
        )
    neighbours = _search(index, valid_queries, k, share).drop("depth")
    return neighbours.withColumn("reranked_share", F.lit(float(share)))
