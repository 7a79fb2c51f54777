"""Exact top-k search over sparse non-negative vectors with a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

from labourpanel.llm.text import concat_ranges

# Vectors per block, and the number of blocks scored before pruning starts.
BLOCK = 64
FIRST_BLOCKS = 4

# Upper bounds and scores are summed in different orders, so rounding error can make a bound slightly too low.
SLACK = 1e-12

SparseVector = tuple[np.ndarray, np.ndarray]
"""Term ids in ascending order, and their weights."""


class BlockMaxIndex:
    """Inverted index that splits posting lists at shared block boundaries and stores each segment's maximum weight.

    The query weights times those maxima give an upper bound on the dot product for every vector in a block. Blocks
    are scored in descending order of bound, and the search stops when no bound reaches the current k-th best score.
    """

    def __init__(self, vectors: Sequence[SparseVector], num_terms: int) -> None:
        self.blocks = len(vectors) // BLOCK + 1
        row_ids = np.repeat(
            np.arange(len(vectors)), [len(term_ids) for term_ids, _ in vectors]
        )
        term_ids = np.concatenate(
            [np.zeros(0, np.int64), *(term_ids for term_ids, _ in vectors)]
        )
        order = np.argsort(term_ids, kind="stable")
        self.rows = row_ids[order].astype(np.int32)
        self.weights = np.concatenate(
            [np.zeros(0), *(weights for _, weights in vectors)]
        )[order]
        segment_keys, starts = np.unique(
            term_ids[order] * self.blocks + self.rows // BLOCK, return_index=True
        )
        self.piece_starts = np.append(starts, len(order))
        self.piece_blocks = segment_keys % self.blocks
        self.piece_maxima = np.maximum.reduceat(self.weights, starts)
        self.first_pieces = np.searchsorted(
            segment_keys, np.arange(num_terms + 1) * self.blocks
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row ids and scores of the ``k`` largest positive dot products, breaking ties by lowest row id."""
        term_ids, weights = query
        segments, query_weights = _spans(self.first_pieces, term_ids, weights)
        block_ids = self.piece_blocks[segments]
        bounds = np.bincount(
            block_ids, query_weights * self.piece_maxima[segments], self.blocks
        )
        pending_blocks = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        batch_size = FIRST_BLOCKS
        row_ids = np.zeros(0, np.int32)
        scores = np.zeros(0)
        while len(pending_blocks):
            in_batch = (
                np.bincount(pending_blocks[:batch_size], minlength=self.blocks)[
                    block_ids
                ]
                > 0
            )
            postings, batch_query_weights = _spans(
                self.piece_starts, segments[in_batch], query_weights[in_batch]
            )
            candidate_ids, inverse_indices = np.unique(
                self.rows[postings], return_inverse=True
            )
            row_ids = np.append(row_ids, candidate_ids)
            scores = np.append(
                scores,
                np.bincount(
                    inverse_indices, batch_query_weights * self.weights[postings]
                ),
            )
            top_k = np.lexsort((row_ids, -scores))[:k]
            row_ids, scores = row_ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(row_ids) == k:
                pending_blocks = pending_blocks[
                    bounds[pending_blocks] + SLACK >= scores[-1]
                ]
        return row_ids, scores


def _spans(
    starts: np.ndarray, chosen: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each chosen span ``starts[i]:starts[i + 1]`` into indices, repeating the span's value for each index."""
    lengths = starts[chosen + 1] - starts[chosen]
    return np.repeat(starts[chosen], lengths) + concat_ranges(lengths), np.repeat(
        values, lengths
    )
