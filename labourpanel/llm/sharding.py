"""Assign rows to shards of minimum capacity without splitting groups (minimax contiguous partitioning).

Groups are ordered by a seeded hash, and splits are allowed only at group boundaries. Binary search finds the
smallest capacity at which greedy packing fits into the requested number of shards.

The full set of boundaries stays in Spark. The search uses a sparse index holding the first and last boundary of each
grid cell. Allowing a split anywhere between the two gives a lower bound on the capacity, and splitting only at known
boundaries gives an upper bound. Cells that contain greedy split points are refined until the bounds converge, which
proves the capacity optimal.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.llm.frames import (
    pack_columns,
    materialise_with_stats,
    add_prefix_sum,
    unpack_columns,
)
from labourpanel.session import materialise

# Grid cells collected and candidate capacities probed per pass. Neither affects the resulting capacity.
CELLS_PER_PASS = 1 << 14
PROBES_PER_PASS = 16

# A row with more duplicates than this is numbered across multiple tasks. It gets the same slots either way.
REPEATS_PER_TASK = 10_000

Cell = tuple[int, int]
"""A ``(shift, prefix)`` pair covering the offsets where ``offset >> shift == prefix``."""


class BoundaryIndex:
    """A sparse index of group boundaries, which are the ``before`` offsets in a table of groups."""

    def __init__(self, groups: DataFrame, total: int) -> None:
        self.groups, self.total = groups, total
        self.known = [0, total]
        # Maps a known boundary to the cell whose uncollected boundaries lie between it and the next known one.
        self.unseen: dict[int, Cell] = {0: (total.bit_length(), 0)}

    def floor(self, offset: int) -> int:
        """Return the last known boundary at or before ``offset``."""
        return self.known[bisect_right(self.known, offset) - 1]

    def hopeful_floor(self, offset: int) -> int:
        """Return the last position at or before ``offset`` that could be a boundary."""
        return offset if self.floor(offset) in self.unseen else self.floor(offset)

    def refine(self, starts: Collection[int]) -> None:
        """Subdivide the cells that follow the known boundaries in ``starts``, using a single aggregation."""
        cells = [self.unseen.pop(start) for start in starts]
        extra_bits = max((CELLS_PER_PASS // len(cells)).bit_length() - 1, 2)
        subcell_cases = []
        for shift in {shift for shift, _ in cells}:
            is_selected = F.shiftright("before", shift).isin(
                [prefix for cell_shift, prefix in cells if cell_shift == shift]
            )
            subcell_shift = max(shift - extra_bits, 0)
            subcell_cases.append(
                F.when(
                    is_selected,
                    F.array(
                        F.lit(subcell_shift), F.shiftright("before", subcell_shift)
                    ),
                )
            )
        cell_offsets = self.groups.select(
            F.coalesce(*subcell_cases).alias("cell"), "before"
        ).dropna()
        cell_stats = (
            cell_offsets.groupBy("cell")
            .agg(F.min("before"), F.max("before"), F.count("*"))
            .collect()
        )
        self.known = sorted(
            {
                *self.known,
                *(
                    offset
                    for _, first, last, _ in cell_stats
                    for offset in (first, last)
                ),
            }
        )
        self.unseen |= {
            first: tuple(cell)
            for cell, first, last, count in cell_stats
            if count > 2 and first < last
        }


def _greedy_ends(
    floor: Callable[[int], int], capacity: int, num_shards: int
) -> list[int]:
    ends = [0]
    for _ in range(num_shards):
        ends.append(floor(ends[-1] + capacity))
    return ends[1:]


def _find_min_capacity(floor: Callable[[int], int], total: int, num_shards: int) -> int:
    return bisect_left(
        range(total),
        True,
        key=lambda capacity: _greedy_ends(floor, capacity, num_shards)[-1] == total,
    )


def minimax_capacity(index: BoundaryIndex, num_shards: int) -> int:
    """Return the smallest feasible capacity, refining ``index`` in place until it holds boundaries that achieve it."""
    while index.unseen and len(index.known) <= PROBES_PER_PASS * num_shards:
        index.refine(list(index.unseen))
    while True:
        lower = _find_min_capacity(index.hopeful_floor, index.total, num_shards)
        upper = _find_min_capacity(index.floor, index.total, num_shards)
        if lower == upper:
            return upper
        probes = range(lower, upper, (upper - lower) // PROBES_PER_PASS + 1)
        ends = {
            end
            for capacity in probes
            for end in _greedy_ends(index.hopeful_floor, capacity, num_shards)
        }
        index.refine({index.floor(end) for end in ends} & index.unseen.keys())


def find_balanced_splits(
    boundaries: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Return the start offset of each shard after the first, such that no shard exceeds ``capacity``.

    Greedy packing would leave the last shards empty whenever one very large group determines the capacity. Instead,
    each shard targets an even share of the remaining size, within the capacity and excluding groups above that share.
    """
    last_idx = len(boundaries) - 1
    num_shards = min(num_shards, last_idx)
    # earliest_indices[k] is the index of the first boundary from which the remaining groups fit into k shards.
    earliest_indices = [last_idx]
    for _ in range(num_shards - 1):
        earliest_indices.append(
            bisect_left(boundaries, boundaries[earliest_indices[-1]] - capacity)
        )
    largest_groups = heapq.nlargest(
        num_shards, ((end - start, start) for start, end in pairwise(boundaries))
    )
    splits, split_idx = [], 0
    for shards_after in range(num_shards - 1, 0, -1):
        start = boundaries[split_idx]
        remaining_size = boundaries[last_idx] - start
        remaining_shards = shards_after + 1
        for size, offset in largest_groups:
            if offset >= start and size * remaining_shards > remaining_size:
                remaining_size = remaining_size - size
                remaining_shards = remaining_shards - 1
        target = start + remaining_size // remaining_shards
        upper_idx = bisect_left(boundaries, target, split_idx + 1, last_idx)
        nearest_idx = min(
            upper_idx - 1, upper_idx, key=lambda idx: abs(boundaries[idx] - target)
        )
        latest_idx = min(
            bisect_right(boundaries, start + capacity) - 1, last_idx - shards_after
        )
        split_idx = min(
            max(nearest_idx, earliest_indices[shards_after], split_idx + 1), latest_idx
        )
        splits.append(boundaries[split_idx])
    return splits


def _count_bounds_at_most(
    value: Column, bounds: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` less than or equal to ``value``."""
    if not bounds:
        return F.lit(offset)
    middle = len(bounds) // 2
    right_branch = _count_bounds_at_most(
        value, bounds[middle + 1 :], offset + middle + 1
    )
    return F.when(
        value < bounds[middle], _count_bounds_at_most(value, bounds[:middle], offset)
    ).otherwise(right_branch)


def _number_rows_in_shards(assigned: DataFrame, max_group_rows: int) -> DataFrame:
    """Return each ``row`` and its ``shard``, with its zero-based position in the shard by ``draw`` as ``before``.

    Duplicate rows share a ``draw``, which can cause skew. Each hot key is collapsed into one weighted row for the
    prefix sum, and its duplicates are then salted and numbered separately.
    """
    keys = ["shard", "draw"]
    weight = F.col("count")
    output_cols = ["row", "shard", "before"]
    may_be_skewed = max_group_rows > REPEATS_PER_TASK
    hot_keys = (
        materialise_with_stats(
            assigned.groupBy(keys).count().filter(weight > REPEATS_PER_TASK)
        )
        if may_be_skewed
        else None
    )
    if hot_keys is None or not hot_keys.count:
        return add_prefix_sum(assigned, ["shard"], "draw", F.lit(1)).select(output_cols)
    unskewed = assigned.join(hot_keys.side, keys, "left_anti").withColumn(
        "count", F.lit(1)
    )
    offsets = add_prefix_sum(
        unskewed.unionByName(hot_keys.rows, allowMissingColumns=True),
        ["shard"],
        "draw",
        weight,
    )
    hot_key_starts = materialise_with_stats(
        offsets.filter(weight > 1).select(*keys, F.col("before").alias("start"))
    )
    # Materialise because the salt is non-deterministic: a retried task could salt the same rows differently.
    salted = materialise(
        assigned.join(hot_key_starts.side, keys).withColumn(
            "salt", F.xxhash64(F.monotonically_increasing_id())
        )
    )
    duplicates = add_prefix_sum(salted, keys, "salt", F.lit(1)).withColumn(
        "before", F.col("before") + F.col("start")
    )
    return (
        offsets.filter(weight == 1)
        .select(output_cols)
        .union(duplicates.select(output_cols))
    )


def assign_shards(
    rows: DataFrame, num_shards: int, group: Column, size: Column, seed: int = 0
) -> DataFrame:
    """Add each row's ``shard``, its consecutive zero-based ``slot`` in it, and the ``capacity`` no shard exceeds.

    Rows with the same ``group``, including null, share a shard. The largest shard is as small as any contiguous
    partition of the groups allows, and no shard is empty if there are enough groups. Slots are ordered by a seeded
    hash of ``doc_id`` and group, so a shard, a large group or a heavily duplicated row is numbered in parallel.

    Every input row is returned once; duplicate rows get adjacent slots. A null or negative ``size`` counts as 0.
    Empty input gives empty output. Existing columns with the same names as the new ones are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = pack_columns(
        rows,
        group=F.xxhash64(F.lit(seed), group),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), "doc_id", group),
    )
    groups = materialise(
        keyed.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    total, max_group_rows = groups.agg(F.sum("size"), F.max("rows")).first()
    group_sizes = groups.filter(F.col("size") > 0).drop("rows")
    capacity, split_keys = 0, []
    if total:
        index = BoundaryIndex(
            materialise(add_prefix_sum(group_sizes, [], "group", F.col("size"))), total
        )
        capacity = minimax_capacity(index, num_shards)
        split_groups = index.groups.filter(
            F.col("before").isin(
                find_balanced_splits(index.known, capacity, num_shards)
            )
        )
        split_keys = sorted(row.group for row in split_groups.collect())
    assigned = keyed.withColumn(
        "shard", _count_bounds_at_most(F.col("group"), split_keys)
    )
    numbered = _number_rows_in_shards(assigned, max_group_rows or 0).withColumnRenamed(
        "before", "slot"
    )
    return unpack_columns(
        numbered.withColumn("capacity", F.lit(capacity).cast("long")),
        "shard",
        "slot",
        "capacity",
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write assigned rows as Parquet to the new directory ``path``, in ``shard=S/part=P`` files of consecutive slots.

    An input column named ``part`` is replaced.
    """
    parts = assigned.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
