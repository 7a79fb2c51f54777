"""Approximate nearest-neighbour search with a guaranteed error bound and no all-pairs comparison.

Candidates are indexed in nested grids, each with half the resolution of the next. A non-empty cell stores the
bounding box of its candidates and one representative member. Each query traverses the grids from coarsest to finest
using equi-joins: it joins to the children of its open cells, tracks the nearest candidate so far, and prunes cells
whose bounding box cannot improve on that by more than the tolerance. Identical paths always share a single cell.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.operators.joins import join_summary
from labourpanel.operators.paths import coordinates, squared_distance

# Grid levels are skipped during traversal as long as no cell expands into more than this many children.
FAN_OUT = 128

# Target number of queries per task, so that more queries increase the task count rather than the task size.
QUERIES_PER_TASK = 2048


class _GridHierarchy:
    """Nested grids. Cells at ``level`` are ``2^level`` times as wide as the finest, whose diagonal is ``margin``."""

    def __init__(self, dimensions: int, extent: float, margin: float) -> None:
        self.dimensions = dimensions
        cell_width = margin / math.sqrt(dimensions)
        self.top = int(extent / cell_width).bit_length()
        self.finest = [F.floor(x / cell_width) for x in coordinates("path", dimensions)]

    def cell(self, level: Column | int) -> Column:
        return F.xxhash64(
            *(
                F.call_function("shiftright", index, F.lit(level))
                for index in self.finest
            )
        )

    def descent(self, candidates: DataFrame, fan_out: int) -> list[int]:
        """Return the levels to traverse, from the root cell down to the finest grid."""
        leaves = candidates.groupBy(self.cell(0)).agg(F.first("path").alias("path"))
        leaves_by_level = leaves.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(self.top)))
        )
        leaf_counts = (
            leaves_by_level.groupBy("level", self.cell(F.col("level")))
            .count()
            .groupBy("level")
        )
        level_stats = leaf_counts.agg(
            F.count("*").alias("cells"), F.max("count").alias("fullest")
        ).collect()
        cell_counts = {row.level: row.cells for row in level_stats}
        max_leaves = {row.level: row.fullest for row in level_stats}

        levels = [self.top]
        while level := levels[-1]:
            eligible_levels = (
                n
                for n in range(level)
                if min(max_leaves.get(level, 0), cell_counts.get(n, 0)) <= fan_out
            )
            levels.append(min(eligible_levels, default=level - 1))
        return levels

    def sub_cells(
        self, candidates: DataFrame, parent_level: int, level: int
    ) -> DataFrame:
        coords = coordinates("path", self.dimensions)
        cells = candidates.groupBy(
            self.cell(parent_level).alias("open"), self.cell(level).alias("cell")
        ).agg(
            F.min(F.struct("id", "path")).alias("member"),
            *(F.min(x).alias(name) for name, x in zip(self.columns("low"), coords)),
            *(F.max(x).alias(name) for name, x in zip(self.columns("high"), coords)),
        )
        return self.spread(cells, "member.path", "member").withColumn(
            "member", F.col("member.id")
        )

    def columns(self, prefix: str) -> list[str]:
        return [f"{prefix}_{i}" for i in range(self.dimensions)]

    def spread(self, df: DataFrame, path_col: str, prefix: str) -> DataFrame:
        """Flatten a path into scalar columns, so elements are extracted once per row instead of once per pair."""
        return df.withColumns(
            dict(zip(self.columns(prefix), coordinates(path_col, self.dimensions)))
        )


def find_approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    dimensions: int,
    extent: float,
    factor: float = 1.05,
    margin: float = 0.005,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """For each query, find a candidate within ``factor`` times the nearest-neighbour distance plus ``margin``.

    Both inputs have a unique ``id`` and a ``path`` with elements from 0 to ``extent``. They are read several times,
    so materialise them first. The result has ``id``, ``neighbour`` and the exact Euclidean ``distance``.
    """
    grids = _GridHierarchy(dimensions, extent, margin)
    query, member, lows, highs = (
        list(map(F.col, grids.columns(name)))
        for name in ("query", "member", "low", "high")
    )
    axis_bounds = zip(query, lows, highs)
    box_distance = F.sqrt(
        squared_distance(
            query, [F.greatest(low, F.least(x, high)) for x, low, high in axis_bounds]
        )
    )
    member_distance = F.sqrt(squared_distance(query, member))
    is_matched = F.col("cell").isNotNull()
    candidate = F.when(
        is_matched,
        F.struct(member_distance.alias("distance"), F.col("member").alias("neighbour")),
    )
    # A cell only needs expanding while the best distance so far exceeds its pruning threshold.
    prune_threshold = F.when(is_matched, box_distance * factor + margin)
    best_distance = F.coalesce("best.distance", F.lit(math.inf))
    # Add a sentinel key that matches no cell and is unique per query to avoid skew. Its row carries the query's path.
    probe_key = F.explode(F.array_append("open", F.xxhash64("id", F.lit("closed"))))
    open_cells = F.filter("options", lambda option: option["limit"] < best_distance)[
        "cell"
    ]
    num_partitions = max(
        math.ceil(queries.count() / QUERIES_PER_TASK),
        queries.sparkSession.sparkContext.defaultParallelism,
    )

    initial_best = F.lit(None).cast(
        f"struct<distance: double, neighbour: {dict(candidates.dtypes)['id']}>"
    )
    frontier = queries.select(
        "id",
        "path",
        initial_best.alias("best"),
        F.array(grids.cell(grids.top)).alias("open"),
    )
    frontier = frontier.repartition(num_partitions, "id")
    for parent_level, level in pairwise(grids.descent(candidates, fan_out)):
        cells = grids.sub_cells(candidates, parent_level, level)
        joined = join_summary(
            grids.spread(frontier, "path", "query").withColumn("open", probe_key),
            cells,
            ["open"],
            "left",
        )
        # Most cells lie entirely beyond the best distance, so prune them before any sort or shuffle.
        in_range = joined.filter(~is_matched | (box_distance <= best_distance)).select(
            "id",
            F.when(~is_matched, F.col("path")).alias("path"),
            F.least("best", candidate).alias("best"),
            F.when(
                prune_threshold < best_distance,
                F.struct("cell", prune_threshold.alias("limit")),
            ).alias("option"),
        )
        by_query = in_range.repartition(num_partitions, "id").groupBy("id")
        aggregated = by_query.agg(
            F.first("path", ignorenulls=True).alias("path"),
            F.min("best").alias("best"),
            F.collect_list("option").alias("options"),
        )
        frontier = aggregated.select("id", "path", "best", open_cells.alias("open"))
    return frontier.select("id", "best.neighbour", "best.distance").dropna()
