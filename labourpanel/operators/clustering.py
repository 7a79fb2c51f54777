"""k-means clustering of paths, with a result that does not depend on partitioning.

A few outlier paths create many poor local optima, so many restarts are needed. All restarts run together on the
full dataset: one aggregation samples the next k-means++ centre for every restart, and one runs a Lloyd iteration
for every restart that has not yet converged. Only centres and their statistics are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from labourpanel.operators.paths import coordinates, squared_distance

RESTARTS = 30

# A restart has converged once an iteration lowers its sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3

Centres = list[list[float]]


def _cross_join_centres(paths: DataFrame, restarts: dict[int, Centres]) -> DataFrame:
    """Cross join each ``restart`` and its ``centres``, passed as data so iterations share the same generated code."""
    centres_json = json.dumps(
        [
            {"restart": restart, "centres": centres}
            for restart, centres in restarts.items()
        ]
    )
    schema = "array<struct<restart:int,centres:array<array<double>>>>"
    return paths.select("*", F.inline(F.from_json(F.lit(centres_json), schema)))


def _squared_distances(coords: list[Column], k: int) -> Column:
    """Return an array of squared distances to the row's centres, with nulls for missing centres."""
    centres = (F.get("centres", cluster) for cluster in range(k))
    return F.array(
        *(
            squared_distance(coords, [centre[dim] for dim in range(len(coords))])
            for centre in centres
        )
    )


def _assign_clusters(
    paths: DataFrame, coords: list[Column], restarts: dict[int, Centres], k: int
) -> DataFrame:
    nearest = F.array_position("squares", F.array_min("squares")) - 1
    return (
        _cross_join_centres(paths, restarts)
        .withColumn("squares", _squared_distances(coords, k))
        .withColumn("cluster", nearest.cast("int"))
    )


def _initialise_centres(
    paths: DataFrame, key_col: str, coords: list[Column], k: int, seed: int
) -> dict[int, Centres]:
    """Sample up to ``k`` distinct centres per restart, weighted by squared distance to the nearest earlier centre."""
    restarts: dict[int, Centres] = {restart: [] for restart in range(RESTARTS)}
    uniform_draw = (
        F.pmod(
            F.xxhash64(key_col, F.lit(seed), "restart", F.size("centres")), F.lit(2**52)
        )
        + 0.5
    ) / 2**52
    weight = F.coalesce(F.array_min(_squared_distances(coords, k)), F.lit(1.0))
    sampled_centre = F.min_by("path", F.try_divide(-F.log(uniform_draw), weight)).alias(
        "centre"
    )
    for _ in range(k):
        for restart, centre in (
            _cross_join_centres(paths, restarts)
            .groupBy("restart")
            .agg(sampled_centre)
            .dropna()
            .collect()
        ):
            restarts[restart].append(centre)
    return restarts


def k_means(
    paths: DataFrame, key_col: str, dimensions: int, k: int, seed: int
) -> tuple[DataFrame, list[Row]]:
    """Return the rows with their ``cluster`` and ``distance`` to its mean, and each cluster's ``size`` and ``centre``.

    ``paths`` must have a unique ``key_col`` and a ``path``. It is scanned once per iteration, so materialise it first.
    """
    coords = coordinates("path", dimensions)
    size = F.count("*").alias("size")
    centre = F.array(*map(F.avg, coords)).alias("centre")
    variance = sum(map(F.var_pop, coords)).alias("spread")
    active = _initialise_centres(paths, key_col, coords, k, seed)
    converged = []
    while active:
        cluster_stats = (
            _assign_clusters(paths, coords, active, k)
            .groupBy("restart", "cluster")
            .agg(size, centre, variance)
            .collect()
        )
        for restart, centres in list(active.items()):
            clusters = sorted(row for row in cluster_stats if row.restart == restart)
            cost = sum(row.size * row.spread for row in clusters)
            cost_reduction = sum(
                row.size
                * np.square(np.subtract(row.centre, centres[row.cluster])).sum()
                for row in clusters
            )
            if cost_reduction > CONVERGENCE_TOLERANCE * cost + 1e-12:
                means = {row.cluster: row.centre for row in clusters}
                active[restart] = [
                    means.get(cluster, previous_centre)
                    for cluster, previous_centre in enumerate(centres)
                ]
            else:
                # Round the cost so that restarts with identical clusters tie and the lowest restart index is chosen.
                converged.append(
                    (float(f"{cost:.9g}"), restart, active.pop(restart), clusters)
                )

    _, restart, centres, clusters = min(converged)
    distance_cases = (
        F.when(F.col("cluster") == row.cluster, squared_distance(coords, row.centre))
        for row in clusters
    )
    distance = F.sqrt(F.coalesce(*distance_cases, F.lit(0.0))).alias("distance")
    return (
        _assign_clusters(paths, coords, {restart: centres}, k).select(
            *paths.columns, "cluster", distance
        ),
        clusters,
    )
