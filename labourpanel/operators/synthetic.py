"""Synthetic controls: fit a weighted average of a few donor paths to each treated path's pre-shock period.

Spark computes the donor means and replicates them to each block of treated paths. Each task solves its block in batches
using accelerated projected gradient descent on the simplex (Nesterov's method for strongly convex problems).
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourpanel.operators.paths import coordinates
from labourpanel.session import materialise

# Pickle this module by value so executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Average number of treated paths per task, and target number of weights per batch.
BLOCK_PATHS = 10_000
SLICE_WEIGHTS = 1 << 20

# Convergence tolerance: stop once the upper bound on the optimality gap is within this fraction of the problem's scale.
OPTIMALITY_GAP = 1e-13


def _project_onto_simplex(points: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative weights that sum to 1)."""
    cumulative_excess = np.cumsum(-np.sort(-points, axis=1), axis=1) - 1
    return np.maximum(
        points
        - (cumulative_excess / np.arange(1, points.shape[1] + 1)).max(
            axis=1, keepdims=True
        ),
        0,
    )


def _fit_donor_weights(
    targets: np.ndarray, donors: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit simplex weights for each target, minimising squared error plus ``ridge`` times the squared weights."""
    # Weights sum to 1, so centring on the donor mean speeds up convergence without changing the residuals.
    targets, donors = targets - donors.mean(axis=0), donors - donors.mean(axis=0)
    lipschitz = np.linalg.norm(donors, 2) ** 2 + ridge
    momentum = (np.sqrt(lipschitz) - np.sqrt(ridge)) / (
        np.sqrt(lipschitz) + np.sqrt(ridge)
    )

    def compute_gradient(w: np.ndarray) -> np.ndarray:
        return (w @ donors - targets) @ donors.T + ridge * w

    weights = lookahead = np.full((len(targets), len(donors)), 1 / len(donors))
    while True:
        next_weights = _project_onto_simplex(
            lookahead - compute_gradient(lookahead) / lipschitz
        )
        weights, lookahead = next_weights, next_weights + momentum * (
            next_weights - weights
        )
        gradient = compute_gradient(weights)
        duality_gap = ((weights * gradient).sum(axis=1) - gradient.min(axis=1)).max()
        if not duality_gap > OPTIMALITY_GAP * (lipschitz + np.abs(gradient).max()):
            return weights


def synthetic_gaps(
    treated: DataFrame,
    key: str,
    donor_pool: DataFrame,
    donor_col: str,
    length: int,
    fitted: int,
    ridge: float,
) -> DataFrame:
    """Return the ``gaps`` between each treated ``key``'s ``path`` and a control fitted to its first ``fitted`` points.

    Each donor is the mean path of a ``donor_col`` group in ``donor_pool``. The result is empty if there are no donors.
    """
    if ridge <= 0:
        raise ValueError("The ridge must be positive, or the best blend is not unique.")
    treated = materialise(treated.select(key, "path"))
    num_blocks = treated.count() // BLOCK_PATHS + 1
    means = donor_pool.groupBy(donor_col).agg(
        F.array(*map(F.avg, coordinates("path", length))).alias("mean")
    )
    donor_blocks = means.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    treated_blocks = treated.withColumn("block", F.pmod(F.hash(key), F.lit(num_blocks)))

    def solve_block(paths: pa.Table, donor_means: pa.Table) -> pa.Table:
        if not paths.num_rows or not donor_means.num_rows:
            return pa.table(
                {key: paths[key][:0], "gaps": pa.array([], pa.list_(pa.float64()))}
            )
        targets = np.asarray(pc.list_flatten(paths["path"])).reshape(-1, length)
        donors = np.asarray(
            pc.list_flatten(donor_means.sort_by(donor_col)["mean"])
        ).reshape(-1, length)
        batch_size = SLICE_WEIGHTS // len(donors) + 1
        batches = (
            targets[start : start + batch_size]
            for start in range(0, len(targets), batch_size)
        )
        gaps = [
            batch
            - _fit_donor_weights(batch[:, :fitted], donors[:, :fitted], ridge) @ donors
            for batch in batches
        ]
        return pa.table({key: paths[key], "gaps": list(np.concatenate(gaps))})

    schema = (
        f"`{key}` {treated.schema[key].dataType.simpleString()}, gaps array<double>"
    )
    return (
        treated_blocks.groupBy("block")
        .cogroup(donor_blocks.groupBy("block"))
        .applyInArrow(solve_block, schema)
    )
