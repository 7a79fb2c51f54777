"""Per-series Huber regression: a linear fit that is robust to outliers such as unit errors and zeros.

Spark collects each series, one value per year, into a row. Tasks then fit a whole Arrow batch of series at a time
by iteratively reweighted least squares (IRLS). Each series stops once its duality gap proves the loss near-optimal.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle the solver by value, so executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A series has converged once its duality gap is at most this fraction of its loss.
RELATIVE_GAP = 1e-5


def _huber_loss(residuals: np.ndarray) -> np.ndarray:
    clipped = np.minimum(np.abs(residuals), 1)
    return (clipped * (np.abs(residuals) - clipped / 2)).sum(axis=1)


def _fit_unit_huber(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return ``(level, slope, loss)`` for each row of the padded matrices, using a Huber threshold of 1."""
    fits = np.empty((len(x), 3))
    active_indices, weights = np.arange(len(x)), mask.astype(float)
    while len(active_indices):
        mean_x, mean_y = (
            np.average(values, axis=1, weights=weights, keepdims=True)
            for values in (x, y)
        )
        weighted_dx = weights * (x - mean_x)
        slope = (
            (weighted_dx * (y - mean_y)).sum(axis=1)
            / (weighted_dx * (x - mean_x)).sum(axis=1)
        )[:, None]
        residuals = (y - mean_y - slope * (x - mean_x)) * mask
        loss = _huber_loss(residuals)
        fits[active_indices] = np.column_stack([mean_y - slope * mean_x, slope, loss])

        # Weighted residuals, scaled into [-1, 1], are dual feasible and so give a lower bound on the loss.
        dual = weights * residuals
        dual /= np.maximum(np.abs(dual).max(axis=1, keepdims=True), 1)
        duality_gap = loss - (dual * (residuals - dual / 2)).sum(axis=1)
        unconverged = duality_gap > RELATIVE_GAP * loss
        active_indices, x, y, mask, residuals = (
            arr[unconverged] for arr in (active_indices, x, y, mask, residuals)
        )
        weights = mask / np.maximum(np.abs(residuals), 1)
    return fits


def _fit_batch(offsets: pd.Series, values: pd.Series) -> pd.DataFrame:
    lengths = offsets.map(len).to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    x, y = np.zeros(mask.shape), np.zeros(mask.shape)
    x[mask], y[mask] = np.concatenate(offsets.to_list()), np.concatenate(
        values.to_list()
    )
    return pd.DataFrame(_fit_unit_huber(x, y, mask), columns=["level", "slope", "loss"])


def huber_trend(
    yearly: DataFrame,
    keys: Sequence[str],
    value_col: str,
    centre_year: int,
    tolerance: float,
) -> DataFrame:
    """Fit each series, returning ``n``, ``threshold``, the ``level`` at ``centre_year``, ``slope`` and ``loss``.

    The loss is quadratic for residuals up to the threshold (``tolerance`` times the series' median) and linear beyond.
    Series with fewer than three years or a non-positive median are dropped.
    """
    series = yearly.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(value_col, "year"))).alias("points")
    )
    n = F.array_size("points")
    values = F.col(f"points.{value_col}")
    threshold = F.col("threshold")
    median = (
        F.get(values, F.shiftright(n - 1, 1)) + F.get(values, F.shiftright(n, 1))
    ) / 2
    valid_series = series.withColumn("threshold", tolerance * median).filter(
        (n >= 3) & (threshold > 0)
    )

    fit = F.pandas_udf(_fit_batch, "level double, slope double, loss double")(
        F.transform("points.year", lambda year: year - centre_year),
        F.transform(values, lambda v: v / threshold),
    )
    return valid_series.withColumn("fit", fit).select(
        *keys,
        n.cast("bigint").alias("n"),
        "threshold",
        (F.col("fit.level") * threshold).alias("level"),
        (F.col("fit.slope") * threshold).alias("slope"),
        (F.col("fit.loss") * threshold * threshold).alias("loss"),
    )
