"""Least squares with unit and year fixed effects on an unbalanced panel.

Demeaning within each unit removes the unit effects exactly (Frisch-Waugh-Lovell). The remaining model has one
regressor per year and one for the exposure, so Spark sums their cross products in one pass, and only the resulting
small system is solved on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.session import materialise
from labourpanel.study import YearRange, expand_year_range

# Variation below this fraction of the total is treated as floating-point error.
RANK_TOLERANCE = 1e-11


def _solve(gram_matrix: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Solve for the year effects and exposure effect, given the Gram matrix of ``(years..., exposure, outcome)``."""
    year_coefs = np.linalg.lstsq(
        gram_matrix[:-2, :-2], gram_matrix[:-2, -2:], rcond=RANK_TOLERANCE
    )[0]
    residual_variation, residual_covariation = (
        gram_matrix[-2, -2:] - gram_matrix[-2, :-2] @ year_coefs
    )
    if residual_variation <= RANK_TOLERANCE * max(gram_matrix[-2, -2], 1):
        return year_coefs[:, 1], None
    effect = float(residual_covariation / residual_variation)
    return year_coefs[:, 1] - effect * year_coefs[:, 0], effect


def two_way_fixed_effects(
    panel: DataFrame,
    unit_col: str,
    outcome_col: str,
    exposure_col: str,
    years: YearRange,
) -> DataFrame:
    """Add each row's ``fitted`` outcome and the common ``effect`` of exposure, which is null if not identified.

    ``panel`` must have one row per ``unit_col`` and year within ``years``.
    """
    unit_window = Window.partitionBy(unit_col)
    variables = [
        *(F.col("year") == year for year in expand_year_range(years)),
        F.col(exposure_col),
        F.col(outcome_col),
    ]
    deviations = F.array(
        *(
            column.cast("double") - F.avg(column.cast("double")).over(unit_window)
            for column in variables
        )
    )
    df = materialise(panel.withColumn("within", deviations))
    demeaned = [F.col("within")[index] for index in range(len(variables))]

    upper_indices = np.triu_indices(len(variables))
    sums = df.agg(
        *(F.sum(demeaned[i] * demeaned[j]) for i, j in zip(*upper_indices))
    ).first()
    gram_matrix = np.zeros((len(variables), len(variables)))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = [
        total or 0.0 for total in sums
    ]
    year_effects, effect = _solve(gram_matrix)

    explained = sum(
        column * float(coef)
        for column, coef in zip(demeaned, [*year_effects, effect or 0.0])
    )
    fitted = F.col(outcome_col) - demeaned[-1] + explained
    return df.select(
        *panel.columns,
        fitted.alias("fitted"),
        F.lit(effect).cast("double").alias("effect")
    )
