"""Classify and format metrics for scorecards and flags."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from labourpanel.functions.exact import (
    RoundableOrName,
    round_half_even,
    to_unrounded_double,
)

ALPHA = 0.05
NORMAL = "normal"

# Means and standard deviations are doubles, so values within this relative tolerance count as equal to a threshold.
ROUNDING_TOLERANCE = 1e-13


def is_significant(p_value: Column, alpha: float = ALPHA) -> Column:
    """Check whether the p-value is strictly below ``alpha``. Nulls propagate."""
    return p_value < alpha


def direction(difference: Column) -> Column:
    """Return ``higher`` for a positive difference and ``lower`` for a zero or negative one."""
    return F.when(difference > 0, "higher").when(difference <= 0, "lower")


def classify_outlier(
    value: Column, mean: Column, stddev: Column, num_stddevs: float
) -> Column:
    """Return ``high outlier`` or ``low outlier`` strictly beyond ``num_stddevs`` from the mean, else ``normal``."""
    margin = num_stddevs * stddev
    limit = margin + ROUNDING_TOLERANCE * (F.abs(mean) + margin)
    return (
        F.when(value - mean > limit, "high outlier")
        .when(mean - value > limit, "low outlier")
        .otherwise(NORMAL)
    )


def format_metric(
    value: RoundableOrName, style: Literal["dollars", "points", "percent"]
) -> Column:
    """Format a value like ``$12,345``, ``-1.25 pp`` or ``4.2%``, rounding half to even and avoiding negative zero."""
    if style == "dollars":
        return F.concat(F.lit("$"), F.format_number(round_half_even(value), 0))
    pattern, scale = {"points": ("%+.2f pp", 2), "percent": ("%.1f%%", 1)}[style]
    return F.when(
        to_unrounded_double(value).isNotNull(),
        F.format_string(pattern, round_half_even(value, scale)),
    )
