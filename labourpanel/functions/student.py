"""Student's t distribution as column expressions, since Spark SQL has no built-in implementation.

The two-sided tail area is the incomplete beta function ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``. It is
evaluated in a fixed number of steps from its hypergeometric forms (DLMF 8.17.8 and 8.17.9), so the cost is
independent of sample size and very small p-values retain their precision.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

TERMS = 64
TABULATED_DEGREES = 100


def _gamma_ratio(a: Column) -> Column:
    """Compute ``gamma(a + 1/2) / gamma(a)`` using Stirling's series at ``a + 16`` and downward recurrence."""
    z = a + 16
    shifted_ratio = F.sqrt(z) * F.exp(
        -1 / (8 * z) + z**-3 / 192 - z**-5 / 640 + z**-7 * (17 / 14336)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(15)),
        shifted_ratio,
        lambda ratio, k: ratio * (a + k) / (a + k + 0.5),
    )


def two_sided_p(t: Column, degrees: Column) -> Column:
    """Return the two-sided p-value of a t statistic with the given degrees of freedom.

    Both arguments are evaluated many times, so pass plain columns rather than complex expressions.
    """
    a, t_sq = degrees / 2, t * t
    y = F.try_divide(t_sq, degrees + t_sq)
    odds = F.try_divide(degrees, t_sq)
    prefactor = (
        F.exp(-a * F.log1p(F.try_divide(t_sq, degrees)))
        * _gamma_ratio(a)
        / math.sqrt(math.pi)
    )
    reversed_indices = F.sequence(F.lit(TERMS - 1), F.lit(0))

    def series_step(acc: Column, k: Column) -> Column:
        return 1 + acc * y * (a + k + 0.5) / (k + 1.5)

    def continued_fraction_step(acc: Column, k: Column) -> Column:
        even_coeff = (k + 1) * (a + k + 0.5) / ((a + 2 * k + 1) * (a + 2 * k + 2))
        odd_coeff = (k + 0.5) * (a + k) / ((a + 2 * k) * (a + 2 * k + 1))
        return 1 + odd_coeff * odds / (1 + even_coeff * odds / acc)

    p_central = (
        2
        * F.sqrt(y)
        * prefactor
        * F.aggregate(reversed_indices, F.lit(1.0), series_step)
    )
    p_tails = prefactor / (
        a
        * F.sqrt(y)
        * F.aggregate(reversed_indices, F.lit(1.0), continued_fraction_step)
    )
    p_value = (
        F.when(t_sq == math.inf, 0.0)
        .when(t_sq < F.least(degrees, F.lit(9)), 1 - p_central)
        .otherwise(p_tails)
    )
    return F.when(t.isNotNull() & (degrees > 0), p_value)


def _central_area(angle: float, degrees: int) -> float:
    """Compute ``P(|T| < sqrt(df) tan(angle))`` using the finite series in Abramowitz and Stegun 26.7.3 and 26.7.4."""
    is_odd = degrees % 2
    term, total = 1.0, 0.0
    for k in range(1, degrees // 2 + 1):
        total += term
        term *= math.cos(angle) ** 2 * (2 * k - 1 + is_odd) / (2 * k + is_odd)
    if is_odd:
        return 2 / math.pi * (angle + math.sin(angle) * math.cos(angle) * total)
    return math.sin(angle) * total


@cache
def _critical_value(level: float, degrees: int) -> float:
    low, high = 0.0, math.pi / 2
    while high - low > 1e-15:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _central_area(middle, degrees) < level else (low, middle)
        )
    return math.sqrt(degrees) * math.tan(low)


def critical_t(degrees: Column, level: float = 0.95) -> Column:
    """Return the two-sided critical t value for the confidence ``level``.

    Small samples use a lookup table; larger ones use the expansion in Abramowitz and Stegun 26.7.5.
    """
    lookup = F.lit(
        [_critical_value(level, dof) for dof in range(1, TABULATED_DEGREES + 1)]
    )
    z = NormalDist().inv_cdf((1 + level) / 2)
    corrections = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion = sum(
        (degrees**-power * term for power, term in enumerate(corrections, 1)), F.lit(z)
    )
    return F.when(degrees > TABULATED_DEGREES, expansion).otherwise(
        F.get(lookup, (degrees - 1).cast("int"))
    )
