"""Unit conversions for published agency data."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from labourpanel.functions.exact import ExactFraction, truncate

# Pay periods per year, keyed by wage unit suffix. A full-time year is 52 weeks of 40 hours.
PAY_PERIODS = {"_hourly": 2080, "_monthly": 12, "_annual": 1}

THOUSAND = 1_000
MILLION = 1_000_000


def annualise(
    wage: ExactFraction, unit: Column, pay_periods: Mapping[str, int] = PAY_PERIODS
) -> ExactFraction:
    """Convert a wage per pay period to an annual wage. Return null for an unknown unit suffix."""
    periods = F.coalesce(
        *(F.when(unit.endswith(suffix), count) for suffix, count in pay_periods.items())
    )
    return wage * ExactFraction.whole(periods)


def per_capita_amount(
    amount_millions: ExactFraction, headcount_thousands: ExactFraction
) -> ExactFraction:
    """Compute the amount per person from a total in millions and a headcount in thousands."""
    return amount_millions / headcount_thousands * (MILLION // THOUSAND)


def thousands_to_count(thousands: ExactFraction) -> Column:
    """Convert thousands of persons to an integer headcount, truncating toward zero."""
    return truncate(thousands * THOUSAND)


def percent_of(part: ExactFraction, total: ExactFraction) -> ExactFraction:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return part / total * 100


def share_to_count(total_thousands: Column, percent: Column) -> Column:
    """Convert a percentage of the workforce to an integer headcount.

    Published panels derive this in floating point, so 4.1% of 700 thousand is 28699. This function does the same
    to keep derived counts comparable with the published ones.
    """
    return (
        total_thousands.cast("double") * percent.cast("double") / 100 * THOUSAND
    ).cast("bigint")


def percent_change(new: Column, old: Column) -> Column:
    """Return the unrounded percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return F.try_divide(new - old, old) * 100
