"""Parse numbers, years and months from raw agency strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, 1 to 12 integer digits and up to 6 decimal places. Every match fits DECIMAL_TYPE exactly.
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,6})?\z"
DECIMAL_TYPE = "decimal(18,6)"

# Sentinel for missing values in series feeds.
NOT_AVAILABLE = "-"

# Period codes in series feeds: the twelve months, and the agency's own annual average.
MONTHS = tuple(f"M{month:02}" for month in range(1, 13))
ANNUAL_AVERAGE = "M13"


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string exactly, without trimming. Return null for any other input."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(DECIMAL_TYPE))


def coerce_number(text: Column) -> Column:
    """Trim spaces and parse a decimal. Invalid values such as ``..``, ``NaN`` or ``3,5`` become null."""
    return parse_decimal(F.trim(text))


def parse_double(text: Column) -> Column:
    """Parse any JSON number as a double. Non-numeric text, including ``NaN``, becomes null."""
    return F.nanvl(text.try_cast("double"), F.lit(None))


def is_strict_number(text: Column, sentinel: str = NOT_AVAILABLE) -> Column:
    """Check for a plain decimal or the sentinel, so that malformed values are never mistaken for missing ones."""
    return F.coalesce(
        (text == sentinel) | text.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False)
    )


def coerce_year(text: Column) -> Column:
    """Parse a year leniently: ``2015.0`` and `` 2016`` are accepted; ``2019*`` and ``2015.5`` become null."""
    trimmed = F.trim(text)
    is_integer = trimmed.rlike(r"\A-?[0-9]{1,12}(\.0{1,6})?\z")
    return F.when(is_integer, F.substring_index(trimmed, ".", 1).try_cast("int"))


def strict_year(text: Column) -> Column:
    """Parse a year of exactly four digits. Return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def period_to_month(period: Column) -> Column:
    """Convert a monthly period code to a month number from 1 to 12. Return null for other codes."""
    return F.when(period.isin(*MONTHS), F.substring(period, 2, 2).try_cast("int"))


def month_to_period(month: Column) -> Column:
    return F.element_at(F.lit(list(MONTHS)), month)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
