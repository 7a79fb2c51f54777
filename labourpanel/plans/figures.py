"""Readers for the yearly metrics used by reports, with duplicate keys averaged.

The ``read_exact_*`` functions keep years with null values and return packed fractions, for reports that round.
The other readers drop those years and return doubles, for statistical analysis.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.functions.exact import to_unrounded_double
from labourpanel.operators.aggregates import average_duplicates, yearly_means
from labourpanel.operators.joins import align_panels
from labourpanel.operators.shaping import slice_panel
from labourpanel.sources.inputs import Source, read_input
from labourpanel.study import RATE, SHARE, WAGE

AREA_KEY = ("area",)
SERIES_KEY = ("area", "industry")


def read_exact_rates(spark: SparkSession, source: Source) -> DataFrame:
    return average_duplicates(
        read_input(spark, source, "unemployment_panel"), AREA_KEY, RATE
    )


def read_exact_wages(spark: SparkSession, source: Source) -> DataFrame:
    return average_duplicates(read_input(spark, source, "wage_panel"), SERIES_KEY, WAGE)


def read_exact_focus_wages(
    spark: SparkSession, source: Source, focus: str
) -> DataFrame:
    return average_duplicates(
        slice_panel(read_input(spark, source, "wage_panel"), industry=focus),
        AREA_KEY,
        WAGE,
    )


def read_exact_focus_shares(
    spark: SparkSession, source: Source, focus: str
) -> DataFrame:
    return average_duplicates(
        slice_panel(read_input(spark, source, "employment_panel"), industry=focus),
        AREA_KEY,
        SHARE,
    )


def _to_non_null_doubles(
    exact_df: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    """Convert exact fractions to doubles and drop nulls. Deriving from the exact table lets both share one cache."""
    return (
        exact_df.withColumn(output_column, to_unrounded_double(input_column))
        .drop(input_column)
        .filter(F.col(output_column).isNotNull())
    )


def rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unemployment ``rate`` per area and year."""
    return _to_non_null_doubles(read_exact_rates(spark, source), RATE, "rate")


def read_plausible_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``rate`` per area and year from values in [0, 100], since one unit error would distort a pooled model."""
    panel = read_input(spark, source, "unemployment_panel")
    return yearly_means(
        panel.filter(F.col(RATE).between(0, 100)), AREA_KEY, RATE, "rate"
    )


def wages(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``wage`` per area, industry and year."""
    return yearly_means(
        read_input(spark, source, "wage_panel"), SERIES_KEY, WAGE, "wage"
    )


def read_positive_wages(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``wage`` per area, industry and year from positive values only, for relative errors and logarithms."""
    return yearly_means(
        read_input(spark, source, "wage_panel").filter(F.col(WAGE) > 0),
        SERIES_KEY,
        WAGE,
        "wage",
    )


def read_focus_wages(spark: SparkSession, source: Source, focus: str) -> DataFrame:
    """Return the focus industry's ``wage`` per area and year."""
    return _to_non_null_doubles(
        read_exact_focus_wages(spark, source, focus), WAGE, "wage"
    )


def read_shares_and_rates(spark: SparkSession, source: Source, focus: str) -> DataFrame:
    """Inner join the focus industry's employment ``share`` with the unemployment ``rate`` on area and year."""
    return align_panels(
        _to_non_null_doubles(
            read_exact_focus_shares(spark, source, focus), SHARE, "share"
        ),
        rates(spark, source),
    )
