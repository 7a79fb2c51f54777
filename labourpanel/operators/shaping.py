"""Projection, filter and union helpers for DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labourpanel.functions.parsing import MONTHS, period_to_month
from labourpanel.study import YearRange


def conform_to_schema(rows: DataFrame, schema: str, **overrides: Column) -> DataFrame:
    """Select and cast the columns of ``schema``, preferring ``overrides`` to ``rows``. Missing columns are null."""
    columns = {name: F.col(name) for name in rows.columns} | overrides
    fields = StructType.fromDDL(schema)
    return rows.select(
        *(
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in fields
        )
    )


def in_years(years: YearRange) -> Column:
    return F.col("year").between(*years)


def filter_period(rows: DataFrame, years: YearRange) -> DataFrame:
    return rows.filter(in_years(years))


def slice_panel(rows: DataFrame, **labels: str) -> DataFrame:
    """Keep rows whose columns exactly match the given labels, e.g. ``slice_panel(wages, industry="Technology")``."""
    return reduce(
        DataFrame.filter, (F.col(name) == label for name, label in labels.items()), rows
    )


def filter_monthly_observations(observations: DataFrame) -> DataFrame:
    """Keep monthly observations and add ``month``. Annual averages and other period codes are dropped."""
    return observations.filter(F.col("period").isin(*MONTHS)).withColumn(
        "month", period_to_month(F.col("period"))
    )


def in_latest_year(rows: DataFrame, condition: Column) -> Column:
    """Check whether a row's year is the latest among the rows matching ``condition``, across all areas."""
    return F.col("year") == rows.agg(F.max(F.when(condition, F.col("year")))).scalar()


def filter_latest_year(rows: DataFrame) -> DataFrame:
    """Keep rows from the latest year in the whole input, rather than the latest year per area."""
    return rows.filter(in_latest_year(rows, F.lit(True)))


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda acc, rows: acc.unionByName(rows, allowMissingColumns=True), tables
    )


def union_with_table_name(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union tables as in :func:`union_tables`, adding each table's name as the first column."""
    return union_tables(
        df.select(F.lit(name).alias(name_col), "*") for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Create a small DataFrame of string literals, such as table names, without starting a Python worker."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
