"""Helpers for building small tables and comparing results."""

import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from labourpanel.schemas import INPUT_SCHEMAS


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. Values for decimal columns may be given as plain numbers."""
    fields = StructType.fromDDL(schema)

    def coerce_value(value, field):
        return (
            Decimal(str(value))
            if value is not None and isinstance(field.dataType, DecimalType)
            else value
        )

    records = [
        {
            field.name: coerce_value(value, field)
            for value, field in zip(row, fields, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(fields))


def create_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_job_inputs(
    spark: SparkSession, **rows_by_table: list[tuple]
) -> dict[str, DataFrame]:
    """Build a job's input DataFrames, keyed by table name, using each table's declared schema."""
    return {
        name: create_dataframe(spark, INPUT_SCHEMAS[name], rows)
        for name, rows in rows_by_table.items()
    }


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        (value is None, round(value, 5) if isinstance(value, float) else 0)
        for value in row
    ]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(one, other) -> bool:
    if isinstance(one, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_tuples(expected),
        key=_sort_key,
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert not mismatches and len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}, {len(mismatches)} differ: {mismatches[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "timestamp"
        return (
            f"list<{normalise_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the result of running the query in DuckDB on ``data_dir``."""
    expected = run_in_duckdb(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)
