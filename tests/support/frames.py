"""Helpers for building small DataFrames and comparing results."""

import math
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from therapyflow.sources import schemas


def make_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null; dates may be ISO strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(row if isinstance(row, dict) else zip(schema.names, row)) for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if schema[name].dataType == DateType() and isinstance(value, str):
                record[name] = date.fromisoformat(value)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame with the schema of the named input or stored table."""
    return make_df(
        spark, (schemas.INPUTS | schemas.TABLES | schemas.VERSIONED_TABLES)[name], rows
    )


def _order(row: tuple) -> list:
    """Return a sort key with non-float values first, so floating-point noise cannot reorder rows."""
    exact_keys = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_keys + [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending, nulls first, with dates as ISO strings."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(value.isoformat() if isinstance(value, date) else value for value in row)
        for row in selected_df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_df_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point noise."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    dtypes = [[(field.name, field.type) for field in t.schema] for t in tables]
    assert dtypes[0] == dtypes[1], f"{dtypes[0]} != {dtypes[1]}"
    actual_rows, expected_rows = (
        sorted(zip(*t.to_pydict().values()), key=_order) for t in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
