"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from functools import partial

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.operators.records import parse_records
from recordflow.queries.equivalent_sql import get_equivalent_sql
from recordflow.sources.schemas import TABLE_SCHEMAS
from recordflow.workspace import run_concurrently


def create_df(spark, schema: str, rows):
    """Create a small DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


def create_records_df(spark, pages):
    """Create a DataFrame of parsed records from dictionaries, numbered from 0."""
    json_rows = enumerate(map(json.dumps, pages))
    return parse_records(
        create_df(spark, TABLE_SCHEMAS["film_records"], json_rows)
    ).drop("record_json")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(result, expected) -> None:
    """Assert that rows match, ignoring order and comparing floats within a tolerance."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_table_equal(result, expected: pa.Table) -> None:
    """Like :func:`assert_rows_equal` for an Arrow table, but also check column names and types."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def assert_query_matches_sql(spark, query, data_dirs) -> None:
    """Check a query against its equivalent SQL on each data directory, concurrently for speed."""

    def assert_matches_sql(data_dir):
        try:
            assert_table_equal(
                query(spark, data_dir), run_sql(get_equivalent_sql(query), data_dir)
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark, *(partial(assert_matches_sql, data_dir) for data_dir in data_dirs)
    )


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    def get_value_key(value):
        is_number = isinstance(value, (int, float)) and not math.isnan(value)
        if isinstance(value, float) and is_number:
            return (0, float(f"{value:.10g}"))
        return (0, value) if is_number else (1, repr(value))

    return tuple(map(get_value_key, row))
