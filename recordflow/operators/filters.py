"""Row filters with explicit null handling."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from recordflow.functions.free_text import matches_any
from recordflow.functions.json_values import json_type_of
from recordflow.functions.sql import Value, any_true, is_in, literal, quote
from recordflow.operators.shape import is_missing, stack


def drop_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    schema = df.schema
    return df.filter(f"NOT {any_true(is_missing(schema[col]) for col in cols)}")


def filter_by_flag(df: DataFrame, col: str, value: Value) -> DataFrame:
    """Keep rows where the flag column equals ``value``, then drop that column."""
    return df.filter(f"{quote(col)} = {literal(value)}").drop(col)


def find_domain_violations(
    df: DataFrame, col: str, allowed: Collection[Value]
) -> DataFrame:
    """Return rows where ``col`` is null or outside the allowed set."""
    return df.filter(f"{is_in(quote(col), allowed)} IS NOT TRUE")


def find_missing_values(
    df: DataFrame, cols: Sequence[str], blank: bool = True
) -> DataFrame:
    """Return each row once per missing value, identifying the column in ``column_name``.

    Empty strings also count as missing when ``blank`` is true.
    """
    schema = df.schema

    def missing_expr(col: str) -> str:
        check_blank = blank and isinstance(schema[col].dataType, StringType)
        return (
            f"coalesce({quote(col)}, '') = ''"
            if check_blank
            else is_missing(schema[col])
        )

    checks = stack(
        df,
        {col: [missing_expr(col)] for col in cols},
        ["column_name", "_missing"],
        df.columns,
    )
    return checks.filter("_missing").drop("_missing")


def find_non_string_values(df: DataFrame, col: str) -> DataFrame:
    """Return rows where the JSON value in ``col`` is neither a string nor null."""
    return df.filter(f"{json_type_of(quote(col))} NOT IN ('string', 'null')")


def find_unmatched_values(
    df: DataFrame, patterns: Mapping[str, Iterable[str]], keep_cols: Sequence[str]
) -> DataFrame:
    """Return non-null strings that match none of their column's patterns, ignoring case.

    The result has ``keep_cols``, the column name in ``field`` and the value in ``flat_text``.
    """
    match_exprs = {
        col: [quote(col), matches_any(quote(col), col_patterns, ignore_case=True)]
        for col, col_patterns in patterns.items()
    }
    stacked = stack(df, match_exprs, ["field", "flat_text", "matched"], keep_cols)
    return stacked.filter("NOT matched").drop("matched")


def find_column_mismatches(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return rows where the two columns differ or either is null."""
    return df.filter(f"({quote(col_a)} = {quote(col_b)}) IS NOT TRUE")


def is_conflict(col_a: str, after: Value, col_b: str, before: Value) -> str:
    """Build the SQL predicate ``col_a > after AND col_b < before``; nulls evaluate to false."""
    return f"coalesce({quote(col_a)} > {literal(after)} AND {quote(col_b)} < {literal(before)}, FALSE)"


def find_conflicts(
    df: DataFrame, col_a: str, after: Value, col_b: str, before: Value
) -> DataFrame:
    """Return rows where ``col_a > after`` and ``col_b < before``."""
    return df.filter(is_conflict(col_a, after, col_b, before))


def drop_conflicts(
    df: DataFrame, col_a: str, after: Value, col_b: str, before: Value
) -> DataFrame:
    """Drop rows matched by :func:`find_conflicts`; rows with a null in either column are kept."""
    return df.filter(f"NOT {is_conflict(col_a, after, col_b, before)}")
