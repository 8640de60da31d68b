"""Column profiling. Each profile scans the table once and returns one row per column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from recordflow.functions.free_text import matches_any
from recordflow.functions.sql import literal, quote
from recordflow.functions.strict_types import is_well_formed
from recordflow.operators.normalize import text_columns
from recordflow.operators.shape import is_missing, stack

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count and null count, treating NaN as null."""
    metrics = {
        field.name: [
            literal(field.dataType.simpleString()),
            f"count(*) - count_if({is_missing(field)})",
            f"count_if({is_missing(field)})",
        ]
        for field in df.schema
    }
    return stack(df, metrics, ["column_name", "data_type", "non_null", "null_count"])


def constant_columns(df: DataFrame) -> DataFrame:
    """Flag whether each column has exactly one distinct value, counting null as a value."""
    checks = {}
    for field in df.schema:
        value = quote(field.name)
        if isinstance(field.dataType, (MapType, VariantType)):
            value = f"to_json({value})"
        all_equal = f"count({value}) = count(*) AND min({value}) = max({value})"
        checks[field.name] = [f"count(*) > 0 AND (count({value}) = 0 OR {all_equal})"]
    return stack(df, checks, ["column_name", "is_constant"])


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in each column."""

    def build_estimate_expr(col: str) -> str:
        # Hash the values first because the sketch rejects floats and ignores empty strings.
        hashed = f"if({quote(col)} IS NULL, NULL, xxhash64({quote(col)}))"
        sketch = f"hll_sketch_agg({hashed}, {SKETCH_BITS})"
        # Union the sketch with itself to make the estimate independent of insertion order.
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    estimates = {col: [build_estimate_expr(col)] for col in df.columns}
    return stack(df, estimates, ["column_name", "distinct_estimate"])


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each string column and count the values valid for each type."""
    columns = text_columns(df)
    values = stack(df, {col: [quote(col)] for col in columns}, ["column_name", "value"])
    # Add one null per column so that every column is reported even if the table is empty.
    placeholders = stack(
        df.sparkSession.range(0, 1, numPartitions=1),
        dict.fromkeys(columns, ["string(NULL)"]),
        values.columns,
    )
    counts = (
        values.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.expr("count_if(value <> '') AS filled"),
            F.expr("count_if(value IN ('True', 'False')) AS booleans"),
            F.expr(f"count_if({is_well_formed('value', 'bigint')}) AS integers"),
            F.expr(f"count_if({is_well_formed('value', 'double')}) AS decimals"),
            F.expr(f"count_if({is_well_formed('value', 'date')}) AS dates"),
        )
    )
    return counts.selectExpr(
        "*",
        """CASE filled WHEN 0 THEN 'string' WHEN booleans THEN 'boolean' WHEN integers THEN 'bigint'
            WHEN decimals THEN 'double' WHEN dates THEN 'date'
            ELSE 'string' END AS inferred_type""",
    )


def pattern_coverage(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count non-null and matching values per string column (``field``) and pattern (``form``).

    Matching is case-insensitive.
    """
    metrics = ", ".join(
        f"""struct({literal(col)} AS field, {literal(pattern_name)} AS form, count({quote(col)}) AS filled,
            count_if({matches_any(quote(col), [pattern], ignore_case=True)}) AS matching)"""
        for col, named_patterns in patterns.items()
        for pattern_name, pattern in named_patterns.items()
    )
    return df.selectExpr(f"array({metrics}) AS figures").selectExpr("inline(figures)")
