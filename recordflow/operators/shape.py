"""Operators for selecting, renaming and reshaping columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from recordflow.functions.sql import literal, quote

SPARSITY_THRESHOLD = 0.9
# Maximum number of columns per group when planning and storing wide tables.
COLUMN_GROUP_WIDTH = 500


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select columns in the given order by exact name, treating dots literally."""
    return df.selectExpr(*map(quote, cols))


def drop_columns(df: DataFrame, cols: Collection[str]) -> DataFrame:
    """Drop columns; unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    _require_columns(df, cols)
    return df.drop(*cols)


def rename_columns(
    df: DataFrame,
    mapping: Mapping[str, str] | None = None,
    prefix: str = "",
    keep: Collection[str] = (),
) -> DataFrame:
    """Rename columns using ``mapping`` and add ``prefix`` to all other columns not in ``keep``."""
    mapping = mapping or {}
    _require_columns(df, mapping)
    return df.toDF(
        *(
            mapping.get(name, name if name in keep else prefix + name)
            for name in df.columns
        )
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that downstream filters reuse instead of recomputing.

    Catalyst pushes a predicate through a projection by inlining the projected expression at
    every reference. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {quote(name)}")


def stack(
    df: DataFrame,
    exprs_by_label: Mapping[str, Sequence[str]],
    output_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each row into one row per label, containing the label and its expression values."""
    structs = ", ".join(
        "struct("
        + ", ".join(
            f"{expr} AS {quote(name)}"
            for name, expr in zip(output_cols, (literal(label), *exprs), strict=True)
        )
        + ")"
        for label, exprs in exprs_by_label.items()
    )
    stacked = df.selectExpr(*map(quote, keep), f"array({structs}) AS _stacked")
    # With a plain inline, Catalyst would evaluate the array again to check whether it is empty.
    return stacked.selectExpr(*map(quote, keep), "inline_outer(_stacked)")


def is_missing(field: StructField) -> str:
    """Return a SQL predicate that checks for null, and for NaN in floating-point columns."""
    column = quote(field.name)
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return (
        f"({column} IS NULL OR isnan({column}))" if is_float else f"({column} IS NULL)"
    )


def is_dense(
    null_count: str, row_count: str, threshold: float = SPARSITY_THRESHOLD
) -> str:
    """Return a SQL predicate for a null ratio strictly below the threshold, using integer math."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    return f"(({null_count}) * {ratio.denominator} < ({row_count}) * {ratio.numerator})"


def prune_sparse_columns(
    df: DataFrame, threshold: float = SPARSITY_THRESHOLD, protect: Collection[str] = ()
) -> DataFrame:
    """Drop unprotected columns with a null ratio at or above the threshold. Triggers one job."""
    dense_flags = df.selectExpr(
        *(
            is_dense(f"count_if({is_missing(field)})", "count(*)", threshold)
            for field in df.schema
        )
    ).first()
    return select_columns(
        df,
        [
            name
            for name, dense in zip(df.columns, dense_flags, strict=True)
            if dense or name in protect
        ],
    )


def _require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    missing_cols = sorted(set(cols) - set(df.columns))
    if missing_cols:
        raise ValueError(f"no such columns: {missing_cols}")
