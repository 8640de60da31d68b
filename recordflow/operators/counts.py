"""Counting by group, by value and across a pivot."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import Value, literal, quote
from recordflow.operators.filters import drop_nulls
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.shape import COLUMN_GROUP_WIDTH
from recordflow.workspace import checkpoint


def group_count(
    df: DataFrame, keys: Sequence[str], counted: str, into: str = "count"
) -> DataFrame:
    """Per combination of non-null keys, the number of rows in which ``counted`` is not null."""
    groups = drop_nulls(df, keys).groupBy(*map(quote, keys))
    return groups.agg(F.expr(f"count({quote(counted)}) AS {quote(into)}"))


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    counted: str,
    values: Sequence[Value] | None = None,
) -> DataFrame:
    """:func:`group_count` with one row per ``index`` and one column ``<column>_<value>`` per value.

    A cell without rows is null. Without ``values``, a job finds them all, in ascending order.
    """
    counts = group_count(df, [index, column], counted, into="_count")
    chosen = _collect_pivot_values(counts, column) if values is None else values
    return _spread(counts, index, column, chosen)


def pivot_column_groups(
    df: DataFrame,
    index: str,
    column: str,
    counted: str,
    width: int = COLUMN_GROUP_WIDTH,
) -> Iterator[DataFrame]:
    """:func:`pivot_counts` for any number of values, in groups of at most ``width`` columns.

    Every group has all rows and the ``index``.
    """
    counts = checkpoint(group_count(df, [index, column], counted, into="_count"))
    values = _collect_pivot_values(counts, column)
    for group in batched(values, width) if values else [()]:
        yield _spread(counts, index, column, group)


def _collect_pivot_values(counts: DataFrame, column: str) -> list[Value]:
    distinct = counts.select(quote(column)).distinct()
    return distinct.selectExpr(f"sort_array(collect_list({quote(column)}))").first()[0]


def _spread(
    counts: DataFrame, index: str, column: str, values: Sequence[Value]
) -> DataFrame:
    wide = counts.groupBy(quote(index)).pivot(quote(column), list(values)).sum("_count")
    return wide.toDF(index, *(f"{column}_{value}" for value in values))


def unpivot_counts(
    wide: DataFrame, index: str, column: str, into: str = "count"
) -> DataFrame:
    """Undo :func:`pivot_counts`: one row per cell, null ones too, with the value as text."""
    cells = ", ".join(
        f"{literal(name.removeprefix(f'{column}_'))}, {quote(name)}"
        for name in wide.columns
        if name != index
    )
    entries = f"explode(CAST(map({cells}) AS map<string, bigint>))"
    return wide.selectExpr(
        quote(index), f"{entries} AS ({quote(column)}, {quote(into)})"
    )


def value_counts(
    df: DataFrame,
    col: str,
    dropna: bool = True,
    by: Sequence[str] = (),
    into: str = "count",
) -> DataFrame:
    """How often each value occurs, with its ``place`` by frequency; ties share a place.

    Places are ranked over the distinct frequencies, of which n rows have at most sqrt(2n), so no
    task sees all values. An array is one value.
    """
    groups = [quote(name) for name in by]
    count = quote(into)
    rows = drop_nulls(df, [col]) if dropna else df
    counts = rows.groupBy(*groups, quote(col)).agg(F.expr(f"count(*) AS {count}"))
    ties = counts.groupBy(*groups, count).agg(F.expr("count(*) AS _tied"))
    group = f"PARTITION BY {', '.join(groups)}" if groups else ""
    places = ties.selectExpr(
        *groups,
        count,
        f"1 + sum(_tied) OVER ({group} ORDER BY {count} DESC) - _tied AS place",
    )
    return skew_safe_join(counts, places, [*by, into], match_nulls=True)


def stage_counts(named_frames: Mapping[str, DataFrame]) -> DataFrame:
    """The ``row_count`` of each named ``stage``."""
    counts = (
        df.selectExpr(f"{literal(name)} AS stage", "count(*) AS row_count")
        for name, df in named_frames.items()
    )
    return reduce(DataFrame.union, counts)


def heavy_hitters(
    df: DataFrame, col: str, one_in: int, into: str = "count"
) -> DataFrame:
    """The non-null values that hold at least one in ``one_in`` of the non-null rows.

    Counts are combined within each task before the shuffle, which makes exact ones as cheap as
    a sketch; the total is summed from the same shuffle.
    """
    counts = (
        drop_nulls(df, [col])
        .groupBy(quote(col))
        .agg(F.expr(f"count(*) AS {quote(into)}"))
    )
    total = counts.selectExpr(f"sum({quote(into)})").scalar()
    return counts.filter(F.col(quote(into)) * one_in >= total)


def find_duplicate_keys(df: DataFrame, key: str, position: str) -> DataFrame:
    """Per non-null key with several rows: ``copies``, distinct ``variants`` and ``first_pos``.

    Whole rows are shuffled only for the keys that turn out to repeat.
    """
    content = [quote(name) for name in df.columns if name != position]
    repeated = group_count(df, [key], key).filter("`count` > 1").select(quote(key))
    variants = (
        skew_safe_join(df, repeated, [key], "left_semi")
        .groupBy(*content)
        .agg(F.expr("count(*) AS _copies"), F.expr(f"min({quote(position)}) AS _first"))
    )
    return variants.groupBy(quote(key)).agg(
        F.expr("sum(_copies) AS copies"),
        F.expr("count(*) AS variants"),
        F.expr("min(_first) AS first_pos"),
    )
