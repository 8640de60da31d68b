"""Operators for joining sources and reconciling their overlapping columns.

Inputs are never given a broadcast hint: they all grow with the data, so the choice is left to
Spark's auto-broadcast threshold. Only a fixed-size bitmap is broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import Value, all_true, literal, quote
from recordflow.operators.shape import rename_columns, with_expressions

SCREEN_WORDS = 1 << 18


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates skewed join keys.

    Adaptive query execution splits a skewed partition only if both sides come straight from a
    shuffle. A side that was just aggregated or deduplicated by the key would instead keep its
    partitioning, and the hot key would go to a single task. Joining on the key's hash as well
    prevents reuse of that partitioning, forcing a shuffle so that the partition can be split.
    """
    key_types = dict(left.dtypes)
    left_keys = [quote(key) for key in on]
    right_keys = [f"_right_key_{i}" for i in range(len(on))]
    cast_keys = [
        f"try_cast({rk} AS {key_types[lk]})"
        for lk, rk in zip(on, right_keys, strict=True)
    ]
    eq_op = "<=>" if match_nulls else "="
    conditions = [
        f"{lk} {eq_op} {rk}" for lk, rk in zip(left_keys, right_keys, strict=True)
    ]
    conditions.append(f"hash({', '.join(left_keys)}) = hash({', '.join(cast_keys)})")
    right = rename_columns(right, dict(zip(on, right_keys, strict=True)))
    return left.join(right, F.expr(all_true(conditions)), how).drop(*right_keys)


def bitmap_semi_join(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Semi join ``rows`` to ``keys``, prefiltering with a key hash bitmap to reduce the shuffle.

    The bitmap is skipped when ``keys`` is small enough to broadcast, as no shuffle is needed.
    """
    lookup_keys = keys.selectExpr(f"{quote(on)} AS _wanted")
    candidates = (
        rows if _fits_broadcast(keys) else _bitmap_prefilter(rows, keys, on, "semi")
    )
    return candidates.join(lookup_keys, F.expr(f"{quote(on)} = _wanted"), "semi")


def bitmap_anti_join(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Perform a null-safe anti join with the same prefilter as :func:`bitmap_semi_join`.

    ``rows`` is scanned twice when the bitmap is used, and once otherwise.
    """
    if _fits_broadcast(keys):
        return skew_safe_join(rows, keys, [on], "anti", match_nulls=True)
    candidates = _bitmap_prefilter(rows, keys, on, "semi")
    false_positives = skew_safe_join(candidates, keys, [on], "anti", match_nulls=True)
    return _bitmap_prefilter(rows, keys, on, "anti").union(false_positives)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _bitmap_prefilter(rows: DataFrame, keys: DataFrame, on: str, how: str) -> DataFrame:
    """Return rows that may match a key ('semi') or that definitely match none ('anti')."""

    def bit_position(key: str) -> tuple[str, str]:
        return (
            f"pmod(hash({key}) >> 6, {SCREEN_WORDS})",
            f"shiftleft(1L, hash({key}) & 63)",
        )

    word, mask = bit_position(f"try_cast({quote(on)} AS {dict(rows.dtypes)[on]})")
    bitmap = keys.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    word, mask = bit_position(quote(on))
    return rows.join(
        F.broadcast(bitmap), F.expr(f"{word} = _word AND (_bits & {mask}) <> 0"), how
    )


def join_sources(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    match_nulls: bool = False,
) -> DataFrame:
    """Inner join on a shared key, adding each side's suffix to overlapping non-key columns."""
    shared_cols = set(left.columns) & set(right.columns) - {on}
    left = rename_columns(left, {name: name + suffixes[0] for name in shared_cols})
    right = rename_columns(right, {name: name + suffixes[1] for name in shared_cols})
    return skew_safe_join(left, right, [on], match_nulls=match_nulls)


def left_enrich(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Left join the non-key columns of ``right`` onto ``left``; unmatched rows get nulls."""
    return skew_safe_join(
        left, rename_columns(right, {right_on: left_on}), [left_on], "left"
    )


def fill_from_fallback(
    df: DataFrame, fallbacks: Mapping[str, str], sentinel: Value = 0
) -> DataFrame:
    """Replace the sentinel in each primary column with its fallback, then drop the fallbacks.

    Only the sentinel means "unknown": a null in a primary column stays null.
    """
    fill_exprs = {
        primary: f"if({quote(primary)} = {literal(sentinel)}, {quote(fallback)}, {quote(primary)})"
        for primary, fallback in fallbacks.items()
    }
    return with_expressions(df, fill_exprs).drop(*fallbacks.values())
