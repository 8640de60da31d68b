"""Operators for cleaning, parsing and casting string columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from recordflow.functions import free_text
from recordflow.functions.epoch import utc_timestamp
from recordflow.functions.json_values import value_to_text
from recordflow.functions.sql import Value, any_true, literal, quote
from recordflow.functions.strict_types import fails_strict_cast, is_well_formed
from recordflow.operators.shape import is_missing, stack, with_expressions

OnError = Literal["null", "raise"]


class TypedRows(NamedTuple):
    """Result of a strict cast: typed accepted rows, and raw rejected rows with ``failed_columns``."""

    accepted: DataFrame
    rejected: DataFrame


def extract_id(df: DataFrame, col: str, pattern: str, into: str) -> DataFrame:
    """Extract the first match of ``pattern`` to column ``into``, or null if there is none."""
    return with_expressions(
        df, {into: free_text.extract_first_match(quote(col), [pattern])}
    )


def flatten_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Convert JSON value columns to plain text, joining array elements with single spaces."""
    return with_expressions(df, {col: value_to_text(quote(col)) for col in cols})


def collapse_ranges(df: DataFrame, col: str) -> DataFrame:
    """Replace each monetary range in the text with its upper bound."""
    return with_expressions(df, {col: free_text.strip_range_lower_bound(quote(col))})


def strip_citations(df: DataFrame, col: str) -> DataFrame:
    """Remove citation markers such as '[3]' from the text."""
    return with_expressions(df, {col: free_text.without_citations(quote(col))})


def normalize_money(
    df: DataFrame, col: str, into: str, on_error: OnError = "null"
) -> DataFrame:
    """Parse the first dollar amount in the text, such as '$1.5 million' or '$1,500,000'.

    Text with no amount yields null. ``on_error`` controls the handling of amounts that match a
    pattern but cannot be parsed, such as '$1.234.567'. Currencies are not converted.
    """
    match = free_text.extract_first_match(
        quote(col), free_text.MONEY_PATTERNS, ignore_case=True
    )
    return _convert_match(df, match, free_text.money_value, into, on_error)


def normalize_dates(
    df: DataFrame,
    col: str,
    into: str,
    ignore_case: bool = False,
    on_error: OnError = "null",
) -> DataFrame:
    """Parse the first date in the text: 'July 14, 1996', '1996-07-14', 'July 1996' or '1996'.

    Only days from the 10th on are recognized, so 'July 4, 1996' falls back to its year.
    ``on_error`` controls the handling of invalid dates.
    """
    match = free_text.extract_first_match(
        quote(col), free_text.DATE_PATTERNS, ignore_case
    )
    return _convert_match(df, match, free_text.date_value, into, on_error)


def normalize_durations(df: DataFrame, col: str, into: str) -> DataFrame:
    """Parse the first duration in the text as minutes; no match yields 0 and null stays null."""
    # Append a zero duration as the fallback match.
    match = free_text.extract_first_match(
        f"concat({quote(col)}, '; 0 m')", free_text.DURATION_PATTERNS
    )
    return _convert_match(df, match, free_text.duration_value, into, "null")


def flag_to_boolean(df: DataFrame, col: str) -> DataFrame:
    """Convert the exact string 'True' to true and everything else, including null, to false."""
    return with_expressions(df, {col: f"{quote(col)} <=> 'True'"})


def epoch_to_timestamp(df: DataFrame, col: str, into: str | None = None) -> DataFrame:
    """Convert Unix seconds to a timezone-naive UTC timestamp; null outside years 0001 to 9999."""
    return with_expressions(df, {into or col: utc_timestamp(quote(col))})


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return with_expressions(
        df,
        {col: f"if({quote(col)} = '', NULL, {quote(col)})" for col in text_columns(df)},
    )


def fill_nulls(df: DataFrame, cols: Iterable[str], value: Value = 0) -> DataFrame:
    """Replace null and NaN with a constant; unlike ``fillna``, supports dots in column names."""
    schema = df.schema
    return with_expressions(
        df,
        {
            col: f"if({is_missing(schema[col])}, {literal(value)}, {quote(col)})"
            for col in cols
        },
    )


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast strings to 'bigint', 'double' or 'date'; malformed values become null."""
    return with_expressions(
        df,
        {
            col: f"if({is_well_formed(quote(col), dtype)}, try_cast({quote(col)} AS {dtype}), NULL)"
            for col, dtype in types.items()
        },
    )


def cast_strict(
    df: DataFrame, types: Mapping[str, str], not_null: Collection[str] = ()
) -> DataFrame:
    """Cast strings to 'bigint', 'double' or 'date', raising ``ValueError`` on malformed values.

    Validation runs as a separate job. An error raised by the cast itself would depend on the query
    plan: column pruning can remove the cast, and it can be pushed below the filter that guards it.
    """
    for result in validate_casts(df, types, not_null).collect():
        if not result.passed:
            col = result.column_name
            raise ValueError(
                f"column {col} holds {result.stopped_by!r}, which is no {types[col]}"
            )
    return cast_or_quarantine(df, types, not_null).accepted


def validate_casts(
    df: DataFrame, types: Mapping[str, str], not_null: Collection[str] = ()
) -> DataFrame:
    """Run the :func:`cast_strict` validation in one scan, returning a row per ``column_name``.

    ``refused_values`` counts the invalid values, ``passed`` is true if there are none, and
    ``stopped_by`` holds the lexicographically smallest one.
    """
    conditions = dict.fromkeys(types, "FALSE") | _cast_failure_conditions(
        df, types, not_null
    )
    failure_stats = df.selectExpr(
        *(
            f"struct(count_if({cond}) n, min(if({cond}, string({quote(col)}), NULL)) least) c{i}"
            for i, (col, cond) in enumerate(conditions.items())
        )
    )
    rows = {
        col: [f"c{i}.n = 0", f"c{i}.n", f"c{i}.least"]
        for i, col in enumerate(conditions)
    }
    return stack(
        failure_stats, rows, ["column_name", "passed", "refused_values", "stopped_by"]
    )


def cast_dates(df: DataFrame, cols: Iterable[str], fmt: str | None = None) -> DataFrame:
    """Parse dates using ``fmt`` (default yyyy-mm-dd), keeping nulls and raising on invalid input."""
    if fmt is None:
        return cast_strict(df, dict.fromkeys(cols, "date"))
    for col in cols:
        text = f"nullif({quote(col)}, '')"
        df = _convert_match(
            df, text, lambda t: f"try_to_date({t}, {literal(fmt)})", col, "raise"
        )
    return df


def cast_or_quarantine(
    df: DataFrame, types: Mapping[str, str], not_null: Collection[str] = ()
) -> TypedRows:
    """Cast string columns strictly, quarantining any row that contains a malformed value."""
    conditions = _cast_failure_conditions(df, types, not_null)
    failed = any_true(conditions.values())
    failed_cols = ", ".join(
        f"if({cond}, {literal(col)}, NULL)" for col, cond in conditions.items()
    )
    casts = {col: f"try_cast({quote(col)} AS {dtype})" for col, dtype in types.items()}
    return TypedRows(
        with_expressions(df.filter(f"NOT {failed}"), casts),
        with_expressions(
            df.filter(failed),
            {"failed_columns": f"array_compact(array({failed_cols}))"},
        ),
    )


def cast_failures(
    df: DataFrame,
    types: Mapping[str, str],
    keep_cols: list[str],
    not_null: Collection[str] = (),
) -> DataFrame:
    """Return one row per value that fails a strict cast, with ``column_name`` and ``raw_value``."""
    conditions = _cast_failure_conditions(df, types, not_null)
    values = {col: [f"string({quote(col)})", cond] for col, cond in conditions.items()}
    stacked = stack(df, values, ["column_name", "raw_value", "refused"], keep_cols)
    return stacked.filter("refused").drop("refused")


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _cast_failure_conditions(
    df: DataFrame, types: Mapping[str, str], not_null: Collection[str]
) -> dict[str, str]:
    source_types = dict(df.dtypes)
    return {
        col: fails_strict_cast(f"string({quote(col)})", dtype, required=col in not_null)
        for col, dtype in types.items()
        if source_types[col] != dtype or col in not_null
    }


def _convert_match(
    df: DataFrame,
    match: str,
    convert: Callable[[str], str],
    into: str,
    on_error: OnError,
) -> DataFrame:
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    match_col = quote(into)
    value = convert(match_col)
    if on_error == "raise":
        message = f"concat({literal(f'cannot read {into} from: ')}, {match_col})"
        value = (
            f"coalesce({value}, if({match_col} IS NULL, NULL, raise_error({message})))"
        )
    return with_expressions(with_expressions(df, {into: match}), {into: value})
