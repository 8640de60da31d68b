"""Split raw CSV text into records and fields without altering their content."""

from __future__ import annotations

from recordflow.functions.sql import literal

# Quoting escapes commas and line breaks only if the quote is at the start of the field.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = literal(rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+")
_OPEN_QUOTE = literal(r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"')


def has_unclosed_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return f"(({line}) RLIKE {_OPEN_QUOTE})"


def split_csv_records(text: str) -> str:
    """Split CSV text into non-empty records, delimited by LF or CRLF."""
    return f"regexp_extract_all({text}, {_RECORD}, 0)"


def count_csv_records(text: str) -> str:
    """Count the records that :func:`split_csv_records` would return."""
    return f"regexp_count({text}, {_RECORD})"


def split_csv_fields(record: str) -> str:
    """Split a record into unquoted fields; empty fields become null."""
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""transform(
        regexp_extract_all({record} || ',', {literal(f"({_FIELD}),")}),
        f -> if(f IN ('', '""'), NULL, {unquoted}))"""
