"""Strict format validation for numbers and dates.

Spark's casts are too lenient for a typed load: they accept '5d' and 'NaN' as numbers, and '1996'
or '1996-7-4 junk' as dates.
"""

from __future__ import annotations

from recordflow.functions.sql import is_finite, literal

# Accepted format for each type; leading and trailing spaces are ignored.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
}


def is_well_formed(text: str, data_type: str) -> str:
    """Check whether the text is a valid 64-bit integer, finite double or date; false for null."""
    pattern = literal(rf"^ *+{TYPE_PATTERNS[data_type]} *+\z")
    value = f"try_cast({text} AS {data_type})"
    in_range = is_finite(value) if data_type == "double" else f"{value} IS NOT NULL"
    return f"coalesce({text} RLIKE {pattern} AND {in_range}, FALSE)"


def fails_strict_cast(text: str, data_type: str, required: bool = False) -> str:
    """Check whether the text fails a strict cast; null and empty text pass unless ``required``."""
    malformed = f"NOT {is_well_formed(text, data_type)}"
    return (
        f"({malformed})"
        if required
        else f"(coalesce({text}, '') <> '' AND {malformed})"
    )
