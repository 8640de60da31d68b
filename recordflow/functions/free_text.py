"""Parse monetary amounts, dates and durations from free text."""

from __future__ import annotations

from collections.abc import Iterable

from recordflow.functions.sql import literal

# Supported formats. In every pattern, \s matches any Unicode whitespace and \d matches 0-9.
MONEY_WITH_SCALE_WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_WITH_SEPARATORS = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONEY_RANGE_START = r"\$[^\n]*[-—–](?![a-z])"
CITATION = r"\[\d+\]\s*"
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
MONTH = f"(?:{'|'.join(MONTHS)})"
DATE_IN_WORDS = MONTH + r"\s[123]\d,\s\d{4}"
DATE_IN_DIGITS = r"\d{4}.[01]\d.[123]\d"
MONTH_AND_YEAR = MONTH + r"\s\d{4}"
YEAR = r"\d{4}"
HOURS_AND_MINUTES = r"\d+\s*ho?u?r?s?\s*\d*"
MINUTES = r"\d+\s*m"
LEADING_MINUTES = r"^\d*\s*m"

# Alternatives are listed in the order they are tried at each position in the text.
MONEY_PATTERNS = (MONEY_WITH_SCALE_WORD, MONEY_WITH_SEPARATORS)
DATE_PATTERNS = (DATE_IN_WORDS, DATE_IN_DIGITS, MONTH_AND_YEAR, YEAR)
DURATION_PATTERNS = (HOURS_AND_MINUTES, MINUTES)


def build_regex(patterns: Iterable[str], ignore_case: bool = False) -> str:
    """Build a regex literal matching any pattern, with Unicode whitespace and LF-only line ends."""
    flags = "(?di)" if ignore_case else "(?d)"
    return literal(flags + "|".join(patterns).replace(r"\s", r"\p{IsWhite_Space}"))


def matches_any(text: str, patterns: Iterable[str], ignore_case: bool = False) -> str:
    """Check whether the text contains a match for any of the patterns."""
    return f"({text} RLIKE {build_regex(patterns, ignore_case)})"


def extract_first_match(
    text: str, patterns: Iterable[str], ignore_case: bool = False
) -> str:
    """Extract the leftmost match of any of the patterns, or null if there is none."""
    return f"regexp_substr({text}, {build_regex(patterns, ignore_case)})"


def strip_range_lower_bound(text: str) -> str:
    """'$10–12 million' as '$12 million'. Greedy: the last qualifying dash of a line counts."""
    dollar_sign = literal(r"\$")
    return f"regexp_replace({text}, {build_regex([MONEY_RANGE_START])}, {dollar_sign})"


def without_citations(text: str) -> str:
    """Remove citation markers such as '[3]' and any whitespace that follows them."""
    return f"regexp_replace({text}, {build_regex([CITATION])}, '')"


def money_value(match: str) -> str:
    """Convert a MONEY_PATTERNS match to dollars; null if the number contains multiple dots."""
    number = f"try_cast(regexp_replace({match}, '[^0-9.]+', '') AS double)"
    scale = f"CASE WHEN {match} RLIKE '[mM]' THEN 1e6 WHEN {match} RLIKE '[bB]' THEN 1e9 ELSE 1 END"
    return f"({number} * {scale})"


def date_value(match: str) -> str:
    """Convert a DATE_PATTERNS match to a date, or null if invalid. Month and day default to 1."""
    is_numeric = f"ascii({match}) <= ascii('9')"
    year = f"substring({match}, if({is_numeric}, 1, -4), 4)"
    month_and_day = f"""CASE
        WHEN length({match}) = 4 THEN '1-1'
        WHEN {is_numeric} THEN concat(substring({match}, 6, 2), '-', substring({match}, 9, 2))
        ELSE concat(
            month(to_date(substring({match}, 1, 3), 'MMM')), '-',
            if(contains({match}, ','), substring({match}, -8, 2), '1')) END"""
    return f"if({year} = '0000', NULL, try_cast(concat({year}, '-', {month_and_day}) AS date))"


def duration_value(match: str) -> str:
    """Convert a DURATION_PATTERNS match to minutes."""
    leading_number = f"double(regexp_extract({match}, '^[0-9]+', 0))"
    trailing_minutes = (
        f"double(concat('0', regexp_extract({match}, 'h[^0-9]*([0-9]*)')))"
    )
    return (
        f"(if(contains({match}, 'h'), 60, 1) * {leading_number} + {trailing_minutes})"
    )
