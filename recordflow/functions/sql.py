"""Quote identifiers and escape literals for safe use in SQL expressions."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

Value = str | int | float | bool | date | None


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal of the corresponding type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark would apply variable substitution to an unescaped ${...} before parsing.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literals(values: Iterable[Value]) -> str:
    """Render values as comma-separated SQL literals, e.g. as arguments to ``array`` or ``map``."""
    return ", ".join(map(literal, values))


def is_in(value: str, allowed: Collection[Value]) -> str:
    """Build an IN predicate, or FALSE if ``allowed`` is empty."""
    return f"({value} IN ({literals(allowed)}))" if allowed else "FALSE"


def all_true(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND; TRUE if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )


def any_true(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR; FALSE if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return f"(abs(double({number})) < double('inf'))"
