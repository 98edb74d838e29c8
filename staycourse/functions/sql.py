"""SQL quoting helpers and general-purpose expression builders."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral, Real


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format None, a boolean, a string, a number or an iterable of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, str):
        # Also escape the brace in "${" to prevent Spark's variable substitution.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, Integral):
        return f"{value}L"
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return array_of(literal(element) for element in value)


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def element_at_index(values: Sequence[object], index: str) -> str:
    """Look up a zero-based index in an array literal, returning null if it is out of range."""
    return f"get({literal(values)}, {index})"


def map_lookup(mapping: Mapping[object, object], key: str) -> str:
    """Look up a key in a map literal, returning null if it is not found."""
    entries = ", ".join(literal(item) for entry in mapping.items() for item in entry)
    return f"try_element_at(map({entries}), {key})"


def is_one_of(value: str, allowed: Iterable[object]) -> str:
    """Check whether a value is in ``allowed``."""
    literals = ", ".join(literal(item) for item in allowed)
    return f"({value} IN ({literals}))" if literals else "false"


def first_matching_case(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    cases = " ".join(
        f"WHEN {expr} THEN {literal(name)}" for name, expr in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def nan_to_null(number: str) -> str:
    """Cast a number to double and replace NaN with null."""
    return f"nanvl(double({number}), NULL)"


def clamp(number: str, low: float = 0.0, high: float = 1.0) -> str:
    """Clamp a number to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = literal(low), literal(high)
    return f"if({number} < {low}, {low}, if({number} > {high}, {high}, {number}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning 0 if the denominator is zero or either value is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
