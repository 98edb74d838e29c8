"""Single source of truth for model features, shared by training, scoring and monitoring."""

from collections.abc import Callable, Sequence

from staycourse.columns import CLASSES, FEATURES, FLAG_COLUMNS, RAW_COLUMNS
from staycourse.functions.sql import (
    array_of,
    clamp,
    first_matching_case,
    is_one_of,
    nan_to_null,
    quoted,
)


def known(number: str) -> str:
    """Replace NaN with null, preserving the numeric type."""
    return f"if(isnan({number}), NULL, {number})"


def require_flag(name: str, value: str) -> str:
    """Return a raw column's value, failing the query if it is a flag column and is null."""
    return (
        f"coalesce({value}, raise_error('{name} is missing'))"
        if name in FLAG_COLUMNS
        else value
    )


def truncate(number: str) -> str:
    """Truncate a number toward zero, preserving its type to avoid overflow."""
    return f"({number} - {number} % 1)"


def unit_ratio(units: str, enrolled: str) -> str:
    """Return ``units / enrolled`` clamped to [0, 1], treating a zero denominator as 1."""
    return clamp(f"({units} / if({enrolled} = 0, 1, {enrolled}))")


def feature_expressions(column_expr: Callable[[str], str] = known) -> dict[str, str]:
    """The expression of every feature, in feature order.

    ``raw_value`` maps a raw column's name to an expression for it that is never NaN.
    """
    raw = {name: column_expr(name) for name in RAW_COLUMNS}
    expressions = {
        **raw,
        **{name: truncate(raw[name]) for name in FLAG_COLUMNS},
        "approval_ratio_1st": unit_ratio(raw["s1_approved"], raw["s1_enrolled"]),
        "approval_ratio_2nd": unit_ratio(raw["s2_approved"], raw["s2_enrolled"]),
        "approval_trend": f"({raw['s2_approved']} - {raw['s1_approved']})",
        "enrollment_trend": f"({raw['s2_enrolled']} - {raw['s1_enrolled']})",
        "evaluation_ratio_1st": unit_ratio(raw["s1_evaluations"], raw["s1_enrolled"]),
        "evaluation_ratio_2nd": unit_ratio(raw["s2_evaluations"], raw["s2_enrolled"]),
    }
    return {name: expressions[name] for name in FEATURES}


def derive_vector(
    names: Sequence[str] = FEATURES, column_expr: Callable[[str], str] = nan_to_null
) -> str:
    """Derive the given features from raw columns as an array of doubles."""
    expressions = feature_expressions(column_expr)
    return array_of(expressions[name] for name in names)


def assemble_vector(names: Sequence[str] = FEATURES) -> str:
    """Assemble existing columns into an array of doubles, with null for missing values."""
    return array_of(nan_to_null(quoted(name)) for name in names)


def _all_present(names: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in names)


IS_SCORABLE = _all_present(FLAG_COLUMNS)
IS_TRAINABLE = (
    f"{IS_SCORABLE} AND target IS NOT NULL AND {is_one_of('target', CLASSES)}"
)

# The reason a raw row is rejected for scoring or training; null for valid rows.
UNSCORABLE_REASON = f"if({IS_SCORABLE}, NULL, 'missing_flag')"
UNTRAINABLE_REASON = first_matching_case(
    {
        "missing_flag": f"NOT ({IS_SCORABLE})",
        "missing_target": "target IS NULL",
        "unknown_label": f"NOT {is_one_of('target', CLASSES)}",
    }
)

# Every raw column feeds a feature, so the features are complete if and only if the raw columns are.
IS_COMPLETE = _all_present(RAW_COLUMNS)
