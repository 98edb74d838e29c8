"""SQL expressions for label encoding and class probabilities."""

from collections.abc import Sequence

from staycourse.columns import CLASSES
from staycourse.functions.sql import array_of, literal, element_at_index


def class_code(label: str, classes: Sequence[str] = CLASSES) -> str:
    """Encode a class label as its integer code. An unknown or null label fails the query."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {code}" for code, name in enumerate(classes)
    )
    error_expr = f"raise_error(concat('Unknown outcome: ', coalesce({label}, 'null')))"
    return f"CASE {label} {cases} ELSE {error_expr} END"


def class_name(code: str, classes: Sequence[str] = CLASSES) -> str:
    """Decode a class code to its label."""
    return element_at_index(classes, code)


def softmax(margins: str, num_classes: int) -> str:
    """Convert an array of margins to probabilities, subtracting the maximum to avoid overflow."""
    exp_terms = [
        f"exp({margins}[{code}] - array_max({margins}))" for code in range(num_classes)
    ]
    return array_of(f"{term} / ({' + '.join(exp_terms)})" for term in exp_terms)


def argmax(probabilities: str) -> str:
    """Return the code of the most probable class, breaking ties by lowest code."""
    return f"int(array_position({probabilities}, array_max({probabilities})) - 1)"


def is_at_risk(probability: str, threshold: str) -> str:
    """Check whether a probability is at or above the threshold; false if it is null or NaN."""
    return f"coalesce(nanvl({probability}, NULL) >= {threshold}, false)"
