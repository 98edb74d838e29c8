"""Validate raw student records and transform them into model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.columns import CLASSES, FEATURES, FLAG_COLUMNS, RAW_COLUMNS
from staycourse.functions.classes import class_code
from staycourse.functions.features import (
    IS_SCORABLE,
    IS_TRAINABLE,
    UNTRAINABLE_REASON,
    derive_vector,
    feature_expressions,
    assemble_vector,
    known,
    require_flag,
)
from staycourse.functions.sql import (
    array_of,
    first_matching_case,
    is_one_of,
    nan_to_null,
    quoted,
)
from staycourse.operators.schema import require_columns


def _floating_columns(records: DataFrame) -> set[str]:
    return {name for name, dtype in records.dtypes if dtype in ("float", "double")}


def filter_scorable(records: DataFrame) -> DataFrame:
    """Return the raw records in which none of the three flags is missing."""
    return require_columns(records, RAW_COLUMNS).filter(IS_SCORABLE)


def filter_unscorable(records: DataFrame) -> DataFrame:
    """Return the records rejected by ``filter_scorable``, with a ``reason``."""
    rejected = require_columns(records, RAW_COLUMNS).filter(f"NOT ({IS_SCORABLE})")
    return rejected.selectExpr("*", "'missing_flag' AS reason")


def filter_trainable(records: DataFrame) -> DataFrame:
    """Return the scorable records whose ``target`` exactly matches a class name."""
    return require_columns(records, [*RAW_COLUMNS, "target"]).filter(IS_TRAINABLE)


def filter_untrainable(records: DataFrame) -> DataFrame:
    """Return the records rejected by ``filter_trainable``, with the first matching ``reason``."""
    rejected = require_columns(records, [*RAW_COLUMNS, "target"]).filter(
        f"NOT ({IS_TRAINABLE})"
    )
    return rejected.selectExpr("*", f"{UNTRAINABLE_REASON} AS reason")


def find_invalid_cells(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per invalid flag or target that excludes a record from training."""
    target_problem = first_matching_case(
        {
            "missing": "target IS NULL",
            "unknown_label": f"NOT {is_one_of('target', CLASSES)}",
        }
    )
    checks = [
        (name, f"if({known(name)} IS NULL, 'missing', NULL)", "NULL")
        for name in FLAG_COLUMNS
    ]
    cells = array_of(
        f"struct('{name}' AS column_name, {problem} AS problem, string({value}) AS found)"
        for name, problem, value in [*checks, ("target", target_problem, "target")]
    )
    return (
        filter_untrainable(records)
        .selectExpr(*keep, f"inline({cells})")
        .filter("problem IS NOT NULL")
    )


def derive_features(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and one column per feature. Missing inputs give null features."""
    float_cols = _floating_columns(require_columns(records, RAW_COLUMNS))
    expressions = feature_expressions(
        lambda name: known(name) if name in float_cols else name
    )
    features = (f"{expr} AS {name}" for name, expr in expressions.items())
    return records.selectExpr(*map(quoted, keep), *features)


def _vector_expression(records: DataFrame, names: Sequence[str]) -> str:
    """Build the SQL expression for ``features``, skipping the NaN check for integer columns."""
    float_cols = _floating_columns(records)
    vector = derive_vector(
        names,
        lambda name: nan_to_null(name) if name in float_cols else f"double({name})",
    )
    return f"{vector} AS features"


def feature_vectors(
    records: DataFrame, keep: Sequence[str], names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the ``keep`` columns and a ``features`` array for each scorable record."""
    return filter_scorable(records).selectExpr(
        *keep, _vector_expression(records, names)
    )


def strict_feature_vectors(records: DataFrame) -> DataFrame:
    """Add ``features`` to all records. The query fails if any record is not scorable."""
    vector = derive_vector(FEATURES, lambda name: require_flag(name, nan_to_null(name)))
    return require_columns(records, RAW_COLUMNS).selectExpr(
        "*", f"{vector} AS features"
    )


def labelled_vectors(
    records: DataFrame, keep: Sequence[str], names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the ``keep`` columns, ``features`` and ``target_code`` for each trainable record."""
    return filter_trainable(records).selectExpr(
        *keep,
        _vector_expression(records, names),
        f"{class_code('target')} AS target_code",
    )


def assemble_features(
    df: DataFrame, keep: Sequence[str], names: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble precomputed feature columns, selected by name, into the ``features`` array."""
    return require_columns(df, names).selectExpr(
        *keep, f"{assemble_vector(names)} AS features"
    )


def expand_features(
    vectors: DataFrame, keep: Sequence[str], names: Sequence[str] = FEATURES
) -> DataFrame:
    """Expand the ``features`` array into one column per name."""
    columns = (
        f"get(features, {index}) AS {quoted(name)}" for index, name in enumerate(names)
    )
    return vectors.selectExpr(*keep, *columns)
