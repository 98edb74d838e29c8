"""Validate scoring inputs against the feature definitions recorded during training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.functions.sql import (
    array_of,
    is_one_of,
    literal,
    element_at_index,
    quoted,
)
from staycourse.model import Feature
from staycourse.operators.reshape import elements


def _is_unseen(feature: Feature) -> str:
    """Build a SQL predicate for values outside the allowed codes; a missing code yields null."""
    if not feature.allowed_codes:
        return "false"
    return f"NOT {is_one_of(quoted(feature.name), feature.allowed_codes)}"


def find_unseen_codes(
    df: DataFrame, features: Sequence[Feature], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per categorical value that is not among its feature's allowed codes."""
    codes = array_of(
        f"bigint(if({_is_unseen(feature)}, {quoted(feature.name)}, NULL))"
        for feature in features
    )
    unseen_df = elements(df, codes, keep_cols).filter("value IS NOT NULL")
    feature_name = element_at_index([feature.name for feature in features], "position")
    return unseen_df.selectExpr(
        *keep_cols, f"{feature_name} AS feature", "value AS code"
    )


def input_quality(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Count the total rows, missing values and unseen codes for each feature."""
    counts = array_of(
        f"struct({literal(feature.name)} AS feature, count(*) AS row_count,"
        f" count(*) - count({quoted(feature.name)}) AS missing_count,"
        f" count_if({_is_unseen(feature)}) AS unseen_count)"
        for feature in features
    )
    return df.selectExpr(f"{counts} AS counts").selectExpr("inline(counts)")
