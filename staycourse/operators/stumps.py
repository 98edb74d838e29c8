"""Find each feature's best split before boosting, using an exact search over distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.columns import CLASSES
from staycourse.functions.classes import class_name
from staycourse.functions.sql import array_of, element_at_index
from staycourse.operators.ordering import with_running_totals
from staycourse.operators.reshape import elements

# Each row's initial Hessian is 4/9, so a child node needs three rows to reach a cover of 1.
MIN_SIDE_ROWS = 3


def _split_score(row_count: str, positive_count: str) -> str:
    """Build SQL for squared gradient / regularised cover, assuming uniform class probabilities."""
    num_classes = len(CLASSES)
    gradient = f"(({row_count}) / {num_classes}D - ({positive_count}))"
    return f"{gradient} * {gradient} / ({2 * (num_classes - 1)} * ({row_count}) / {num_classes**2}D + 1)"


def find_best_stumps(vectors_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Find the highest-gain ``threshold`` and missing-value direction for each class and feature.

    Ties go to the smaller threshold, then to missing values on the right.
    """
    codes = range(len(CLASSES))
    count_exprs = {
        f"{state}_{code}": f"count_if(target_code = {code} AND value {predicate})"
        for state, predicate in {"known": "IS NOT NULL", "missing": "IS NULL"}.items()
        for code in codes
    }
    counts_df = (
        elements(vectors_df, "features", ["target_code"])
        .groupBy("position", "value")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    totals_df = with_running_totals(
        counts_df, ["position"], ["value"], list(count_exprs)
    )
    thresholds_df = totals_df.filter(
        " + ".join(f"known_{code}_before" for code in codes) + " > 0"
    )

    left_counts = [
        f"known_{code}_before + if(missing_left, missing_{code}_total, 0)"
        for code in codes
    ]
    total_counts = [f"known_{code}_total + missing_{code}_total" for code in codes]
    class_counts = array_of(
        f"struct({code} AS code, {left_counts[code]} AS left_hits, {total_counts[code]} AS all_hits)"
        for code in codes
    )
    splits_df = thresholds_df.selectExpr(
        "*", "explode(array(false, true)) AS missing_left"
    ).selectExpr(
        "position",
        "value",
        "missing_left",
        f"{' + '.join(left_counts)} AS left_rows",
        f"{' + '.join(total_counts)} AS all_rows",
        f"inline({class_counts})",
    )
    gain = f"""{_split_score("left_rows", "left_hits")}
        + {_split_score("all_rows - left_rows", "all_hits - left_hits")}
        - {_split_score("all_rows", "all_hits")}"""
    best_splits_df = (
        splits_df.filter(f"least(left_rows, all_rows - left_rows) >= {MIN_SIDE_ROWS}")
        .groupBy("code", "position")
        .agg(F.expr(f"min(struct(-({gain}) AS loss, value, missing_left)) AS best"))
    )
    return best_splits_df.selectExpr(
        f"{class_name('code')} AS class_name",
        f"{element_at_index(feature_names, 'position')} AS feature",
        "best.value AS threshold",
        "best.missing_left",
        "-best.loss AS gain",
    )
