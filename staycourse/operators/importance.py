"""Compute feature importance and base values from the model tables, without student data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, row_number

from staycourse.functions.cells import normalize_header
from staycourse.model import Bundle


def feature_importance(bundle: Bundle) -> DataFrame:
    """Return each used feature's split count and gain, ranked by ``importance`` (mean gain)."""
    gains = bundle.splits.groupBy("feature").agg(
        count("*").alias("split_count"),
        F.sum("gain").alias("total_gain"),
        avg("gain").alias("importance"),
    )
    # The unpartitioned window is safe because there is only one row per feature.
    return gains.join(bundle.features, "feature").select(
        "feature",
        expr(normalize_header("trained_name")).alias("feature_label"),
        "split_count",
        "total_gain",
        "importance",
        row_number()
        .over(Window.orderBy(desc("importance"), "feature_no"))
        .alias("rank_no"),
    )


def base_values(bundle: Bundle) -> DataFrame:
    """Compute the expected margin per class: intercept plus each tree's cover-weighted leaf mean."""
    tree_means = bundle.leaves.groupBy("class_code", "tree_id").agg(
        expr("sum(leaf_value * cover) / sum(cover) AS expected")
    )
    class_totals = tree_means.groupBy("class_code").agg(
        count("*").alias("trees"), F.sum("expected").alias("expected")
    )
    return bundle.classes.join(class_totals, "class_code", "left").selectExpr(
        "class_code",
        "class_name",
        "coalesce(trees, 0) AS tree_count",
        "intercept + coalesce(expected, 0) AS base_value",
    )
