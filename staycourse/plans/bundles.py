"""Jobs that save and inspect a model bundle."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.operators.importance import base_values, feature_importance
from staycourse.sources.bundle import load_bundle, save_bundle
from staycourse.sources.outputs import JobOutputs


def save_and_load_bundle(
    spark: SparkSession, location: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save a model to the ``bundle`` output, reload it and return its tree nodes.

    Overwrites any existing bundle at that path.
    """
    destination = JobOutputs(spark, "save_and_load_bundle", output_dir).path("bundle")
    save_bundle(load_bundle(spark, location), destination)
    loaded = load_bundle(spark, destination)
    nodes = loaded.nodes.join(loaded.classes, "class_code").join(
        loaded.features, "feature", "left"
    )
    return nodes.selectExpr(
        "node_id",
        "tree_id",
        "round_no",
        "class_name",
        "intercept",
        "cover",
        "leaf_value",
        "threshold",
        "left_id",
        "right_id",
        "missing_left",
        "gain",
        "feature_no",
        "trained_name",
        "default_value",
        "array_size(options) AS option_count",
    )


def gain_importance(spark: SparkSession, location: str) -> DataFrame:
    """Rank the features that a model uses by their mean gain per split."""
    return feature_importance(load_bundle(spark, location)).drop("total_gain")


def class_base_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the SHAP base value (expected margin) for each class."""
    return base_values(load_bundle(spark, location)).drop("class_code")
