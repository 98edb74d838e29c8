"""Jobs that score precomputed features: ``prepared_rows`` and user-entered ``whatif_profiles``."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import (
    CLASSES,
    PREDICTION_COLUMNS,
    PROBABILITY_COLUMNS,
    RISK_THRESHOLD,
)
from staycourse.operators import whatif
from staycourse.operators.explain import top_features_per_row
from staycourse.operators.scoring import rank_classes, with_predictions
from staycourse.plans.inputs import load_prepared_rows
from staycourse.sources.bundle import load_features, load_model
from staycourse.sources.outputs import JobOutputs
from staycourse.sources.tables import read_table


def score_prepared_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    risk_threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Return each prepared row's margins, probabilities, predicted class and risk flag."""
    scored = with_predictions(
        *load_prepared_rows(spark, data_dir, bundle_dir), risk_threshold
    )
    margin_exprs = (
        f"margins[{code}] AS margin_{name.lower()}" for code, name in enumerate(CLASSES)
    )
    return scored.selectExpr(
        "row_id", *margin_exprs, "predicted_code", *PREDICTION_COLUMNS
    )


def rank_class_probabilities(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Rank the three classes by descending probability for each prepared row."""
    scored = with_predictions(*load_prepared_rows(spark, data_dir, bundle_dir))
    return rank_classes(scored, ["row_id"])


def financial_support_whatif(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Compare each prepared row's risk under debt relief, tuition and scholarship scenarios."""
    vectors, model = load_prepared_rows(spark, data_dir, bundle_dir)
    return whatif.compare_scenarios(
        vectors, model, ["row_id"], whatif.FINANCIAL_SUPPORT_SCENARIOS
    )


def impute_whatif_profiles(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Impute missing profile values with feature defaults or zeros, based on ``use_typical``."""
    profiles = read_table(spark, data_dir, "whatif_profiles").distinct()
    features = load_features(spark, bundle_dir or data_dir)
    return whatif.impute_profiles(profiles, features, ["profile_id"])


def answer_whatif_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute and score each profile, and return the top 12 features for its prediction.

    Saves ``answers`` (predictions with all attributions) and each profile's ``ranked_classes``.
    """
    model = load_model(spark, bundle_dir or data_dir)
    profiles = read_table(spark, data_dir, "whatif_profiles").distinct()
    outputs = JobOutputs(spark, "answer_whatif_profiles", output_dir)
    explained = outputs.save(
        "answers", whatif.score_and_explain_profiles(profiles, model, ["profile_id"])
    )
    outputs.save("ranked_classes", rank_classes(explained, ["profile_id"]))
    prediction_cols = ["predicted_outcome", *PROBABILITY_COLUMNS]
    top_features = top_features_per_row(
        explained, model, ["profile_id", *prediction_cols]
    )
    return top_features.select(
        "profile_id", "rank_no", *prediction_cols, "feature_label", "attribution"
    )
