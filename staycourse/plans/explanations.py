"""Jobs that explain a saved model's predictions with SHAP values.

An attribution is a feature's exact Shapley value for one class's margin. Features outside a
coalition are marginalized using tree node covers, so no background dataset is needed.
"""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import CLASSES, RISK_CLASS
from staycourse.functions.classes import class_name
from staycourse.model import Model
from staycourse.operators import explain
from staycourse.operators.features import feature_vectors, labelled_vectors
from staycourse.operators.sampling import sample_rows
from staycourse.operators.scoring import with_predictions
from staycourse.plans.inputs import load_prepared_rows
from staycourse.sources.bundle import load_model
from staycourse.sources.tables import read_table

# Attributions at or below this tolerance are treated as floating-point noise.
NEGLIGIBLE_ATTRIBUTION = 1e-9

_RISK_CODE = str(CLASSES.index(RISK_CLASS))
_CLASS_NAME = f"{class_name('class_code')} AS class_name"


def _load_report_vectors(
    spark: SparkSession, data_dir: str, model: Model, column: str
) -> DataFrame:
    """Return deduplicated vectors for scorable roster rows, keeping ``row_id`` and ``column``."""
    roster = read_table(spark, data_dir, "roster_rows")
    return feature_vectors(roster, ["row_id", column], model.feature_names).distinct()


def shapley_values(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Compute each prepared row's SHAP values for all 36 features and three classes."""
    vectors, model = load_prepared_rows(spark, data_dir, bundle_dir)
    return explain.explode_attributions(
        explain.explain_all_classes(vectors, model), model, ["row_id"]
    )


def top_contributions(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return the top 12 features by absolute attribution for each prepared row's prediction."""
    vectors, model = load_prepared_rows(spark, data_dir, bundle_dir)
    explained = explain.explain_predicted_class(vectors, model)
    top_features = explain.top_features_per_row(
        explained, model, ["row_id", "predicted_outcome"]
    )
    return top_features.select(
        "row_id", "rank_no", "predicted_outcome", "feature_label", "attribution"
    )


def waterfall_steps(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Build a 12-step waterfall from the base value to each prepared row's predicted margin."""
    vectors, model = load_prepared_rows(spark, data_dir, bundle_dir)
    return explain.waterfall(
        explain.explain_predicted_class(vectors, model), model, ["row_id"]
    )


def global_attribution(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Rank the top 20 features per class by mean absolute attribution over all prepared rows."""
    vectors, model = load_prepared_rows(spark, data_dir, bundle_dir)
    top_features = explain.top_features_per_group(
        explain.explain_all_classes(vectors, model), model, ["class_code"]
    )
    return top_features.selectExpr(
        _CLASS_NAME, "rank_no", "feature", "mean_abs_attribution"
    )


def attribution_distribution(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return beeswarm plot data: per-row attributions and values of each class's top features."""
    return explain.beeswarm_points(
        *load_prepared_rows(spark, data_dir, bundle_dir), ["row_id"]
    )


def sampled_global_attribution(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Estimate each feature's mean absolute attribution from a random sample of 600 students."""
    model = load_model(spark, bundle_dir or data_dir)
    students = read_table(spark, data_dir, "students")
    vectors = labelled_vectors(students, ["record_id"], model.feature_names)
    sample = sample_rows(vectors, ["record_id"], explain.SAMPLE_SIZE)
    means = explain.mean_attributions(
        explain.explain_all_classes(sample, model), model, ["class_code"]
    )
    return means.selectExpr(
        _CLASS_NAME,
        "feature",
        "row_count AS sample_rows",
        "mean_abs_attribution AS estimate",
    )


def explain_high_risk_rows(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return up to 12 features that most increase dropout risk for each flagged roster row."""
    model = load_model(spark, bundle_dir or data_dir)
    vectors = _load_report_vectors(spark, data_dir, model, "student_no")
    flagged = with_predictions(vectors, model).filter("risk_flag")
    explained = explain.with_attributions(flagged, model, _RISK_CODE)
    keep_cols = ["row_id", "student_no", "p_dropout"]
    top_features = explain.top_features_per_row(
        explained, model, keep_cols, by_magnitude=False
    )
    return top_features.filter(f"attribution > {NEGLIGIBLE_ATTRIBUTION}").select(
        "row_id",
        "rank_no",
        "student_no",
        "p_dropout",
        "feature",
        "feature_value",
        "attribution",
    )


def course_risk_drivers(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Rank each course's top 20 features by mean absolute dropout attribution over roster rows."""
    model = load_model(spark, bundle_dir or data_dir)
    explained = explain.with_attributions(
        _load_report_vectors(spark, data_dir, model, "course"), model, _RISK_CODE
    )
    return explain.top_features_per_group(explained, model, ["course"]).select(
        "course",
        "rank_no",
        "feature",
        "row_count",
        "mean_abs_attribution",
        "mean_attribution",
    )
