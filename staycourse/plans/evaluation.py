"""Jobs that evaluate a saved model against the labels of all trainable ``students``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.model import Model
from staycourse.operators import metrics
from staycourse.operators.features import labelled_vectors
from staycourse.operators.scoring import with_predictions
from staycourse.sources.bundle import load_model
from staycourse.sources.tables import read_repartitioned


def _load_labelled_vectors(
    spark: SparkSession, data_dir: str, bundle_dir: str | None, keep: Sequence[str] = ()
) -> tuple[DataFrame, Model]:
    """Return the students' labelled vectors, in model feature order, and the model."""
    model = load_model(spark, bundle_dir or data_dir)
    students = read_repartitioned(spark, data_dir, "students")
    return labelled_vectors(students, keep, model.feature_names), model


def _confusion_counts(
    spark: SparkSession, data_dir: str, bundle_dir: str | None
) -> DataFrame:
    return metrics.confusion_counts(
        with_predictions(*_load_labelled_vectors(spark, data_dir, bundle_dir))
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return the 3x3 confusion matrix, with one row per pair of true and predicted class."""
    return metrics.confusion_cells(_confusion_counts(spark, data_dir, bundle_dir))


def class_report(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return per-class precision, recall, F1, support and prediction count."""
    scores = metrics.class_scores(_confusion_counts(spark, data_dir, bundle_dir))
    return scores.select("class_name", "support", "predicted_count", *metrics.SCORES)


def overall_report(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return accuracy and the macro and support-weighted averages of the per-class metrics."""
    return metrics.averaged_scores(
        metrics.class_scores(_confusion_counts(spark, data_dir, bundle_dir))
    )


def evaluation_by_course(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, macro F1, and dropout precision and recall for each course."""
    scored = with_predictions(
        *_load_labelled_vectors(spark, data_dir, bundle_dir, ["course"])
    )
    return metrics.quality_by_group(scored, "course")


def risk_threshold_sweep(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Compute flagged and true-positive counts, precision and recall at each risk threshold."""
    return metrics.threshold_sweep(
        with_predictions(*_load_labelled_vectors(spark, data_dir, bundle_dir))
    )


def log_loss_by_round(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Compute log loss and accuracy per boosting round to show where they plateau."""
    return metrics.learning_curve(
        *_load_labelled_vectors(spark, data_dir, bundle_dir)
    ).drop("row_count")
