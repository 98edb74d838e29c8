"""Streaming jobs that score reports, profiles and uploaded files and maintain monitoring tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycourse.columns import PREDICTION_COLUMNS, PROBABILITY_COLUMNS, RISK_THRESHOLD
from staycourse.functions.cells import NA_VALUES
from staycourse.functions.sql import utc_date
from staycourse.model import Model
from staycourse.operators import features, metrics, risk, uploads
from staycourse.operators.explain import top_features_per_row
from staycourse.operators.input_checks import input_quality
from staycourse.operators.scoring import with_predictions
from staycourse.operators.whatif import score_and_explain_profiles
from staycourse.session import SMALL_FILE_SETTINGS, default_settings
from staycourse.sources.bundle import load_features, load_model
from staycourse.sources.delimited import write_scored_uploads
from staycourse.sources.lines import rebalance_lines, files_as_uploads
from staycourse.sources.outputs import JobOutputs
from staycourse.sources.tables import read_parts, read_repartitioned
from staycourse.storage import escape_glob
from staycourse.streaming.arrivals import (
    deduplicate_stream,
    stream_file_names,
    stream_table,
)
from staycourse.streaming.sinks import append_rows, publish_batches, upsert_rows

_LINE_PREDICTIONS_SCHEMA = ", ".join(
    [
        "line_no bigint",
        "predicted_outcome string",
        *(f"{name} double" for name in PROBABILITY_COLUMNS),
        "risk_flag boolean",
    ]
)


def _score_unique_reports(
    roster: DataFrame, model: Model, keep_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate scorable reports by ``row_id``, keeping the first delivery, and score them."""
    vectors = features.feature_vectors(
        roster, ["row_id", *keep_cols], model.feature_names
    )
    return with_predictions(deduplicate_stream(vectors, "row_id"), model)


def stream_score_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append predictions for new reports to ``scores`` and unscorable reports to ``quarantine``."""
    outputs = JobOutputs(spark, "stream_score_roster", output_dir)
    roster = stream_table(spark, data_dir, "roster_rows")
    scored = _score_unique_reports(
        roster, load_model(spark, bundle_dir or data_dir), ["student_no"]
    )
    append_rows(features.filter_unscorable(roster), outputs, "quarantine")
    return append_rows(
        scored.select("row_id", "student_no", *PREDICTION_COLUMNS), outputs, "scores"
    )


def stream_daily_risk_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert outcome and high-risk counts into ``daily_counts`` by the UTC date of ``recorded_at``.

    A late report updates the counts for its event date, no matter how late it arrives.
    """
    outputs = JobOutputs(spark, "stream_daily_risk_counts", output_dir)
    reports = stream_table(spark, data_dir, "roster_rows").filter(
        "recorded_at IS NOT NULL"
    )
    model = load_model(spark, bundle_dir or data_dir)
    scored = _score_unique_reports(
        reports, model, [f"{utc_date('recorded_at')} AS recorded_on"]
    )
    counts = scored.groupBy("recorded_on").agg(*risk.outcome_counts())
    return upsert_rows(counts, outputs, "daily_counts", ["recorded_on"])


def stream_first_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert one row per student ever flagged into ``alerts``, with their first flagged report."""
    outputs = JobOutputs(spark, "stream_first_risk_alerts", output_dir)
    reports = stream_table(spark, data_dir, "roster_rows").filter(
        "student_no IS NOT NULL"
    )
    model = load_model(spark, bundle_dir or data_dir)
    flagged = _score_unique_reports(
        reports, model, ["student_no", "received_at"]
    ).filter("risk_flag")
    return upsert_rows(risk.first_alerts(flagged), outputs, "alerts", ["student_no"])


def stream_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the model's confusion matrix over labelled reports into ``confusion``."""
    outputs = JobOutputs(spark, "stream_confusion_matrix", output_dir)
    model = load_model(spark, bundle_dir or data_dir)
    roster = stream_table(spark, data_dir, "roster_rows")
    examples = deduplicate_stream(
        features.labelled_vectors(roster, ["row_id"], model.feature_names), "row_id"
    )
    cells = metrics.confusion_cells(
        metrics.confusion_counts(with_predictions(examples, model))
    )
    return upsert_rows(
        cells, outputs, "confusion", ["true_outcome", "predicted_outcome"]
    )


def stream_input_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert per-feature counts of missing values and unseen categories into ``input_quality``.

    Every delivery is counted, including duplicates.
    """
    outputs = JobOutputs(spark, "stream_input_quality", output_dir)
    derived = features.derive_features(stream_table(spark, data_dir, "roster_rows"))
    counts = input_quality(derived, load_features(spark, bundle_dir or data_dir))
    return upsert_rows(counts, outputs, "input_quality", ["feature"])


def stream_whatif_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each new what-if profile's prediction and top feature attribution to ``answers``."""
    outputs = JobOutputs(spark, "stream_whatif_answers", output_dir)
    model = load_model(spark, bundle_dir or data_dir)
    profiles = deduplicate_stream(
        stream_table(spark, data_dir, "whatif_profiles"), "profile_id"
    )
    keep_cols = ["profile_id", "predicted_outcome", *PROBABILITY_COLUMNS]
    top_features = top_features_per_row(
        score_and_explain_profiles(profiles, model, ["profile_id"]),
        model,
        keep_cols,
        count=1,
    )
    answers = top_features.selectExpr(
        *keep_cols, "feature AS top_feature", "attribution AS top_attribution"
    )
    return append_rows(answers, outputs, "answers")


def stream_score_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each file once its ``uploads`` row signals that all its lines are in ``upload_lines``.

    Each micro-batch writes ``predictions`` and ``rejected`` to a new directory under ``batches``.
    """
    model = load_model(spark, bundle_dir or data_dir)

    def score_batch(batch_df: DataFrame, batch_outputs: JobOutputs) -> None:
        # IDs tend to increase over time, so a range filter lets the scan skip older uploads' lines.
        min_id, max_id = batch_df.selectExpr("min(upload_id)", "max(upload_id)").first()
        lines = read_repartitioned(batch_df.sparkSession, data_dir, "upload_lines")
        lines = lines.filter(col("upload_id").between(min_id, max_id))
        checked, accepted = uploads.accept_uploads(batch_df, lines, model.features)
        scored = uploads.score_accepted(accepted, model)
        batch_outputs.save_all(predictions=scored, rejected=uploads.rejections(checked))

    outputs = JobOutputs(spark, "stream_score_uploads", output_dir)
    batch_dirs = publish_batches(
        stream_table(spark, data_dir, "uploads"), outputs, "batches", score_batch
    )
    paths = [f"{batch_dir}/predictions" for batch_dir in batch_dirs]
    return read_parts(spark, paths, f"upload_id bigint, {_LINE_PREDICTIONS_SCHEMA}")


def score_arrivals(
    spark: SparkSession,
    inbox: str,
    *,
    bundle_dir: str,
    output_dir: str | None = None,
    file_kind: str = "raw",
    risk_threshold: float = RISK_THRESHOLD,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Score each delimited file moved into the ``inbox`` directory, regardless of its layout.

    Each micro-batch writes the scored ``files`` and the ``predictions`` and ``rejected`` tables
    to a new directory under ``batches``.
    """
    model = load_model(spark, bundle_dir)

    def score_batch(batch_df: DataFrame, batch_outputs: JobOutputs) -> None:
        # Safe to collect: only file paths are fetched, and the file count per batch is bounded.
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        files, lines = files_as_uploads(spark, paths, file_kind, risk_threshold)
        checked, accepted = uploads.accept_uploads(
            files,
            rebalance_lines(lines),
            model.features,
            missing_texts,
            with_inputs=True,
        )
        batch_outputs.save("rejected", uploads.rejections(checked))
        scored = batch_outputs.save(
            "predictions", uploads.score_accepted(accepted, model)
        )
        write_scored_uploads(scored, checked, batch_outputs.path("files"))

    outputs = JobOutputs(spark, "score_arrivals", output_dir)
    with default_settings(spark, SMALL_FILE_SETTINGS):
        batch_dirs = publish_batches(
            stream_file_names(spark, inbox), outputs, "batches", score_batch
        )
    paths = [f"{batch_dir}/predictions" for batch_dir in batch_dirs]
    return read_parts(spark, paths, f"file_name string, {_LINE_PREDICTIONS_SCHEMA}")
