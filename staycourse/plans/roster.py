"""Jobs that score current-student reports from the ``roster_rows`` table.

Duplicate deliveries of a report are counted once in every job except ``score_roster``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from staycourse.columns import (
    FEATURES,
    PREDICTION_COLUMNS,
    PREDICTION_HEADERS,
    RAW_COLUMNS,
    RISK_THRESHOLD,
)
from staycourse.functions.features import UNSCORABLE_REASON
from staycourse.functions.sql import element_at_index, utc_date
from staycourse.operators import features, risk
from staycourse.operators.drift import compute_feature_drift
from staycourse.operators.input_checks import find_unseen_codes
from staycourse.operators.schema import require_columns
from staycourse.operators.scoring import score_records, with_predictions
from staycourse.sources.bundle import load_features, load_model
from staycourse.sources.delimited import write_delimited
from staycourse.sources.keyed_table import KeyedTable
from staycourse.sources.outputs import JobOutputs
from staycourse.sources.tables import read_repartitioned, read_table
from staycourse.storage import new_temp_path, write_and_reload

STUDENTS_PER_COURSE = 10


def _score_unique_reports(
    spark: SparkSession, data_dir: str, bundle_dir: str | None, keep: Sequence[str]
) -> DataFrame:
    """Score the scorable reports, deduplicating after scoring, when rows are narrow."""
    model = load_model(spark, bundle_dir or data_dir)
    scored = score_records(
        read_repartitioned(spark, data_dir, "roster_rows"), model, ["row_id", *keep]
    )
    return scored.select(
        "row_id", *keep, "predicted_code", "p_dropout", "risk_flag"
    ).distinct()


def score_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
    risk_threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Add predictions and a risk flag to each roster row, preserving all input columns.

    Rows missing a required input flag are written to ``quarantine``.
    """
    roster = require_columns(
        read_repartitioned(spark, data_dir, "roster_rows"), RAW_COLUMNS
    )
    scored = score_records(
        roster, load_model(spark, bundle_dir or data_dir), ["*"], risk_threshold
    )
    JobOutputs(spark, "score_roster", output_dir).save(
        "quarantine", features.filter_unscorable(roster)
    )
    return scored.drop("features", "margins", "probabilities", "predicted_code")


def write_prediction_files(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the scored reports as CSV under ``files`` and return the rows read back."""
    outputs = JobOutputs(spark, "write_prediction_files", output_dir)
    scored = score_roster(
        spark, data_dir, bundle_dir=bundle_dir, output_dir=outputs.root
    )
    renamed = scored.distinct().withColumnsRenamed(
        dict(zip(PREDICTION_COLUMNS, PREDICTION_HEADERS))
    )
    return write_delimited(renamed, outputs.path("files")).selectExpr(
        "row_id",
        "course",
        "s1_grade",
        "target",
        "advisor_note",
        "PredictedOutcome AS predicted_outcome",
        "`P(Dropout)` AS p_dropout",
        "DropoutRiskFlag AS risk_flag_text",
    )


def unseen_category_codes(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """List category codes in scorable reports that were not seen during training.

    Predictions for these codes are unreliable.
    """
    reports = features.filter_scorable(read_table(spark, data_dir, "roster_rows"))
    derived = features.derive_features(reports, ["row_id"])
    model_features = load_features(spark, bundle_dir or data_dir)
    return find_unseen_codes(derived, model_features, ["row_id"]).distinct()


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from historical students per UTC month, to inform retraining.

    For each feature, returns the missing-value rate and mean of both datasets, and the maximum
    ``distance`` between their cumulative distributions.
    """
    baseline = features.labelled_vectors(
        read_repartitioned(spark, data_dir, "students"), []
    )
    month_expr = f"left(string({utc_date('received_at')}), 7) AS received_month"
    roster = read_table(spark, data_dir, "roster_rows")
    reports = features.feature_vectors(roster, ["row_id", month_expr]).distinct()
    return compute_feature_drift(baseline, reports, "received_month").selectExpr(
        "received_month",
        f"{element_at_index(FEATURES, 'position')} AS feature",
        "* EXCEPT (received_month, position)",
    )


def course_risk_summary(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Aggregate predicted outcomes and dropout risk per course, to help target support."""
    by_course = _score_unique_reports(spark, data_dir, bundle_dir, ["course"]).groupBy(
        "course"
    )
    return by_course.agg(
        *risk.outcome_counts(), avg("p_dropout").alias("mean_p_dropout")
    )


def approx_risk_quantiles(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Estimate each course's 50th, 75th and 95th percentile of risk, to help set a threshold."""
    reports = _score_unique_reports(spark, data_dir, bundle_dir, ["course"])
    return risk.risk_quantiles(reports, "course", [50, 75, 95])


def risk_flag_changes(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return reports whose risk flag differs from the student's previous report."""
    reports = _score_unique_reports(
        spark, data_dir, bundle_dir, ["student_no", "recorded_at"]
    )
    return risk.flag_changes(reports.filter("student_no IS NOT NULL"))


def highest_risk_per_course(
    spark: SparkSession, data_dir: str, *, bundle_dir: str | None = None
) -> DataFrame:
    """Return the ten highest-risk flagged students per course, based on their latest report."""
    model = load_model(spark, bundle_dir or data_dir)
    keep = ["student_no", "course", *risk.REPORT_ORDER]
    reports = features.feature_vectors(
        read_table(spark, data_dir, "roster_rows"), keep, model.feature_names
    )
    scored = with_predictions(risk.latest_reports(reports), model)
    return risk.top_risk_students(scored, "course", STUDENTS_PER_COURSE).select(
        "course", "rank_no", "student_no", "row_id", "p_dropout"
    )


def upsert_latest_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each student's current risk into ``latest_risk``, batched by month received.

    Later runs with the same ``output_dir`` merge into the same output table. A report never
    overwrites one recorded after it, so late, repeated or interrupted loads are safe. Reports
    missing a required input flag or ``student_no`` are written to ``quarantine``.
    """
    outputs = JobOutputs(spark, "upsert_latest_risk", output_dir)
    reason_expr = f"coalesce({UNSCORABLE_REASON}, if(student_no IS NULL, 'missing_student', NULL))"
    roster = read_repartitioned(spark, data_dir, "roster_rows").withColumn(
        "reason", expr(reason_expr)
    )
    outputs.save_version("quarantine", roster.filter("reason IS NOT NULL"))

    keep = ["student_no", "recorded_at", "row_id", "course"]
    month_expr = f"trunc({utc_date('received_at')}, 'month') AS month"
    model = load_model(spark, bundle_dir or data_dir)
    scored = score_records(roster.filter("reason IS NULL"), model, [*keep, month_expr])
    staged = write_and_reload(
        scored.select(*keep, *PREDICTION_COLUMNS, "month"),
        new_temp_path(spark, "loads"),
        ["month"],
    )

    schema = staged.drop("month").schema
    table = KeyedTable(
        spark, outputs.path("latest_risk"), schema, ["student_no"], risk.REPORT_ORDER
    )
    for (month_start,) in sorted(staged.select("month").distinct().collect()):
        table.upsert(staged.filter(col("month") == month_start).drop("month"))
    return table.read().drop("recorded_at")
