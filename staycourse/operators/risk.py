"""Track dropout risk for current students. Each roster row is a report; a student may have many.

``row_id`` identifies a report, and rows that share it are duplicates caused by redelivery. A
student's reports are ordered by event time (``recorded_at``), not by arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, percentile_approx, struct

from staycourse.operators.metrics import PREDICTED_AS
from staycourse.operators.ordering import last_per_group, top_per_group, with_previous
from staycourse.operators.reshape import explode_percentiles

REPORT_ORDER = ("recorded_at", "row_id")

# Approximate risk quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report for each student, excluding reports with a null ``student_no``."""
    return last_per_group(
        reports_df.filter("student_no IS NOT NULL"), ["student_no"], REPORT_ORDER
    )


def outcome_counts() -> list[Column]:
    """Build aggregates that count all scored rows, rows per predicted outcome and flagged rows."""
    return [
        count("*").alias("row_count"),
        *(
            expr(f"count_if(predicted_code = {code}) AS {name}")
            for code, name in enumerate(PREDICTED_AS)
        ),
        count_if("risk_flag").alias("flagged_count"),
    ]


def top_risk_students(scored_df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` flagged students in each group by dropout probability."""
    return top_per_group(
        scored_df.filter("risk_flag"),
        [group_col],
        [desc("p_dropout"), "student_no"],
        limit,
    )


def flag_changes(scored_df: DataFrame) -> DataFrame:
    """Return the reports whose risk flag changed since the student's previous report."""
    value_cols = ["p_dropout", "risk_flag"]
    reports_df = scored_df.select("student_no", *REPORT_ORDER, *value_cols)
    lagged_df = with_previous(reports_df, ["student_no"], REPORT_ORDER, value_cols)
    return lagged_df.filter("risk_flag != previous.risk_flag").selectExpr(
        "student_no",
        "row_id",
        "previous.row_id AS previous_row_id",
        "previous.p_dropout AS previous_p_dropout",
        *value_cols,
    )


def risk_quantiles(
    scored_df: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of dropout probability for each group."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = scored_df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        percentile_approx("p_dropout", fractions, QUANTILE_ACCURACY).alias("estimates"),
    )
    return explode_percentiles(quantiles_df, percentiles).select(
        group_col, "pct", "row_count", "estimate"
    )


def first_alerts(flagged_df: DataFrame) -> DataFrame:
    """Return each student's first flagged report by arrival time, flagged count and peak risk."""
    alerts_df = flagged_df.groupBy("student_no").agg(
        F.min(struct("received_at", "row_id", "p_dropout")).alias("earliest"),
        count("*").alias("flagged_count"),
        F.max("p_dropout").alias("max_p_dropout"),
    )
    return alerts_df.selectExpr(
        "student_no",
        "earliest.row_id AS first_row_id",
        "earliest.p_dropout AS first_p_dropout",
        "flagged_count",
        "max_p_dropout",
    )
