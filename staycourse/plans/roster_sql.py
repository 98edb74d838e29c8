"""DuckDB reference queries for the roster jobs that produce exact results."""

from staycourse.columns import FEATURES
from staycourse.plans.shared_sql import (
    FEATURE_EXPRS,
    OUTCOME_COUNTS,
    PROBABILITIES,
    REPORT_FEATURES,
    SCORABLE,
    STUDENT_FEATURES,
    scoring_cte,
    unpivot_columns,
    nan_to_null,
)

_DELIVERIES = (
    f"SELECT delivery, {FEATURE_EXPRS} FROM roster_rows AS delivery WHERE {SCORABLE}"
)

_LATEST_REPORTS = f"""
    SELECT * FROM ({REPORT_FEATURES}) WHERE student_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_no ORDER BY recorded_at DESC NULLS LAST, row_id DESC
    ) = 1"""

SCORED_DELIVERIES = f"""{scoring_cte(_DELIVERIES)}
    SELECT delivery.*, predicted_outcome, {PROBABILITIES}, risk_flag FROM scored"""

PREDICTION_FILE_ROWS = f"""
    SELECT DISTINCT ON (row_id) row_id, course, {nan_to_null("s1_grade")} AS s1_grade,
        nullif(target, '') AS target, nullif(advisor_note, '') AS advisor_note, predicted_outcome,
        p_dropout, CASE WHEN risk_flag THEN 'True' ELSE 'False' END AS risk_flag_text
    FROM ({SCORED_DELIVERIES})"""

UNSEEN_CODES = f"""
    SELECT row_id, feature, value::BIGINT AS code
    FROM (SELECT row_id, {unpivot_columns(FEATURES)} FROM ({REPORT_FEATURES}))
    JOIN model_features USING (feature)
    WHERE is_categorical AND len(options) > 0 AND NOT list_contains(options::DOUBLE[], value)"""

MONTHLY_DRIFT = f"""
    WITH past AS MATERIALIZED (SELECT {unpivot_columns(FEATURES)} FROM ({STUDENT_FEATURES})),
    months AS MATERIALIZED (
        SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS received_month,
            {unpivot_columns(FEATURES)}
        FROM ({REPORT_FEATURES})
    ),
    sides AS (
        SELECT *, true AS is_own FROM months
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT received_month) FROM months)), *, false FROM past
    ),
    gaps AS (
        SELECT *, abs(
            count(value) FILTER (is_own) OVER below
                / nullif(count(value) FILTER (is_own) OVER whole, 0)
            - count(value) FILTER (NOT is_own) OVER below
                / nullif(count(value) FILTER (NOT is_own) OVER whole, 0)
        ) AS gap
        FROM sides
        WINDOW whole AS (PARTITION BY received_month, feature), below AS (whole ORDER BY value)
    )
    SELECT received_month, feature, count(*) FILTER (is_own) AS row_count,
        avg((value IS NULL)::INT) FILTER (is_own) AS missing_share,
        avg((value IS NULL)::INT) FILTER (NOT is_own) AS past_missing_share,
        avg(value) FILTER (is_own) AS mean_value, avg(value) FILTER (NOT is_own) AS past_mean_value,
        max(gap) AS distance
    FROM gaps GROUP BY ALL"""

RISK_BY_COURSE = f"""{scoring_cte(REPORT_FEATURES)}
    SELECT course, {OUTCOME_COUNTS}, avg(p_dropout) AS mean_p_dropout FROM scored GROUP BY course"""

FLAG_CHANGES = f"""{scoring_cte(REPORT_FEATURES)}
    SELECT student_no, row_id, lag(row_id) OVER history AS previous_row_id,
        lag(p_dropout) OVER history AS previous_p_dropout, p_dropout, risk_flag
    FROM scored WHERE student_no IS NOT NULL
    WINDOW history AS (PARTITION BY student_no ORDER BY recorded_at NULLS FIRST, row_id)
    QUALIFY risk_flag != lag(risk_flag) OVER history"""

# Leaf values are summed in nondeterministic order, so round to make equal scores tie.
TOP_RISK_STUDENTS = f"""{scoring_cte(_LATEST_REPORTS)}
    SELECT course,
        row_number() OVER (
            PARTITION BY course ORDER BY round(p_dropout, 11) DESC, student_no
        )::INT AS rank_no,
        student_no, row_id, p_dropout
    FROM scored WHERE risk_flag QUALIFY rank_no <= 10"""

LATEST_RISKS = f"""{scoring_cte(_LATEST_REPORTS)}
    SELECT student_no, row_id, course, predicted_outcome, {PROBABILITIES}, risk_flag FROM scored"""
