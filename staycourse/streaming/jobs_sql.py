"""DuckDB reference queries for the streaming jobs' outputs once all input is processed."""

from staycourse.columns import FEATURES
from staycourse.plans.evaluation_sql import OUTCOME_PAIRS
from staycourse.plans.predictions_sql import IMPUTED_PROFILES
from staycourse.plans.shared_sql import (
    FEATURE_EXPRS,
    OUTCOME_COUNTS,
    PROBABILITIES,
    REPORT_FEATURES,
    attribution_cte,
    scoring_cte,
    unpivot_columns,
)

_SCORED = scoring_cte(REPORT_FEATURES)

REPORT_SCORES = f"""{_SCORED}
    SELECT row_id, student_no, predicted_outcome, {PROBABILITIES}, risk_flag FROM scored"""

DAILY_COUNTS = f"""{_SCORED}
    SELECT make_timestamp(epoch_us(recorded_at))::DATE AS recorded_on, {OUTCOME_COUNTS}
    FROM scored WHERE recorded_at IS NOT NULL GROUP BY recorded_on"""

FIRST_ALERTS = f"""{_SCORED}
    SELECT student_no, first(row_id ORDER BY received_at, row_id) AS first_row_id,
        first(p_dropout ORDER BY received_at, row_id) AS first_p_dropout,
        count(*) AS flagged_count, max(p_dropout) AS max_p_dropout
    FROM scored WHERE risk_flag AND student_no IS NOT NULL GROUP BY student_no"""

REPORT_CONFUSION_MATRIX = f"{_SCORED} {OUTCOME_PAIRS}"

INPUT_QUALITY = f"""
    SELECT feature, count(*) AS row_count, count(*) - count(value) AS missing_count,
        count(*) FILTER (
            is_categorical AND len(options) > 0 AND NOT list_contains(options::DOUBLE[], value)
        ) AS unseen_count
    FROM (SELECT {unpivot_columns(FEATURES)} FROM (SELECT {FEATURE_EXPRS} FROM roster_rows))
    JOIN model_features USING (feature) GROUP BY feature"""

TOP_REASONS = f"""{attribution_cte(IMPUTED_PROFILES, "class_rank = 1")}
    SELECT profile_id, predicted_outcome, {PROBABILITIES}, feature AS top_feature,
        attribution AS top_attribution
    FROM attributions JOIN scored USING (id) WHERE strength_rank = 1"""
