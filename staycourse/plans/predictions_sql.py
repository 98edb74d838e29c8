"""DuckDB reference queries for the jobs that score precomputed features."""

from staycourse.columns import FEATURES
from staycourse.plans.shared_sql import (
    PROBABILITIES,
    format_each,
    attribution_cte,
    scoring_cte,
    unpivot_columns,
)

PREPARED_PREDICTIONS = f"""{scoring_cte("FROM prepared_rows")}
    SELECT row_id, margin_dropout, margin_enrolled, margin_graduate, predicted_code,
        predicted_outcome, {PROBABILITIES}, risk_flag
    FROM scored"""

RANKED_CLASSES = f"""{scoring_cte("FROM prepared_rows")}
    SELECT row_id, class_name, probability, class_rank AS rank_no
    FROM class_odds JOIN model_input USING (id)"""

_SCENARIOS = """
    SELECT * REPLACE (
        CASE WHEN scenario IN ('clear_debt', 'all_three') THEN 0 ELSE debtor END AS debtor,
        CASE WHEN scenario IN ('pay_tuition', 'all_three') THEN 1 ELSE tuition_paid END
            AS tuition_paid,
        CASE WHEN scenario IN ('grant_scholarship', 'all_three') THEN 1 ELSE scholarship END
            AS scholarship
    )
    FROM (
        SELECT *,
            unnest(['none', 'clear_debt', 'pay_tuition', 'grant_scholarship', 'all_three'])
                AS scenario
        FROM prepared_rows
    )"""

FINANCIAL_SUPPORT_EFFECTS = f"""{scoring_cte(_SCENARIOS)}
    SELECT row_id, changed.scenario, given.p_dropout AS p_dropout_before,
        changed.p_dropout AS p_dropout_after, changed.predicted_outcome AS outcome_after,
        given.risk_flag AND NOT changed.risk_flag AS leaves_risk
    FROM scored AS given JOIN scored AS changed USING (row_id)
    WHERE given.scenario = 'none' AND changed.scenario != 'none'"""

IMPUTED_PROFILES = f"""
    WITH entries AS (
        SELECT profile_id, use_typical, {unpivot_columns(FEATURES)} FROM whatif_profiles
    ),
    filled AS (
        SELECT profile_id, feature,
            CASE WHEN use_typical IS NOT false THEN coalesce(default_value, 0) ELSE 0 END AS fill,
            CASE
                WHEN value IS NOT NULL THEN value
                WHEN is_categorical AND len(options) > 0
                    AND NOT list_contains(options::DOUBLE[], fill) THEN list_min(options)
                ELSE fill
            END AS completed
        FROM entries JOIN model_features USING (feature)
    )
    SELECT profile_id, {format_each("max(completed) FILTER (feature = '{name}') AS {name}", FEATURES)}
    FROM filled GROUP BY profile_id"""

PROFILE_EXPLANATIONS = f"""{attribution_cte(IMPUTED_PROFILES, "class_rank = 1")}
    SELECT profile_id, strength_rank AS rank_no, predicted_outcome, {PROBABILITIES}, feature_label,
        attribution
    FROM attributions JOIN scored USING (id) WHERE strength_rank <= 12"""
