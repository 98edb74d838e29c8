"""DuckDB reference queries for the exact explanation jobs."""

from staycourse.plans.bundles_sql import BASE_VALUES
from staycourse.plans.shared_sql import REPORT_FEATURES, attribution_cte

_ALL_CLASSES_CTE = attribution_cte("FROM prepared_rows")
_PREDICTED_CLASS_CTE = attribution_cte("FROM prepared_rows", "class_rank = 1")

_TOP_FEATURES_SELECT = """
    SELECT class_name,
        row_number() OVER (
            PARTITION BY class_name ORDER BY avg(abs(attribution)) DESC, feature_no
        )::INT AS rank_no,
        feature, avg(abs(attribution)) AS mean_abs_attribution
    FROM attributions GROUP BY class_name, feature, feature_no QUALIFY rank_no <= 20"""

ATTRIBUTIONS = f"""{_ALL_CLASSES_CTE}
    SELECT row_id, class_name, feature, feature_value, attribution
    FROM attributions JOIN model_input USING (id)"""

TOP_FEATURES_BY_ROW = f"""{_PREDICTED_CLASS_CTE}
    SELECT row_id, strength_rank AS rank_no, predicted_outcome, feature_label, attribution
    FROM attributions JOIN scored USING (id) WHERE strength_rank <= 12"""

WATERFALLS = f"""{_PREDICTED_CLASS_CTE},
    steps AS (
        SELECT id, class_name, 13 - least(strength_rank, 12) AS step_no,
            CASE WHEN strength_rank < 12 THEN feature ELSE 'other' END AS step_feature,
            CASE WHEN strength_rank < 12 THEN feature_value END AS step_value,
            sum(attribution) AS amount
        FROM attributions GROUP BY ALL
    ),
    levels AS (
        SELECT *, base_value + sum(amount) OVER (PARTITION BY id ORDER BY step_no) AS end_value
        FROM steps JOIN ({BASE_VALUES}) USING (class_name)
    )
    SELECT row_id, step_no, class_name AS predicted_outcome, step_feature AS feature,
        step_value AS feature_value, amount AS attribution, end_value - amount AS start_value,
        end_value
    FROM levels JOIN model_input USING (id)"""

TOP_FEATURES_BY_CLASS = f"{_ALL_CLASSES_CTE} {_TOP_FEATURES_SELECT}"

ATTRIBUTION_DISTRIBUTION = f"""{_ALL_CLASSES_CTE},
    bounds AS (
        SELECT feature, quantile_cont(value, 0.05::DOUBLE) AS low,
            quantile_cont(value, 0.95::DOUBLE) AS high
        FROM inputs GROUP BY feature
    )
    SELECT row_id, class_name, feature, rank_no AS feature_rank, attribution, feature_value,
        CASE WHEN feature_value IS NOT NULL AND low < high
            THEN least(greatest((feature_value - low) / (high - low), 0), 1)
        END AS scaled_value
    FROM attributions JOIN ({_TOP_FEATURES_SELECT}) USING (class_name, feature)
    JOIN bounds USING (feature) JOIN model_input USING (id)"""

RISK_REASONS = f"""{attribution_cte(REPORT_FEATURES, "class_code = 0 AND probability >= 0.6::DOUBLE")}
    SELECT row_id,
        row_number() OVER (PARTITION BY id ORDER BY attribution DESC, feature_no)::INT AS rank_no,
        student_no, p_dropout, feature, feature_value, attribution
    FROM attributions JOIN scored USING (id) WHERE attribution > 1e-9 QUALIFY rank_no <= 12"""

TOP_FEATURES_BY_COURSE = f"""{attribution_cte(REPORT_FEATURES, "class_code = 0")}
    SELECT course,
        row_number() OVER (
            PARTITION BY course ORDER BY avg(abs(attribution)) DESC, feature_no
        )::INT AS rank_no,
        feature, count(*) AS row_count, avg(abs(attribution)) AS mean_abs_attribution,
        avg(attribution) AS mean_attribution
    FROM attributions JOIN model_input USING (id)
    GROUP BY course, feature, feature_no QUALIFY rank_no <= 20"""
