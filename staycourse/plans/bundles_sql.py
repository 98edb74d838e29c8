"""DuckDB reference queries for the model bundle jobs."""

from staycourse.columns import FEATURES, HEADERS
from staycourse.plans.shared_sql import string_list_literal

NODES = """
    SELECT node_id, tree_id, round_no, class_name, intercept, cover, leaf_value, threshold, left_id,
        right_id, missing_left, gain, feature_no, trained_name, default_value,
        len(options)::INT AS option_count
    FROM (SELECT * FROM model_splits UNION ALL BY NAME SELECT * FROM model_leaves)
    JOIN model_classes USING (class_code) LEFT JOIN model_features USING (feature)"""

MEAN_GAINS = f"""
    SELECT feature, {string_list_literal(HEADERS[name] for name in FEATURES)}[feature_no] AS feature_label,
        count(*) AS split_count, avg(gain) AS importance,
        row_number() OVER (ORDER BY avg(gain) DESC, feature_no)::INT AS rank_no
    FROM model_splits JOIN model_features USING (feature) GROUP BY feature, feature_no"""

BASE_VALUES = """
    SELECT class_name, count(DISTINCT tree_id) AS tree_count,
        intercept + sum(leaf_value * cover / tree_cover) AS base_value
    FROM (SELECT *, sum(cover) OVER (PARTITION BY tree_id) AS tree_cover FROM model_leaves)
    JOIN model_classes USING (class_code) GROUP BY class_name, intercept"""
