"""DuckDB reference queries for the exact profiling jobs."""

from staycourse.columns import FEATURES, INTEGER_COLUMNS, INTEGER_FEATURES, RAW_COLUMNS
from staycourse.plans.shared_sql import (
    STUDENT_FEATURES,
    string_list_literal,
    unpivot_columns,
)

_RAW_CELLS = f"SELECT {unpivot_columns(RAW_COLUMNS)} FROM students"

_FEATURE_CELLS_CTE = f"""
    WITH cells AS (SELECT course, target, {unpivot_columns(FEATURES)} FROM ({STUDENT_FEATURES})),
    kinds AS (
        SELECT feature, feature_no, feature IN {string_list_literal(INTEGER_FEATURES)} AS is_integer,
            bool_or(value IS NULL) AS has_missing, count(DISTINCT value) AS distinct_count,
            is_integer AND NOT has_missing AND distinct_count <= 50 AS is_categorical
        FROM cells GROUP BY feature, feature_no
    )"""

_MODE = "first(value ORDER BY copies DESC, value)"

MEANS_BY_OUTCOME = f"""{_FEATURE_CELLS_CTE}
    SELECT target, feature, count(*) AS row_count, count(value) AS known_count,
        avg(value) AS mean_value
    FROM cells GROUP BY ALL"""

MISSING_CELLS = f"""
    WITH gaps AS (
        SELECT feature AS column_name, feature_no AS column_no,
            count(*) - count(value) AS missing_cells, count(*) AS row_count
        FROM ({_RAW_CELLS}) GROUP BY ALL
        UNION ALL SELECT 'target', 37, count(*) - count(target), count(*) FROM students
    )
    SELECT column_name, column_no, missing_cells,
        row_number() OVER (ORDER BY missing_cells DESC, column_no)::INT AS rank_no,
        row_count, sum(missing_cells) OVER ()::BIGINT AS table_missing
    FROM gaps"""

CODE_FREQUENCIES = f"""
    SELECT feature AS column_name, value AS code, count(*) AS row_count,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value)::INT AS rank_no
    FROM (SELECT {unpivot_columns(INTEGER_COLUMNS, "BIGINT")} FROM students)
    WHERE value IS NOT NULL GROUP BY feature, value"""

MODES_AND_MEDIANS = f"""
    SELECT feature AS column_name, count(DISTINCT value) AS distinct_count, {_MODE} AS mode_value,
        max(copies) AS mode_count, median(value) AS median_value
    FROM (SELECT *, count(value) OVER (PARTITION BY feature, value) AS copies FROM ({_RAW_CELLS}))
    GROUP BY feature"""

CATEGORICAL_FEATURES = f"{_FEATURE_CELLS_CTE} SELECT * FROM kinds"

CATEGORY_OPTIONS = f"""{_FEATURE_CELLS_CTE}
    SELECT feature, value::BIGINT AS code,
        row_number() OVER (PARTITION BY feature ORDER BY value)::INT AS option_no
    FROM cells JOIN kinds USING (feature) WHERE is_categorical GROUP BY feature, value"""

TYPICAL_STUDENT = f"""{_FEATURE_CELLS_CTE}
    SELECT feature, is_categorical,
        CASE WHEN is_categorical THEN {_MODE} ELSE median(value) END AS default_value
    FROM (SELECT *, count(value) OVER (PARTITION BY feature, value) AS copies FROM cells)
    JOIN kinds USING (feature) GROUP BY feature, is_categorical"""

TYPICAL_STUDENT_BY_COURSE = f"""{_FEATURE_CELLS_CTE}
    SELECT course, feature, count(value) AS known_count,
        CASE WHEN is_categorical THEN {_MODE} ELSE median(value) END AS default_value
    FROM (SELECT *, count(value) OVER (PARTITION BY course, feature, value) AS copies FROM cells)
    JOIN kinds USING (feature) WHERE feature != 'course' GROUP BY course, feature, is_categorical"""
