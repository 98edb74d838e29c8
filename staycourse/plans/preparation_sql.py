"""DuckDB reference queries for the preparation jobs."""

from staycourse.columns import FEATURES
from staycourse.plans.shared_sql import (
    FEATURE_EXPRS,
    SCORABLE,
    STUDENT_FEATURES,
    TRAINABLE,
    format_each,
    unpivot_columns,
)

ENGINEERED_FEATURES = (
    f"SELECT record_id, {FEATURE_EXPRS}, target FROM students WHERE {SCORABLE}"
)

INVALID_CELLS = """
    SELECT record_id, column_name, 'missing' AS problem, NULL::VARCHAR AS found
    FROM (
        SELECT record_id,
            unnest(['debtor', 'tuition_paid', 'scholarship', 'target']) AS column_name,
            unnest([debtor::VARCHAR, tuition_paid::VARCHAR, scholarship::VARCHAR, target]) AS cell
        FROM students
    )
    WHERE cell IS NULL
    UNION ALL
    SELECT record_id, 'target', 'unknown_label', target
    FROM students WHERE target NOT IN ('Dropout', 'Enrolled', 'Graduate')"""

LABEL_INDEX = """
    SELECT target, (row_number() OVER (ORDER BY target) - 1)::INT AS target_code,
        count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, target)::INT AS count_rank
    FROM students WHERE target IS NOT NULL GROUP BY target"""

LABELLED_VECTORS = f"""
    SELECT record_id, [{format_each("{name}::DOUBLE", FEATURES)}] AS features,
        (list_position(['Dropout', 'Enrolled', 'Graduate'], target) - 1)::INT AS target_code
    FROM ({STUDENT_FEATURES})"""

STANDARD_SCORES = f"""
    WITH scales AS (
        SELECT feature, avg(value) AS mean,
            CASE WHEN count(DISTINCT value) > 1 THEN stddev_pop(value) ELSE 1 END AS deviation
        FROM (SELECT {unpivot_columns(FEATURES)} FROM ({STUDENT_FEATURES})) GROUP BY feature
    )
    SELECT row_id,
        {format_each("max((value - mean) / deviation) FILTER (feature_no = {number}) AS {name}", FEATURES)}
    FROM (SELECT row_id, {unpivot_columns(FEATURES)} FROM prepared_rows) LEFT JOIN scales USING (feature)
    GROUP BY row_id"""

BALANCED_WEIGHTS = f"""
    SELECT record_id, target,
        count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
            AS weight
    FROM students WHERE {TRAINABLE}"""
