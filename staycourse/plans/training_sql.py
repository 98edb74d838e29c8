"""DuckDB reference query for the only training job with a closed-form result."""

from staycourse.columns import FEATURES
from staycourse.plans.shared_sql import STUDENT_FEATURES, unpivot_columns


def _split_score(row_count: str, positive_count: str) -> str:
    return (
        f"pow(({row_count}) / 3 - ({positive_count}), 2) / (4 * ({row_count}) / 9 + 1)"
    )


BEST_FIRST_SPLITS = f"""
    WITH judged AS (
        SELECT *, unnest(['Dropout', 'Enrolled', 'Graduate']) AS class_name
        FROM ({STUDENT_FEATURES})
    ),
    counts AS (
        SELECT class_name, feature, value, count(*) AS n, count(*) FILTER (target = class_name) AS c
        FROM (SELECT class_name, target, {unpivot_columns(FEATURES)} FROM judged) GROUP BY ALL
    ),
    sides AS (
        SELECT *, unnest([false, true]) AS missing_left FROM counts
    ),
    cuts AS (
        SELECT *, sum(n) OVER earlier AS left_n, sum(c) OVER earlier AS left_c,
            sum(n) OVER whole AS all_n, sum(c) OVER whole AS all_c, min(value) OVER whole AS lowest
        FROM sides
        WINDOW whole AS (PARTITION BY class_name, feature, missing_left),
            earlier AS (
                PARTITION BY class_name, feature, missing_left
                ORDER BY (value IS NULL) != missing_left, value
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )
    )
    SELECT class_name, feature, value AS threshold, missing_left,
        {_split_score("left_n", "left_c")} + {_split_score("all_n - left_n", "all_c - left_c")}
            - {_split_score("all_n", "all_c")} AS gain
    FROM cuts WHERE value > lowest AND left_n >= 3 AND all_n - left_n >= 3
    QUALIFY row_number() OVER (
        PARTITION BY class_name, feature ORDER BY gain DESC, value, missing_left
    ) = 1"""
