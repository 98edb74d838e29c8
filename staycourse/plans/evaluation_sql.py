"""DuckDB reference queries for the evaluation jobs."""

from staycourse.plans.shared_sql import STUDENT_FEATURES, safe_divide, scoring_cte

OUTCOME_PAIRS = """
    SELECT true_outcome, pairs.predicted_outcome, count(id) AS row_count
    FROM (
        SELECT class_name AS true_outcome,
            unnest(['Dropout', 'Enrolled', 'Graduate']) AS predicted_outcome
        FROM model_classes
    ) AS pairs
    LEFT JOIN scored ON target = true_outcome AND scored.predicted_outcome = pairs.predicted_outcome
    GROUP BY ALL"""

_SCORED = scoring_cte(STUDENT_FEATURES)

_PER_CLASS_METRICS = f"""count(*) FILTER (target = class_name) AS support,
        count(*) FILTER (predicted_outcome = class_name) AS predicted_count,
        count(*) FILTER (target = class_name AND predicted_outcome = class_name) AS hits,
        {safe_divide("hits", "predicted_count")} AS precision_score,
        {safe_divide("hits", "support")} AS recall_score,
        {safe_divide("2 * hits", "support + predicted_count")} AS f1_score
    FROM (SELECT *, unnest(['Dropout', 'Enrolled', 'Graduate']) AS class_name FROM scored)"""

CONFUSION_MATRIX = f"{_SCORED} {OUTCOME_PAIRS}"

CLASS_SCORES = f"""{_SCORED}
    SELECT * EXCLUDE (hits) FROM (SELECT class_name, {_PER_CLASS_METRICS} GROUP BY class_name)"""

AVERAGED_SCORES = f"""{_SCORED},
    weighed AS (
        SELECT *, unnest(['macro', 'weighted']) AS averaging, unnest([1, support]) AS weight
        FROM (SELECT class_name, {_PER_CLASS_METRICS} GROUP BY class_name)
    )
    SELECT averaging, weighted_avg(precision_score, weight) AS precision_score,
        weighted_avg(recall_score, weight) AS recall_score,
        weighted_avg(f1_score, weight) AS f1_score,
        sum(hits) / sum(support) AS accuracy, sum(support)::BIGINT AS support
    FROM weighed GROUP BY averaging"""

SCORES_BY_COURSE = f"""{_SCORED}
    SELECT course, sum(support)::BIGINT AS support, sum(hits) / sum(support) AS accuracy,
        avg(f1_score) FILTER (support > 0 OR predicted_count > 0) AS macro_f1,
        max(precision_score) FILTER (class_name = 'Dropout') AS dropout_precision,
        max(recall_score) FILTER (class_name = 'Dropout') AS dropout_recall
    FROM (SELECT course, class_name, {_PER_CLASS_METRICS} GROUP BY course, class_name) GROUP BY course"""

THRESHOLD_SWEEP = f"""{_SCORED},
    trials AS (SELECT p_dropout, target, unnest(range(101))::INT AS threshold_pct FROM scored)
    SELECT threshold_pct, count(*) FILTER (p_dropout >= threshold_pct / 100) AS flagged_count,
        count(*) FILTER (p_dropout >= threshold_pct / 100 AND target = 'Dropout') AS caught_count,
        {safe_divide("caught_count", "flagged_count")} AS precision_score,
        {safe_divide("caught_count", "count(*) FILTER (target = 'Dropout')")} AS recall_score
    FROM trials GROUP BY threshold_pct"""

LEARNING_CURVE = f"""{_SCORED},
    steps AS (
        SELECT id, class_code, round_no, leaf_value FROM reached
        UNION ALL SELECT id, class_code, 0, 0 FROM class_margins
    ),
    staged AS (
        SELECT id, round_no, class_code, class_name = target AS is_true,
            intercept + sum(leaf_value) OVER (PARTITION BY id, class_code ORDER BY round_no)
                AS margin
        FROM steps JOIN model_classes USING (class_code) JOIN model_input USING (id)
    ),
    losses AS (
        SELECT round_no, ln(sum(exp(margin))) - max(margin) FILTER (is_true) AS loss,
            arg_max(is_true, (margin, -class_code)) AS is_right
        FROM staged GROUP BY id, round_no
    )
    SELECT round_no, avg(loss) AS log_loss, avg(is_right::INT) AS accuracy FROM losses GROUP BY 1"""
