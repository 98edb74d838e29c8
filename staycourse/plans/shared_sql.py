"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

They deliberately use different algorithms from the jobs: trees are traversed with a recursive join,
Shapley values are summed over coalitions, and fields are split without a regex.
"""

from collections.abc import Iterable

from staycourse.columns import (
    FEATURES,
    FLAG_COLUMNS,
    GRADE_COLUMNS,
    HEADERS,
    RATE_COLUMNS,
    RAW_COLUMNS,
)
from staycourse.functions.cells import ALL_NA_VALUES


def string_list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return (
        "[" + ", ".join("'" + value.replace("'", "''") + "'" for value in values) + "]"
    )


def format_each(template: str, names: Iterable[str]) -> str:
    """Format the template with each ``{name}`` and its 1-based ``{number}``, joined by commas."""
    return ", ".join(
        template.format(name=name, number=i) for i, name in enumerate(names, 1)
    )


def nan_to_null(column: str) -> str:
    """Build an expression that replaces NaN with null.

    Compares as text because Parquet statistics omit NaN, so DuckDB may optimise away ``isnan``.
    """
    return f"if(contains({column}::VARCHAR, 'nan'), NULL, {column})"


def unpivot_columns(columns: Iterable[str], sql_type: str = "DOUBLE") -> str:
    """Build select expressions that unpivot columns to rows of name, position and value or null."""
    values = ", ".join(f"{nan_to_null(column)}::{sql_type}" for column in columns)
    return f"""unnest({string_list_literal(columns)}) AS feature,
        unnest([{format_each("{number}", columns)}]) AS feature_no, unnest([{values}]) AS value"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is 0."""
    return (
        f"CASE WHEN {denominator} = 0 THEN 0 ELSE ({numerator}) / ({denominator}) END"
    )


def _unit_ratio(units: str, enrolled: str) -> str:
    ratio = f"{units} / coalesce(nullif({enrolled}, 0), 1)"
    return f"CASE WHEN {units} + {enrolled} IS NOT NULL THEN least(greatest({ratio}, 0), 1) END"


_FORMULAS = {
    **{name: nan_to_null(name) for name in GRADE_COLUMNS + RATE_COLUMNS},
    **{name: f"trunc({name})" for name in FLAG_COLUMNS},
    "approval_ratio_1st": _unit_ratio("s1_approved", "s1_enrolled"),
    "approval_ratio_2nd": _unit_ratio("s2_approved", "s2_enrolled"),
    "approval_trend": "s2_approved - s1_approved",
    "enrollment_trend": "s2_enrolled - s1_enrolled",
    "evaluation_ratio_1st": _unit_ratio("s1_evaluations", "s1_enrolled"),
    "evaluation_ratio_2nd": _unit_ratio("s2_evaluations", "s2_enrolled"),
}

FEATURE_EXPRS = ", ".join(f"{_FORMULAS.get(name, name)} AS {name}" for name in FEATURES)
SCORABLE = "debtor IS NOT NULL AND tuition_paid IS NOT NULL AND scholarship IS NOT NULL"
TRAINABLE = f"{SCORABLE} AND target IN ('Dropout', 'Enrolled', 'Graduate')"
PROBABILITIES = "p_dropout, p_enrolled, p_graduate"

STUDENT_FEATURES = (
    f"SELECT record_id, {FEATURE_EXPRS}, target FROM students WHERE {TRAINABLE}"
)
REPORT_FEATURES = f"""
    SELECT DISTINCT ON (row_id) row_id, student_no, recorded_at, received_at, {FEATURE_EXPRS}, target
    FROM roster_rows WHERE {SCORABLE}"""

OUTCOME_COUNTS = """count(*) AS row_count,
    count(*) FILTER (predicted_outcome = 'Dropout') AS as_dropout,
    count(*) FILTER (predicted_outcome = 'Enrolled') AS as_enrolled,
    count(*) FILTER (predicted_outcome = 'Graduate') AS as_graduate,
    count(*) FILTER (risk_flag) AS flagged_count"""

RAW_HEADER_LIST = string_list_literal(HEADERS[name] for name in RAW_COLUMNS)
LINE_TEXT = r"regexp_replace(line, '\r$', '')"
HEADER_TEXT = rf"regexp_replace({LINE_TEXT}, '^\x{{FEFF}}', '')"
DATA_LINE = f"line_no > 1 AND {LINE_TEXT} != ''"


def split_fields(text: str, delimiter: str) -> str:
    """Build an expression that splits a line into fields and unquotes them.

    After splitting on quotes, only odd-numbered segments are unquoted and can hold delimiters.
    """
    marked_segments = f"""list_transform(
        string_split({text}, '"'),
        lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, {delimiter}, chr(31)) ELSE part END
    )"""
    return f"""list_transform(
        string_split(array_to_string({marked_segments}, '"'), chr(31)),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    )"""


def parse_headers(delimiter: str) -> str:
    """Build an expression that parses a header line into normalised headers."""
    cleaned = r"regexp_replace(replace(h, chr(65279), ''), '[\pZ\t-\r\x85]+', ' ', 'g')"
    return f"list_transform({split_fields(HEADER_TEXT, delimiter)}, lambda h: trim({cleaned}, ' '))"


def parse_cells(delimiter: str) -> str:
    """Build an expression that parses a data line into cells, with null for missing values."""
    value_or_null = "CASE WHEN c NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN c END"
    return f"list_transform({split_fields(LINE_TEXT, delimiter)}, lambda c: {value_or_null})"


def is_number(cell: str) -> str:
    """Build a predicate that checks whether a cell is numeric; null if the cell is null."""
    return rf"regexp_full_match(trim({cell}, ' '), '[-+]?(\d+|\d+\.\d*|\.\d+)([eE][-+]?\d+)?')"


# CTEs ending in ``inbox_records``: data records parsed from whole-file contents, each with its
# ``cells`` and its file's ``headers``. Skips truncated files and files with duplicate headers.
INBOX_RECORDS = rf"""
    WITH pieces AS (
        SELECT inbox_id, file_kind, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS piece
        FROM (SELECT *, string_split(content, chr(10)) AS lines FROM inbox_files)
        WHERE len(string_split(content, '"')) % 2 = 1
    ),
    sided AS (
        SELECT *, len(string_split(piece, '"')) - 1 AS quotes,
            (sum(quotes) OVER (PARTITION BY inbox_id ORDER BY line_no) - quotes) % 2 = 0 AS is_start
        FROM pieces
    ),
    joined AS (
        SELECT inbox_id, file_kind, first_line, string_agg(piece, chr(10) ORDER BY line_no) AS line
        FROM (
            SELECT *, max(line_no) FILTER (is_start) OVER (PARTITION BY inbox_id ORDER BY line_no)
                AS first_line
            FROM sided
        )
        GROUP BY ALL
    ),
    layouts AS (
        SELECT inbox_id, mark, {parse_headers("mark")} AS headers
        FROM (
            SELECT *, unnest([',', ';', chr(9), '|']) AS mark, unnest([1, 2, 3, 4]) AS precedence
            FROM joined WHERE first_line = 1
        )
        QUALIFY row_number() OVER (PARTITION BY inbox_id ORDER BY -len(headers), precedence) = 1
    ),
    inbox_records AS MATERIALIZED (
        SELECT inbox_id, file_kind, first_line AS line_no, headers,
            row_number() OVER (PARTITION BY inbox_id ORDER BY first_line) AS record_no,
            list_transform(
                {split_fields(LINE_TEXT, "mark")},
                lambda c: if(list_contains({string_list_literal(ALL_NA_VALUES)}, c), NULL, c)
            ) AS cells
        FROM joined JOIN layouts USING (inbox_id)
        WHERE first_line > 1 AND {LINE_TEXT} != '' AND list_unique(headers) = len(headers)
    )"""


def scoring_cte(input_query: str) -> str:
    """Build CTEs ending in ``scored``: the input query's rows with model predictions added."""
    return f"""
    WITH RECURSIVE model_input AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({input_query})),
    inputs AS MATERIALIZED (SELECT id, {unpivot_columns(FEATURES)} FROM model_input),
    roots AS (
        (SELECT node_id FROM model_splits UNION SELECT node_id FROM model_leaves)
        EXCEPT SELECT unnest([left_id, right_id]) FROM model_splits
    ),
    walk(id, node_id) AS (
        SELECT id, unnest((SELECT list(node_id) FROM roots)) FROM model_input
        UNION ALL
        SELECT id, if(coalesce(value < threshold, missing_left), left_id, right_id)
        FROM walk JOIN model_splits USING (node_id) JOIN inputs USING (id, feature)
    ),
    reached AS (SELECT * FROM walk JOIN model_leaves USING (node_id)),
    class_margins AS (
        SELECT id, class_code, class_name, intercept + sum(leaf_value) AS margin
        FROM reached JOIN model_classes USING (class_code)
        GROUP BY id, class_code, class_name, intercept
    ),
    class_odds AS (
        SELECT *, exp(margin) / sum(exp(margin)) OVER (PARTITION BY id) AS probability,
            row_number() OVER (PARTITION BY id ORDER BY margin DESC, class_code)::INT AS class_rank
        FROM class_margins
    ),
    predictions AS (
        SELECT id,
            max(margin) FILTER (class_code = 0) AS margin_dropout,
            max(margin) FILTER (class_code = 1) AS margin_enrolled,
            max(margin) FILTER (class_code = 2) AS margin_graduate,
            arg_min(class_code, class_rank) AS predicted_code,
            arg_min(class_name, class_rank) AS predicted_outcome,
            max(probability) FILTER (class_code = 0) AS p_dropout,
            max(probability) FILTER (class_code = 1) AS p_enrolled,
            max(probability) FILTER (class_code = 2) AS p_graduate
        FROM class_odds GROUP BY id
    ),
    scored AS (
        SELECT *, p_dropout >= 0.6::DOUBLE AS risk_flag FROM model_input JOIN predictions USING (id)
    )"""


def attribution_cte(input_query: str, class_filter: str = "true") -> str:
    """Extend ``scoring_cte`` with ``attributions`` for the ``class_odds`` rows matching the filter.

    Shapley values treat each leaf as a cooperative game among the features on its path. ``passed``
    is a bitmask of the features whose split conditions the row satisfies. A coalition's value is
    zero unless all its members' bits are set.
    """
    return f"""{scoring_cte(input_query)},
    asked AS (SELECT id, class_code, class_name FROM class_odds WHERE {class_filter}),
    covers AS (
        SELECT node_id, cover FROM model_splits UNION ALL SELECT node_id, cover FROM model_leaves
    ),
    edges AS (
        SELECT * EXCLUDE (node_id, cover), node_id AS parent_id, cover AS parent_cover,
            unnest([left_id, right_id]) AS node_id, unnest([true, false]) AS is_left
        FROM model_splits
    ),
    ancestry(leaf_id, node_id) AS (
        SELECT node_id, node_id FROM model_leaves
        UNION ALL SELECT leaf_id, parent_id FROM ancestry JOIN edges USING (node_id)
    ),
    players AS MATERIALIZED (
        SELECT leaf_id, class_code, feature, product(cover / parent_cover) AS cover_share,
            coalesce(max(threshold) FILTER (NOT is_left), '-inf') AS at_least,
            coalesce(min(threshold) FILTER (is_left), 'inf') AS below,
            bool_and(is_left = missing_left) AS takes_missing,
            1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY feature) - 1) AS flag,
            count(*) OVER (PARTITION BY leaf_id)::INT AS player_count
        FROM ancestry JOIN edges USING (node_id) JOIN covers USING (node_id)
        GROUP BY leaf_id, class_code, feature
    ),
    patterns AS MATERIALIZED (
        SELECT id, class_code, leaf_id,
            bit_or(flag * coalesce(value >= at_least AND value < below, takes_missing)::INT)
                AS passed
        FROM asked JOIN inputs USING (id) JOIN players USING (class_code, feature)
        GROUP BY ALL
    ),
    coalitions AS (
        SELECT *, unnest(range(passed + 1)) AS members
        FROM (SELECT DISTINCT leaf_id, passed FROM patterns)
    ),
    worths AS (
        SELECT leaf_id, passed, members, bit_count(members)::INT AS size,
            product(CASE WHEN members & flag = 0 THEN cover_share ELSE 1 END) AS worth
        FROM coalitions JOIN players USING (leaf_id) WHERE members & passed = members
        GROUP BY ALL
    ),
    payouts AS (
        SELECT leaf_id, passed, feature, sum(
            leaf_value * worth / factorial(player_count) * CASE
                WHEN members & flag = 0 THEN -factorial(size) * factorial(player_count - size - 1)
                ELSE factorial(size - 1) * factorial(player_count - size)
            END
        ) AS payout
        FROM worths JOIN players USING (leaf_id) JOIN model_leaves ON leaf_id = node_id
        GROUP BY ALL
    ),
    payout_sums AS (
        SELECT id, class_code, feature, sum(payout) AS payout
        FROM patterns JOIN payouts USING (leaf_id, passed) GROUP BY ALL
    ),
    attributions AS (
        SELECT id, class_code, class_name, feature, feature_no, value AS feature_value,
            {string_list_literal(HEADERS[name] for name in FEATURES)}[feature_no] AS feature_label,
            coalesce(payout, 0) AS attribution,
            row_number() OVER (
                PARTITION BY id, class_code ORDER BY abs(attribution) DESC, feature_no
            )::INT AS strength_rank
        FROM asked JOIN inputs USING (id) LEFT JOIN payout_sums USING (id, class_code, feature)
    )"""
