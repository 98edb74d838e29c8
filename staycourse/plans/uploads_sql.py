"""DuckDB reference queries for the upload jobs."""

from staycourse.columns import FEATURES, HEADERS, RAW_COLUMNS
from staycourse.plans.shared_sql import (
    DATA_LINE,
    FEATURE_EXPRS,
    HEADER_TEXT,
    LINE_TEXT,
    PROBABILITIES,
    RAW_HEADER_LIST,
    parse_cells,
    format_each,
    split_fields,
    parse_headers,
    is_number,
    scoring_cte,
    string_list_literal,
)

_FILES_CTE = f"""
    WITH candidates AS (
        SELECT *, unnest([',', ';', chr(9), '|']) AS mark, unnest(range(4)) AS precedence,
            unnest(['comma', 'semicolon', 'tab', 'pipe']) AS delimiter
        FROM upload_lines WHERE line_no = 1
    ),
    files AS (
        SELECT upload_id, mark, delimiter, {parse_headers("mark")} AS headers, len(headers) AS width
        FROM candidates
        QUALIFY row_number() OVER (
            PARTITION BY upload_id ORDER BY len({split_fields(HEADER_TEXT, "mark")}) DESC, precedence
        ) = 1
    ),
    file_columns AS (
        SELECT upload_id, generate_subscripts(headers, 1)::INT AS column_no,
            unnest(headers) AS header
        FROM files
    ),
    data_lines AS (
        SELECT upload_id, line_no, width, {parse_cells("mark")} AS cells
        FROM upload_lines JOIN files USING (upload_id) WHERE {DATA_LINE}
    ),
    file_cells AS (
        SELECT upload_id, line_no, column_no, header, cells[column_no] AS cell
        FROM data_lines JOIN file_columns USING (upload_id) WHERE len(cells) <= width
    ),
    needs AS (
        SELECT upload_id, file_kind, unnest(range(1, 37))::INT AS required_no, unnest(
            CASE file_kind
                WHEN 'raw' THEN {RAW_HEADER_LIST}
                ELSE {string_list_literal(HEADERS[name] for name in FEATURES)}
            END
        ) AS header
        FROM uploads
    ),
    lacking AS (SELECT * FROM needs ANTI JOIN file_columns USING (upload_id, header)),
    needed_cells AS (SELECT * FROM file_cells JOIN needs USING (upload_id, header)),
    faults(upload_id, precedence, status, line_no) AS (
        SELECT upload_id, 1, 'no_rows', NULL::BIGINT FROM uploads
            ANTI JOIN data_lines USING (upload_id)
        UNION SELECT upload_id, 2, 'duplicate_column', NULL FROM file_columns
            GROUP BY upload_id, header HAVING count(*) > 1
        UNION SELECT upload_id, 3, 'missing_column', NULL FROM lacking
        UNION SELECT upload_id, 4, 'long_line', line_no FROM data_lines WHERE len(cells) > width
        UNION SELECT upload_id, 5, 'bad_number', line_no FROM needed_cells
            WHERE NOT {is_number("cell")}
        UNION SELECT upload_id, 6, 'missing_flag', line_no FROM needed_cells
            WHERE file_kind = 'raw' AND cell IS NULL
                AND header IN ('Debtor', 'Tuition fees up to date', 'Scholarship holder')
        UNION SELECT upload_id, 7, 'accepted', NULL FROM uploads
    ),
    statuses AS (
        SELECT upload_id, status, count(line_no) AS bad_lines, min(line_no) AS first_bad_line
        FROM faults GROUP BY upload_id, status, precedence
        QUALIFY precedence = min(precedence) OVER (PARTITION BY upload_id)
    )"""

LAYOUTS = f"""{_FILES_CTE}
    SELECT upload_id, delimiter, coalesce(files.width, 0)::INT AS column_count,
        count(line_no) AS data_lines,
        count(*) FILTER (len(cells) > files.width) AS long_lines,
        count(*) FILTER (len(cells) < files.width) AS short_lines
    FROM uploads LEFT JOIN files USING (upload_id) LEFT JOIN data_lines USING (upload_id)
    GROUP BY ALL"""

NORMALIZED_HEADERS = f"""{_FILES_CTE}
    SELECT *,
        {string_list_literal(HEADERS)}[list_position({string_list_literal(HEADERS.values())}, header)] AS column_name,
        count(*) OVER (PARTITION BY upload_id, header) > 1 AS is_repeated
    FROM file_columns"""

CELLS = f"{_FILES_CTE} SELECT * FROM file_cells"

UPLOAD_PREVIEW = f"""
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no)::INT AS row_no,
        line_no, {LINE_TEXT} AS line
    FROM upload_lines WHERE {DATA_LINE} QUALIFY row_no <= 5"""

MISSING_COLUMNS = f"{_FILES_CTE} SELECT upload_id, required_no, header FROM lacking"

STATUSES = f"{_FILES_CTE} SELECT * FROM statuses"

ALIGNED_FEATURES = f"""{_FILES_CTE},
    accepted AS (
        SELECT upload_id, line_no, file_kind,
            list(try_cast(cell AS DOUBLE) ORDER BY required_no) AS numbers
        FROM needed_cells JOIN statuses USING (upload_id) WHERE status = 'accepted' GROUP BY ALL
    ),
    raw_rows AS (
        SELECT upload_id, line_no, {format_each("numbers[{number}] AS {name}", RAW_COLUMNS)}
        FROM accepted WHERE file_kind = 'raw'
    )
    SELECT upload_id, line_no, {FEATURE_EXPRS} FROM raw_rows
    UNION ALL
    SELECT upload_id, line_no, {format_each("numbers[{number}]", FEATURES)}
    FROM accepted WHERE file_kind = 'engineered'"""

LINE_PREDICTIONS = f"""{scoring_cte(ALIGNED_FEATURES)}
    SELECT upload_id, line_no, predicted_outcome, {PROBABILITIES},
        p_dropout >= coalesce(risk_threshold, 0.6) AS risk_flag
    FROM scored JOIN uploads USING (upload_id)"""

OUTCOME_SUMMARY = f"""
    SELECT upload_id, predicted_outcome, count(*) AS row_count,
        count(*) FILTER (risk_flag) AS flagged_count,
        row_number() OVER (
            PARTITION BY upload_id ORDER BY count(*) DESC, predicted_outcome
        )::INT AS rank_no
    FROM ({LINE_PREDICTIONS}) GROUP BY upload_id, predicted_outcome"""
