"""DuckDB reference queries for the export jobs."""

from staycourse.columns import RAW_COLUMNS
from staycourse.plans.shared_sql import (
    DATA_LINE,
    FEATURE_EXPRS,
    INBOX_RECORDS,
    RAW_HEADER_LIST,
    SCORABLE,
    TRAINABLE,
    parse_cells,
    format_each,
    parse_headers,
    is_number,
)

_WELL_FORMED_LINES = f"""
    SELECT * FROM (SELECT *, {parse_cells("';'")} AS cells FROM export_lines WHERE {DATA_LINE})
    WHERE len(cells) <= 37"""

_CELLS = f"""
    SELECT file_id, column_no, cells[column_no] AS cell
    FROM (SELECT *, unnest(range(1, 38)) AS column_no FROM ({_WELL_FORMED_LINES}))"""

_CELL_COUNTS = f"""count(*) - count(cell) AS missing_cells,
    count(*) FILTER (NOT {is_number("cell")}) AS text_cells,
    CASE
        WHEN text_cells > 0 THEN 'text'
        WHEN bool_or(cell IS NULL OR regexp_matches(cell, '[.eE]')) THEN 'float'
        ELSE 'integer'
    END AS inferred_type"""

PARSED_LINES = f"""
    SELECT file_id, line_no, {format_each("try_cast(cells[{number}] AS DOUBLE) AS {name}", RAW_COLUMNS)},
        cells[37] AS target
    FROM ({_WELL_FORMED_LINES})
    WHERE len(list_filter(cells[1:36], lambda cell: NOT {is_number("cell")})) = 0"""

COLUMN_TYPES_BY_FILE = f"""
    WITH files AS (
        SELECT file_id, {parse_headers("';'")} AS headers FROM export_lines WHERE line_no = 1
    ),
    named AS (
        SELECT file_id, generate_subscripts(headers, 1) AS column_no, unnest(headers) AS header
        FROM files
    ),
    counts AS (SELECT file_id, column_no, {_CELL_COUNTS} FROM ({_CELLS}) GROUP BY 1, 2)
    SELECT file_id, column_no::INT AS column_no, header,
        coalesce(missing_cells, 0) AS missing_cells,
        coalesce(text_cells, 0) AS text_cells, inferred_type
    FROM named LEFT JOIN counts USING (file_id, column_no)"""

EXPORT_PROFILE = f"""
    WITH cells AS ({_CELLS}),
    named AS (
        SELECT unnest(range(1, 38)) AS column_no, unnest({RAW_HEADER_LIST} || ['Target']) AS header
    ),
    counts AS (SELECT column_no, {_CELL_COUNTS} FROM cells GROUP BY 1)
    SELECT 'shape' AS section, 'rows' AS item, count(*) AS n FROM cells WHERE column_no = 1
    UNION ALL SELECT 'shape', 'columns', count(*) FROM named
    UNION ALL SELECT 'target', cell, count(*) FROM cells
        WHERE column_no = 37 AND cell IS NOT NULL GROUP BY cell
    UNION ALL (
        SELECT 'missing', header, coalesce(missing_cells, 0) AS gaps
        FROM named LEFT JOIN counts USING (column_no) ORDER BY gaps DESC, column_no LIMIT 10
    )
    UNION ALL SELECT 'column', header, column_no FROM named WHERE column_no <= 10
    UNION ALL SELECT 'type', inferred_type, count(*) FROM counts GROUP BY inferred_type"""

MODEL_TABLE = f"""
    SELECT file_id, line_no, {FEATURE_EXPRS},
        CASE WHEN target IS NOT NULL THEN dense_rank() OVER (ORDER BY target NULLS LAST) - 1
        END::INT AS target_code
    FROM ({PARSED_LINES}) WHERE {SCORABLE}"""

MERGED_RECORDS = f"""{INBOX_RECORDS},
    by_name AS (
        SELECT inbox_id, record_no, cells[list_position(headers, 'Target')] AS target,
            list_transform({RAW_HEADER_LIST}, lambda h: cells[list_position(headers, h)]) AS raw
        FROM inbox_records
        WHERE list_has_all(headers, {RAW_HEADER_LIST}) AND len(cells) <= len(headers)
    ),
    typed AS (
        SELECT *, {format_each("try_cast(raw[{number}] AS DOUBLE) AS {name}", RAW_COLUMNS)}
        FROM by_name WHERE len(list_filter(raw, lambda c: NOT {is_number("c")})) = 0
    )
    SELECT inbox_id, record_no, {FEATURE_EXPRS},
        (list_position(['Dropout', 'Enrolled', 'Graduate'], target) - 1)::INT AS target_code
    FROM typed WHERE {TRAINABLE}"""
