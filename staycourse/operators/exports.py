"""Parse and profile the training export: semicolon-delimited files loaded as one row per line.

Each row has ``file_id``, ``line_no`` and ``line``. After ``standardize_layout``, every line can be
parsed independently, so one large file parallelizes as well as many small ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from staycourse.columns import HEADERS, RAW_COLUMNS
from staycourse.functions import cells
from staycourse.functions.sql import first_matching_case, literal
from staycourse.operators.reshape import attach_names_by_position
from staycourse.operators.uploads import file_headers, join_by_file
from staycourse.storage import checkpoint_rows

LINE_KEY = ("file_id", "line_no")
EXPORT_HEADERS = tuple(HEADERS[name] for name in (*RAW_COLUMNS, "target"))

# Maximum number of columns listed in each of the profile's 'missing' and 'column' sections.
MAX_LISTED_COLUMNS = 10

_COLUMN_COUNT = len(EXPORT_HEADERS)
_TARGET_INDEX = len(RAW_COLUMNS)
_DELIMITER = literal(";")
_HAS_UNCLOSED_QUOTE = cells.has_unclosed_quote("line")
_HAS_EXTRA_FIELDS = f"({cells.field_count('line', _DELIMITER)} > {_COLUMN_COUNT})"
_MALFORMED_REASON = first_matching_case(
    {"open_quote": _HAS_UNCLOSED_QUOTE, "long_line": _HAS_EXTRA_FIELDS}
)

# As in DataFrame libraries without nullable integers, a missing value makes an integer column
# 'float'.
_COLUMN_TYPE = first_matching_case(
    {"text": "text_cells > 0", "integer": "integer_cells = cells", "float": "cells > 0"}
)


def _lineage_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify a line's source."""
    return [name for name in lines.columns if name != "line"]


def _with_fields(lines: DataFrame) -> DataFrame:
    """Filter to data lines and split them into unquoted ``fields``."""
    return (
        lines.filter(cells.IS_DATA_LINE)
        .selectExpr("*", f"{cells.strip_line_ending('line')} AS text")
        .selectExpr("*", f"{cells.split_fields('text', _DELIMITER)} AS fields")
    )


def _detect_layouts(lines: DataFrame) -> DataFrame:
    """Detect each file's ``delimiter``, normalized ``headers`` and ``column_count``."""
    layouts = file_headers(lines.withColumnRenamed("file_id", "upload_id"))
    return layouts.withColumnRenamed("upload_id", "file_id")


def standardize_layout(lines: DataFrame) -> DataFrame:
    """Rewrite lines to the standard column order and delimiter where their file differs.

    Columns are matched by name, and extra columns are dropped. Raises ``ValueError`` if a file has
    missing or duplicate columns.
    """
    expected = literal(EXPORT_HEADERS)
    is_valid = f"size(array_except({expected}, headers)) = 0 AND array_distinct(headers) = headers"
    layouts = _detect_layouts(lines).withColumn(
        "is_standard", expr(f"headers = {expected} AND delimiter = {_DELIMITER}")
    )
    nonstandard_count, invalid_count, example = layouts.selectExpr(
        "count_if(NOT is_standard)",
        f"count_if(NOT ({is_valid}))",
        f"min(struct(file_id, headers)) FILTER (WHERE NOT ({is_valid}))",
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} export file(s) lack or repeat a column; file {example.file_id} has "
            f"{example.headers}"
        )
    if not nonstandard_count:
        return lines
    positions = f"transform({expected}, name -> int(array_position(headers, name) - 1)) AS places"
    layouts = checkpoint_rows(layouts.selectExpr("* EXCEPT (headers)", positions))
    joined = join_by_file(lines, layouts, "file_id")
    tokenized = joined.withColumn(
        "text", expr(cells.strip_line_ending("line"))
    ).withColumn("fields", expr(cells.split_fields("text", "delimiter")))
    # Keep fields beyond the header's length so that the line is still flagged as malformed.
    extra = "slice(fields, column_count + 1, size(fields))"
    rewritten = cells.to_csv_line(
        f"concat({cells.fields_at('fields', 'places')}, {extra})", ";"
    )
    line = f"""CASE
        WHEN is_standard OR NOT ({cells.HAS_TEXT}) OR {_HAS_UNCLOSED_QUOTE} THEN line
        WHEN {cells.IS_HEADER_LINE} THEN {literal(";".join(EXPORT_HEADERS))}
        ELSE {rewritten}
    END"""
    return tokenized.selectExpr(*_lineage_columns(lines), f"{line} AS line")


def parse_lines(lines: DataFrame, null_values: Sequence[str]) -> DataFrame:
    """Parse each data line into a raw record with a target.

    Lines that fail to parse keep their original text and get a ``reason`` of 'open_quote',
    'long_line' or 'bad_number'.
    """
    numbers = cells.parse_numbers(f"slice(fields, 1, {_TARGET_INDEX})", null_values)
    reason = first_matching_case(
        {
            "open_quote": _HAS_UNCLOSED_QUOTE,
            "long_line": f"size(fields) > {_COLUMN_COUNT}",
            "bad_number": cells.has_invalid_number("numbers"),
        }
    )
    return (
        _with_fields(lines)
        .selectExpr("*", f"{numbers} AS numbers")
        .selectExpr(
            *_lineage_columns(lines),
            *(
                f"get(numbers, {position}) AS {name}"
                for position, name in enumerate(RAW_COLUMNS)
            ),
            f"{cells.null_if_missing(f'get(fields, {_TARGET_INDEX})', null_values)} AS target",
            f"{reason} AS reason",
            f"if({reason} IS NULL, NULL, line) AS line",
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that have an unclosed quote or more fields than the header."""
    validated = lines.filter(cells.IS_DATA_LINE).withColumn(
        "reason", expr(_MALFORMED_REASON)
    )
    return validated.filter("reason IS NOT NULL").select(
        *_lineage_columns(lines), "reason", "line"
    )


def preview_rows(lines: DataFrame, count: int, null_values: Sequence[str]) -> DataFrame:
    """Return the first ``count`` well-formed data lines, with their cells as strings."""
    well_formed = lines.filter(f"{cells.IS_DATA_LINE} AND {_MALFORMED_REASON} IS NULL")
    return _with_fields(well_formed.orderBy(*LINE_KEY).limit(count)).selectExpr(
        *LINE_KEY,
        *(
            f"{cells.null_if_missing(f'get(fields, {position})', null_values)} AS {name}"
            for position, name in enumerate((*RAW_COLUMNS, "target"))
        ),
    )


def _explode_cells(lines: DataFrame, null_values: Sequence[str]) -> DataFrame:
    """Explode well-formed data lines into one row per cell, with its inferred type in ``kind``."""
    exploded = _with_fields(lines.filter(f"NOT {_HAS_UNCLOSED_QUOTE}")).selectExpr(
        "file_id",
        f"posexplode({cells.pad_fields('fields', _COLUMN_COUNT)}) AS (position, cell)",
    )
    return exploded.selectExpr(
        "*", f"{cells.infer_cell_type('cell', null_values)} AS kind"
    )


def _cell_type_counts() -> list[Column]:
    cell_types = ("integer", "missing", "text")
    return [
        F.count("*").alias("cells"),
        *(expr(f"count_if(kind = '{kind}') AS {kind}_cells") for kind in cell_types),
    ]


def infer_column_types(lines: DataFrame, null_values: Sequence[str]) -> DataFrame:
    """Count missing and non-numeric cells and infer the type of each column in each file."""
    headers = _detect_layouts(lines).selectExpr(
        "file_id", "posexplode_outer(headers) AS (position, header)"
    )
    counts = (
        _explode_cells(lines, null_values)
        .groupBy("file_id", "position")
        .agg(*_cell_type_counts())
    )
    return headers.join(counts, ["file_id", "position"], "left").selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "header",
        "coalesce(missing_cells, 0) AS missing_cells",
        "coalesce(text_cells, 0) AS text_cells",
        f"{_COLUMN_TYPE} AS inferred_type",
    )


def profile_cells(lines: DataFrame, null_values: Sequence[str]) -> DataFrame:
    """Count cells by type for each column across all files, grouping Target by ``label``."""
    label = expr(
        f"if(position = {_TARGET_INDEX} AND kind != 'missing', cell, NULL) AS label"
    )
    return (
        _explode_cells(lines, null_values)
        .groupBy("position", label)
        .agg(*_cell_type_counts())
    )


def build_profile_report(cell_counts: DataFrame) -> DataFrame:
    """Summarize the output of ``profile_cells`` as rows of ``section``, ``item`` and value ``n``."""
    totals = cell_counts.groupBy("position").agg(
        *(
            F.sum(name).alias(name)
            for name in cell_counts.columns
            if name.endswith("cells")
        )
    )
    typed = totals.withColumn("type", expr(_COLUMN_TYPE))
    columns = checkpoint_rows(
        attach_names_by_position(typed, EXPORT_HEADERS, "header").fillna(0)
    )
    most_missing = columns.orderBy(desc("missing_cells"), "position").limit(
        MAX_LISTED_COLUMNS
    )
    first_columns = columns.filter(f"position < {MAX_LISTED_COLUMNS}")
    sections = {
        "shape": columns.filter("position = 0").selectExpr(
            f"stack(2, 'rows', cells, 'columns', {literal(_COLUMN_COUNT)})"
        ),
        "target": cell_counts.filter("label IS NOT NULL").select("label", "cells"),
        "missing": most_missing.select("header", "missing_cells"),
        "column": first_columns.selectExpr("header", "position + 1"),
        "type": columns.filter("type IS NOT NULL").groupBy("type").count(),
    }
    tables = (items.select(lit(name), "*") for name, items in sections.items())
    return reduce(DataFrame.union, tables).toDF("section", "item", "n")
