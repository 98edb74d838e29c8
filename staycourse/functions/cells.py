"""SQL expressions for parsing and formatting the lines, headers and cells of delimited text."""

import re
from collections.abc import Sequence

from staycourse.functions.sql import is_one_of, literal

# Supported delimiters, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

# Strings treated as missing values by default.
NA_VALUES = ("", "NA", "N/A", "NaN", "NULL")

# The defaults plus other NA markers written by spreadsheet and statistics software.
ALL_NA_VALUES = (
    *NA_VALUES,
    *("n/a", "nan", "-NaN", "-nan", "null", "None", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

BOM = "\ufeff"

# Unicode whitespace, listed explicitly so that Python and Java regexes match the same characters.
_WHITESPACE_PATTERN = (
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMERIC_CHARS_PATTERN = r"\A[-+.0-9 ]*+\z"
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'

IS_HEADER_LINE = "line_no = 1"
HAS_TEXT = r"line != '' AND line != '\r'"
IS_DATA_LINE = f"line_no != 1 AND {HAS_TEXT}"


def normalize_name(name: str) -> str:
    """Remove BOMs and normalize whitespace; the Python equivalent of ``normalize_header``."""
    return re.sub(_WHITESPACE_PATTERN, " ", name.replace(BOM, "")).strip(" ")


def normalize_header(field: str) -> str:
    """Remove BOMs from a header, collapse whitespace to single spaces and trim it."""
    return f"trim(regexp_replace(replace({field}, '{BOM}', ''), {literal(_WHITESPACE_PATTERN)}, ' '))"


def strip_line_ending(line: str) -> str:
    """A line less the carriage return that ends it, if any."""
    return rf"if(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"


def clean_header_line(line: str) -> str:
    """A file's first line less the BOM that opens it and the carriage return that ends it."""
    pattern = literal(rf"\A{BOM}|\r\z")
    return f"regexp_replace({line}, {pattern}, '')"


def has_unclosed_quote(line: str) -> str:
    """Check whether a line contains an odd number of double quotes."""
    return (
        f"""((octet_length({line}) - octet_length(replace({line}, '"', ''))) % 2 = 1)"""
    )


def field_count(line: str, delimiter: str) -> str:
    """Count the fields in a line. This is much cheaper than splitting it."""
    without_quoted = f"regexp_replace({line}, {literal(_QUOTED_FIELD_PATTERN)}, '')"
    stripped = f"""if(contains({line}, '"'), {without_quoted}, {line})"""
    return f"(octet_length({stripped}) - octet_length(replace({stripped}, {delimiter}, '')) + 1)"


def detect_delimiter(header: str) -> str:
    """Return the delimiter that occurs most often outside quotes."""
    return f"""array_min(transform(
        {literal(DELIMITERS.values())},
        (mark, place) -> struct(-{field_count(header, "mark")}, place, mark AS mark)
    )).mark"""


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into unquoted fields. Only lines with quotes use the slower regex extraction."""
    escaped = rf"concat('\\', {delimiter})"
    pattern = f"concat('({_QUOTED_FIELD_PATTERN}|[^', {escaped}, ']*+)', {escaped})"
    return f"""if(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat({line}, {delimiter}), {pattern}, 1),
            field -> if(
                field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field
            )
        ),
        split({line}, {escaped})
    )"""


def split_headers(line: str, delimiter: str) -> str:
    """Split a header line into normalized column names."""
    return f"transform({split_fields(line, delimiter)}, name -> {normalize_header('name')})"


def fields_at(fields: str, indices: str) -> str:
    """Select fields by zero-based index, returning null for out-of-range indices."""
    # Bind the fields in an outer lambda, or Spark may inline the split and repeat it per index.
    return f"transform(array({fields}), own -> transform({indices}, place -> get(own, place)))[0]"


def pad_fields(fields: str, width: str | int) -> str:
    """Pad fields with nulls to the header width; return null if there are too many fields."""
    padding = f"array_repeat(string(NULL), {width} - size({fields}))"
    return f"""CASE
        WHEN size({fields}) = {width} THEN {fields}
        WHEN size({fields}) < {width} THEN concat({fields}, {padding})
    END"""


def is_missing(cell: str, na_values: Sequence[str] = NA_VALUES) -> str:
    """Check whether a cell is null or matches one of ``na_values``."""
    return f"({cell} IS NULL OR {is_one_of(cell, na_values)})"


def null_if_missing(cell: str, na_values: Sequence[str] = NA_VALUES) -> str:
    """Return the cell value, or null if it is missing."""
    return f"if({is_missing(cell, na_values)}, NULL, {cell})"


def parse_numbers(cells: str, na_values: Sequence[str] = NA_VALUES) -> str:
    """Parse an array of cells as doubles, with null for missing values and NaN for invalid ones.

    Spark's cast also accepts ``Infinity``, ``1d`` and ``0x1p3``, so a plain cast is used only for
    rows with no such characters and no missing values. Other rows are validated cell by cell.
    """
    cast = f"try_cast({cells} AS array<double>)"
    return f"""if(
        NOT {has_invalid_number(cast)} AND concat_ws('', {cells}) RLIKE {literal(_NUMERIC_CHARS_PATTERN)},
        {cast},
        transform({cells}, cell -> CASE
            WHEN cell RLIKE {literal(_NUMBER_PATTERN)} THEN double(cell)
            WHEN NOT {is_missing("cell", na_values)} THEN double('NaN')
        END)
    )"""


def has_invalid_number(numbers: str) -> str:
    """Check ``parse_numbers`` output for invalid cells; null if it has nulls but no NaN."""
    return f"array_contains({numbers}, double('NaN'))"


def infer_cell_type(cell: str, na_values: Sequence[str] = NA_VALUES) -> str:
    """Infer a cell's type: 'integer', 'float', 'missing' or 'text'."""
    return f"""CASE
        WHEN {cell} RLIKE {literal(_INTEGER_PATTERN)} THEN 'integer'
        WHEN {cell} RLIKE {literal(_NUMBER_PATTERN)} THEN 'float'
        WHEN {is_missing(cell, na_values)} THEN 'missing'
        ELSE 'text'
    END"""


def to_csv_line(fields: str, delimiter: str = ",") -> str:
    """Format a string array as a CSV record, quoting as needed; nulls become empty fields."""
    needs_quotes = " OR ".join(
        f"contains(field, {literal(char)})" for char in f'{delimiter}"\r\n'
    )
    quoted_field = """concat('"', replace(field, '"', '""'), '"')"""
    escaped_fields = (
        f"transform({fields}, field -> if({needs_quotes}, {quoted_field}, field))"
    )
    return f"array_join({escaped_fields}, {literal(delimiter)}, '')"


def boolean_text(flag: str) -> str:
    """Format a boolean as 'True' or 'False' for prediction files."""
    return f"CASE WHEN {flag} THEN 'True' WHEN NOT {flag} THEN 'False' END"
