"""Parse, validate and score uploaded files, each of which has its own delimiter and column order.

``uploads`` has one row per file, with its ``file_kind`` and ``risk_threshold``. ``lines`` has
``upload_id``, ``line_no`` and ``line``. A file's layout is inferred once from its header and
joined to its lines, so no task needs to load a whole file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, row_number

from staycourse.columns import (
    FLAG_COLUMNS,
    HEADERS,
    PREDICTION_HEADERS,
    RAW_COLUMNS,
    RAW_HEADERS,
    RISK_THRESHOLD,
)
from staycourse.functions import cells
from staycourse.functions.cells import NA_VALUES
from staycourse.functions.classes import class_name
from staycourse.functions.features import derive_vector
from staycourse.functions.sql import (
    array_of,
    first_matching_case,
    is_one_of,
    literal,
    map_lookup,
)
from staycourse.model import STANDARD_FEATURES, Feature, Model
from staycourse.operators.lookup import join_lookup
from staycourse.operators.ordering import top_per_group
from staycourse.operators.scoring import with_predictions
from staycourse.storage import checkpoint_rows, materialize

UPLOAD_LINE_KEY = ("upload_id", "line_no")

# Line numbers are unique within a file, so no join key ever has more lines than this.
LINES_PER_SHARD = 100_000

# Line-level validation checks, in order of reporting priority.
_LINE_ERROR_CHECKS = {
    "open_quote": cells.has_unclosed_quote("line"),
    "long_line": "size(fields) > column_count",
    "bad_number": cells.has_invalid_number("numbers"),
    "missing_flag": "file_kind = 'raw' AND ({})".format(
        " OR ".join(
            f"get(numbers, {RAW_COLUMNS.index(name)}) IS NULL" for name in FLAG_COLUMNS
        )
    ),
}


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each non-empty file's ``delimiter``, normalised ``headers`` and ``column_count``."""
    return (
        lines.filter(cells.IS_HEADER_LINE)
        .selectExpr("upload_id", f"{cells.clean_header_line('line')} AS text")
        .selectExpr("*", f"{cells.detect_delimiter('text')} AS delimiter")
        .selectExpr("*", f"{cells.split_headers('text', 'delimiter')} AS headers")
        .selectExpr(
            "upload_id", "delimiter", "headers", "size(headers) AS column_count"
        )
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """Return the header, canonical column name and duplicate flag for each column of each file."""
    headers_df = file_headers(lines).selectExpr("*", "sort_array(headers) AS ordered")
    duplicates = "filter(ordered, (name, place) -> name = get(ordered, place - 1))"
    columns_df = headers_df.selectExpr(
        "upload_id", "headers", f"array_distinct({duplicates}) AS repeated"
    )
    header_to_column = {header: name for name, header in HEADERS.items()}
    return columns_df.selectExpr(
        "*", "posexplode_outer(headers) AS (position, header)"
    ).selectExpr(
        "upload_id",
        "position + 1 AS column_no",
        "header",
        f"{map_lookup(header_to_column, 'header')} AS column_name",
        "array_contains(repeated, header) AS is_repeated",
    )


def join_by_file(
    lines: DataFrame, files: DataFrame, key: str = "upload_id"
) -> DataFrame:
    """Join lines to a materialised table with one row per file, avoiding skew from large files."""
    return join_lookup(lines, files, key, f"line_no DIV {LINES_PER_SHARD}")


def _with_layout(lines: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Inner join data lines to their file's layout in the materialised ``layouts_df``."""
    return join_by_file(lines, layouts_df).filter(cells.IS_DATA_LINE)


def _with_fields(lines: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Join data lines to their layouts and split each line into unquoted ``fields``."""
    stripped_df = _with_layout(lines, layouts_df).withColumn(
        "line", expr(cells.strip_line_ending("line"))
    )
    return stripped_df.withColumn(
        "fields", expr(cells.split_fields("line", "delimiter"))
    )


def file_shapes(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's delimiter name, column count, and data, long and short line counts."""
    layouts_df = checkpoint_rows(file_headers(lines).drop("headers"))
    field_count = expr(cells.field_count("line", "delimiter"))
    field_counts_df = _with_layout(lines, layouts_df).withColumn("width", field_count)
    line_counts_df = field_counts_df.groupBy("upload_id").agg(
        F.count("*").alias("data_lines"),
        expr("count_if(width > column_count) AS long_lines"),
        expr("count_if(width < column_count) AS short_lines"),
    )
    delimiter_names = {delimiter: name for name, delimiter in cells.DELIMITERS.items()}
    shapes_df = uploads.select("upload_id").join(layouts_df, "upload_id", "left")
    named_df = shapes_df.withColumn(
        "delimiter", expr(map_lookup(delimiter_names, "delimiter"))
    )
    return named_df.join(line_counts_df, "upload_id", "left").fillna(0)


def file_cells(lines: DataFrame) -> DataFrame:
    """Return one row per data cell, null if missing. Lines with too many fields are skipped."""
    fields_df = _with_fields(lines, checkpoint_rows(file_headers(lines)))
    exploded_df = fields_df.selectExpr(
        *UPLOAD_LINE_KEY,
        "headers",
        f"posexplode({cells.pad_fields('fields', 'column_count')}) AS (position, cell)",
    )
    return exploded_df.selectExpr(
        *UPLOAD_LINE_KEY,
        "position + 1 AS column_no",
        "headers[position] AS header",
        f"{cells.null_if_missing('cell')} AS cell",
    )


def preview_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return each file's first ``count`` data lines, numbered by ``row_no``."""
    preview_df = top_per_group(
        lines.filter(cells.IS_DATA_LINE), ["upload_id"], ["line_no"], count, "row_no"
    )
    return preview_df.selectExpr(
        "upload_id", "row_no", "line_no", f"{cells.strip_line_ending('line')} AS line"
    )


def _required_headers(features: Sequence[Feature]) -> str:
    raw = literal(RAW_HEADERS.values())
    engineered = literal(feature.label for feature in features)
    return f"if(file_kind = 'raw', {raw}, {engineered})"


def match_layouts(
    uploads: DataFrame, lines: DataFrame, required_headers: str
) -> DataFrame:
    """Match each upload's headers against the SQL array ``required_headers``.

    ``places`` holds the index of each required header. Missing headers have index -1 and are listed
    in ``absent_columns``. ``header_fault`` holds the header validation error, if any.
    """
    indices = f"transform({required_headers}, name -> int(coalesce(array_position(headers, name), 0) - 1))"
    header_error = first_matching_case(
        {
            "duplicate_column": "size(array_distinct(headers)) < column_count",
            "missing_column": "array_contains(places, -1)",
        }
    )
    headers_df = uploads.join(file_headers(lines), "upload_id", "left")
    return headers_df.withColumn("places", expr(indices)).selectExpr(
        "*",
        f"filter({required_headers}, (name, position) -> places[position] < 0) AS absent_columns",
        f"{header_error} AS header_fault",
    )


def absent_columns(
    uploads: DataFrame,
    lines: DataFrame,
    features: Sequence[Feature] = STANDARD_FEATURES,
) -> DataFrame:
    """Return one row per upload and missing header required by its ``file_kind``."""
    required_headers = _required_headers(features)
    required_df = match_layouts(uploads, lines, required_headers).selectExpr(
        "upload_id",
        f"{required_headers} AS needs",
        "posexplode_outer(places) AS (position, place)",
    )
    return required_df.filter("place < 0").selectExpr(
        "upload_id", "position + 1 AS required_no", "needs[position] AS header"
    )


def with_numeric_values(
    lines: DataFrame,
    layouts_df: DataFrame,
    missing_texts: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Split data lines into ``fields`` and parse the required ones into ``numbers``.

    ``numbers`` follows the order of the required headers. ``keep_cols`` lists extra select
    expressions over ``layouts_df``, a materialised result of ``match_layouts``. Lines from files
    with invalid headers are not split.
    """
    delimiter = "if(header_fault IS NULL, delimiter, NULL) AS delimiter"
    layouts_df = layouts_df.selectExpr(
        "upload_id", delimiter, "column_count", "places", *keep_cols
    )
    required_fields = expr(
        f"nvl2(delimiter, {cells.fields_at('fields', 'places')}, NULL)"
    )
    fields_df = _with_fields(lines, layouts_df).withColumn("needed", required_fields)
    return fields_df.withColumn(
        "numbers", expr(cells.parse_numbers("needed", missing_texts))
    )


def _inputs_expr(missing_texts: Sequence[str]) -> str:
    """Build SQL that serialises a line as CSV, encoding individual fields only when necessary."""
    fields = cells.pad_fields("fields", "column_count")
    input_fields = f"if(is_input IS NULL, {fields}, filter({fields}, (field, place) -> is_input[place]))"
    csv_line = cells.to_csv_line(
        f"transform({input_fields}, cell -> {cells.null_if_missing('cell', missing_texts)})"
    )
    use_fast_path = rf"""is_input IS NULL AND size(fields) = column_count
        AND NOT contains(line, '"') AND NOT contains(line, '\r')
        AND (delimiter = ',' OR NOT contains(line, ','))
        AND NOT arrays_overlap(fields, {literal(missing_texts)})"""
    return f"if({use_fast_path}, replace(line, delimiter, ','), {csv_line})"


def _parse_lines(
    lines: DataFrame, layouts_df: DataFrame, missing_texts: Sequence[str]
) -> DataFrame:
    """Parse each data line into error flags, ``numbers`` and comma-separated ``inputs``.

    For previously scored files, ``inputs`` excludes the existing prediction columns.
    """
    is_input = (
        f"transform(headers, name -> NOT {is_one_of('name', PREDICTION_HEADERS)})"
    )
    has_predictions = f"arrays_overlap(headers, {literal(PREDICTION_HEADERS)})"
    keep_cols = ["file_kind", f"if({has_predictions}, {is_input}, NULL) AS is_input"]
    return with_numeric_values(lines, layouts_df, missing_texts, keep_cols).selectExpr(
        *UPLOAD_LINE_KEY,
        *(f"{predicate} AS {error}" for error, predicate in _LINE_ERROR_CHECKS.items()),
        "numbers",
        f"{_inputs_expr(missing_texts)} AS inputs",
    )


def _upload_statuses(layouts_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    error_stats = array_of(
        f"struct('{error}' AS fault, count_if({error}) AS bad_lines,"
        f" min(if({error}, line_no, NULL)) AS first_bad_line)"
        for error in _LINE_ERROR_CHECKS
    )
    errors_df = parsed_df.groupBy("upload_id").agg(expr(error_stats).alias("faults"))
    first_error = "if(header_fault IS NULL, get(filter(faults, each -> each.bad_lines > 0), 0), NULL)"
    validated_df = layouts_df.join(errors_df, "upload_id", "left").withColumn(
        "finding", expr(first_error)
    )
    return validated_df.selectExpr(
        "* EXCEPT (header_fault, faults, finding)",
        "nvl2(faults, coalesce(header_fault, finding.fault, 'accepted'), 'no_rows') AS status",
        "coalesce(finding.bad_lines, 0) AS bad_lines",
        "finding.first_bad_line",
    )


def check_uploads(
    uploads: DataFrame, lines: DataFrame, missing_texts: Sequence[str] = NA_VALUES
) -> DataFrame:
    """Return each upload with its layout and ``status``: 'accepted' or the first rejection reason.

    ``absent_columns`` lists all missing headers. For a line-level error, ``bad_lines`` counts the
    affected lines and ``first_bad_line`` gives the line number of the first.
    """
    layouts_df = checkpoint_rows(
        match_layouts(uploads, lines, _required_headers(STANDARD_FEATURES))
    )
    return _upload_statuses(layouts_df, _parse_lines(lines, layouts_df, missing_texts))


def rejections(validated_df: DataFrame) -> DataFrame:
    """Return the rejected uploads with the error details to report to their senders."""
    return validated_df.filter("status != 'accepted'").select(
        "upload_id",
        "file_name",
        "status",
        "absent_columns",
        "bad_lines",
        "first_bad_line",
    )


def accept_uploads(
    uploads: DataFrame,
    lines: DataFrame,
    features: Sequence[Feature],
    missing_texts: Sequence[str] = NA_VALUES,
    with_inputs: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return validation results, as in ``check_uploads``, and the data lines of accepted uploads.

    Lines are parsed once and materialised for both outputs. Each has its upload's ``file_name`` and
    ``risk_threshold``, its ``features`` and, if ``with_inputs`` is set, its comma-separated
    ``inputs``. Features are derived for raw files and used as is for engineered files.
    """
    layouts_df = checkpoint_rows(
        match_layouts(uploads, lines, _required_headers(features))
    )
    parsed_df = _parse_lines(lines, layouts_df, missing_texts)
    parsed_df = materialize(
        parsed_df if with_inputs else parsed_df.drop("inputs"), "parsed-uploads"
    )
    validated_df = checkpoint_rows(_upload_statuses(layouts_df, parsed_df))
    accepted_df = validated_df.filter("status = 'accepted'").fillna(
        {"risk_threshold": RISK_THRESHOLD}
    )
    settings_df = accepted_df.select(
        "upload_id", "file_name", "file_kind", "risk_threshold"
    )
    valid_lines_df = join_by_file(parsed_df.drop(*_LINE_ERROR_CHECKS), settings_df)
    derived_vector = derive_vector(
        [feature.name for feature in features],
        lambda name: f"get(numbers, {RAW_COLUMNS.index(name)})",
    )
    vector = expr(f"if(file_kind = 'raw', {derived_vector}, numbers)")
    return validated_df, valid_lines_df.withColumn("features", vector).drop(
        "file_kind", "numbers"
    )


def score_accepted(accepted_df: DataFrame, model: Model) -> DataFrame:
    """Score the lines from ``accept_uploads``, applying each upload's own risk threshold."""
    scored_df = with_predictions(accepted_df, model, "risk_threshold")
    return scored_df.drop("features", "margins", "probabilities", "risk_threshold")


def outcome_summary(scored_df: DataFrame) -> DataFrame:
    """Count total and flagged rows per upload and predicted outcome, ranked by row count."""
    counts_df = scored_df.groupBy("upload_id", "predicted_code").agg(
        F.count("*").alias("row_count"), count_if("risk_flag").alias("flagged_count")
    )
    rank_window = Window.partitionBy("upload_id").orderBy(
        desc("row_count"), "predicted_code"
    )
    return counts_df.select(
        "upload_id",
        expr(class_name("predicted_code")).alias("predicted_outcome"),
        "row_count",
        "flagged_count",
        row_number().over(rank_window).alias("rank_no"),
    )
