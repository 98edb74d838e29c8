"""Read and write delimited files with Excel-style quoting."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor
from pyspark.sql.types import StructType

from staycourse.columns import PREDICTION_HEADERS, PROBABILITY_COLUMNS
from staycourse.functions import cells
from staycourse.functions.cells import NA_VALUES
from staycourse.functions.sql import literal, nan_to_null
from staycourse.kernels.lines import write_files
from staycourse.operators.lookup import join_lookup
from staycourse.operators.schema import by_position
from staycourse.operators.uploads import join_by_file
from staycourse.sources.records import read_records
from staycourse.storage import checkpoint_rows, exists, qualify_path, write_and_reload

# Escape quotes by doubling, not with a backslash; preserve whitespace and microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Approximate row count per part file of a scored upload. Every part includes the header.
ROWS_PER_PART = 100_000
PARTS_PER_TASK = 10


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str | None = None,
    schema: StructType | str | None = None,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Read delimited files that share the same columns, in any order, normalising their headers.

    If ``delimiter`` is omitted, it is detected per file. If ``schema`` is omitted, the first file
    sets the column order and types are inferred: string if any value is non-numeric, bigint if all
    are integers, otherwise double. Mismatched headers, extra fields, unclosed quotes and failed
    casts raise an error. Quoted fields may span lines, and large files are still read in parallel.
    """
    records_df = read_records(spark, path)[1].filter(cells.HAS_TEXT)
    layouts_df = checkpoint_rows(_detect_layouts(records_df, delimiter))
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = _require_common_headers(layouts_df, schema, path)

    field_indices = expr(
        f"transform({literal(columns)}, name -> int(array_position(headers, name) - 1))"
    )
    lookup_df = layouts_df.select("file_id", "delimiter", field_indices.alias("places"))
    data_df = join_by_file(records_df.filter("record_no > 0"), lookup_df, "file_id")
    data_df = data_df.withColumn("line", expr(cells.strip_line_ending("line")))
    _check_records(data_df, len(columns))
    fields_df = data_df.withColumn(
        "fields", expr(cells.split_fields("line", "delimiter"))
    )
    cells_df = fields_df.selectExpr(f"{cells.fields_at('fields', 'places')} AS cells")

    dtypes = (
        [field.dataType for field in schema]
        if schema
        else _infer_column_types(cells_df, columns, missing_texts)
    )
    typed_cols = (
        expr(cells.null_if_missing(f"cells[{index}]", missing_texts)).cast(dtype)
        for index, dtype in enumerate(dtypes)
    )
    return cells_df.select(*typed_cols).toDF(*columns)


def _detect_layouts(records_df: DataFrame, delimiter: str | None) -> DataFrame:
    """Return the ``delimiter`` and normalised ``headers`` of each non-empty file."""
    delimiter_expr = literal(delimiter) if delimiter else cells.detect_delimiter("text")
    return (
        records_df.filter("record_no = 0")
        .selectExpr(
            "file_id", "file_name", f"{cells.clean_header_line('line')} AS text"
        )
        .selectExpr("*", f"{delimiter_expr} AS delimiter")
        .selectExpr("*", f"{cells.split_headers('text', 'delimiter')} AS headers")
    )


def _require_common_headers(
    layouts_df: DataFrame, schema: StructType | None, path: str
) -> list[str]:
    """Validate that every file has exactly the expected columns, and return their names."""
    first_headers = layouts_df.selectExpr("min_by(headers, file_id)").first()[0]
    columns = (
        [cells.normalize_name(name) for name in schema.names]
        if schema
        else first_headers
    )
    if columns is None:
        raise ValueError(f"There is no header line at {path}")
    if len(set(columns)) < len(columns):
        raise ValueError(f"Columns are repeated once normalised: {columns}")
    headers_differ = f"array_sort(headers) != array_sort({literal(columns)})"
    if mismatch := layouts_df.filter(
        f"{headers_differ} OR {cells.has_unclosed_quote('text')}"
    ).first():
        raise ValueError(
            f"{mismatch.file_name} has the headers {mismatch.headers}, not {columns}"
        )
    return columns


def _check_records(df: DataFrame, num_columns: int) -> None:
    has_extra_fields = f"{cells.field_count('line', 'delimiter')} > {num_columns}"
    flagged_df = df.withColumn("is_open", expr(cells.has_unclosed_quote("line")))
    malformed_df = flagged_df.filter(f"is_open OR {has_extra_fields}")
    if bad_record := malformed_df.select("file_name", "line_no", "is_open").first():
        reason = (
            "a quote that never closes"
            if bad_record.is_open
            else "more fields than the header"
        )
        raise ValueError(
            f"Line {bad_record.line_no} of {bad_record.file_name} has {reason}"
        )


def _infer_column_types(
    cells_df: DataFrame, columns: Sequence[str], missing_texts: Sequence[str]
) -> list[str]:
    """Infer each column's type from the types of its cells.

    An integer that overflows 64 bits is probably an identifier, so it is preserved as a string.
    """
    exploded_df = cells_df.selectExpr("posexplode_outer(cells) AS (position, cell)")
    types_df = exploded_df.selectExpr(
        "*", f"{cells.infer_cell_type('cell', missing_texts)} AS kind"
    ).selectExpr(
        "position",
        "if(kind = 'integer' AND try_cast(cell AS bigint) IS NULL, 'text', kind)",
    )
    types_by_column = [set() for _ in columns]
    for position, cell_type in types_df.distinct().collect():
        types_by_column[position].add(cell_type)
    return [_common_type(cell_types) for cell_types in types_by_column]


def _common_type(cell_types: set[str]) -> str:
    if "text" in cell_types:
        return "string"
    return "bigint" if cell_types - {"missing"} == {"integer"} else "double"


def write_delimited(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as UTF-8 CSV files in a new directory and read it back.

    Booleans are written and returned as the strings True and False. Nulls, NaNs and empty strings
    become empty fields.
    """
    positional_df, aliases = by_position(df)
    formatters = {
        "boolean": cells.boolean_text,
        "double": nan_to_null,
        "float": nan_to_null,
    }
    output_df = positional_df.selectExpr(
        *(formatters.get(dtype, str)(name) for name, dtype in positional_df.dtypes)
    )
    output_df = output_df.toDF(*aliases)
    output_df.write.options(**CSV_OPTIONS).csv(path, emptyValue="", lineSep="\n")
    reader = df.sparkSession.read.options(**CSV_OPTIONS)
    return reader.csv(
        path, schema=output_df.schema, multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def _assign_output_parts(sharded_df: DataFrame) -> DataFrame:
    """Assign each ``shard`` of line numbers an output ``part`` and ``file`` by cumulative row count."""
    counts_df = sharded_df.groupBy("shard").count()
    running_total = F.sum("count").over(
        Window.partitionBy("shard.upload_id").orderBy("shard.number")
    )
    file_name_expr = (
        "format_string('upload_id=%d/part-%05d.csv', shard.upload_id, part)"
    )
    parts_df = counts_df.withColumn("part", floor((running_total - 1) / ROWS_PER_PART))
    return checkpoint_rows(parts_df.withColumn("file", expr(file_name_expr)))


def write_scored_uploads(
    scored_df: DataFrame, validated_df: DataFrame, path: str
) -> DataFrame:
    """Write each scored upload as CSV, with the predictions appended to its original columns.

    A single job writes all uploads, whatever their layouts, to ``upload_id=<id>/part-<n>.csv`` in a
    new directory. A ``manifest`` table is written last and returned. It lists each upload's parts:
    ``upload_id``, ``part`` (in line order), ``file`` and ``row_count``.
    """
    spark = scored_df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    predictions_sql = ", ".join(
        ["predicted_outcome", *PROBABILITY_COLUMNS, cells.boolean_text("risk_flag")]
    )
    sharded_df = scored_df.selectExpr(
        f"struct(upload_id, line_no DIV {ROWS_PER_PART} AS number) AS shard",
        "line_no",
        f"concat_ws(',', inputs, {predictions_sql}) AS text",
    )
    parts_df = _assign_output_parts(sharded_df)
    body_df = join_lookup(
        sharded_df, parts_df.select("shard", "file"), "shard", shard="0"
    ).drop("shard")
    files_df = parts_df.select("shard.upload_id", "part", "file").distinct()
    prediction_headers = literal(PREDICTION_HEADERS)
    header_expr = cells.to_csv_line(
        f"concat(array_except(headers, {prediction_headers}), {prediction_headers})"
    )
    headers_df = files_df.join(validated_df, "upload_id").selectExpr(
        "file", f"{header_expr} AS text"
    )

    num_tasks = math.ceil(scored_df.count() / (ROWS_PER_PART * PARTS_PER_TASK))
    lines_df = (
        body_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(max(num_tasks, spark.sparkContext.defaultParallelism), "file")
        .sortWithinPartitions("file", "line_no")
        .selectExpr("file", "binary(text) AS text")
    )
    line_counts_df = lines_df.mapInArrow(
        partial(write_files, folder=qualify_path(spark, path)),
        "file string, lines bigint",
    )
    manifest_df = files_df.join(line_counts_df, "file").selectExpr(
        *files_df.columns, "lines - 1 AS row_count"
    )
    return write_and_reload(manifest_df, f"{path}/manifest")
