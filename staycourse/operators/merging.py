"""Merge labelled files of any layout into one table, matching their columns by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from staycourse.columns import RAW_COLUMNS
from staycourse.functions import cells
from staycourse.functions.features import UNTRAINABLE_REASON
from staycourse.functions.sql import first_matching_case, literal
from staycourse.operators.exports import EXPORT_HEADERS
from staycourse.operators.uploads import match_layouts, with_numeric_values


def _as_upload_lines(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "file_id AS upload_id", "record_no + 1 AS line_no", "line"
    )


def validate_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file with its layout, ``absent_columns`` and skip ``reason``, if any."""
    lines_df = _as_upload_lines(records_df)
    layouts_df = match_layouts(
        files_df.withColumn("upload_id", col("file_id")),
        lines_df,
        literal(EXPORT_HEADERS),
    )
    unclosed_quotes_df = records_df.filter(cells.has_unclosed_quote("line"))
    truncated_df = unclosed_quotes_df.selectExpr(
        "file_id", "true AS is_cut_off"
    ).distinct()
    reason = first_matching_case(
        {"empty_file": "headers IS NULL", "cut_off": "is_cut_off"}
    )
    joined_df = layouts_df.join(truncated_df, "file_id", "left")
    return joined_df.withColumn("reason", expr(f"coalesce({reason}, header_fault)"))


def parse_records(
    files_df: DataFrame, records_df: DataFrame, missing_texts: Sequence[str]
) -> DataFrame:
    """Parse the data records of valid files into raw columns and a target.

    Records that are unusable for training get a ``reason`` and retain their original text.
    ``files_df`` is a materialised result of ``validate_files``.
    """
    num_cols = len(RAW_COLUMNS)
    valid_df = files_df.filter("reason IS NULL").withColumns(
        {
            "target_place": col("places")[num_cols],
            "places": F.slice("places", 1, num_cols),
        }
    )
    parsed_df = with_numeric_values(
        _as_upload_lines(records_df), valid_df, missing_texts, ["target_place"]
    )
    parse_error = first_matching_case(
        {
            "long_record": "size(fields) > column_count",
            "bad_number": cells.has_invalid_number("numbers"),
        }
    )
    raw_df = parsed_df.selectExpr(
        "upload_id AS file_id",
        "line_no - 1 AS record_no",
        *(
            f"get(numbers, {position}) AS {name}"
            for position, name in enumerate(RAW_COLUMNS)
        ),
        f"{cells.null_if_missing('get(fields, target_place)', missing_texts)} AS target",
        f"{parse_error} AS reason",
        "line",
    )
    validated_df = raw_df.withColumn(
        "reason", expr(f"coalesce(reason, {UNTRAINABLE_REASON})")
    )
    return validated_df.withColumn("line", expr("nvl2(reason, line, NULL)"))
