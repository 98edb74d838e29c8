"""Read delimited files as a table of records, including multiline records.

Large files are read in parallel blocks. The first scan counts the lines and quotes in each block to
compute block offsets. The second scan numbers the lines and materializes them. Only lines from
records with a quoted newline are shuffled, so that they can be merged.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct

from staycourse.functions import cells
from staycourse.functions.sql import literal
from staycourse.kernels.lines import RUNNING_COUNTS, running_counts
from staycourse.operators.lookup import join_lookup
from staycourse.operators.uploads import join_by_file
from staycourse.session import SMALL_FILE_SETTINGS, default_settings, listing_settings
from staycourse.storage import checkpoint_rows, materialize

MAX_FILES = 1_000_000

# A multiline record larger than this is treated as having an unclosed quote.
MAX_RECORD_BYTES = 64 << 20

_RECORD_PATTERN = r'(?:"[^"]*+"?+|[^"\n]++)++'
_COLUMNS = ("file_id", "file_name", "line_no", "record_no", "line")


def _list_files(text_df: DataFrame) -> DataFrame:
    """List a scan's input files, numbered by name. Empty files appear only in Spark's file listing."""
    # The listing and the scan format an empty URI authority differently, so normalise it.
    file_names = sorted(name.replace(":///", ":/") for name in text_df.inputFiles())
    if len(file_names) > MAX_FILES:
        raise ValueError(
            f"One job reads at most {MAX_FILES} files; a stream takes any number"
        )
    file_table = pa.table(
        {"file_id": range(1, len(file_names) + 1), "file_name": file_names}
    )
    return text_df.sparkSession.createDataFrame(
        file_table, "file_id bigint, file_name string"
    )


def _scan_lines(text_df: DataFrame) -> DataFrame:
    """Return each line with its ``block`` ID and the running counts within that block."""
    counts_udf = arrow_udf(
        running_counts, ", ".join(f"{name} bigint" for name in RUNNING_COUNTS)
    )
    lines_df = text_df.selectExpr(
        "replace(_metadata.file_path, ':///', ':/') AS file_name",
        "_metadata.file_block_start AS block_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
        "value AS line",
        f"{cells.has_unclosed_quote('value')} AS is_odd",
    )
    counts = counts_udf("block", "is_odd", expr(cells.HAS_TEXT))
    return lines_df.withColumn("counts", counts).select(*lines_df.columns, "counts.*")


def _block_offsets(scanned_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each block's file ID, line and record offsets, and whether it starts inside quotes."""
    blocks_df = scanned_df.groupBy("block", "file_name", "block_start").agg(
        *(F.max(name).alias(name) for name in RUNNING_COUNTS)
    )

    def sum_preceding(column: Column) -> Column:
        return (
            F.sum(column).over(Window.partitionBy("file_name").orderBy("block_start"))
            - column
        )

    quote_state_df = blocks_df.withColumn(
        "begins_inside", sum_preceding(col("flips")) % 2 == 1
    )
    record_starts = expr("if(begins_inside, starts_if_inside, starts_if_outside)")
    offsets_df = quote_state_df.select(
        "block",
        "file_name",
        "begins_inside",
        sum_preceding(col("lines")).alias("lines_before"),
        sum_preceding(record_starts).alias("records_before"),
    )
    return checkpoint_rows(offsets_df.join(files_df, "file_name").drop("file_name"))


def _merge_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record, keeping only the first if a quote is unclosed."""
    keyed_df = fragments_df.withColumn("record", struct("file_id", "record_no"))
    is_closed = f"count_if(is_odd) % 2 = 0 AND sum(octet_length(line) + 1) <= {MAX_RECORD_BYTES}"
    record_stats_df = keyed_df.groupBy("record").agg(
        F.min("line_no").alias("first_line"), expr(is_closed).alias("is_closed")
    )
    joined_df = join_by_file(keyed_df, checkpoint_rows(record_stats_df), "record")
    filtered_df = joined_df.filter("is_closed OR line_no = first_line")
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    return filtered_df.groupBy("file_id", "file_name", "record_no").agg(
        F.min("line_no").alias("line_no"), expr(concat_expr).alias("line")
    )


def read_records(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the files (``file_id``, ``file_name``) at ``paths`` and their records and empty lines.

    ``line`` holds the record text and ``line_no`` its starting line. ``record_no`` counts non-empty
    records, starting at 0 for the header. If a file ends inside a quoted field, its last record has
    an odd number of quotes.
    """
    with default_settings(spark, listing_settings(spark)):
        text_df = spark.read.text(paths, lineSep="\n")
    files_df = _list_files(text_df)
    scanned_df = _scan_lines(text_df)
    # Both scans must use the same file splits, even if the executor count changes between them.
    min_partitions = str(spark.sparkContext.defaultParallelism)
    with default_settings(
        spark, SMALL_FILE_SETTINGS | {"spark.sql.files.minPartitionNum": min_partitions}
    ):
        # A block is no larger than one input partition, so it needs no further sharding.
        joined_df = join_lookup(
            scanned_df, _block_offsets(scanned_df, files_df), "block", shard="0"
        )
        numbered_df = joined_df.selectExpr(
            "file_id",
            "file_name",
            "lines_before + lines AS line_no",
            "records_before + if(begins_inside, starts_if_inside, starts_if_outside) - 1 record_no",
            "line",
            "is_odd",
            "is_odd OR begins_inside != (flips % 2 = 1) AS is_fragment",
        )
        lines_df = materialize(numbered_df, "lines")
    records_df = lines_df.filter("NOT is_fragment").select(*_COLUMNS)
    fragments_df = lines_df.filter("is_fragment")
    if fragments_df.isEmpty():
        return files_df, records_df
    return files_df, records_df.unionByName(
        materialize(_merge_multiline_records(fragments_df), "joined-lines")
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Split each file's full ``content`` into rows of ``file_id``, ``record_no`` and ``line``."""
    records_expr = f"array_remove(regexp_extract_all(content, {literal(_RECORD_PATTERN)}, 0), '\\r')"
    exploded_df = files_df.selectExpr(
        "file_id", f"posexplode_outer({records_expr}) AS (record_no, line)"
    )
    return exploded_df.filter("line IS NOT NULL").withColumn(
        "record_no", col("record_no").cast("long")
    )
