"""Read text files as tables of numbered lines for the export and upload operators.

A location is either a data directory that already contains these tables, or a path to raw text
files (a file, directory or glob).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staycourse.columns import RISK_THRESHOLD
from staycourse.functions.cells import HAS_TEXT
from staycourse.sources.records import read_records, split_records
from staycourse.sources.tables import has_table, read_repartitioned, read_table
from staycourse.storage import materialize

FILE_KINDS = ("raw", "engineered")


def read_text_files(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the files (``file_id``, ``file_name``), numbered by name, and their 1-indexed lines.

    Lines spanned by a quoted field are merged into one record with the first line's number.
    """
    files_df, records_df = read_records(spark, paths)
    return files_df, records_df.drop("record_no")


def read_inbox(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read files and their numbered records from the ``inbox_files`` table or from raw files."""
    if has_table(spark, location, "inbox_files"):
        files_df = read_table(spark, location, "inbox_files").withColumnRenamed(
            "inbox_id", "file_id"
        )
        return files_df.select("file_id"), materialize(
            split_records(files_df), "records"
        )
    files_df, records_df = read_records(spark, location)
    return files_df, records_df.filter(HAS_TEXT)


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the training export lines. Lines read from text files also identify their source file."""
    if has_table(spark, location, "export_lines"):
        return read_repartitioned(spark, location, "export_lines")
    return read_text_files(spark, location)[1]


def files_as_uploads(
    spark: SparkSession, paths: str | list[str], file_kind: str, risk_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Read text files as uploads and their lines, applying one file kind and risk threshold to all."""
    if file_kind not in FILE_KINDS:
        raise ValueError(f"file_kind must be one of {FILE_KINDS}, not {file_kind!r}")
    if not 0 <= risk_threshold <= 1:
        raise ValueError("The risk threshold must lie between 0 and 1")
    files_df, lines_df = read_text_files(spark, paths)
    uploads_df = files_df.select(
        col("file_id").alias("upload_id"),
        "file_name",
        lit(file_kind).alias("file_kind"),
        lit(float(risk_threshold)).alias("risk_threshold"),
    )
    return uploads_df, lines_df.selectExpr("file_id AS upload_id", "line_no", "line")


def rebalance_lines(lines_df: DataFrame) -> DataFrame:
    """Repartition upload lines to a multiple of the core count.

    This removes the skew caused by a scan packing the largest files into one task.
    """
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    num_waves = max(1, lines_df.rdd.getNumPartitions() // num_cores)
    return lines_df.repartition(num_cores * num_waves, "upload_id", "line_no")


def read_uploads(
    spark: SparkSession,
    location: str,
    file_kind: str = "raw",
    risk_threshold: float = RISK_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Read uploads and their lines. Table sources supply their own kind and threshold per upload."""
    if has_table(spark, location, "uploads"):
        return read_table(spark, location, "uploads"), read_upload_lines(
            spark, location
        )
    return files_as_uploads(spark, location, file_kind, risk_threshold)


def read_upload_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read upload lines without the upload metadata."""
    if has_table(spark, location, "upload_lines"):
        return read_repartitioned(spark, location, "upload_lines")
    return files_as_uploads(spark, location, "raw", RISK_THRESHOLD)[1]
