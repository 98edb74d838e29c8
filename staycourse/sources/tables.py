"""Read Parquet tables from a data directory. Each is a file or directory named ``<name>.parquet``."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycourse.storage import exists

MAX_FOOTERS_READ = 16
MIN_TASK_ROWS = 12_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for compute-heavy processing, repartitioning it if scan parallelism is low.

    Spark splits scans by size and never within a row group, so a compact table can leave most
    cores idle. Only those tables are repartitioned; large tables are never shuffled here.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) > min(num_cores // 2, MAX_FOOTERS_READ):
        return df
    footer_counts = [_read_footer_counts(spark, path) for path in files]
    target_partitions = min(
        num_cores, sum(num_rows for num_rows, _ in footer_counts) // MIN_TASK_ROWS
    )
    scan_parallelism = sum(num_row_groups for _, num_row_groups in footer_counts)
    if scan_parallelism > 1:
        scan_parallelism = min(scan_parallelism, df.rdd.getNumPartitions())
    return (
        df.repartition(target_partitions)
        if target_partitions >= 2 * scan_parallelism > 0
        else df
    )


def _read_footer_counts(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return the row count and row group count from a Parquet file's footer."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_cls.open(spark._jsc.hadoopConfiguration(), path)) as reader:
        return reader.getRecordCount(), reader.getRowGroups().size()


def read_parts(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories as one DataFrame, which is empty if no paths are given."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
