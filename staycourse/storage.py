"""Hadoop file system helpers and intermediate tables in the cluster's shared directory.

No data is stored only on an executor, so completed work survives executor loss.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from staycourse.session import default_settings

LOCAL_DIR_ENV_VAR = "STAYCOURSE_LOCAL_DIR"

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves to the same location on executors."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then uses the folder in the environment variable
    ``STAYCOURSE_LOCAL_DIR``, or else one below its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = os.environ.get(LOCAL_DIR_ENV_VAR, f"{warehouse_dir}/checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/staycourse/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Prefer ``write_and_reload`` for wide rows."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialize_at(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_and_reload(rows, path)


class ScratchDir:
    """A shared temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_temp_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the directory and its contents."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in this directory, truncating its lineage."""
        return _materialize_at(rows, f"{self.path}/{uuid.uuid4().hex}")


_active_scratch_dir: ContextVar[ScratchDir | None] = ContextVar("holder", default=None)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage that a job's result can keep reading."""
    if scratch_dir := _active_scratch_dir.get():
        return scratch_dir.table(rows)
    return _materialize_at(rows, new_temp_path(rows.sparkSession, prefix))


@contextmanager
def releasing_stored(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by ``materialize`` inside the block.

    Use only for blocks that write out all their results.
    """
    with ScratchDir(spark) as scratch_dir:
        token = _active_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


class ScratchTable:
    """A materialized, cached table for iterative workloads. The caller must ``close`` it.

    The table is read through ``reader_session``, so that session's settings apply to all its queries.
    """

    def __init__(self, rows: DataFrame, reader_session: SparkSession):
        self._path = new_temp_path(rows.sparkSession, "scratch")
        rows.write.parquet(self._path)
        self.rows = reader_session.read.schema(rows.schema).parquet(self._path)
        self.partition_count = self.rows.rdd.getNumPartitions()
        self.rows.persist()

    def close(self) -> None:
        """Unpersist the table and delete its files."""
        self.rows.unpersist()
        fs, hadoop_path = _get_fs_and_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)
