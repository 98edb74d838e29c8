"""Job output directories and versioned storage.

Outputs are never overwritten: each result is written to a new directory or as a new version.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from staycourse.storage import create_marker, list_dir, new_temp_path, write_and_reload

log = logging.getLogger(__name__)


def write_concurrently(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Write independent tables, keyed by output path, as concurrent Spark jobs."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(df.write.parquet), path)
            for path, df in tables.items()
        ]
    for future in futures:
        future.result()


class JobOutputs:
    """A job's output directory: ``output_dir`` if given, otherwise a new path in shared storage."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self._spark = spark
        self.root = output_dir or new_temp_path(spark, job)
        log.info("%s writes to %s", job, self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back. Fails if the table already exists."""
        return write_and_reload(df, self.path(name))

    def save_all(self, **tables: DataFrame) -> None:
        """Write several tables concurrently, using each keyword as the table name."""
        write_concurrently(
            self._spark, {self.path(name): df for name, df in tables.items()}
        )

    def save_version(self, name: str, df: DataFrame) -> None:
        """Write the next version of a table, for jobs that rerun with the same output directory."""
        store = VersionedStore(self._spark, self.path(name))
        with store.publish(store.next_number) as path:
            df.write.parquet(path)


class VersionedStore:
    """Versioned outputs under one root directory. Concurrent writers are not supported.

    A version is committed once its marker exists in ``_commits``. An interrupted writer leaves an
    uncommitted directory that readers ignore, so atomic renames and deletes are not required.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        commits = list_dir(spark, f"{root}/_commits")
        self.paths = {int(name.partition("-")[0]): f"{root}/{name}" for name in commits}

    @property
    def next_number(self) -> int:
        """The next version number, or 0 if nothing has been committed."""
        return max(self.paths, default=-1) + 1

    @property
    def latest(self) -> str | None:
        """The path of the latest version, or None if nothing has been committed."""
        return self.paths.get(self.next_number - 1)

    @contextmanager
    def publish(self, version: int) -> Iterator[str]:
        """Yield a new output path and commit it as ``version`` if the block succeeds."""
        dir_name = f"{version:08d}-{uuid.uuid4().hex}"
        yield f"{self._root}/{dir_name}"
        create_marker(self._spark, f"{self._root}/_commits/{dir_name}")
        self.paths[version] = f"{self._root}/{dir_name}"
