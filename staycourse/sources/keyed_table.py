"""A persistent table with one current row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycourse.operators.ordering import last_per_group
from staycourse.sources.outputs import VersionedStore
from staycourse.sources.tables import read_parts

# Versions that are a multiple of this interval are full snapshots. The rest are deltas containing
# only their own batch, so a small upsert does not rewrite a large table.
SNAPSHOT_INTERVAL = 8


class KeyedTable:
    """A merge-on-read table that keeps the latest row per ``key``, as ordered by ``order_by``.

    Upserts are therefore idempotent and can be applied in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order_by: Sequence[str],
    ):
        self._spark = spark
        self._versions = VersionedStore(spark, path)
        self._schema = schema
        self._key = key
        self._newest = order_by

    def _stored_rows(self) -> DataFrame:
        """Read the latest snapshot and all subsequent deltas."""
        next_version = self._versions.next_number
        snapshot_version = (
            max(next_version - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL
        )
        paths = [
            self._versions.paths[version]
            for version in range(snapshot_version, next_version)
        ]
        return read_parts(self._spark, paths, self._schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return last_per_group(self._stored_rows(), self._key, self._newest)

    def upsert(self, df: DataFrame) -> None:
        """Atomically merge a batch into the table."""
        version = self._versions.next_number
        if version > 0 and version % SNAPSHOT_INTERVAL == 0:
            df = df.unionByName(self._stored_rows())
        with self._versions.publish(version) as path:
            last_per_group(df, self._key, self._newest).write.parquet(path)
