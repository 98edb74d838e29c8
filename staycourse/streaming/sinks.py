"""Idempotent streaming sinks that process all available input and then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from staycourse.session import WIDE_ROW_SETTINGS, default_settings, listing_settings
from staycourse.sources.keyed_table import KeyedTable
from staycourse.sources.outputs import JobOutputs, VersionedStore
from staycourse.storage import releasing_stored

# State grows with the number of keys, so store it off-heap unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, outputs: JobOutputs, name: str
) -> None:
    """Process all available input and stop. The query copies the session config when it starts."""
    writer = writer.option("checkpointLocation", outputs.path(f"progress/{name}"))
    # A file source lists each batch's files using the session config, not the query's copy.
    with default_settings(spark, listing_settings(spark)):
        with default_settings(spark, STATE_SETTINGS | WIDE_ROW_SETTINGS):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_rows(stream: DataFrame, outputs: JobOutputs, name: str) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the whole table."""
    spark = stream.sparkSession
    path = outputs.path(name)
    _run_available_now(
        spark, stream.writeStream.format("parquet").option("path", path), outputs, name
    )
    return spark.read.schema(stream.schema).parquet(path)


def upsert_rows(
    agg_df: DataFrame, outputs: JobOutputs, name: str, key_cols: list[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table, and return the whole table.

    Each micro-batch writes only its changed rows, and later batches take precedence.
    """
    spark = agg_df.sparkSession

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    table = KeyedTable(
        spark,
        outputs.path(name),
        with_batch_id(agg_df, 0).schema,
        key_cols,
        ["batch_id"],
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(with_batch_id(batch_df, batch_id))
    )
    _run_available_now(spark, writer, outputs, name)
    return table.read().drop("batch_id")


def publish_batches(
    stream: DataFrame,
    outputs: JobOutputs,
    name: str,
    write_batch: Callable[[DataFrame, JobOutputs], None],
) -> list[str]:
    """Write each micro-batch to its own directory via ``write_batch``; return all the directories.

    Each batch's results are published atomically and exactly once.
    """
    spark = stream.sparkSession
    batch_store = VersionedStore(spark, outputs.path(name))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in batch_store.paths:
            with batch_store.publish(batch_id) as batch_dir, releasing_stored(spark):
                write_batch(batch_df, JobOutputs(spark, f"batch {batch_id}", batch_dir))

    _run_available_now(
        spark, stream.writeStream.foreachBatch(publish_batch), outputs, name
    )
    return list(batch_store.paths.values())
