"""Streaming file sources with explicit schemas."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from staycourse.columns import FEATURES, INTEGER_COLUMNS, RAW_COLUMNS
from staycourse.sources.tables import table_path
from staycourse.storage import is_file

SCHEMAS = {
    "roster_rows": [
        "row_id bigint",
        "student_no bigint",
        "recorded_at timestamp",
        "received_at timestamp",
        *(
            f"{name} {'bigint' if name in INTEGER_COLUMNS else 'double'}"
            for name in RAW_COLUMNS
        ),
        "target string",
        "advisor_note string",
    ],
    "whatif_profiles": [
        "profile_id bigint",
        "submitted_at timestamp",
        "use_typical boolean",
        *(f"{name} double" for name in FEATURES),
    ],
    "uploads": [
        "upload_id bigint",
        "file_name string",
        "uploaded_at timestamp",
        "file_kind string",
        "risk_threshold double",
    ],
}

# Cap the micro-batch input per core, so little work is lost if a job stops during a backlog.
BATCH_BYTES_PER_CORE = 512 << 20
BATCH_FILES = 10_000


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream rows from a Parquet table as new files arrive."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # File streams only accept directories and globs, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(", ".join(SCHEMAS[name]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each new file under ``folder`` without reading its contents."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=BATCH_FILES
    )
    return reader.load(folder, "binaryFile", schema).select("path")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, keeping the first row no matter how late duplicates arrive.

    No watermark is used because it would drop late rows; the state store holds only the keys. Spark
    shuffles all rows for a key to one state partition, so most duplicates are filtered out first.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys, return_index=True)[1]] = True
        return pa.array(is_first)

    return stream_df.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )
