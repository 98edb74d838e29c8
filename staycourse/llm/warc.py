"""Read and write WARC archives as DataFrames of payload chunks.

Each row is keyed by ``record_id`` and ``chunk_no``, and holds a size-limited payload ``chunk`` plus
the ``RECORD_FIELDS`` columns. Readers and writers stream these rows and compute the SHA-1
incrementally, so a record need not fit in a task's memory. Executors open archives through
PyArrow, so any file system it supports can be used.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staycourse.kernels.files import open_input_stream, published
from staycourse.llm.frames import (
    SALT_BUCKETS,
    limit_arrow_batch_size,
    select_exact,
    utf8,
    with_group_aggregates,
)
from staycourse.llm.warc_records import WarcError, read_records, write_record
from staycourse.operators.lookup import join_lookup
from staycourse.storage import create_marker, exists, qualify_path, materialize

CHUNK_BYTES = 1 << 16
FILE_BYTES = 256 << 20
BATCH_BYTES = 2 << 20
BATCH_ROWS = 2_000
MIN_REVISIT_BYTES = 1000

RECORD_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "content_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.string(),
}
_READ_CHUNKS_SCHEMA = pa.schema(
    RECORD_FIELDS
    | {"chunk_no": pa.int64(), "chunk": pa.binary(), "is_last": pa.bool_()}
    | {"bytes_so_far": pa.int64(), "digest_so_far": pa.string()}
    | {"file": pa.string(), "error": pa.string()}
)


def _record_id(date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same records."""
    digest = md5(to_json(struct("page_id", "url", "payload_digest", lit(date))))
    return regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.+)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def chunk_pages(
    pages: DataFrame,
    date: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row to the ordered chunks of one WARC record.

    ``date`` is the capture time in ISO 8601. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the highest page ID becomes the response, and the others become revisit records
    with one empty chunk. Null HTML is an empty payload, and a null ID or URL stays null. Rows that
    match on all three columns produce copies of the same record.
    """
    payloads = select_exact(pages, "page_id", "url", "html").select(
        "page_id", "url", utf8("html")
    )
    records = payloads.withColumns(
        {"payload_bytes": length("html").cast("long"), "payload_digest": sha1("html")}
    ).withColumn("record_id", _record_id(date))

    # SHA-1 collisions can be forged, so add a second hash to the deduplication key.
    key = struct("payload_digest", xxhash64("html").alias("hash")).alias("content")
    eligible = records.where(col("payload_bytes") >= min_revisit_bytes)
    hashes = materialize(
        eligible.select("record_id", "page_id", key).distinct(), "payload-digests"
    )
    max_page_agg = (F.max, struct("page_id", "record_id"))
    originals = with_group_aggregates(
        hashes, ["content"], "record_id", original=max_page_agg
    )
    revisits = originals.selectExpr("record_id", "original.record_id AS refers_to")
    revisits = materialize(revisits.where("record_id != refers_to"), "revisits")

    last_chunk_no = (
        f"if(refers_to IS NULL, greatest(payload_bytes - 1, 0) DIV {chunk_bytes}, 0)"
    )
    exploded = records.join(revisits, "record_id", "left").select(
        "*",
        expr("if(refers_to IS NULL, 'response', 'revisit') AS record_type"),
        lit(date).alias("date"),
        lit("text/html; charset=utf-8").alias("content_type"),
        expr(f"explode(sequence(0L, {last_chunk_no})) AS chunk_no"),
    )
    chunk = f"substring(html, chunk_no * {chunk_bytes} + 1, nvl2(refers_to, 0, {chunk_bytes}))"
    return exploded.selectExpr(*RECORD_FIELDS, "chunk_no", f"{chunk} AS chunk")


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Lazily group consecutive chunk rows by record, without buffering whole records."""

    def iter_indexed_rows() -> Iterator[tuple[int, dict]]:
        record_index = 0
        for batch in batches:
            for row in batch.to_pylist():
                record_index += row["chunk_no"] == 0
                yield record_index, row

    return (
        map(itemgetter(1), rows)
        for _, rows in groupby(iter_indexed_rows(), itemgetter(0))
    )


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write responses and revisits as ``.warc.gz`` files to a folder that must not exist yet.

    Set ``in_order`` to skip a shuffle if each record's chunks are already contiguous and ordered,
    as returned by ``chunk_pages`` and ``read_archives``. Files get their final name only once
    complete, and a retried task overwrites its own files. Returns the manifest, also saved in
    ``_manifest``, which lists each ``file`` with its ``records`` and ``bytes`` counts.
    """
    spark = chunks.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    create_marker(spark, f"{folder}/_STARTED")
    output_uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_records(batches)
        for file_index, first_record in zip(count(), records):
            filename = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            with published(f"{output_uri}/{filename}") as file:
                write_record(file, first_record)
                n_records = 1
                while file.tell() < file_bytes and (record := next(records, None)):
                    write_record(file, record)
                    n_records += 1
                size = file.tell()
            yield pa.record_batch(
                {"file": [filename], "records": [n_records], "bytes": [size]}
            )

    limit_arrow_batch_size(spark)
    df = select_exact(chunks, *RECORD_FIELDS, "chunk_no", "chunk")
    df = df.where("record_type IN ('response', 'revisit')")
    if not in_order:
        deduplicated = df.repartition("record_id").dropDuplicates(
            ["record_id", "chunk_no"]
        )
        df = deduplicated.sortWithinPartitions("record_id", "chunk_no")
    manifest = df.mapInArrow(
        write_partition, "file string, records bigint, bytes bigint"
    )
    manifest.write.parquet(f"{folder}/_manifest/files")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/files")


def _read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    with io.BufferedReader(open_input_stream(uri), 1 << 20) as raw:
        is_compressed = raw.peek(2).startswith(b"\x1f\x8b")
        stream = gzip.open(raw) if is_compressed else raw
        try:
            for row in read_records(stream, chunk_bytes):
                yield row | {"file": uri}
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": uri, "error": str(error)}


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's WARC files as ordered chunks, using its manifest if there is one.

    In addition to the columns ``write_archives`` expects, each row has its source ``file``, the
    payload's running ``bytes_so_far`` and ``digest_so_far``, and ``is_last``. A corrupt file ends
    with a row containing only ``file`` and ``error``; the corrupt record has no last chunk.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for row in _read_file_chunks(uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row.get("chunk", b""))
                if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)

    if exists(spark, f"{folder}/_STARTED"):
        if not exists(spark, f"{folder}/_manifest/files/_SUCCESS"):
            raise WarcError(f"The archives in {folder} were never completed")
        path = concat(lit(f"{qualify_path(spark, folder)}/"), "file").alias("path")
        manifest = spark.read.schema("file string").parquet(f"{folder}/_manifest/files")
        paths = manifest.select(path).repartitionByRange(
            max(manifest.count(), 1), "path"
        )
    else:
        reader = spark.read.options(
            pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
        )
        paths = reader.format("binaryFile").load(folder).select("path")
    return paths.mapInArrow(read_files, from_arrow_schema(_READ_CHUNKS_SCHEMA))


def verify_records(chunks: DataFrame) -> DataFrame:
    """Validate records and return one row each, with the computed payload length and digest.

    A revisit inherits both from the response it references, whose page ID is ``original_page_id``.
    All three are null if that response is not in ``chunks``. A corrupt file or a digest mismatch
    raises an error.
    """
    mismatch = expr("record_type != 'revisit' AND payload_digest != digest_so_far")
    error = coalesce(
        "error", when(mismatch, lit("A payload does not match its digest"))
    )
    validated = chunks.where("is_last OR error IS NOT NULL").select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        when(col("record_type") == "revisit", col("refers_to")).alias("refers_to"),
        when(error.isNotNull(), raise_error(concat_ws(": ", "file", error)))
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    records = materialize(validated, "archived-records")
    responses, revisits = (
        records.where(f"refers_to {op}") for op in ("IS NULL", "IS NOT NULL")
    )
    payloads = responses.selectExpr(
        "record_id AS refers_to",
        "page_id AS original_page_id",
        "payload_bytes",
        "payload_digest",
    )
    referenced_ids = revisits.select("refers_to").distinct()
    originals = referenced_ids.join(
        payloads.dropDuplicates(["refers_to"]), "refers_to", "left"
    )
    resolved = join_lookup(
        revisits.drop("payload_bytes", "payload_digest"),
        materialize(originals, "revisited-records"),
        "refers_to",
        f"pmod(xxhash64(record_id), {SALT_BUCKETS})",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
