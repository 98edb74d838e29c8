"""Deduplicate substrings by removing passages that occur earlier in the corpus.

Each fixed-width sliding window of words gets two Rabin-Karp hashes: one selects a bucket, and the
other identifies the window within it. The bucket count scales with the corpus while the bucket
size stays constant, keeping the per-window collision probability near 1e-13. Spark ranks each
window's occurrences in corpus order, and all but the first are merged into maximal spans to remove.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    nvl2,
    posexplode,
    rank,
    sort_array,
)

from staycourse.llm.batches import run_starts, rolling_hashes, word_hashes
from staycourse.llm.frames import alias_extra_columns, select_texts, utf8
from staycourse.storage import materialize

WINDOW_WORDS = 20
BUCKET_TEXT_BYTES = 16 << 20

_PACKED_WINDOWS_SCHEMA = "bucket int, is_repeat boolean, hash array<bigint>, doc_id array<bigint>, start array<int>"


def _find_batch_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows known to have an earlier occurrence in the same batch."""
    order = np.argsort(hashes[0])
    runs = run_starts(hashes[0][order], hashes[1][order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(
        np.minimum.reduceat(order, runs), np.diff(runs, append=len(order))
    )
    return (doc_ids[first_idx] < doc_ids) | (starts[first_idx] < starts)


def _pack_windows(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack a batch's windows into one row of arrays per bucket and ``is_repeat`` value.

    This shuffles far less data than one row per window. Only a window's first occurrence needs to
    be compared across batches. The rest are flagged as repeats and sent to random buckets to avoid
    skew, even when a passage occurs in a third of all documents.
    """
    batch = batch.sort_by("doc_id")
    windows = [
        rolling_hashes(word_hashes(text), width) for text in batch["text"].to_pylist()
    ]
    counts = [doc_windows.shape[1] for doc_windows in windows]
    if not any(counts):
        return
    hashes = np.concatenate(windows, axis=1)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    starts = np.concatenate([np.arange(count, dtype=np.int32) for count in counts])
    is_repeat = _find_batch_duplicates(hashes, doc_ids, starts)
    window_keys, bucket_keys = hashes.view(np.int64)
    random_buckets = np.random.default_rng(abs(int(doc_ids[0]))).integers(
        n_buckets, size=len(counts)
    )
    window_keys = np.where(is_repeat, doc_ids, window_keys)
    bucket_keys = np.where(is_repeat, np.repeat(random_buckets, counts), bucket_keys)

    group_keys = (bucket_keys % n_buckets * 2 + is_repeat).astype(
        np.min_scalar_type(2 * n_buckets)
    )
    order = np.argsort(group_keys, kind="stable")
    group_starts = run_starts(group_keys[order])
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    columns = {"hash": window_keys, "doc_id": doc_ids, "start": starts}
    yield pa.record_batch(
        {
            "bucket": (group_keys[order[group_starts]] // 2).astype(np.int32),
            "is_repeat": is_repeat[order[group_starts]],
            **{
                name: pa.ListArray.from_arrays(offsets, columns[name][order])
                for name in columns
            },
        }
    )


def repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document with a repeated window of ``width`` words.

    A window is a repeat if the same words occur in a document with a smaller id, or earlier in the
    same document. Spans are sorted, maximal, half-open ranges ``[start, end)`` of word positions.
    Rows with a null id are ignored. Rows with the same id are treated as one document: they are
    not duplicates of each other, and they share the same spans.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    texts = (
        select_texts(docs).filter("doc_id IS NOT NULL").select("doc_id", utf8("text"))
    )
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(text_bytes / BUCKET_TEXT_BYTES))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pack_windows(batch, width, n_buckets)

    windows = (
        texts.mapInArrow(hash_windows, _PACKED_WINDOWS_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .select("*", posexplode("hash").alias("place", "window"))
        .selectExpr(
            "window",
            "bucket",
            "is_repeat",
            "doc_id[place] doc_id",
            "start[place] start",
        )
    )
    in_corpus_order = Window.partitionBy("window", "bucket", "is_repeat").orderBy(
        "doc_id", "start"
    )
    repeats = windows.withColumn("occurrence", rank().over(in_corpus_order)).filter(
        "is_repeat OR occurrence > 1"
    )
    starts = repeats.groupBy("doc_id").agg(
        sort_array(collect_set("start")).alias("starts")
    )
    first_starts = (
        f"filter(starts, (at, i) -> coalesce(at - get(starts, i - 1) > {width}, true))"
    )
    last_starts = (
        f"filter(starts, (at, i) -> coalesce(get(starts, i + 1) - at > {width}, true))"
    )
    to_span = f"(first, last) -> named_struct('start', first, 'end', last + {width})"
    spans = starts.selectExpr(
        "doc_id", f"zip_with({first_starts}, {last_starts}, {to_span}) AS spans"
    )
    return materialize(spans, "repeated-spans")


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    byte_values = np.frombuffer(text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
    word_starts = np.append(word_boundaries[::2], len(text))
    positions = [
        position for span in spans for position in (span["start"], span["end"])
    ]
    offsets = [0, *word_starts.take(positions, mode="clip"), len(text)]
    cleaned = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return cleaned.rstrip() if offsets[-2] == len(text) else cleaned


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    cleaned = [
        _remove_spans(text, doc_spans) if text and doc_spans else text
        for text, doc_spans in rows
    ]
    return pa.array(cleaned, texts.type)


def remove_repeated_spans(
    docs: DataFrame, width: int = WINDOW_WORDS, length_column: str | None = None
) -> DataFrame:
    """Remove the spans found by ``repeated_spans`` from ``text``, keeping all rows and columns.

    Whitespace in the remaining text is preserved. Null texts and texts without repeats are
    unchanged, and a fully duplicated text becomes empty. If ``length_column`` exists in the table,
    it is updated with the new length of each modified text.
    """
    length_columns = [name for name in docs.columns if name == length_column]
    rows = alias_extra_columns(docs, "doc_id", "text", *length_columns)
    cleaned_text = arrow_udf(_remove_spans_batch, "binary")(
        col("text").cast("binary"), "spans"
    )
    joined = rows.join(repeated_spans(docs, width), "doc_id", "left")
    cleaned = joined.withColumn("text", cleaned_text.cast("string"))
    for name in length_columns:
        length = F.length("text").cast(rows.schema[name].dataType)
        cleaned = cleaned.withColumn(name, nvl2("spans", length, name))
    return cleaned.select(rows.columns).toDF(*docs.columns)
