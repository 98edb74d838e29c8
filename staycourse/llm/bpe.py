"""Byte-level BPE encoding via a distinct-word table, and decoding via a vocabulary lookup.

Texts are split into words and deduplicated, so the merge rules run once per distinct word. The
token ids are then joined back to the word positions. The most frequent words, up to a size limit
in bytes, are broadcast so that hot keys are never shuffled. All other words go through a shuffle
join.
"""

from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    floor,
    length,
    lit,
    log2,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from staycourse.llm.batches import (
    release_memory,
    with_memory_release,
    run_starts,
    rebatch_by_runs,
)
from staycourse.llm.bpe_words import (
    WHITESPACE,
    PUNCTUATION,
    Words,
    concat_by_offsets,
    compress_indices,
    unsqueezed,
)
from staycourse.llm.frames import (
    limit_arrow_batch_size,
    alias_extra_columns,
    select_texts,
    utf8,
)
from staycourse.llm.vocabulary import ByteBpe
from staycourse.storage import ScratchDir, materialize

BROADCAST_BYTES = 32 << 20
OFFSET_BYTES = 8
WORDS_PER_BATCH = 1 << 19

# Token ids per row in the vocabulary join. An extra row costs far more than an extra lookup.
IDS_PER_ROW = 12

_TEXT_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def _keyed_texts(docs: DataFrame) -> DataFrame:
    sanitized = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    key = struct("doc_id", xxhash64("text").alias("text_hash")).cast(_TEXT_KEY)
    return sanitized.select(key.alias("text_key"), utf8("text"))


def _map_in_arrow(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` and release memory after ``func`` finishes and drops its references."""
    return df.mapInArrow(lambda batches: with_memory_release(func(batches)), schema)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.of(batch["text"])
        yield pa.record_batch(
            {"word": words.distinct, "uses": np.bincount(words.by_position)}
        )


def _word_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the cache: it outlives the tokenizer, so a worker would leak memory with every task.
    tokenizer.model._resize_cache(0)
    return tokenizer


def build_word_table(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return each distinct ``word`` with its count (``uses``) and token ids ``packed`` as int32."""
    if any(set(token) & set(WHITESPACE + PUNCTUATION) for token in bpe.added.values()):
        raise ValueError("Added tokens that could span two words are not supported")
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(bpe.definition)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(tokenizer_json_bc.value)
        for batch in batches:
            packed = [
                array(
                    "i", tokenizer.encode(word.decode(), add_special_tokens=False).ids
                ).tobytes()
                for word in batch["word"].to_pylist()
            ]
            yield batch.append_column("packed", pa.array(packed, pa.binary()))

    partial_counts = _map_in_arrow(
        _keyed_texts(docs).select("text"), _count_words, "word binary, uses bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return _map_in_arrow(
        word_counts, encode_words, "word binary, uses bigint, packed binary"
    )


def _common_word_filter(word_table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the most frequent words that together fit in ``max_bytes``."""
    freq_bucket = floor(log2("uses") * 8)
    entry_bytes = length("word") + length("packed") + OFFSET_BYTES
    bucket_sizes = word_table.groupBy(freq_bucket).agg(F.sum(entry_bytes)).collect()
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return freq_bucket > bucket
    return lit(True)


def _broadcast_words(common_words: DataFrame) -> list[Broadcast]:
    """Broadcast ``word`` and ``packed``, most frequent first because small indices compress best.

    The columns are broadcast separately because no task needs both, and a worker retains the
    broadcasts its last task loaded.
    """
    entries = common_words.toArrow().sort_by([("uses", "descending")])
    sc = common_words.sparkSession.sparkContext
    return [sc.broadcast(entries[name].combine_chunks()) for name in ("word", "packed")]


def _encode_rare_words(
    texts: DataFrame, common_words_bc: Broadcast, rare_words: DataFrame
) -> DataFrame:
    """Return the packed token ids of the rare words for each ``text_key``, ordered by position."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"])
            positions = np.flatnonzero(words.rows_in(common_words_bc.value) < 0)
            text_indices = words.text_offsets.searchsorted(positions, "right") - 1
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(text_indices),
                    "position": positions - words.text_offsets[text_indices],
                    "word": words.distinct.take(words.by_position[positions]),
                }
            )

    occurrences = _map_in_arrow(
        texts, extract_rare_words, f"text_key {_TEXT_KEY}, position bigint, word binary"
    )
    # Deduplicate while the occurrences are still partitioned by word.
    joined = occurrences.join(rare_words, "word").distinct()
    by_text = joined.drop("word").repartition("text_key").groupBy("text_key")
    return by_text.agg(
        expr("sort_array(collect_list(struct(position, packed))).packed AS rare")
    )


def _index_common_words(texts: DataFrame, common_words_bc: Broadcast) -> DataFrame:
    """Return each text's ``n_words`` and common-word indices (``rows``), with -1 for rare words."""

    def lookup_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"])
            indices_by_text = np.split(
                words.rows_in(common_words_bc.value), words.text_offsets[1:-1]
            )
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"],
                    "n_words": np.diff(words.text_offsets),
                    "rows": [compress_indices(indices) for indices in indices_by_text],
                }
            )

    return _map_in_arrow(
        texts, lookup_common_words, f"text_key {_TEXT_KEY}, n_words bigint, rows binary"
    )


def _assemble_token_ids(batch: pa.RecordBatch, common_ids: pa.Array) -> pa.RecordBatch:
    """Assemble token ids in word order, taking common words by index and ``rare`` ones in sequence."""
    word_counts = batch["n_words"].to_pylist()
    rare_ids = batch["rare"].flatten()
    indices = np.concatenate(
        list(map(unsqueezed, batch["rows"].to_pylist(), word_counts))
    )
    is_common = indices >= 0
    matched_ids = common_ids.take(indices[is_common])
    indices[is_common] = np.arange(len(matched_ids), dtype=np.int32)
    indices[~is_common] = len(matched_ids) + np.arange(len(rare_ids), dtype=np.int32)
    ids_by_position = pa.concat_arrays([matched_ids, rare_ids]).take(indices)
    ids_by_text = concat_by_offsets(
        ids_by_position, np.cumsum([0, *word_counts])
    ).to_pylist()
    ids = pa.array(
        [np.frombuffer(packed, np.int32) for packed in ids_by_text],
        pa.list_(pa.int32()),
    )
    return pa.record_batch({"doc_id": batch["text_key"].field("doc_id"), "ids": ids})


def encode(
    docs: DataFrame, bpe: ByteBpe, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of every row, matching the tokenizers library.

    Special tokens are not added, but any that appear literally in a text map to their ids. Null
    or empty text produces no ids. Rows with a null or duplicate ``doc_id`` are encoded normally.
    ``broadcast_bytes`` affects only the query plan, not the result.
    """
    texts = _keyed_texts(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        table = scratch.table(build_word_table(docs, bpe))
        is_common = _common_word_filter(table, broadcast_bytes)
        common_words_bc, common_ids_bc = _broadcast_words(table.filter(is_common))
        release_memory()
        rare_ids = materialize(
            _encode_rare_words(
                texts, common_words_bc, table.filter(~is_common).drop("uses")
            ),
            "rare-words",
        )

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch["n_words"].to_numpy().cumsum() // WORDS_PER_BATCH
            for start, end in pairwise([*run_starts(chunk_ids), len(batch)]):
                yield _assemble_token_ids(
                    batch.slice(start, end - start), common_ids_bc.value
                )

    # Force a shuffle here; otherwise each task would keep an extra Python worker alive.
    joined = _index_common_words(texts, common_words_bc).join(
        rare_ids.hint("merge"), "text_key", "left"
    )
    return _map_in_arrow(joined, assemble_batches, "doc_id bigint, ids array<int>")


def _head_positions(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["head"].value_lengths().to_numpy())


def _merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each original row's consecutive pieces. A non-empty ``head`` starts a new row."""
    for batch in rebatch_by_runs(batches, _head_positions):
        starts = _head_positions(batch)
        pieces = concat_by_offsets(batch["piece"], np.append(starts, len(batch)))
        yield pa.record_batch({"head": batch["head"].take(starts), "piece": pieces})


def decode(df: DataFrame, bpe: ByteBpe, output_col: str = "decoded") -> DataFrame:
    """Decode each row's ``ids`` into ``output_col``, replacing any existing column of that name.

    Special tokens are included in the text. Null or unknown ids are skipped, a null array decodes
    to an empty string, and invalid UTF-8 becomes U+FFFD. The vocabulary is broadcast, which
    preserves token order and avoids a shuffle.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    id_to_piece = bpe.pieces | bpe.added
    vocabulary = pa.table(
        {
            "id": pa.array(list(id_to_piece), pa.int32()),
            "piece": list(id_to_piece.values()),
        }
    )
    pieces = broadcast(
        materialize(spark.createDataFrame(vocabulary).coalesce(1), "pieces")
    )

    aliased = alias_extra_columns(df, "ids")
    starts = f"sequence(0, greatest(size(ids) - 1, 0), {IDS_PER_ROW})"
    # Only a row's first chunk of ids carries its columns. Later chunks get an empty array, because
    # Arrow takes quadratic time to write runs of null lists.
    head = (
        f"if(start = 0, array(struct({', '.join(aliased.columns)})), array()) AS head"
    )
    offsets = range(IDS_PER_ROW)
    joined = aliased.selectExpr("*", f"explode_outer({starts}) AS start").selectExpr(
        head, *(f"get(ids, start + {offset}) AS id{offset}" for offset in offsets)
    )
    for offset in offsets:
        joined = joined.join(
            pieces.toDF(f"id{offset}", f"piece{offset}"), f"id{offset}", "left"
        )
    piece = concat(*(coalesce(f"piece{offset}", lit(b"")) for offset in offsets))
    decoded_chunks = joined.select("head", piece.alias("piece"))

    alias_to_name = {
        alias: name
        for alias, name in zip(aliased.columns, df.columns)
        if name != output_col
    }
    text = make_valid_utf8(col("piece").cast("string"))
    merged = _map_in_arrow(decoded_chunks, _merge_pieces, decoded_chunks.schema)
    passthrough_cols = (col("head")[0][alias] for alias in alias_to_name)
    return merged.select(*passthrough_cols, text).toDF(
        *alias_to_name.values(), output_col
    )
