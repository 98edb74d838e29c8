"""Test Python worker memory usage during BPE encoding. All texts are synthetic."""

import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from itertools import islice, product
from multiprocessing import get_context
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from staycourse.llm import bpe, bpe_words
from staycourse.llm.bpe_words import Words, compress_indices
from staycourse.llm.vocabulary import ByteBpe, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

MB = 1 << 20


class FakeBroadcast:
    """Broadcast variable stub that lets task code run outside Spark."""

    def __init__(self, value):
        self.value = value


def resident_bytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


def bytes_kept_after(task: bytes, repeats: int) -> int:
    suffixes = islice(product(ascii_lowercase, repeat=3), 10_000)
    words = pa.record_batch(
        {"word": [f" qzxjqzxj{''.join(suffix)}".encode() for suffix in suffixes]}
    )
    before = resident_bytes()
    for _ in range(repeats):
        assert sum(map(len, cloudpickle.loads(task)([words]))) == len(words)
    return resident_bytes() - before


def test_worker_releases_memory_after_encoding_words(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    tasks = []

    def capture_task(df, task, schema):
        tasks.append(cloudpickle.dumps(task))
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(type(docs), "mapInArrow", capture_task)
    monkeypatch.setattr(spark.sparkContext, "broadcast", FakeBroadcast)
    bpe.build_word_table(docs, ByteBpe.load(resolve_tokenizer_path()))
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        assert worker.submit(bytes_kept_after, tasks[-1], 8).result() < 15 * MB


def test_word_splitting_has_bounded_memory_overhead():
    texts = pa.array([b"Several ordinary words, repeated. " * 250_000])
    tracemalloc.start()
    try:
        words = Words.of(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(words.by_position) == 6 * 250_000 + 1
    assert peak < 3 * texts.nbytes


@pytest.mark.parametrize("stretch", [1, 2, 3, 7, 64])
def test_word_splitting_is_independent_of_scan_chunk_size(monkeypatch, stretch):
    texts = pa.array(
        [(text or "").encode() for text in [*EDGE_CASE_TEXTS, "é. ×, ÷!", ""]]
    )
    expected = Words.of(texts)
    monkeypatch.setattr(bpe_words, "SCAN_BYTES", stretch)
    words = Words.of(texts)
    assert words.distinct == expected.distinct
    assert words.by_position.tolist() == expected.by_position.tolist()
    assert words.text_offsets.tolist() == expected.text_offsets.tolist()


def test_batch_of_empty_texts_has_no_words():
    words = Words.of(pa.array([b"", b""]))
    assert words.text_offsets.tolist() == [0, 0, 0]
    for table_words in ([], [b"a"]):
        assert words.rows_in(pa.array(table_words, pa.binary())).tolist() == []


def test_assembling_token_ids_does_not_copy_common_word_table():
    common_ids = pa.array(
        [token_id.tobytes() for token_id in np.arange(200_000, dtype=np.int32)]
    )
    texts = pa.record_batch(
        {
            "text_key": [{"doc_id": 1}],
            "n_words": [3],
            "rows": [compress_indices(np.array([7, -1, 5], np.int32))],
            "rare": [[np.array([8, 9], np.int32).tobytes()]],
        }
    )
    pool = pa.default_memory_pool()
    before = pool.total_bytes_allocated()
    assert bpe._assemble_token_ids(texts, common_ids).to_pylist() == [
        {"doc_id": 1, "ids": [7, 8, 9, 5]}
    ]
    assert pool.total_bytes_allocated() - before < common_ids.nbytes / 10
