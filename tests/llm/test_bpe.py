"""Test that join-based BPE encoding and decoding match the tokenizers library on whole texts."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from staycourse.llm import bpe, jobs
from staycourse.llm.bpe_words import Words
from staycourse.llm.vocabulary import ByteBpe, resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_rows,
    table,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import run_concurrently

RNG = random.Random(2)
FRAGMENTS = [
    *"".join(filter(None, EDGE_CASE_TEXTS)),
    "'s",
    "'ll",
    "<|endoftext|>",
    *" \n.," * 10,
]
ROWS = edge_case_rows(30_000) + [
    (100 + n, "".join(RNG.choices(FRAGMENTS, k=40))) for n in range(400)
]
BROADCAST_BYTES = {"no word": 0, "some words": 20_000}


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def runs(spark, tokenizer, small_dir):
    def run_case(case):
        if case == "job":
            return jobs.bpe_round_trip(spark, small_dir).collect()
        docs = make_documents(spark, [] if case == "empty" else ROWS)
        encoded = bpe.encode(docs, tokenizer, BROADCAST_BYTES.get(case, 1))
        return bpe.decode(encoded, tokenizer).collect()

    return run_concurrently(run_case, [*BROADCAST_BYTES, "job", "empty"])


@pytest.mark.parametrize("broadcast", BROADCAST_BYTES)
def test_token_ids_match_library_and_round_trip(runs, library, broadcast):
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in ROWS
    ]
    assert sorted_tuples(runs[broadcast].result()) == sorted_tuples(expected)


def test_job_returns_digests_of_token_ids_and_text(runs, library, small_dir):
    def expected_row(doc):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert sorted_tuples(runs["job"].result()) == sorted_tuples(map(expected_row, docs))


def test_empty_input_returns_no_rows(runs):
    assert runs["empty"].result() == []


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library):
    byte_id_lists = (RNG.choices(range(256), k=6) for _ in range(300))
    id_lists = [None, [], [50256, 99_999], [None, 64], *byte_id_lists]
    df = table(
        spark, [(ids, "old") for ids in id_lists], "ids array<int>, decoded string"
    )
    decoded = bpe.decode(with_conflicting_columns(df), tokenizer)
    assert decoded.columns == ["ids", *CONFLICTING_COLUMN_NAMES, "decoded"]
    assert [tuple(row) for row in decoded.collect()] == [
        (
            ids,
            *CONFLICTING_COLUMN_NAMES,
            library.decode([n for n in ids or [] if n is not None], False),
        )
        for ids in id_lists
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(resolve_tokenizer_path("word_bpe_49k.json"))


def test_word_boundaries_never_split_tokens(library):
    texts = [f"a{char}  {char}. {char} \n{char},," for char in map(chr, range(0x3100))]
    words = Words.of(pa.array(text.encode() for text in texts))
    encoded = [library.encode(word.decode()).ids for word in words.distinct.to_pylist()]
    actual_ids = [
        token_id for word_index in words.by_position for token_id in encoded[word_index]
    ]
    assert actual_ids == [
        token_id for text in texts for token_id in library.encode(text).ids
    ]
