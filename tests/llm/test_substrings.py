"""Test substring deduplication against a sequential brute-force scan of all sliding windows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from staycourse.llm import substrings
from staycourse.llm.batches import rolling_hashes, word_hashes
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    edge_case_rows,
    random_words,
    sorted_tuples,
    split_words,
)
from tests.support import inject_first_attempt_failure, collect_sorted_rows


def expected_remaining_words(rows, width):
    first_occurrence = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            first_occurrence.setdefault(
                tuple(words[start : start + width]), (doc_id, start)
            )
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if first_occurrence[tuple(words[start : start + width])] < (doc_id, start):
                removed.update(range(start, start + width))
        yield doc_id, [
            word for position, word in enumerate(words) if position not in removed
        ]


def test_rolling_hash_is_independent_of_window_offset():
    hashes = rolling_hashes(word_hashes(b"a b c x a b c b a c"), 3)
    assert hashes.shape == (2, 8) and (hashes[:, 0] == hashes[:, 4]).all()
    assert len(np.unique(hashes)) == 14


@pytest.mark.parametrize("width", [3, 20])
def test_removes_all_but_first_occurrence(spark, monkeypatch, width):
    monkeypatch.setattr(substrings, "BUCKET_TEXT_BYTES", 30_000)
    rng = random.Random(width)
    passage = random_words(rng, 60)
    texts = [
        *(
            random_words(rng, n % 5)
            + passage[n % 7 : 60 - n]
            + random_words(rng, n % 3)
            for n in range(50)
        ),
        *(rng.choices(["a", "b", "A"], [9, 1, 1], k=90) for _ in range(30)),
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(-99, 0), 80), texts)
    ]
    rows += [
        *edge_case_rows(60_000),
        rows[0],
        min(rows),
        (2**62, rows[1][1]),
        (None, rows[2][1]),
    ]
    docs = make_documents(spark, rows)
    cleaned = substrings.remove_repeated_spans(docs, width)
    assert cleaned.columns == docs.columns
    actual = cleaned.collect()
    assert sorted_tuples(
        (row[0], split_words(row[1])) for row in actual
    ) == sorted_tuples(expected_remaining_words(rows, width))
    assert {row[2:] for row in actual} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = [
        "a b c d",
        " x\n\na b  c d\ty\n",
        "z\n a b c d a b \n",
        "c d",
        None,
        " a\tc ",
    ]
    docs = inject_first_attempt_failure(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    )
    spans = substrings.repeated_spans(docs, 2)
    assert collect_sorted_rows(spans) == [(1, [(1, 5)]), (2, [(1, 7)]), (3, [(0, 2)])]
    cleaned = substrings.remove_repeated_spans(
        docs.withColumn("n_chars", lit(-1)), 2, "n_chars"
    )
    assert [row[1:] for row in collect_sorted_rows(cleaned)] == [
        ("a b c d", -1),
        (" x\n\ny\n", 6),
        ("z", 1),
        ("", 0),
        (None, -1),
        (" a\tc ", -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_spans(make_documents(spark, [])).count() == 0
