"""Test the WordPiece automaton's token counts against naive greedy longest-match tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from staycourse.llm import batches
from staycourse.llm.token_counts import WordPieceCounter, count_tokens
from staycourse.llm.vocabulary import WordPieces, resolve_tokenizer_path
from tests.llm.corpus import make_documents, edge_case_rows, sorted_tuples, split_words
from tests.support import get_physical_plan

PIECE_SETS = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=12
)


def greedy_token_count(word: bytes, pieces: WordPieces) -> int:
    remaining, vocab, count = pieces.marker + word, pieces.opening, 0
    while remaining:
        lengths = [
            size
            for size in range(1, min(len(remaining), 130) + 1)
            if remaining[:size] in vocab
        ]
        if not lengths:
            return 0
        remaining, vocab, count = remaining[lengths[-1] :], pieces.continuing, count + 1
    return count


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    PIECE_SETS,
    PIECE_SETS,
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=10),
)
def test_counts_match_greedy_tokenization_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    pieces = WordPieces(initial_pieces | {b"a"}, continuation_pieces | {b"b"})
    counter = WordPieceCounter(pieces)
    for word in map(str.encode, words):
        assert counter.count(word) == greedy_token_count(word, pieces)


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    tokens = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##é"]
    (tmp_path / "vocab.txt").write_text("\n".join(tokens), "utf-8")
    counter = WordPieceCounter(WordPieces.load(f"{tmp_path}/vocab.txt"))
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(tokens)}, unk_token="[UNK]"
    )
    for word in ["abcdz", "abcdy", "abcdx", "abcd", "abc", "ééb", "b", "è"]:
        assert max(counter.count(word.encode()), 1) == len(model.tokenize(word))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_tokens_for_every_row_without_shuffle(spark, name):
    pieces = WordPieces.load(resolve_tokenizer_path(name))
    rows = edge_case_rows(20_000)

    def expected_row(doc_id, text):
        counts = [
            greedy_token_count(word.encode(), pieces) for word in split_words(text)
        ]
        return doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)

    counts_df = count_tokens(make_documents(spark, rows), pieces)
    assert sorted_tuples(counts_df.collect()) == sorted_tuples(
        expected_row(*row) for row in rows
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents(spark, []), WordPieces(frozenset(), frozenset())
        ).count()
        == 0
    )


def test_long_text_is_chunked_at_word_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 4)
    text = b" a bcdefghij  k\n\nlm nop q"
    assert [
        word for words in batches.iter_word_chunks(text) for word in words
    ] == text.split()
