"""Count greedy longest-match WordPiece tokens in linear time, without materializing the tokens.

The vocabulary becomes a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021).
The paper stores a list of failure pops for each node; this implementation stores only their count.
"""

from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from staycourse.llm.batches import iter_word_chunks
from staycourse.llm.frames import select_texts, utf8
from staycourse.llm.vocabulary import WordPieces

MAX_CACHED_WORDS = 1 << 18
MAX_CACHED_BYTES = 64

_OPENING_ROOT = 0
_CONTINUING_ROOT = 1
_NO_LINK = -1


class WordPieceCounter:
    """Trie-based token counter. Nodes are integer IDs; edges are keyed by ``node << 8 | byte``."""

    def __init__(self, vocab: WordPieces):
        self._marker = vocab.marker
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, tokens in enumerate((vocab.opening, vocab.continuing)):
            for token in tokens:
                node = root
                for byte in token:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [_NO_LINK] * len(children)
        self._pops = [0] * len(children)
        self._link(children, terminal_nodes)

    def _link(self, children: list[dict[int, int]], terminal_nodes: set[int]) -> None:
        """Compute each node's failure link and failure pop count in breadth-first order."""
        queue = deque([_OPENING_ROOT, _CONTINUING_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _CONTINUING_ROOT, 1
                    continue
                fallback = self._links[parent]
                pops = self._pops[parent]
                while fallback != _NO_LINK and byte not in children[fallback]:
                    fallback, pops = self._links[fallback], pops + self._pops[fallback]
                if fallback != _NO_LINK:
                    self._links[node], self._pops[node] = children[fallback][byte], pops

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, count = _OPENING_ROOT, 0
        for byte in self._marker + word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, count = links[node], count + pops[node]
                if node == _NO_LINK:
                    return 0
            node = child
        while node not in (_CONTINUING_ROOT, _NO_LINK):
            node, count = links[node], count + pops[node]
        return 0 if node == _NO_LINK else count


def count_tokens(docs: DataFrame, vocab: WordPieces) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    As in WordPiece, a word that cannot be fully matched counts as one unknown token. Unlike
    WordPiece, there is no word length limit. All counts are zero for null or empty text. Rows with
    a null or duplicate ``doc_id`` are processed normally.
    """
    count = WordPieceCounter(vocab).count

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_count = lru_cache(MAX_CACHED_WORDS)(count)

        def compute_totals(text: bytes) -> tuple[int, int, int]:
            histogram = Counter(
                cached_count(word) if len(word) <= MAX_CACHED_BYTES else count(word)
                for words in iter_word_chunks(text)
                for word in words
            )
            total_tokens = sum(
                max(n_tokens, 1) * freq for n_tokens, freq in histogram.items()
            )
            return histogram.total(), total_tokens, histogram[0]

        for batch in batches:
            columns = zip(*map(compute_totals, batch["text"].to_pylist()))
            counts = dict(zip(("n_words", "n_tokens", "n_unknown"), columns))
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return (
        select_texts(docs)
        .select("doc_id", utf8("text"))
        .mapInArrow(count_batches, schema)
    )
