"""Text quality metrics and the rejection rules based on them.

The rules follow Rae et al. (2021), with thresholds loose enough for any language that separates
words with spaces.
"""

import operator
import re
from collections import Counter
from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np

from staycourse.llm.batches import rolling_hashes, word_hashes

REPEAT_WINDOW = 5

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())
_WORD_WITH_LETTER = re.compile(r"[^\W\d_][^\x20\x09-\x0D]*")


class TextMetrics:
    """Lazily computed quality metrics for a UTF-8 encoded text."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The whitespace-separated words, in order."""
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text.translate(None, _WHITESPACE + _UTF8_CONTINUATIONS))

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup and tables."""
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated 5-grams, including their first occurrences."""
        ngram_hashes = rolling_hashes(word_hashes(self.text)[0], REPEAT_WINDOW)
        sorted_hashes = np.sort(ngram_hashes)
        repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(repeated):
            return 0
        starts = np.flatnonzero(np.isin(ngram_hashes, repeated))
        return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW

    @cached_property
    def n_letter_words(self) -> int:
        """The number of words containing at least one letter."""
        return len(_WORD_WITH_LETTER.findall(self.text.decode(errors="replace")))

    @cached_property
    def n_stutters(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def top_word_uses(self) -> int:
        """The number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_bullet_lines(self) -> int:
        """The number of lines that start with a bullet."""
        return sum(line.lstrip().startswith(_BULLETS) for line in self.lines)

    @cached_property
    def n_ellipsis_lines(self) -> int:
        """The number of lines that end with an ellipsis."""
        return sum(line.rstrip().endswith(_ELLIPSES) for line in self.lines)


# A rule returns True to reject a text. It must handle any text, including an empty one.
Rules = Mapping[str, Callable[[TextMetrics], bool]]

BASE_RULES: Rules = {
    "too_short": lambda m: m.n_words < 10,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
}

RULES: Rules = {
    **BASE_RULES,
    "odd_word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
    "many_symbols": lambda m: m.n_symbols > max(5, 0.2 * m.n_words),
    "repeated_lines": lambda m: m.n_dup_lines > max(2, 0.3 * len(m.lines)),
    "few_letter_words": lambda m: m.n_letter_words < 0.6 * m.n_words,
    "stuttering": lambda m: m.n_stutters > max(3, 0.3 * m.n_words),
    "one_word_dominates": lambda m: m.top_word_uses > max(10, 0.4 * m.n_words),
    "bullet_list": lambda m: m.n_bullet_lines > max(3, 0.9 * len(m.lines)),
    "cut_off_lines": lambda m: m.n_ellipsis_lines > max(2, 0.3 * len(m.lines)),
}
