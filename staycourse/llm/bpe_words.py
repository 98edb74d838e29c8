"""Pre-tokenize a batch of texts into words that byte-level BPE encodes independently.

A word includes its leading whitespace. Word boundaries fall before ASCII whitespace that does not
follow whitespace of any kind, and between a Latin letter or digit and a ``PUNCTUATION`` character.
No BPE merge crosses these boundaries, regardless of the tokenizer's Unicode version.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = b".,;:!?"
SCAN_BYTES = 1 << 18

_OTHER, _LETTER, _MARK, _BLANK = range(4)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in WHITESPACE
        else _MARK if byte in PUNCTUATION else _LETTER * bytes([byte]).isalnum()
    )
    for byte in range(256)
)


def _word_starts(text: bytes) -> np.ndarray:
    """Return the byte offsets at which words start. ``text`` must come from valid UTF-8."""
    codes = np.frombuffer(text, np.uint8)
    classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    candidates = np.flatnonzero(classes >= _MARK)
    prev1, prev2, prev3 = (
        codes.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    prev_class = classes.take(candidates - 1, mode="clip")
    # All non-ASCII whitespace is encoded with one of these UTF-8 prefixes.
    may_follow_whitespace = (prev_class == _BLANK) | (prev2 == 0xC2)
    may_follow_whitespace |= (
        (prev3 >= 0xE1) & (prev3 <= 0xE3) & ((prev2 <= 0x81) | (prev2 == 0x9A))
    )
    # Characters with lead byte C3 are letters, except for the multiplication and division signs.
    follows_letter = (prev_class == _LETTER) | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    return candidates[
        np.where(classes[candidates] == _BLANK, ~may_follow_whitespace, follows_letter)
    ]


def _word_offsets(text_buffer: memoryview, text_starts: np.ndarray) -> np.ndarray:
    """Return the start offset of each word in the concatenated texts, plus the final end offset.

    The buffer is scanned in chunks because a scan uses many times its input size in memory.
    """
    offsets = []
    for start in range(0, len(text_buffer) + 1, SCAN_BYTES):
        # Overlap the chunks: a word boundary depends on the preceding three bytes.
        scan_start = max(start - 3, 0)
        end = start + SCAN_BYTES
        is_start = np.zeros(end - scan_start, bool)
        is_start[_word_starts(bytes(text_buffer[scan_start:end]))] = True
        is_start[
            text_starts[slice(*text_starts.searchsorted([start, end]))] - scan_start
        ] = True
        offsets.append(
            (start + np.flatnonzero(is_start[start - scan_start :])).astype(np.int32)
        )
    return np.concatenate(offsets)


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive offsets."""
    groups = pa.ListArray.from_arrays(offsets.astype(np.int32), parts)
    return pc.binary_join(groups, pa.scalar(b"", parts.type))


def compress_indices(rows: np.ndarray) -> bytes:
    """Compress row indices to about half the size of their words. Byte shuffling improves the ratio."""
    return pa.compress(
        rows.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def unsqueezed(data: bytes, count: int) -> np.ndarray:
    """Decompress ``count`` row indices from the output of ``compress_indices``."""
    byte_planes = np.frombuffer(
        pa.decompress(data, 4 * count, "zstd", asbytes=True), np.uint8
    )
    return np.frombuffer(byte_planes.reshape(4, count).T.tobytes(), np.int32)


@dataclass(frozen=True)
class Words:
    """A batch's dictionary-encoded words: ``distinct`` values, per-position indices and text offsets."""

    distinct: pa.Array
    by_position: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null, UTF-8 encoded texts into words."""
        text_buffer = concat_by_offsets(texts, np.array([0, len(texts)]))[0].as_buffer()
        text_starts = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
        offsets = _word_offsets(memoryview(text_buffer), text_starts)
        buffers = [None, pa.py_buffer(offsets), text_buffer]
        words = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            offsets.searchsorted(text_starts),
        )

    def rows_in(self, lookup_words: pa.Array) -> np.ndarray:
        """Hash join with ``lookup_words``, returning each position's row index, or -1 if unmatched."""
        matches = pc.index_in(lookup_words, self.distinct)
        indices = np.full(len(self.distinct), -1, np.int32)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return indices[self.by_position]
