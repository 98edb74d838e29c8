"""Executor-side batch helpers for hashing words and n-grams and grouping consecutive rows."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

PIECE_BYTES = 1 << 20
TARGET_BATCH_BYTES = 2 << 20

_WHITESPACE_PATTERN = re.compile(rb"\s")
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in chunks, to limit memory use on long texts."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + PIECE_BYTES)
        end = match.end() if match else len(text)
        yield text[start:end].split()
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape (2, num_words)."""
    digests = (
        b"".join(map(xxhash.xxh3_128_digest, words)) for words in iter_word_chunks(text)
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each sliding window along the last axis.

    Each hash is the difference of two polynomial prefix sums, divided by the power of the base at
    the window start, so the cost is independent of ``window_size``.
    """
    num_windows = hashes.shape[-1] - window_size + 1
    if num_windows <= 0:
        return hashes[..., :0]
    powers = np.full(hashes.shape[-1], _BASE, np.uint64).cumprod()
    prefix_sums = (hashes * powers).cumsum(axis=-1)
    window_sums = prefix_sums[..., window_size - 1 :].copy()
    window_sums[..., 1:] -= prefix_sums[..., : num_windows - 1]
    return window_sums * np.full(num_windows, _INVERSE_BASE, np.uint64).cumprod()


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


@contextmanager
def _system_pool() -> Iterator[pa.MemoryPool]:
    """Temporarily use the system allocator so that Arrow, NumPy and Python share freed memory."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield pa.default_memory_pool()
    finally:
        pa.set_memory_pool(previous_pool)


def release_memory() -> None:
    """Release this process's unused memory to the operating system."""
    pa.default_memory_pool().release_unused()
    # PyArrow releases the current default pool, whichever pool release_unused() is called on.
    with _system_pool() as pool:
        pool.release_unused()


def with_memory_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches, releasing memory before and after to reduce idle worker footprint."""
    release_memory()
    with _system_pool():
        yield from batches
    release_memory()


def rebatch_by_runs(
    batches: Iterable[pa.RecordBatch],
    find_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows at run boundaries so that no run spans two batches."""
    buffer, num_bytes = [], 0
    for batch in batches:
        num_bytes += batch.get_total_buffer_size()
        split_idx = (
            int(find_starts(batch).max(initial=0))
            if num_bytes >= TARGET_BATCH_BYTES
            else 0
        )
        if split_idx:
            yield pa.concat_batches([*buffer, batch.slice(0, split_idx)])
            buffer, num_bytes = [], 0
        buffer.append(batch.slice(split_idx))
    if buffer:
        yield pa.concat_batches(buffer)


def iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Rows must be sorted by ``keys``, which must be numeric."""

    def find_starts(batch: pa.RecordBatch) -> np.ndarray:
        return run_starts(*(batch[key].to_numpy() for key in keys))

    for batch in rebatch_by_runs(batches, find_starts):
        for start, end in pairwise([*find_starts(batch), len(batch)]):
            yield batch.slice(start, end - start)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
