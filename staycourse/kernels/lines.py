"""Track quote state across the lines of each text file block, and write lines to files."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from staycourse.kernels.files import published

RUNNING_COUNTS = ("lines", "flips", "starts_if_outside", "starts_if_inside")


def running_counts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield each line's ``RUNNING_COUNTS`` within its block, given (block, is_odd, has_text).

    A line with an odd number of quotes toggles between inside and outside a quoted field. The
    initial quote state of a block is unknown, so record starts are counted for both states.
    """
    current_block, totals = None, 0
    for columns in batches:
        blocks, is_odd, has_text = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        chunks = []
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        ):
            if blocks[start] != current_block:
                current_block = blocks[start]
                totals = np.zeros((len(RUNNING_COUNTS), 1), np.int64)
            flips = is_odd[start:end]
            nonempty = has_text[start:end]
            is_flipped = (totals[1] + flips.cumsum() - flips) % 2 == 1
            deltas = np.stack(
                [
                    np.ones_like(flips),
                    flips,
                    nonempty & ~is_flipped,
                    nonempty & is_flipped,
                ]
            )
            chunks.append(totals + deltas.cumsum(axis=1))
            totals = chunks[-1][:, -1:]
        yield pa.StructArray.from_arrays(
            list(np.concatenate(chunks, axis=1)), RUNNING_COUNTS
        )


def write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write (``file``, ``text``) rows to their files and yield the line count per file.

    Rows for the same file must be contiguous.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    line_counts = {}
    for file_name, file_rows in groupby(rows, itemgetter(0)):
        with published(f"{folder}/{file_name}") as stream:
            for line_counts[file_name], (_, text) in enumerate(file_rows, start=1):
                stream.write(text + b"\n")
    if line_counts:
        yield pa.record_batch(
            {"file": list(line_counts), "lines": list(line_counts.values())}
        )
