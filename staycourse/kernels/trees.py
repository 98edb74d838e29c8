"""Vectorized decision tree traversal for batches of rows.

A tree is an array of ``NODE`` records: the root comes first and children follow their parents.
A batch is a matrix with one row per feature (or class) and one column per table row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("left", "i4"),
        ("right", "i4"),
        ("leaf_value", "f8"),
        ("cover", "f8"),
        ("gain", "f8"),
        ("round_no", "i4"),
        ("class_code", "i4"),
    ]
)

# Sentinel ``feature`` value for leaf nodes.
LEAF = -1

BATCH_ROWS = 40_000

# (feature, threshold, missing_left)
SplitCondition = tuple[int, float, bool]


def coalesce_batches(
    batches: Iterable, concat: Callable = pa.concat_batches
) -> Iterator:
    """Concatenate Spark's small Arrow batches to amortize the per-batch cost of tree traversal."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BATCH_ROWS:
            yield concat(buffer)
            buffer = []
    if buffer:
        yield concat(buffer)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length double arrays to a batch matrix; nulls become NaN."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
        .T.copy()
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a batch matrix to a column of arrays."""
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def _to_bitset(mask: np.ndarray) -> int:
    return int.from_bytes(np.packbits(mask, bitorder="little"), "little")


class RowBitsets:
    """Integer bitsets over a batch, with one bit per row, so applying a split is a single ``&``.

    For missing values, ``value >= threshold`` must always be false, as it is for NaN.
    """

    def __init__(self, values: np.ndarray, missing: np.ndarray | None = None):
        self.size = values.shape[1]
        self._values = values
        self._missing = [
            _to_bitset(row)
            for row in (np.isnan(values) if missing is None else missing)
        ]
        self._answers = {}

    def going_right(self, split: SplitCondition) -> int:
        """Return the bitset of rows that take the right branch. Cached, as trees share splits."""
        if split not in self._answers:
            feature, threshold, missing_left = split
            right = _to_bitset(
                self._values[feature] >= self._values.dtype.type(threshold)
            )
            self._answers[split] = (
                right if missing_left else right | self._missing[feature]
            )
        return self._answers[split]

    def numbers(self, bit_planes: Sequence[int]) -> np.ndarray:
        """Return one integer per row, with bit k set if the row is in ``bit_planes[k]``."""
        num_bytes = (self.size + 7) // 8
        dtype = np.uint8 if len(bit_planes) <= 8 else np.uint16
        packed = b"".join(
            [plane.to_bytes(num_bytes, "little") for plane in bit_planes or [0]]
        )
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
        words = (
            bits.astype(dtype, copy=False).reshape(-1, 8 * num_bytes).view(np.uint64)
        )
        words <<= np.arange(len(words), dtype=np.uint64)[:, None]
        return np.bitwise_or.reduce(words).view(dtype)[: self.size].astype(np.intp)


def leaf_index_bitsets(tree: np.ndarray, bitsets: RowBitsets) -> list[int]:
    """Return the bit planes of each row's leaf index, to be decoded by ``RowBitsets.numbers``."""
    node_rows = {0: (1 << bitsets.size) - 1}
    leaf_rows = []
    for node_idx, node in enumerate(tree.tolist()):
        split, (left, right) = node[:3], node[3:5]
        if split[0] == LEAF:
            leaf_rows.append(node_rows[node_idx])
        else:
            node_rows[right] = node_rows[node_idx] & bitsets.going_right(split)
            node_rows[left] = node_rows[node_idx] ^ node_rows[right]

    bit_planes = []
    while len(leaf_rows) > 1:
        bit_planes.append(reduce(or_, leaf_rows[1::2]))
        leaf_rows = list(map(or_, leaf_rows[::2], [*leaf_rows[1::2], 0]))
    return bit_planes


def add_leaf_values(
    margins: np.ndarray, trees: Sequence[np.ndarray], bitsets: RowBitsets
) -> None:
    """Add each tree's output to its class margins in place. Small trees share a lookup table."""
    for code, margin in enumerate(margins):
        bit_planes, leaf_sums = [], np.zeros(1)
        for tree in (tree for tree in trees if tree["class_code"][0] == code):
            tree_planes = leaf_index_bitsets(tree, bitsets)
            if len(bit_planes) + len(tree_planes) > 8:
                margin += leaf_sums[bitsets.numbers(bit_planes)]
                bit_planes, leaf_sums = [], np.zeros(1)
            values = tree["leaf_value"][tree["feature"] == LEAF]
            values.resize(1 << len(tree_planes), refcheck=False)
            bit_planes = bit_planes + tree_planes
            leaf_sums = (values[:, None] + leaf_sums).ravel()
        margin += leaf_sums[bitsets.numbers(bit_planes)]


def log_loss_and_correct_count(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, int]:
    """Return a batch's total log loss and number of correct predictions.

    Ties between classes are broken by lowest class code.
    """
    shifted = margins - margins.max(axis=0)
    label_margins = shifted.ravel()[labels * len(labels) + np.arange(len(labels))]
    loses_tie = ((shifted == 0) & (np.arange(len(margins))[:, None] < labels)).any(
        axis=0
    )
    loss = np.log(np.exp(shifted).sum(axis=0)).sum() - label_margins.sum()
    return loss, np.count_nonzero((label_margins == 0) & ~loses_tie)
