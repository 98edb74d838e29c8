"""Exact path-dependent TreeSHAP values (Lundberg et al., 2020) for a batch of rows.

Consider a leaf with value ``v``. For feature ``j``, let ``z[j]`` be the fraction of cover that
follows the splits on ``j`` along the leaf's path, and ``o[j]`` be 1 if the row follows them all,
else 0. By Owen's multilinear extension (1972), the leaf's contribution to the Shapley value of
feature ``i`` is

    v * (o[i] - z[i]) * integral over t in [0, 1] of the product over j != i of
        ((1 - t) * z[j] + t * o[j])

The integrand is a polynomial, so Gauss-Legendre quadrature is exact. The result depends on a row
only through its split outcomes. Leaves are therefore grouped into blocks with few distinct splits,
and each block's attributions are precomputed for every outcome pattern and then looked up per row.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from staycourse.kernels.trees import LEAF, RowBitsets

SPLITS_PER_BLOCK = 8


def _leaf_paths(tree: np.ndarray) -> Iterator[tuple[float, list]]:
    """Yield each leaf's value and its path as (split, branch, cover fraction) tuples."""
    nodes = tree.tolist()
    covers = tree["cover"].tolist()
    values = tree["leaf_value"].tolist()
    stack = [(0, [])]
    while stack:
        node_idx, path = stack.pop()
        split = nodes[node_idx][:3]
        children = nodes[node_idx][3:5]
        if split[0] != LEAF:
            for branch, child in enumerate(children):
                stack.append(
                    (child, [*path, (split, branch, covers[child] / covers[node_idx])])
                )
        elif path:
            yield values[node_idx], path


def _group_leaves(leaves: list) -> Iterator[tuple[list, list]]:
    """Group adjacent leaves into blocks with few distinct splits, yielding (splits, leaves)."""
    block_splits, block = set(), []
    for value, path in leaves:
        path_splits = {split for split, _, _ in path}
        if block and len(block_splits | path_splits) > SPLITS_PER_BLOCK:
            yield sorted(block_splits), block
            block_splits, block = set(), []
        block_splits |= path_splits
        block.append((value, path))
    if block:
        yield sorted(block_splits), block


def _build_block_table(
    splits: list, leaves: list, points: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return a block's splits, features and attributions for every pattern of split outcomes."""
    features = sorted({split[0] for split in splits})
    cover_fractions = np.ones((len(leaves), len(features), 1))
    masks = np.zeros((2, *cover_fractions.shape), dtype=np.uint16)
    for leaf_idx, (_, path) in enumerate(leaves):
        for split, branch, fraction in path:
            feature_idx = features.index(split[0])
            cover_fractions[leaf_idx, feature_idx, 0] *= fraction
            masks[branch, leaf_idx, feature_idx, 0] |= 1 << splits.index(split)

    patterns = np.arange(1 << len(splits), dtype=np.uint16)
    deltas = ((patterns & masks[0] | ~patterns & masks[1]) == 0) - cover_fractions
    values = np.array([value for value, _ in leaves])[:, None]
    table = 0.0
    for point, weight in zip(points, weights):
        factors = cover_fractions + point * deltas
        table += np.einsum(
            "lp,lfp->fp", weight * values * factors.prod(axis=1), deltas / factors
        )
    return splits, features, table


def build_attribution_tables(trees: Iterable[np.ndarray]) -> list[tuple]:
    """Build SHAP lookup tables for the summed output of the given trees."""
    leaves = [leaf for tree in trees for leaf in _leaf_paths(tree)]
    max_depth = max((len(path) for _, path in leaves), default=1)
    points, weights = np.polynomial.legendre.leggauss((max_depth + 1) // 2)
    return [
        _build_block_table(*block, (points + 1) / 2, weights / 2)
        for block in _group_leaves(leaves)
    ]


def look_up_attributions(tables: list[tuple], values: np.ndarray) -> np.ndarray:
    """Return the SHAP value of each feature for each row in a batch."""
    bitsets = RowBitsets(values)
    attributions = np.zeros(values.shape)
    for splits, features, table in tables:
        patterns = bitsets.numbers([bitsets.going_right(split) for split in splits])
        for feature, feature_table in zip(features, table):
            attributions[feature] += feature_table[patterns]
    return attributions
