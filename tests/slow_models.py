"""Naive reference implementations of the model algorithms, written from their definitions."""

import math
import random
from itertools import combinations

import numpy as np

from staycourse.kernels.trees import LEAF, NODE
from staycourse.model import Feature, Model


def make_features(num_features: int) -> tuple[Feature, ...]:
    return tuple(Feature(f"x{i}", f"X {i}") for i in range(num_features))


def random_model(
    rng: random.Random, num_features: int, rounds: int, depth: int
) -> Model:
    """Generate unbalanced trees that often repeat a feature on a path and never use the last one."""
    trees = []
    for tree_index in range(3 * rounds):
        nodes, queue = [], [(100.0, 0)]
        for cover, level in queue:
            common_fields = (cover, 1.0, tree_index // 3 + 1, tree_index % 3)
            if level == depth or rng.random() < 0.15:
                nodes.append((LEAF, 0, False, 0, 0, rng.uniform(-1, 1), *common_fields))
                continue
            feature = rng.randrange(num_features - 1)
            split = feature, rng.randint(0, 4), rng.random() < 0.5
            nodes.append((*split, len(queue), len(queue) + 1, 0.0, *common_fields))
            left_cover = cover * rng.uniform(0.05, 0.95)
            queue.extend([(left_cover, level + 1), (cover - left_cover, level + 1)])
        trees.append(np.array(nodes, dtype=NODE))
    return Model(make_features(num_features), (0.1, -0.2, 0.3), tuple(trees))


def tree_output(
    tree: np.ndarray, row: list, known_features: tuple | range, node_index: int = 0
) -> float:
    """Return the tree's expected output conditioned only on ``known_features``."""
    node = tree[node_index]
    if node["feature"] == LEAF:
        return node["leaf_value"]
    if node["feature"] in known_features:
        value = row[node["feature"]]
        goes_left = node["missing_left"] if value is None else value < node["threshold"]
        return tree_output(
            tree, row, known_features, node["left" if goes_left else "right"]
        )
    return sum(
        tree["cover"][child]
        / node["cover"]
        * tree_output(tree, row, known_features, child)
        for child in (node["left"], node["right"])
    )


def margin(
    model: Model, class_code: int, row: list, known_features: tuple | range
) -> float:
    class_trees = (tree for tree in model.trees if tree["class_code"][0] == class_code)
    return model.intercepts[class_code] + sum(
        tree_output(tree, row, known_features) for tree in class_trees
    )


def shapley_values(model: Model, class_code: int, row: list) -> list[float]:
    """Compute exact Shapley values from weighted marginal contributions to all coalitions."""
    num_features = len(row)
    coalitions = [
        subset
        for size in range(num_features + 1)
        for subset in combinations(range(num_features), size)
    ]
    coalition_values = {
        frozenset(subset): margin(model, class_code, row, subset)
        for subset in coalitions
    }
    return [
        sum(
            (coalition_values[coalition | {feature}] - coalition_values[coalition])
            / (num_features * math.comb(num_features - 1, len(coalition)))
            for coalition in coalition_values
            if feature not in coalition
        )
        for feature in range(num_features)
    ]


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def boosted_margins(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    depth: int,
    learning_rate: float,
    lookahead: int,
) -> np.ndarray:
    """Return training margins from exact greedy boosting, proposing splits from stale gradients."""

    def compute_grad_hess(margins, class_code):
        probability = softmax(margins)[:, class_code]
        return probability - (labels == class_code), 2 * probability * (1 - probability)

    def compute_gain(node_mask, left_mask, gradient, hessian):
        masks = [node_mask & left_mask, node_mask & ~left_mask, node_mask]
        if min(hessian[mask].sum() for mask in masks) < 1:
            return 0
        scores = [
            gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1) for mask in masks
        ]
        return scores[0] + scores[1] - scores[2]

    candidate_splits = [
        (column < threshold) | (np.isnan(column) & missing_left)
        for missing_left in (False, True)
        for column in features.T
        for threshold in np.unique(column[~np.isnan(column)])
    ]

    def fit_predict_tree(node_mask, remaining_depth, stale, current):
        left_mask = (
            max(
                candidate_splits,
                key=lambda split: round(compute_gain(node_mask, split, *stale), 9),
            )
            if remaining_depth
            else node_mask
        )
        if (
            min(
                compute_gain(node_mask, left_mask, *stale),
                compute_gain(node_mask, left_mask, *current),
            )
            > 1e-6
        ):
            return sum(
                fit_predict_tree(node_mask & mask, remaining_depth - 1, stale, current)
                for mask in (left_mask, ~left_mask)
            )
        return (
            node_mask
            * -learning_rate
            * current[0][node_mask].sum()
            / (current[1][node_mask].sum() + 1)
        )

    margin_history = [np.zeros((len(labels), 3))]
    root_mask = np.ones(len(labels), dtype=bool)
    for round_index in range(rounds):
        stale, current = (
            margin_history[max(0, round_index - lookahead)],
            margin_history[round_index],
        )
        updates = [
            fit_predict_tree(
                root_mask,
                depth,
                compute_grad_hess(stale, class_code),
                compute_grad_hess(current, class_code),
            )
            for class_code in range(3)
        ]
        margin_history.append(current + np.column_stack(updates))
    return margin_history[-1]


def logistic_optimum(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit class-balanced, L2-penalised coefficients by Newton's method, with the intercept last."""
    scales = np.where(np.ptp(features, axis=0) == 0, 1, features.std(axis=0))
    design = np.column_stack(
        [(features - features.mean(axis=0)) / scales, np.ones(len(labels))]
    )
    weights = len(labels) / (3 * np.bincount(labels))[labels]
    penalty = np.tile(np.arange(design.shape[1]) < features.shape[1], 3)
    coefficients = np.zeros((3, design.shape[1]))
    for _ in range(25):
        probs = softmax(design @ coefficients.T)
        residuals = weights[:, None] * (probs - np.eye(3)[labels])
        gradient = (residuals.T @ design).ravel() + penalty * coefficients.ravel()
        hessian = np.block(
            [
                [
                    design.T
                    * (weights * probs[:, a] * ((a == b) - probs[:, b]))
                    @ design
                    for b in range(3)
                ]
                for a in range(3)
            ]
        )
        step = np.linalg.lstsq(hessian + np.diag(penalty), gradient, rcond=1e-12)[0]
        coefficients -= step.reshape(coefficients.shape)
    return coefficients
