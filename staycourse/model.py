"""Boosted-tree model representations: a DataFrame-based ``Bundle`` and an in-memory ``Model``."""

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycourse.columns import CLASSES, FEATURES, HEADERS
from staycourse.functions.cells import normalize_name
from staycourse.kernels.trees import LEAF, NODE

# A node takes about 50 bytes, so the default limit caps a broadcast model at 50 MB. For reference,
# 300 rounds of full depth-6 trees have 114,300 nodes, regardless of the training set size.
NODE_LIMIT_CONF = "spark.staycourse.maxModelNodes"
DEFAULT_NODE_LIMIT = 1_000_000
MAX_DEPTH = 10
MAX_FEATURES = 1_000


def get_node_limit(spark: SparkSession) -> int:
    """Return the maximum node count for models that the session trains, loads or broadcasts."""
    return int(spark.conf.get(NODE_LIMIT_CONF, str(DEFAULT_NODE_LIMIT)))


@dataclass(frozen=True)
class Feature:
    """A model input feature and its metadata from training."""

    name: str
    trained_name: str
    is_categorical: bool = False
    options: tuple[int, ...] = ()
    default_value: float | None = None

    @property
    def label(self) -> str:
        """The normalized feature name used for display and in files."""
        return normalize_name(self.trained_name)

    @property
    def allowed_codes(self) -> tuple[int, ...]:
        """The category codes seen in training; empty if the feature accepts any value."""
        return self.options if self.is_categorical else ()


STANDARD_FEATURES = tuple(Feature(name, HEADERS[name]) for name in FEATURES)


@dataclass(frozen=True, eq=False)
class Model:
    """A tree ensemble ordered by round and class. Trees index ``features`` and classes by position.

    The defaults give the initial model for training: no trees and uniform class probabilities.
    """

    features: tuple[Feature, ...] = STANDARD_FEATURES
    intercepts: tuple[float, ...] = (0.0,) * len(CLASSES)
    trees: tuple[np.ndarray, ...] = field(default=(), repr=False)

    def up_to_round(self, round_no: int) -> "Model":
        """Truncate the model after a round. Round 0 gets zero-valued leaves so it can be saved."""
        trees = tuple(tree for tree in self.trees if tree["round_no"][0] <= round_no)
        if not trees:
            leaves = np.zeros(len(CLASSES), NODE)
            leaves[["feature", "cover"]], leaves["class_code"] = (LEAF, 1), range(
                len(CLASSES)
            )
            trees = tuple(np.split(leaves, len(CLASSES)))
        return replace(self, trees=trees)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The feature column names, in the order that the trees expect."""
        return tuple(feature.name for feature in self.features)

    @property
    def feature_labels(self) -> tuple[str, ...]:
        """The feature display names, in the same order as ``feature_names``."""
        return tuple(feature.label for feature in self.features)

    @property
    def rounds(self) -> int:
        """The last boosting round number, or 0 if there are no trees."""
        return int(self.trees[-1]["round_no"][0]) if self.trees else 0

    @property
    def base_values(self) -> list[float]:
        """The expected margin per class: the intercept plus cover-weighted mean leaf values."""
        values = list(self.intercepts)
        for tree in self.trees:
            weights = tree["cover"] * (tree["feature"] == LEAF)
            values[tree["class_code"][0]] += (
                weights @ tree["leaf_value"] / weights.sum()
            )
        return values


@dataclass(frozen=True)
class Bundle:
    """A model stored as DataFrames. ``classes`` maps between class names and codes."""

    splits: DataFrame
    leaves: DataFrame
    features: DataFrame
    classes: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """The union of splits and leaves, with nulls in columns that do not apply to a node."""
        return self.splits.unionByName(self.leaves, allowMissingColumns=True)

    def up_to_round(self, round_no: int) -> "Bundle":
        """Return the bundle truncated after the given boosting round."""
        in_range = col("round_no") <= round_no
        return replace(
            self,
            splits=self.splits.filter(in_range),
            leaves=self.leaves.filter(in_range),
        )

    def with_trees_of(self, other: "Bundle", after_round: int) -> "Bundle":
        """Append ``other``'s trees after ``after_round``, offsetting IDs to avoid collisions."""
        max_ids = self.nodes.selectExpr("max(node_id)", "max(tree_id)").first()
        node_offset, tree_offset = (max(max_id or 0, 0) + 1 for max_id in max_ids)
        offsets = dict.fromkeys(["node_id", "left_id", "right_id"], node_offset)
        offsets["tree_id"] = tree_offset

        def append(base: DataFrame, extra: DataFrame) -> DataFrame:
            ids = {
                name: col(name) + offsets[name]
                for name in extra.columns
                if name in offsets
            }
            return base.unionByName(
                extra.filter(f"round_no > {after_round}").withColumns(ids)
            )

        splits = append(self.splits, other.splits)
        leaves = append(self.leaves, other.leaves)
        return replace(self, splits=splits, leaves=leaves)
