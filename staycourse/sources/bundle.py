"""Model persistence: a bundle is four Parquet tables with everything needed to score and explain."""

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import CLASSES
from staycourse.functions.sql import element_at_index
from staycourse.kernels.trees import LEAF, NODE
from staycourse.model import (
    MAX_DEPTH,
    MAX_FEATURES,
    Bundle,
    Feature,
    Model,
    get_node_limit,
)
from staycourse.sources.outputs import VersionedStore, write_concurrently
from staycourse.sources.tables import has_table, table_path

_NODE_KEY = "node_id bigint, tree_id bigint, round_no int, class_code int"
SCHEMAS = {
    "splits": f"""{_NODE_KEY}, feature string, threshold double, left_id bigint, right_id bigint,
        missing_left boolean, cover double, gain double""",
    "leaves": f"{_NODE_KEY}, leaf_value double, cover double",
    "features": """feature string, feature_no int, trained_name string, is_categorical boolean,
        options array<bigint>, default_value double""",
    "classes": "class_name string, class_code int, intercept double",
}

# Columns that may be missing or null in a bundle. All other columns must be non-null.
OPTIONAL_COLUMNS = ("trained_name", "is_categorical", "options", "default_value")


class BundleError(ValueError):
    """Raised when a bundle is incomplete or its tables are inconsistent."""


def save_bundle(bundle: Bundle, path: str) -> None:
    """Save a new bundle version at ``path``, committing it only after it reloads successfully."""
    spark = bundle.splits.sparkSession
    store = VersionedStore(spark, path)
    with store.publish(store.next_number) as version_dir:
        tables = {
            table_path(version_dir, f"model_{part}"): getattr(bundle, part)
            for part in SCHEMAS
        }
        write_concurrently(spark, tables)
        load_model(spark, version_dir)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load the latest bundle version at ``path``, or the unversioned model tables directly under it.

    The bundle is validated by ``to_model``. Missing ``OPTIONAL_COLUMNS`` are read as null.
    """
    bundle = Bundle(**_read_parts(spark, path, list(SCHEMAS)))
    to_model(bundle)
    return bundle


def load_features(spark: SparkSession, path: str) -> tuple[Feature, ...]:
    """Load only a bundle's features, for jobs that do not need the trees."""
    return collect_features(_read_parts(spark, path, ["features"])["features"])


def load_model(spark: SparkSession, path: str) -> Model:
    """Load and validate a bundle, returning a model ready for scoring."""
    return to_model(Bundle(**_read_parts(spark, path, list(SCHEMAS))))


def _read_parts(
    spark: SparkSession, path: str, parts: list[str]
) -> dict[str, DataFrame]:
    bundle_dir = VersionedStore(spark, path).latest or path
    missing_parts = [
        part for part in parts if not has_table(spark, bundle_dir, f"model_{part}")
    ]
    if missing_parts:
        raise BundleError(f"The bundle at {path} lacks its {', '.join(missing_parts)}")
    return {
        part: spark.read.schema(SCHEMAS[part]).parquet(
            table_path(bundle_dir, f"model_{part}")
        )
        for part in parts
    }


def _collect_bounded(df: DataFrame, limit: int) -> pa.Table:
    """Collect a model table to the driver, raising if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise BundleError(
            f"The model is too large to broadcast: at most {limit} rows are allowed"
        )
    return table


def collect_features(features_df: DataFrame) -> tuple[Feature, ...]:
    """Collect a feature table as ``Feature`` objects in model order."""
    return _parse_features(_collect_bounded(features_df, MAX_FEATURES))


def _parse_features(table: pa.Table) -> tuple[Feature, ...]:
    if (
        not table.num_rows
        or table["feature"].null_count
        or table["feature_no"].null_count
    ):
        raise BundleError("The bundle lacks its feature order")
    return tuple(
        Feature(
            name=row["feature"],
            trained_name=row["trained_name"] or row["feature"],
            is_categorical=bool(row["is_categorical"]),
            options=tuple(code for code in row["options"] or () if code is not None),
            default_value=(
                None if pd.isna(row["default_value"]) else row["default_value"]
            ),
        )
        for row in table.sort_by("feature_no").to_pylist()
    )


def to_model(bundle: Bundle) -> Model:
    """Collect a bundle into an in-memory ``Model``, validating its completeness and size."""
    tagged_dfs = (
        getattr(bundle, part).selectExpr("*", f"'{part}' AS part") for part in SCHEMAS
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    table = _collect_bounded(
        union_df, get_node_limit(union_df.sparkSession) + MAX_FEATURES + len(CLASSES)
    )

    parts = {part: table.filter(pc.equal(table["part"], part)) for part in SCHEMAS}
    features = _parse_features(parts["features"])
    classes = parts["classes"].sort_by("class_code")
    nodes = pa.concat_tables([parts["splits"], parts["leaves"]])
    if tuple(classes["class_name"].to_pylist()) != CLASSES:
        raise BundleError(
            f"The bundle lacks the class names {', '.join(CLASSES)}, in this order"
        )
    if not nodes.num_rows:
        raise BundleError("The bundle lacks its trees")
    for part, schema in SCHEMAS.items():
        required_cols = {column.split()[0] for column in schema.split(",")} - set(
            OPTIONAL_COLUMNS
        )
        if null_cols := sorted(
            name for name in required_cols if parts[part][name].null_count
        ):
            raise BundleError(f"The bundle's {part} lack their {', '.join(null_cols)}")
    intercepts = tuple(classes["intercept"].to_pylist())
    return Model(
        features,
        intercepts,
        _build_trees(nodes, [feature.name for feature in features]),
    )


def _build_trees(nodes: pa.Table, feature_names: list[str]) -> tuple[np.ndarray, ...]:
    """Build tree arrays from a node table, resolving node IDs and feature names to indices."""
    records = np.zeros(nodes.num_rows, dtype=NODE)
    is_split = nodes["feature"].is_valid().to_numpy()
    indices = {
        "feature": pc.index_in(nodes["feature"], pa.array(feature_names)),
        "left": pc.index_in(nodes["left_id"], nodes["node_id"]),
        "right": pc.index_in(nodes["right_id"], nodes["node_id"]),
    }
    for name in NODE.names:
        if name in indices:
            records[name] = indices[name].fill_null(LEAF)
            if (records[name][is_split] == LEAF).any():
                raise BundleError(
                    "A split refers to a feature or a child that the bundle lacks"
                )
        else:
            records[name] = nodes[name].cast(pa.float64()).fill_null(0.0)

    children = records[["left", "right"]].tolist()
    roots = np.setdiff1d(np.arange(len(records)), [records["left"], records["right"]])
    trees = []
    for root in roots[
        np.lexsort((records["class_code"][roots], records["round_no"][roots]))
    ]:
        bfs_order, level = [], [root]
        for _ in range(MAX_DEPTH + 1):
            bfs_order += level
            level = [
                child for node in level if is_split[node] for child in children[node]
            ]
        if level:
            raise BundleError(f"A tree may be at most {MAX_DEPTH} splits deep")
        tree = records[bfs_order]
        split_mask = is_split[bfs_order]
        tree["left"][split_mask] = np.arange(1, len(tree), 2)
        tree["right"][split_mask] = np.arange(2, len(tree), 2)
        trees.append(tree)
    return tuple(trees)


def _build_node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per model node. ``node_no`` is the index within a tree; ``node_id`` is global."""
    records = np.concatenate(model.trees)
    tree_sizes = [len(tree) for tree in model.trees]
    columns = {
        "node_id": np.arange(len(records)),
        "tree_id": np.repeat(np.arange(len(tree_sizes)), tree_sizes),
        "node_no": np.concatenate([np.arange(size) for size in tree_sizes]),
        **{name: np.ascontiguousarray(records[name]) for name in NODE.names},
    }
    return spark.createDataFrame(pa.table(columns))


def to_bundle(spark: SparkSession, model: Model) -> Bundle:
    """Convert a model to bundle tables. Each tree's node IDs are consecutive, starting at its root."""
    nodes_df = _build_node_table(spark, model).coalesce(1)
    key_cols = ["node_id", "tree_id", "round_no", "class_code"]
    splits_df = nodes_df.where(f"feature != {LEAF}").selectExpr(
        *key_cols,
        f"{element_at_index(model.feature_names, 'feature')} AS feature",
        "threshold",
        "node_id - node_no + `left` AS left_id",
        "node_id - node_no + `right` AS right_id",
        "missing_left",
        "cover",
        "gain",
    )
    leaves_df = nodes_df.where(f"feature = {LEAF}").select(
        *key_cols, "leaf_value", "cover"
    )
    feature_rows = [
        {
            "feature": feature.name,
            "feature_no": feature_no,
            "trained_name": feature.trained_name,
            "is_categorical": feature.is_categorical,
            "options": feature.options or None,
            "default_value": feature.default_value,
        }
        for feature_no, feature in enumerate(model.features, start=1)
    ]
    class_rows = [
        {"class_name": name, "class_code": code, "intercept": model.intercepts[code]}
        for code, name in enumerate(CLASSES)
    ]
    return Bundle(
        splits_df,
        leaves_df,
        spark.createDataFrame(
            pa.Table.from_pylist(feature_rows), SCHEMAS["features"]
        ).coalesce(1),
        spark.createDataFrame(
            pa.Table.from_pylist(class_rows), SCHEMAS["classes"]
        ).coalesce(1),
    )
