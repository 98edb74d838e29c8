"""Explain a boosted model's margins with exact Shapley values, per row and in aggregate.

Each row's attributions are kept in a single array for as long as possible, so ranking them needs no
shuffle and aggregate reports shuffle only partial sums.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, desc, expr

from staycourse.columns import CLASSES
from staycourse.functions.classes import class_name
from staycourse.functions.sql import clamp, element_at_index
from staycourse.kernels.shapley import build_attribution_tables, look_up_attributions
from staycourse.kernels.trees import to_matrix, to_vectors
from staycourse.model import Model
from staycourse.operators.frequencies import (
    cumulative_distribution,
    quantiles,
    value_counts,
)
from staycourse.operators.ordering import top_per_group
from staycourse.operators.reshape import elements
from staycourse.operators.scoring import with_predictions

# Number of top features reported per row and per table, and number of rows to sample.
TOP_FEATURES_PER_ROW = 12
TOP_FEATURES_PER_TABLE = 20
SAMPLE_SIZE = 600


def with_attributions(vectors: DataFrame, model: Model, class_expr: str) -> DataFrame:
    """Add per-feature ``attributions`` for the class code given by SQL expression ``class_expr``.

    The attributions and the class's base value sum to the row's margin.
    """
    trees = vectors.sparkSession.sparkContext.broadcast(model.trees)

    @arrow_udf("array<double>")
    def tree_attributions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @cache
        def get_lookup_tables(code: int) -> list:
            return build_attribution_tables(
                tree for tree in trees.value if tree["class_code"][0] == code
            )

        for features, classes in batches:
            values = to_matrix(features)
            codes = classes.to_numpy()
            attributions = np.empty_like(values)
            for code in np.unique(codes):
                class_mask = codes == code
                attributions[:, class_mask] = look_up_attributions(
                    get_lookup_tables(code), values.compress(class_mask, 1)
                )
            yield to_vectors(attributions)

    attribution_udf = tree_attributions.asNondeterministic()
    return vectors.withColumn(
        "attributions", attribution_udf("features", expr(class_expr))
    )


def explain_predicted_class(vectors: DataFrame, model: Model) -> DataFrame:
    """Add predictions and the ``attributions`` for each row's predicted class only."""
    return with_attributions(with_predictions(vectors, model), model, "predicted_code")


def explain_all_classes(vectors: DataFrame, model: Model) -> DataFrame:
    """Return one row per input row and ``class_code``, with that class's ``attributions``."""
    per_class = vectors.selectExpr(
        "*", f"explode(sequence(0, {len(CLASSES) - 1})) AS class_code"
    )
    return with_attributions(per_class, model, "class_code")


def _attribution_expressions(model: Model) -> list[str]:
    """Build SQL expressions for the name, value and attribution of the feature at ``position``."""
    return [
        f"{element_at_index(model.feature_names, 'position')} AS feature",
        "features[position] AS feature_value",
        "attributions[position] AS attribution",
    ]


def explode_attributions(
    explained: DataFrame, model: Model, keep: Sequence[str]
) -> DataFrame:
    """Explode the output of ``explain_all_classes`` to one row per input row, class and feature."""
    return explained.selectExpr(
        "*", "posexplode(features) AS (position, value)"
    ).selectExpr(
        *keep,
        f"{class_name('class_code')} AS class_name",
        *_attribution_expressions(model),
    )


def _with_ranking(explained: DataFrame, by_magnitude: bool = True) -> DataFrame:
    """Add ``ranking``: feature positions by descending attribution, lowest position first on ties."""
    sort_key = "abs(amount)" if by_magnitude else "amount"
    entries = f"transform(attributions, (amount, place) -> struct(-{sort_key}, place AS position))"
    return explained.withColumn("ranking", expr(f"sort_array({entries}).position"))


def top_features_per_row(
    explained: DataFrame,
    model: Model,
    keep: Sequence[str],
    count: int = TOP_FEATURES_PER_ROW,
    by_magnitude: bool = True,
) -> DataFrame:
    """Return each row's top ``count`` attributions, ranked by magnitude or by signed value."""
    ranked = _with_ranking(explained, by_magnitude).selectExpr(
        "*", f"posexplode(slice(ranking, 1, {count})) AS (place, position)"
    )
    label = f"{element_at_index(model.feature_labels, 'position')} AS feature_label"
    return ranked.selectExpr(
        *keep, "place + 1 AS rank_no", label, *_attribution_expressions(model)
    )


def _array_sum(array_expr: str, initial_value: str) -> str:
    return (
        f"aggregate({array_expr}, {initial_value}, (total, amount) -> total + amount)"
    )


def waterfall(
    explained: DataFrame,
    model: Model,
    keep: Sequence[str],
    steps: int = TOP_FEATURES_PER_ROW,
) -> DataFrame:
    """Build waterfall chart steps from the predicted class's base value to its margin.

    Step 1, 'other', sums the features that are not shown individually. The rest follow in ascending
    order of absolute attribution. ``explained`` must contain predictions and the attributions for
    the predicted class.
    """
    feature_count = len(model.features)
    top_n = min(steps - 1, feature_count)
    other_sum = _array_sum(f"slice(ranked, {top_n + 1}, {feature_count})", "0D")
    subtotal = _array_sum("slice(amounts, 1, taken)", "base")
    per_step = (
        _with_ranking(explained)
        .selectExpr(
            "*", "transform(ranking, position -> attributions[position]) AS ranked"
        )
        .selectExpr(
            "*",
            f"reverse(array_append(slice(ranked, 1, {top_n}), {other_sum})) AS amounts",
        )
        .selectExpr(
            "*", f"{element_at_index(model.base_values, 'predicted_code')} AS base"
        )
        .selectExpr(
            "*", f"transform(sequence(0, {top_n + 1}), taken -> {subtotal}) AS levels"
        )
        .selectExpr("*", "posexplode_outer(amounts) AS (step, attribution)")
    )
    position = f"if(step = 0, NULL, ranking[{top_n} - step])"
    return per_step.selectExpr(
        *keep,
        "step + 1 AS step_no",
        "predicted_outcome",
        f"coalesce({element_at_index(model.feature_names, position)}, 'other') AS feature",
        f"features[{position}] AS feature_value",
        "attribution",
        "levels[step] AS start_value",
        "levels[step + 1] AS end_value",
    )


def mean_attributions(
    explained: DataFrame, model: Model, by: Sequence[str]
) -> DataFrame:
    """Compute the row count and mean absolute and signed attribution per group and feature."""
    means = (
        elements(explained, "attributions", by)
        .groupBy(*by, "position")
        .agg(
            F.count("*").alias("row_count"),
            avg(F.abs("value")).alias("mean_abs_attribution"),
            avg("value").alias("mean_attribution"),
        )
    )
    return means.withColumn(
        "feature", expr(element_at_index(model.feature_names, "position"))
    )


def top_features_per_group(
    explained: DataFrame,
    model: Model,
    by: Sequence[str],
    count: int = TOP_FEATURES_PER_TABLE,
) -> DataFrame:
    """Return each group's top ``count`` features, ranked by mean absolute attribution."""
    order = [desc("mean_abs_attribution"), "position"]
    return top_per_group(mean_attributions(explained, model, by), by, order, count)


def beeswarm_points(vectors: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Build beeswarm chart points: every row's attributions for each class's top features.

    ``scaled_value`` is the feature value scaled between its exact 5th and 95th percentiles.
    Attributions are computed twice, first to rank the features, because recomputing them is cheaper
    than persisting them. Both broadcast tables have at most one row per class and feature.
    """
    explained = explain_all_classes(vectors, model)
    top_features = top_features_per_group(explained, model, ["class_code"])
    bounds = quantiles(
        cumulative_distribution(value_counts(vectors, "features")),
        {"low": 0.05, "high": 0.95},
    )
    scales = top_features.join(broadcast(bounds), "position").select(
        "class_code", "position", "rank_no", "low", "high"
    )
    feature, feature_value, attribution = _attribution_expressions(model)
    points = explained.selectExpr("*", "posexplode(features) AS (position, value)")
    return points.join(broadcast(scales), ["class_code", "position"]).selectExpr(
        *keep,
        f"{class_name('class_code')} AS class_name",
        feature,
        "rank_no AS feature_rank",
        attribution,
        feature_value,
        f"{clamp('try_divide(value - low, high - low)')} AS scaled_value",
    )
