"""Profile a table's shape, missing values and approximate column distributions.

Each function scans the table once, regardless of the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, row_number

from staycourse.functions.features import assemble_vector
from staycourse.functions.sql import (
    array_of,
    literal,
    nan_to_null,
    element_at_index,
    quoted,
)
from staycourse.operators.reshape import (
    explode_percentiles,
    elements,
    attach_names_by_position,
)

# 2**14 registers put the standard error of a distinct count at 0.8%.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a normalised rank error below 0.03% with 99% confidence.
QUANTILE_SKETCH_SIZE = 10_000

MERGE_GROUPS = 256


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type, missing count and rank by that count, plus table totals."""
    dtypes = dict(df.dtypes)
    values = (
        (
            nan_to_null(quoted(name))
            if dtypes[name] in ("float", "double")
            else quoted(name)
        )
        for name in columns
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        f"{array_of(f'count(*) - count({value})' for value in values)} AS gaps",
    )
    column_stats_df = counts_df.selectExpr(
        "row_count",
        "aggregate(gaps, 0L, (total, gap) -> total + gap) AS table_missing",
        "posexplode(gaps) AS (position, missing_cells)",
    )
    # This unpartitioned window only processes one row per column.
    rank_window = Window.orderBy(desc("missing_cells"), "position")
    return column_stats_df.select(
        expr(element_at_index(columns, "position")).alias("column_name"),
        expr("position + 1").alias("column_no"),
        expr(element_at_index([dtypes[name] for name in columns], "position")).alias(
            "data_type"
        ),
        "missing_cells",
        row_number().over(rank_window).alias("rank_no"),
        "row_count",
        "table_missing",
    )


def table_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the row, column and missing-value counts for ``columns``."""
    return column_profile(df, columns).selectExpr(
        "max(row_count) AS row_count",
        "count(*) AS column_count",
        "sum(missing_cells) AS missing_cells",
    )


def _build_column_sketches(
    df: DataFrame, columns: Sequence[str], build_sql: str, merge_sql: str
) -> DataFrame:
    """Compute each numeric column's ``known_count`` and ``sketch`` (null if it has no values).

    Sketches are merged in two stages, so that no task has to fetch one from every other task.
    """
    non_null_df = elements(df, assemble_vector(columns)).filter("value IS NOT NULL")
    partial_df = non_null_df.groupBy(
        "position", expr(f"spark_partition_id() % {MERGE_GROUPS} AS part")
    ).agg(count("*").alias("known_count"), expr(build_sql).alias("sketch"))
    merged_df = partial_df.groupBy("position").agg(
        F.sum("known_count").alias("known_count"), expr(merge_sql).alias("sketch")
    )
    return attach_names_by_position(merged_df, columns, "column_name").fillna(
        0, "known_count"
    )


def estimated_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's exact ``known_count`` and HyperLogLog ``distinct_estimate``."""
    build_sql = f"hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS})"
    return _build_column_sketches(
        df, columns, build_sql, "hll_union_agg(sketch)"
    ).selectExpr(
        "column_name",
        "known_count",
        "nvl(hll_sketch_estimate(sketch), 0) AS distinct_estimate",
    )


def estimated_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the percentiles of each numeric column. Every estimate is an observed value."""
    build_sql = f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})"
    merge_sql = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    fractions = literal(percentile / 100 for percentile in percentiles)
    estimates = expr(f"kll_sketch_get_quantile_double(sketch, {fractions})")
    quantiles_df = _build_column_sketches(df, columns, build_sql, merge_sql).withColumn(
        "estimates", estimates
    )
    return explode_percentiles(quantiles_df, percentiles).select(
        "column_name", "pct", "known_count", "estimate"
    )


def feature_means(
    vectors_df: DataFrame, feature_names: Sequence[str], group_col: str
) -> DataFrame:
    """Return the row count, non-null count and mean for each group and feature."""
    means_df = (
        elements(vectors_df, "features", [group_col])
        .groupBy(group_col, "position")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("known_count"),
            avg("value").alias("mean_value"),
        )
    )
    return means_df.selectExpr(
        group_col,
        f"{element_at_index(feature_names, 'position')} AS feature",
        "row_count",
        "known_count",
        "mean_value",
    )
