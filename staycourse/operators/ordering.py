"""Order-dependent operations that stay parallel when group sizes are heavily skewed.

A plain window sends each group to one task. Here the table is instead range-partitioned by
(group, order) into partitions of similar size. Windows run within each partition, and the state
needed across boundaries is computed from per-partition aggregates. At most one group spans each
boundary, so the number of broadcast rows is bounded by twice the number of partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from staycourse.storage import checkpoint_rows

Order = Sequence[str | Column]


def with_range_partition_id(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's range partition ID as ``_slice``. Checkpointing pins the sampled bounds."""
    ranged_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return checkpoint_rows(ranged_df)


def join_partition_offsets(
    df: DataFrame, group_by: Sequence[str], offsets_df: DataFrame
) -> DataFrame:
    """Join offsets on the (partition, group) key ``_piece``, with one range partition per task."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = df.repartitionById(max_partitions, "_slice")
    # A struct key makes the join null-safe: unlike plain columns, null fields compare as equal.
    keyed_df = repartitioned_df.withColumn("_piece", struct("_slice", *group_by))
    return keyed_df.join(broadcast(offsets_df), "_piece", "left")


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over a group's preceding rows, and ``<column>_total``."""
    ranged_df = with_range_partition_id(df, group_by, order_by)
    subtotals_df = ranged_df.groupBy("_slice", *group_by).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_over(window: WindowSpec) -> Column:
        return struct(*(F.sum(name).over(window).alias(name) for name in sum_cols))

    offsets_df = subtotals_df.select(
        struct("_slice", *group_by).alias("_piece"),
        count("*").over(group_window).alias("_pieces"),
        sum_over(preceding_window).alias("_start"),
        sum_over(group_window).alias("_total"),
    ).filter("_pieces > 1")

    local_window = Window.partitionBy("_slice", *group_by)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in sum_cols:
        offset = expr(f"coalesce(_start.{name}, 0) - {name}")
        sums[f"{name}_before"] = offset + F.sum(name).over(running_window)
        sums[f"{name}_total"] = coalesce(
            f"_total.{name}", F.sum(name).over(total_window)
        )
    joined_df = join_partition_offsets(ranged_df, group_by, offsets_df)
    return joined_df.withColumns(sums).select(*df.columns, *sums)


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, or across the whole table if ``group_by`` is empty."""
    counts_df = with_running_totals(
        df.withColumn("_rows", lit(1)), group_by, order_by, ["_rows"]
    )
    return counts_df.select(*df.columns, expr("_rows_before + 1").alias(output_col))


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the sort and value columns of the group's preceding row."""
    ranged_df = with_range_partition_id(df, group_by, order_by)
    payload = struct(*order_by, *value_cols).alias("_carried")
    last_df = ranged_df.groupBy("_slice").agg(
        F.max(struct(*group_by, payload)).alias("_last")
    )
    # Assign each partition's last row to the next one. This window only sees one row per partition.
    next_partition_id = lead("_slice").over(Window.orderBy("_slice"))
    shifted_df = last_df.select(next_partition_id.alias("_slice"), "_last.*")
    boundary_df = shifted_df.select(
        struct("_slice", *group_by).alias("_piece"), "_carried"
    )

    local_lag = lag(payload).over(
        Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    )
    joined_df = join_partition_offsets(ranged_df, group_by, boundary_df)
    return joined_df.select(
        *df.columns, coalesce(local_lag, "_carried").alias("previous")
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    For a ``limit`` of up to 1,000, Spark applies it in every task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(f"{output_col} <= {limit}")


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, with nulls sorted first. Uses map-side aggregation."""
    value_cols = [name for name in df.columns if name not in group_by]
    last_df = df.groupBy(*group_by).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    )
    return last_df.select(
        *(name if name in group_by else f"_last.{name}" for name in df.columns)
    )
