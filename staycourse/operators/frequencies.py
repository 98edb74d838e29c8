"""Compute exact statistics for many columns from a single table of value counts.

Rows are pre-aggregated within each task before the shuffle, so skewed values add no extra cost.
Medians and percentiles are derived from running totals of the counts, so no aggregate has to buffer
all the values of a column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from staycourse.operators.ordering import with_row_number, with_running_totals
from staycourse.operators.reshape import elements


def value_counts(df: DataFrame, array_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``row_count`` per ``position`` and ``value``, including nulls."""
    groups = elements(df, array_col, by).groupBy(*by, "position", "value")
    return groups.agg(count("*").alias("row_count"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add ``rank_no`` to each position's non-null values, by descending count and then by value."""
    non_null = counts.filter("value IS NOT NULL")
    return with_row_number(
        non_null, ["position"], [desc("row_count"), "value"], "rank_no"
    )


def cumulative_distribution(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add running counts of non-null cells (``known``) and distinct values (``kinds``) by value."""
    increments = counts.selectExpr(
        "*",
        "if(value IS NULL, 0, row_count) AS known",
        "if(value IS NULL, 0, 1) AS kinds",
    )
    return with_running_totals(
        increments, [*by, "position"], ["value"], ["known", "kinds"]
    )


def _quantile(fraction: float) -> str:
    """Build a SQL aggregate for a linearly interpolated quantile of a cumulative distribution."""
    rank = f"{fraction!r}D * (known_total - 1)"
    lower = f"max(if(known_before <= floor({rank}), value, NULL))"
    upper = f"max(if(known_before <= ceil({rank}), value, NULL))"
    weight = f"max({rank} - floor({rank}))"
    return (
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def quantiles(distribution: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Compute exact quantiles per position of a ``cumulative_distribution``, as named columns."""
    return distribution.groupBy("position").agg(
        *(
            expr(f"{_quantile(fraction)} AS {name}")
            for name, fraction in fractions.items()
        )
    )


def modes_and_medians(
    distribution: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute counts, mode and median per position of a ``cumulative_distribution``.

    Ties for the mode resolve to the smallest value.
    """
    mode_struct = "min(if(value IS NULL, NULL, struct(-known AS rarity, value)))"
    return distribution.groupBy(*by, "position").agg(
        expr("sum(known) AS known_count"),
        expr("count(value) AS distinct_count"),
        expr(f"{mode_struct}.value AS mode_value"),
        expr("max(known) AS mode_count"),
        expr(f"{_quantile(0.5)} AS median_value"),
        *extra_aggs,
    )


def bin_edges(distribution: DataFrame, max_bins: int) -> DataFrame:
    """Return the lower edge (``value``) of each bin, with at most ``max_bins`` bins per position.

    If there are at most ``max_bins`` distinct values, each gets its own bin. Otherwise the bins are
    approximately equal-frequency.
    """
    quantile_bin = f"known_before * {max_bins} DIV known_total"
    bin_no = f"if(kinds_total <= {max_bins}, kinds_before, {quantile_bin})"
    binned = distribution.filter("value IS NOT NULL").groupBy("position", expr(bin_no))
    return binned.agg(F.min("value").alias("value")).select("position", "value")
