"""Measure per-feature drift between groups of rows and a baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycourse.operators.frequencies import value_counts
from staycourse.operators.ordering import with_running_totals


def _with_baseline_totals(counts: DataFrame, by: str) -> DataFrame:
    """Add the baseline's running totals at each value to the per-group value counts."""
    baseline_count = f"coalesce(sum(row_count) FILTER (WHERE {by} IS NULL), 0)"
    per_value = counts.groupBy("position", "value").agg(
        expr(f"{baseline_count} AS past_rows"),
        expr(f"nvl2(value, {baseline_count}, 0) AS past_known"),
        expr(f"coalesce(value * {baseline_count}, 0) AS past_sum"),
        expr(f"collect_list(nvl2({by}, struct({by}, row_count), NULL)) AS uses"),
    )
    sum_columns = ["past_rows", "past_known", "past_sum"]
    cumulative = with_running_totals(per_value, ["position"], ["value"], sum_columns)
    return cumulative.selectExpr("* EXCEPT (uses)", "inline(uses)")


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, by: str
) -> DataFrame:
    """Compute null rates, means and drift per group of ``current`` and feature ``position``.

    ``by`` must be a non-null, low-cardinality column. ``distance`` is the exact Kolmogorov-Smirnov
    statistic of the non-null values. A group's empirical CDF is constant between its own values, so
    the maximum difference occurs at or just below one of them. Baseline metrics are prefixed with
    ``past_``. Metrics with no underlying rows or values are null.
    """
    combined = current.select(by, "features").unionByName(
        baseline.select("features"), allowMissingColumns=True
    )
    counts = _with_baseline_totals(value_counts(combined, "features", [by]), by)
    non_null_counts = counts.withColumn("known", expr("nvl2(value, row_count, 0)"))
    cumulative = with_running_totals(
        non_null_counts, [by, "position"], ["value"], ["known"]
    )

    def cdf_diff(group_count: str, baseline_count: str) -> str:
        return f"abs(try_divide({group_count}, known_total) - try_divide({baseline_count}, past_known_total))"

    diff_below = cdf_diff("known_before", "past_known_before")
    diff_at = cdf_diff("known_before + known", "past_known_before + past_known")
    return cumulative.groupBy(by, "position").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(row_count - known) / sum(row_count) AS missing_share"),
        expr(
            "max(1 - try_divide(past_known_total, past_rows_total)) AS past_missing_share"
        ),
        expr("try_divide(sum(value * known), sum(known)) AS mean_value"),
        expr("max(try_divide(past_sum_total, past_known_total)) AS past_mean_value"),
        expr(f"max(greatest({diff_below}, {diff_at})) AS distance"),
    )
