"""Test that skew-aware operators match standard window functions and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number, spark_partition_id, struct

from staycourse.operators import lookup, ordering, uploads
from staycourse.plans import exports, exports_sql, uploads_sql
from staycourse.plans.uploads import summarize_upload_predictions
from tests.support import (
    assert_same_rows,
    inject_first_attempt_failure,
    get_physical_plan,
    run_sql,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: half with a null key, a third with key 7, the rest in small groups."""
    return spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 3 > 0 THEN 7 ELSE id DIV 20 END AS team",
        "id * 7919 % 601 AS place",
        "id % 5 AS points",
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_running_totals_match_window_sum(skewed, group):
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "*",
        (F.sum("points").over(window.orderBy("place")) - col("points")).alias(
            "points_before"
        ),
        F.sum("points").over(window).alias("points_total"),
    )
    assert_same_rows(
        ordering.with_running_totals(skewed, group, ["place"], ["points"]), expected_df
    )


def test_row_number_supports_descending_order(skewed):
    order_by = [desc("points"), "place"]
    expected_df = skewed.withColumn(
        "no", row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert_same_rows(
        ordering.with_row_number(skewed, ["team"], order_by, "no"), expected_df
    )


def test_with_previous_matches_window_lag(skewed):
    previous = lag(struct("place", "points")).over(
        Window.partitionBy("team").orderBy("place")
    )
    actual_df = ordering.with_previous(skewed, ["team"], ["place"], ["points"])
    assert_same_rows(actual_df, skewed.withColumn("previous", previous))


def test_row_numbers_are_stable_across_task_retries(skewed):
    numbered_df = ordering.with_row_number(
        inject_first_attempt_failure(skewed), ["team"], ["place"], "no"
    )
    assert_same_rows(
        inject_first_attempt_failure(numbered_df),
        ordering.with_row_number(skewed, ["team"], ["place"], "no"),
    )


def test_single_group_spans_multiple_partitions(skewed):
    numbered_df = ordering.with_row_number(skewed, [], ["place"], "no")
    assert (
        len(
            {row[0] for row in numbered_df.select(spark_partition_id(), "no").collect()}
        )
        > 1
    )


def test_last_per_group_returns_latest_row_with_nulls_sorted_first(spark):
    df = spark.sql(
        "FROM VALUES (1, NULL, 9), (1, 5, 1), (1, 5, 2), (2, NULL, 3) AS t(key, at, id)"
    )
    assert collect_sorted_rows(ordering.last_per_group(df, ["key"], ["at", "id"])) == [
        (1, 5, 2),
        (2, None, 3),
    ]


@pytest.fixture
def nothing_is_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(uploads, "LINES_PER_SHARD", 100)


def test_large_lookup_uses_sharded_join(spark, skewed, nothing_is_broadcast):
    lookup_df = spark.range(20).selectExpr("id AS team", "string(id) AS name")
    joined_df = lookup.join_lookup(skewed, lookup_df, "team", "place % 8")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "team"))


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            summarize_upload_predictions, uploads_sql.OUTCOME_SUMMARY, id="uploads"
        ),
        pytest.param(exports.build_model_table, exports_sql.MODEL_TABLE, id="labels"),
    ],
)
def test_jobs_match_sql_with_sharded_joins(
    spark, odd_dir, nothing_is_broadcast, job, statement
):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, statement))
