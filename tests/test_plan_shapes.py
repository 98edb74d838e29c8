"""Check physical plans for the optimizations that keep jobs efficient on very large tables."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staycourse.operators import features
from staycourse.plans import (
    evaluation,
    explanations,
    predictions,
    preparation,
    roster,
    uploads,
)
from staycourse.sources import tables
from tests.support import capture_executed_plans, get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        preparation.engineer_features,
        preparation.labelled_feature_vectors,
        preparation.stratified_split,
        preparation.balanced_class_weights,
        preparation.standardize_features,
        roster.score_roster,
        predictions.rank_class_probabilities,
        predictions.financial_support_whatif,
        explanations.shapley_values,
        explanations.top_contributions,
        explanations.waterfall_steps,
        uploads.normalize_upload_headers,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job, calls",
    [
        (evaluation.overall_report, 1),
        (evaluation.risk_threshold_sweep, 1),
        (roster.highest_risk_per_course, 1),
        (explanations.explain_high_risk_rows, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_scoring_and_explanation_udfs_run_once_per_row(spark, small_dir, job, calls):
    assert get_physical_plan(job(spark, small_dir)).count("ArrowEvalPython") == calls


@pytest.mark.parametrize(
    "job", [uploads.preview_uploads, roster.highest_risk_per_course]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(job(spark, small_dir))
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(preparation.stratified_split(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "record_id",
        "debtor",
        "tuition_paid",
        "scholarship",
        "target",
    ]
    assert "PushedFilters: [IsNotNull(debtor)" in plan


def test_repartitions_only_when_scan_parallelism_is_low(spark, tmp_path):
    spark.range(50_000, numPartitions=1).write.parquet(f"{tmp_path}/one.parquet")
    spark.range(50_000, numPartitions=8).write.parquet(f"{tmp_path}/many.parquet")
    pq.write_table(pa.table({"id": range(50_000)}), tmp_path / "compact.parquet", 1_000)
    assert "Exchange" in get_physical_plan(
        tables.read_repartitioned(spark, str(tmp_path), "one")
    )
    assert "Exchange" in get_physical_plan(
        tables.read_repartitioned(spark, str(tmp_path), "compact")
    )
    assert "Exchange" not in get_physical_plan(
        tables.read_repartitioned(spark, str(tmp_path), "many")
    )


@pytest.mark.parametrize(
    "job",
    [
        uploads.score_uploads,
        uploads.align_uploads_to_model,
        uploads.summarize_upload_predictions,
    ],
    ids=lambda job: job.__name__,
)
def test_upload_lines_are_parsed_in_single_query(spark, small_dir, job):
    plans = capture_executed_plans(spark, lambda: job(spark, small_dir).collect())
    assert sum("array<double>)" in plan and "split(" in plan for plan in plans) == 1
