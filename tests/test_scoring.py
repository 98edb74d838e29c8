"""Check margins and Shapley values of random trees against a row-wise reference implementation."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from staycourse.columns import HEADERS, PREDICTION_COLUMNS, PREDICTION_HEADERS
from staycourse.operators import explain, features
from staycourse.operators.schema import MissingColumnsError
from staycourse.operators.scoring import (
    score_batch,
    score_records,
    with_margins,
    with_outcome,
)
from staycourse.plans import explanations, preparation
from staycourse.sources.bundle import load_model
from staycourse.sources.tables import read_table
from tests import slow_models
from tests.support import assert_same_rows, collect_sorted_rows

FEATURE_COUNT = 6


def make_random_case(spark, depth, row_count):
    """Return random vectors and a model; values are often null or exactly on a split threshold."""
    rng = random.Random(depth)
    model = slow_models.random_model(
        rng, FEATURE_COUNT, rounds=1 if depth > 6 else 4, depth=depth
    )
    rows = [
        [
            rng.choice([None, -1.0, 0.0, 1.0, 2.0, 2.5, 4.0])
            for _ in range(FEATURE_COUNT)
        ]
        for _ in range(row_count)
    ]
    vectors = [
        (row_id, row) for row_id, row in enumerate([*rows, [None] * FEATURE_COUNT])
    ]
    return spark.createDataFrame(vectors, "id int, features array<double>"), model


@pytest.mark.parametrize("depth", [0, 1, 3, 6, 10])
def test_margins_match_reference_tree_traversal(spark, depth):
    vectors_df, model = make_random_case(spark, depth, 70)
    for row in with_margins(vectors_df, model).collect():
        expected = [
            slow_models.margin(model, code, row.features, range(FEATURE_COUNT))
            for code in range(3)
        ]
        assert row.margins == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("depth", [0, 1, 3, 6, 10])
def test_attributions_match_brute_force_shapley_values(spark, depth):
    vectors_df, model = make_random_case(spark, depth, 5)
    for row in explain.explain_all_classes(vectors_df, model).collect():
        expected = slow_models.shapley_values(model, row.class_code, row.features)
        assert row.attributions == pytest.approx(expected, abs=1e-12)
        assert row.attributions[-1] == 0


@pytest.mark.parametrize("steps", [1, 3, 12])
def test_waterfall_starts_at_base_value_and_ends_at_margin(spark, steps):
    vectors_df, model = make_random_case(spark, 4, 5)
    explained_df = explain.explain_predicted_class(vectors_df, model)
    steps_pdf = (
        explain.waterfall(explained_df, model, ["id"], steps)
        .toPandas()
        .sort_values("step_no")
    )
    for row in explained_df.collect():
        row_steps = steps_pdf[steps_pdf.id == row.id]
        base_value = slow_models.margin(model, row.predicted_code, row.features, ())
        assert list(row_steps.step_no) == list(
            range(1, min(steps, FEATURE_COUNT + 1) + 1)
        )
        assert list(row_steps.start_value) == pytest.approx(
            [base_value, *row_steps.end_value[:-1]]
        )
        assert row_steps.end_value.iloc[-1] == pytest.approx(max(row.margins))
        assert row_steps.attribution[1:].abs().is_monotonic_increasing


def test_attribution_ties_are_broken_by_feature_order(spark):
    vectors_df, model = make_random_case(spark, 0, 0)
    top_features_df = explain.top_features_per_row(
        explain.explain_predicted_class(vectors_df, model), model, [], 2
    )
    assert collect_sorted_rows(top_features_df.select("rank_no", "feature")) == [
        (1, "x0"),
        (2, "x1"),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sampled_global_attribution_matches_mean_absolute_attribution(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    model = load_model(spark, data_dir)
    sample_df = preparation.sample_for_explanation(spark, data_dir)
    students_df = read_table(spark, data_dir, "students").join(
        sample_df, "record_id", "left_semi"
    )
    explained_df = explain.explain_all_classes(
        features.feature_vectors(students_df, []), model
    )
    expected_df = (
        explain.explode_attributions(explained_df, model, [])
        .groupBy("class_name", "feature")
        .agg(
            count("*").alias("sample_rows"), avg(F.abs("attribution")).alias("estimate")
        )
    )
    assert_same_rows(
        explanations.sampled_global_attribution(spark, data_dir), expected_df
    )


@pytest.fixture(scope="module")
def stored_model(spark, odd_dir):
    return load_model(spark, odd_dir)


def with_messy_headers(df):
    return df.select(
        *(
            col(name).alias(f" {HEADERS.get(name, name)}\t")
            for name in reversed(df.columns)
        )
    )


@pytest.mark.parametrize("file_kind", ["raw", "engineered"])
def test_score_batch_keeps_columns_and_appends_predictions(
    spark, odd_dir, stored_model, file_kind
):
    students_df = features.filter_scorable(read_table(spark, odd_dir, "students"))
    expected_df = score_records(students_df, stored_model, ["record_id"], 0.3)
    if file_kind == "engineered":
        students_df = features.derive_features(students_df, ["record_id", "target"])
    input_df = with_messy_headers(students_df.withColumn("features", lit("kept")))

    scored_df = score_batch(input_df, stored_model, file_kind, 0.3)
    assert scored_df.columns == [name.strip() for name in input_df.columns] + list(
        PREDICTION_HEADERS
    )
    assert collect_sorted_rows(
        scored_df.select("record_id", *PREDICTION_HEADERS)
    ) == collect_sorted_rows(expected_df.select("record_id", *PREDICTION_COLUMNS))
    assert_same_rows(score_batch(scored_df, stored_model, file_kind, 0.3), scored_df)


def test_score_batch_rejects_invalid_input(spark, odd_dir, stored_model):
    input_df = with_messy_headers(read_table(spark, odd_dir, "students"))
    with pytest.raises(
        MissingColumnsError, match="approval_ratio_1st.*evaluation_ratio_2nd"
    ):
        score_batch(input_df, stored_model, "engineered")
    with pytest.raises(ValueError, match="between 0 and 1"):
        score_batch(input_df, stored_model, threshold=60)
    with pytest.raises(SparkRuntimeException, match="is missing"):
        score_batch(input_df, stored_model).collect()


def test_predicted_dropout_below_risk_threshold_is_not_flagged(spark):
    scored = with_outcome(spark.sql("SELECT array(1D, 0.5D, -1D) AS margins")).first()
    assert (scored.predicted_outcome, scored.risk_flag) == ("Dropout", False)
    assert scored.probabilities == pytest.approx(
        [0.574097, 0.348207, 0.077696], abs=1e-6
    )
