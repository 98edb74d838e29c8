"""Tests for feature formulas, schema validation and label encoding against hand-computed values."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from staycourse.columns import FEATURES, RAW_COLUMNS
from staycourse.functions.cells import BOM
from staycourse.functions.classes import is_at_risk, class_code, argmax, softmax
from staycourse.functions.sql import literal
from staycourse.operators import schema
from staycourse.operators.features import (
    derive_features,
    filter_scorable,
    strict_feature_vectors,
    filter_unscorable,
)
from tests.support import collect_sorted_rows


def make_raw_records(spark, overrides):
    """Create one raw record per dict in ``overrides``, defaulting unspecified columns to 1.0."""
    rows = [
        [row_id, *(row_overrides.get(name, 1.0) for name in RAW_COLUMNS)]
        for row_id, row_overrides in enumerate(overrides)
    ]
    return spark.createDataFrame(
        rows, ", ".join(["id int", *(f"{n} double" for n in RAW_COLUMNS)])
    )


def evaluate_expression(spark, expression):
    return spark.sql(f"SELECT {expression}").first()[0]


def test_ratios_are_clamped_and_handle_zero_denominators_and_nulls(spark):
    cases = [
        (0.0, 0.0),
        (3.0, 0.0),
        (7.0, 5.0),
        (-1.0, 5.0),
        (2.0, 8.0),
        (None, 5.0),
        (3.0, math.nan),
    ]
    overrides = [
        {
            "s1_approved": count,
            "s1_enrolled": enrolled,
            "s2_evaluations": count,
            "s2_enrolled": enrolled,
        }
        for count, enrolled in cases
    ]
    features_df = derive_features(make_raw_records(spark, overrides), ["id"])
    expected = [0, 1, 1, 0, 0.25, None, None]
    assert features_df.columns == ["id", *FEATURES]
    assert collect_sorted_rows(
        features_df.select("id", "approval_ratio_1st", "evaluation_ratio_2nd")
    ) == [(row_id, ratio, ratio) for row_id, ratio in enumerate(expected)]


def test_trends_use_raw_counts(spark):
    raw_df = make_raw_records(
        spark, [{"s1_approved": 6.0, "s1_enrolled": 0.0, "s2_enrolled": 5.0}]
    )
    trends_df = derive_features(raw_df).select("approval_trend", "enrollment_trend")
    assert collect_sorted_rows(trends_df) == [(-5, 5)]


def test_flags_are_truncated_toward_zero(spark):
    raw_df = make_raw_records(
        spark, [{"debtor": 1.9, "tuition_paid": -1.9, "scholarship": 1e30}]
    )
    flags_df = derive_features(raw_df).select("debtor", "tuition_paid", "scholarship")
    assert collect_sorted_rows(flags_df) == [(1, -1, 1e30)]


def test_missing_flag_makes_record_unscorable_and_fails_strict_query(spark):
    raw_df = make_raw_records(
        spark, [{}, {"debtor": None}, {"scholarship": math.nan}, {"age": None}]
    )
    assert collect_sorted_rows(filter_scorable(raw_df).select("id")) == [(0,), (3,)]
    assert collect_sorted_rows(filter_unscorable(raw_df).select("id")) == [(1,), (2,)]
    with pytest.raises(SparkRuntimeException, match="debtor is missing"):
        strict_feature_vectors(raw_df.filter("id < 2")).collect()


def test_reports_all_missing_columns_in_required_order(spark):
    with pytest.raises(schema.MissingColumnsError) as exc_info:
        derive_features(
            make_raw_records(spark, [{}])
            .drop("gdp", "course")
            .withColumnRenamed("age", "Age")
        )
    assert exc_info.value.columns == ["course", "age", "gdp"]


def test_normalizes_column_names_and_rejects_duplicates(spark):
    df = spark.sql("SELECT 1, 2, 3")
    unnormalized_df = df.toDF(f"{BOM}Course", "Debtor\t", " a \r\n\xa0b ")
    assert schema.normalize_columns(unnormalized_df).columns == [
        "Course",
        "Debtor",
        "a b",
    ]
    with pytest.raises(ValueError, match="GDP"):
        schema.normalize_columns(df.toDF("GDP", "GDP ", "gdp"))


def test_columns_are_dropped_and_aligned_by_exact_name(spark):
    df = spark.sql("SELECT 1, 2, 3").toDF("Target", "target", "a.`b`")
    assert schema.drop_columns(df, ["Target"]).first().asDict() == {
        "target": 2,
        "a.`b`": 3,
    }
    assert schema.drop_columns(df, ["other"], strict=False).columns == df.columns
    assert collect_sorted_rows(
        schema.align_columns(df, {"x": "a.`b`", "y": "Target"})
    ) == [(3, 1)]
    with pytest.raises(schema.MissingColumnsError):
        schema.drop_columns(df, ["TARGET"])


@pytest.mark.parametrize("label", ["'dropout'", "'Dropout '", "string(NULL)"])
def test_class_code_rejects_unknown_outcome(spark, label):
    with pytest.raises(SparkRuntimeException, match="Unknown outcome"):
        evaluate_expression(spark, class_code(label))


def test_argmax_breaks_ties_by_lowest_class_code(spark):
    assert evaluate_expression(spark, argmax(literal([0.2, 0.4, 0.4]))) == 1


def test_softmax_does_not_overflow_on_large_margins(spark):
    assert evaluate_expression(spark, softmax(literal([2e3, 2e3, -2e3]), 3)) == [
        0.5,
        0.5,
        0,
    ]


@pytest.mark.parametrize(
    "risk, flag", [(0.6, True), (0.599999, False), (None, False), (math.nan, False)]
)
def test_risk_threshold_is_inclusive(spark, risk, flag):
    assert evaluate_expression(spark, is_at_risk(literal(risk), literal(0.6))) is flag


@pytest.mark.parametrize(
    "value", ['it\'s \\ \t "${env:HOME}" $', -(2**63), 5e-324, -math.inf, [True]]
)
def test_literals_round_trip_through_spark_sql(spark, value):
    assert evaluate_expression(spark, literal(value)) == value
