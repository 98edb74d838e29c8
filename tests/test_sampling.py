"""Test that splits and samples have exact sizes and are drawn from the trainable records."""

import math

import pytest
from staycourse.plans import preparation
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(6001).selectExpr("id", "int(least(id % 6, 2)) AS target_code")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_split_and_sample_draw_from_all_trainable_students(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trainable = collect_sorted_rows(
        preparation.balanced_class_weights(spark, data_dir).drop("weight")
    )
    split_df = preparation.stratified_split(spark, data_dir)
    sample = collect_sorted_rows(
        preparation.sample_for_explanation(spark, data_dir).drop("draw_no")
    )
    assert collect_sorted_rows(split_df.drop("split_name")) == trainable
    assert split_df.filter("split_name = 'test'").count() == math.ceil(
        len(trainable) / 5
    )
    assert len(set(sample) & set(trainable)) == len(sample) == min(600, len(trainable))
