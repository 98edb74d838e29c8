"""End-to-end tests for the training jobs, using few boosting rounds, and the MLlib stages."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from staycourse.columns import CLASSES, FEATURES
from staycourse.ml import BoostedTreesClassifier, FeatureBuilder
from staycourse.operators.features import filter_trainable
from staycourse.plans import exports_sql, shared_sql
from staycourse.sources.tables import read_table
from tests import slow_models
from tests.support import assert_same_rows, run_sql, collect_sorted_rows

EXPORT_EXAMPLES = f"""
    SELECT {shared_sql.FEATURE_EXPRS}, target
    FROM ({exports_sql.PARSED_LINES}) WHERE {shared_sql.TRAINABLE}"""


def assert_beats_majority_baseline(report, row_count, margin):
    holdout_count = sum(row.support for row in report)
    assert holdout_count == math.ceil(row_count / 5)
    assert sorted(row.class_name for row in report) == list(CLASSES)
    assert (
        report[0].accuracy > max(row.support for row in report) / holdout_count + margin
    )
    for row in report:
        assert row.as_dropout + row.as_enrolled + row.as_graduate == row.support


@pytest.fixture(scope="module")
def optimum(medium_dir):
    students = run_sql(medium_dir, shared_sql.STUDENT_FEATURES).to_pandas().dropna()
    feature_matrix = students[list(FEATURES)].to_numpy(float)
    labels = students.target.map(CLASSES.index).to_numpy()
    return feature_matrix, slow_models.logistic_optimum(feature_matrix, labels)


def test_mllib_pipeline_fit_evaluate_save_and_load(spark, small_dir, tmp_path):
    students = filter_trainable(read_table(spark, small_dir, "students"))
    classifier = BoostedTreesClassifier(max_depth=2, learning_rate=0.5)
    fitted = Pipeline(stages=[FeatureBuilder(), classifier]).fit(
        students, {classifier.rounds: 3}
    )
    assert fitted.stages[1].model.rounds == 3
    evaluator = MulticlassClassificationEvaluator(
        labelCol="target_code", metricName="accuracy"
    )
    assert evaluator.evaluate(fitted.transform(students)) > 0.65

    fitted.save(f"{tmp_path}/stages")
    loaded = PipelineModel.load(f"{tmp_path}/stages")
    columns = ["record_id", "prediction", "p_dropout"]
    assert_same_rows(
        loaded.transform(students).select(columns),
        fitted.transform(students).select(columns),
    )
