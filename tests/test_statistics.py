"""Tests for exact and approximate column statistics and feature binning."""

import numpy as np
import pandas as pd
import pytest
from staycourse.operators import frequencies, profile
from staycourse.plans import profiling, roster
from tests.support import collect_sorted_rows


def compute_distribution(df, vector_expr):
    return frequencies.cumulative_distribution(
        frequencies.value_counts(df, vector_expr)
    )


def assert_near_rank(values, estimate, percent, rank_error):
    assert np.isclose(values, estimate, rtol=0, atol=1e-12).any()
    assert (values < estimate - 1e-12).sum() <= (percent / 100 + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-12).sum() >= (percent / 100 - rank_error) * len(
        values
    ) - 1


def test_mode_ties_use_smallest_value_and_median_interpolates(spark):
    df = spark.sql("SELECT explode(array(3D, 3D, 1D, 1D, NULL)) AS x")
    summary_df = frequencies.modes_and_medians(
        compute_distribution(df, "array(x, NULL)")
    )
    assert collect_sorted_rows(summary_df) == [
        (0, 4, 2, 1, 2, 2),
        (1, 0, 0, None, 0, None),
    ]


def test_quantiles_interpolate_like_numpy(spark):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, 40D, sqrt(id * id * id % 9973)) AS x"
    )
    fractions = {"least": 0.0, "low": 0.05, "middle": 0.5, "high": 0.95, "most": 1.0}
    actual = frequencies.quantiles(
        compute_distribution(df, "array(x)"), fractions
    ).first()
    assert actual[1:] == pytest.approx(
        np.quantile(df.toPandas().x, list(fractions.values()))
    )


def test_binning_keeps_rare_codes_and_uses_quantiles_for_high_cardinality(spark):
    cdf_df = compute_distribution(
        spark.range(800), "array(if(id = 5, 1, if(id = 6, 2, 0)), id)"
    )
    assert collect_sorted_rows(frequencies.bin_edges(cdf_df, 8)) == [
        *((0, code) for code in range(3)),
        *((1, edge) for edge in range(0, 800, 100)),
    ]


def test_profile_reports_types_and_counts_null_and_nan_as_missing(spark):
    df = spark.sql(
        "FROM VALUES (1L, double('NaN'), 'NaN'), (NULL, NULL, '') AS t(a, b, c)"
    )
    profile_df = profile.column_profile(df, df.columns)
    assert collect_sorted_rows(
        profile_df.select("column_name", "data_type", "missing_cells", "rank_no")
    ) == [
        ("a", "bigint", 1, 2),
        ("b", "double", 2, 1),
        ("c", "string", 0, 3),
    ]
    assert collect_sorted_rows(profile.table_shape(df, df.columns)) == [(2, 3, 3)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_column_statistics_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    students_pdf = pd.read_parquet(f"{data_dir}/students.parquet")
    distinct_counts = profiling.approx_distinct_counts(spark, data_dir).collect()
    quantiles = profiling.approx_column_quantiles(spark, data_dir).collect()
    assert (len(distinct_counts), len(quantiles)) == (36, 108)
    for name, non_null_count, estimate in distinct_counts:
        assert non_null_count == students_pdf[name].count()
        assert estimate == pytest.approx(students_pdf[name].nunique(), rel=0.05)
    for name, percent, non_null_count, estimate in quantiles:
        assert non_null_count == students_pdf[name].count()
        assert (estimate is None) == (non_null_count == 0)
        if non_null_count:
            assert_near_rank(
                students_pdf[name].dropna().to_numpy(float), estimate, percent, 0.001
            )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_risk_quantiles_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = roster.score_roster(spark, data_dir).select(
        "row_id", "course", "p_dropout"
    )
    reports = set(scored_df.collect())
    estimates = roster.approx_risk_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len({report.course for report in reports})
    for course, percent, row_count, estimate in estimates:
        risks = np.array(
            [report.p_dropout for report in reports if report.course == course]
        )
        assert row_count == len(risks)
        assert_near_rank(risks, estimate, percent, 0.01)
