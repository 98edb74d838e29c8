"""Test Hilbert curve neighbour search against brute force on clustered and unstructured vectors."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from staycourse.llm import jobs
from staycourse.llm.hilbert import hilbert_index
from staycourse.llm.neighbours import CurveSearchParams, nearest_neighbours
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import run_concurrently, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"
RNG = np.random.default_rng(7)
CLUSTERED_VECTORS = RNG.normal(size=(60, 24)).repeat(50, axis=0) + RNG.normal(
    0, 0.2, (3000, 24)
)
CLUSTERED_VECTORS[::3] = CLUSTERED_VECTORS[0]
EDGE_CASE_VECTORS = [
    *enumerate(
        [[1.0, 0.0], [1.0, 0.0], [4e200, 0.0], [0.0, 1e-300], [-3.0, 4.0], [1.0, 0.0]]
    ),
    *enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0], [1.0]], 10
    ),
    (None, [1.0, 0.0]),
    (1, [1.0, 0.0]),
]


def exact_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in query_ids:
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        neighbour_ids = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query
        ]
        yield from (((query, i), scores[i]) for i in neighbour_ids[:k])


def assert_recall(actual, vectors, query_ids):
    expected = dict(exact_neighbours(vectors, query_ids, 5))
    assert [row[:2] for row in actual] == list(product(query_ids, range(1, 6)))
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = {
        (query, vec_id): score
        for query, _, vec_id, score in actual
        if (query, vec_id) in expected
    }
    assert len(hits) >= 0.9 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, abs=1e-14)


@pytest.fixture(scope="module")
def runs(spark, medium_dir):
    def search(rows, query_filter, k, **settings):
        vectors = with_conflicting_columns(table(spark, rows, SCHEMA))
        return nearest_neighbours(
            vectors, expr(query_filter), k, CurveSearchParams(**settings)
        )

    clustered = list(enumerate(CLUSTERED_VECTORS.tolist()))
    cases = {
        "job": lambda: jobs.search_embeddings(spark, medium_dir),
        "clustered": lambda: search(
            clustered,
            "vec_id % 7 = 0",
            5,
            curves=4,
            block_points=50,
            fit_queries=40,
            min_reach=1,
        ),
        "odd": lambda: search(
            EDGE_CASE_VECTORS, "vec_id IN (1, 3) OR vec_id >= 10", 9, curves=2
        ),
        "empty": lambda: search([], "true", 5),
    }
    return run_concurrently(lambda case: collect_sorted_rows(cases[case]()), cases)


def test_job_recall_is_at_least_90_percent(runs, medium_dir):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert_recall(runs["job"].result(), vectors, range(0, len(vectors), 50))


def test_recall_holds_for_out_of_sample_queries(runs):
    assert_recall(runs["clustered"].result(), CLUSTERED_VECTORS, range(0, 3000, 7))


def test_skips_invalid_vectors_and_breaks_ties_by_smaller_id(runs):
    assert [
        (query, vec_id, score) for query, _, vec_id, score in runs["odd"].result()
    ] == [
        *(
            (1, vec_id, score)
            for vec_id, score in [(0, 1), (2, 1), (5, 1), (3, 0), (4, -0.6)]
        ),
        (3, 4, pytest.approx(0.8)),
        *((3, vec_id, 0) for vec_id in (0, 1, 2, 5)),
    ]
    assert runs["empty"].result() == []


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()
