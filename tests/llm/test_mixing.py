"""Test that source targets match iterative redistribution and that sampling closely meets them."""

import random
import re
from collections import Counter

import pytest

from staycourse.llm import jobs, mixing
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    edge_case_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, run_concurrently

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_SIZES = {"hot": 300, "B": 1, "a": 14, "": 22, "～": 70, "🎓": 90, None: 9}


def make_corpus():
    rng = random.Random(9)
    doc_sources = enumerate(Counter(SOURCE_SIZES).elements(), 100)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), source) for doc_id, source in doc_sources
    ]
    edge_cases = [(*row, "hot") for row in edge_case_rows(3_000)]
    return [*rows, *edge_cases, *[rows[400]] * 25, (50, None, "wordless")]


def expected_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * rate > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weights[source] for source in weights if source not in capped
        }


@pytest.fixture(scope="module")
def runs(spark):
    def run_mix(rows, num_partitions):
        docs = with_conflicting_columns(table(spark, rows, SCHEMA, num_partitions))
        plan = jobs.plan_source_mix(docs)
        result = mixing.apply_mix(docs, plan)
        return plan.collect(), result.collect(), get_physical_plan(result)

    def plan_quality_weighted_mix():
        qualities = [1.0, 4.0, None, -1.0, float("nan")]
        sources = ["listed"] * 5000 + ["other"] * 1000
        rows = [(i, "w", source, qualities[i % 5]) for i, source in enumerate(sources)]
        stats = mixing.compute_document_stats(
            table(spark, rows, f"{SCHEMA}, score double"), "score"
        )
        weights = table(
            spark, [("listed", 2.0), ("absent", 5.0)], "source string, weight double"
        )
        return mixing.plan_mix(
            stats, mixing.compute_source_targets(stats, weights, share=0.1)
        ).collect()

    cases = {
        "usual": lambda: run_mix(make_corpus(), 3),
        "reversed": lambda: run_mix(make_corpus()[::-1], 1),
        "empty": lambda: run_mix([], 1),
        "quality": plan_quality_weighted_mix,
    }
    return run_concurrently(lambda case: cases[case](), cases)


def test_each_source_is_within_half_a_document_of_target(runs):
    plan, sizes = runs["usual"].result()[0], Counter()
    for _, text, source in make_corpus():
        sizes[source] += len(split_words(text))
    assert len(plan) == len(make_corpus())
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_source_targets(sizes)
    )
    for source, target in expected_source_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        epochs = target // max(sizes[source], 1)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_mix_replicates_rows_as_planned_without_udfs(runs):
    plan, rows, physical_plan = runs["usual"].result()
    planned = Counter((row.doc_id, row.size) for row in plan for _ in range(row.copies))
    assert Counter((row[0], len(split_words(row[1]))) for row in rows) == planned
    assert {row[3:] for row in rows} == {tuple(CONFLICTING_COLUMN_NAMES)}
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan)


def test_mix_is_independent_of_row_order(runs):
    assert Counter(runs["usual"].result()[1]) == Counter(runs["reversed"].result()[1])
    assert runs["empty"].result()[:2] == ([], [])


def test_sampling_is_weighted_by_quality(runs):
    sampled = [row for row in runs["quality"].result() if row.copies]
    assert len(sampled) == 600 and {row.source for row in sampled} == {"listed"}
    counts = Counter(row.quality for row in sampled)
    # With exponential keys, 4x the weight raises the exclusion probability to the fourth power.
    assert 1 - counts[4.0] / 1000 == pytest.approx(
        (1 - counts[1.0] / 1000) ** 4, abs=0.08
    )
    assert counts[1.0] + counts[4.0] == 600
