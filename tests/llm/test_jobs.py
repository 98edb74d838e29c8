"""Test the exact corpus jobs against DuckDB reference queries, and the pipeline end to end."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from staycourse.llm import jobs, jobs_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words
from tests.support import assert_same_rows, run_sql, run_concurrently

SQL_BY_JOB = {
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.archive_pages: jobs_sql.ARCHIVED_RECORDS,
    jobs.judge_quality: jobs_sql.QUALITY_RESULTS,
    jobs.dedup_substrings: jobs_sql.WORDS_AFTER_DEDUP,
}

# Synthetic documents: clean texts, then an exact duplicate, a near duplicate, a duplicated
# passage and low-quality texts.
CLEAN_TEXTS = [" ".join(random_words(random.Random(seed), 100)) for seed in range(31)]
DUPLICATED_PASSAGE = " ".join(CLEAN_TEXTS[2].split()[10:70])
CORPUS_TEXTS = [
    *CLEAN_TEXTS[:30],
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} end",
    f"{CLEAN_TEXTS[30]} {DUPLICATED_PASSAGE}",
    "$$ " * 50,
    None,
    "",
]


@pytest.fixture(scope="module")
def folders(small_dir, tmp_path_factory):
    """Write three datasets: small tables plus edge cases, a synthetic corpus and an empty one."""
    docs, pages = (
        pq.read_table(f"{small_dir}/{name}.parquet") for name in ("documents", "pages")
    )
    htmls = [*EDGE_CASE_TEXTS, *pages["html"].to_pylist()[:4] * 2]
    synthetic_docs = [
        {
            "doc_id": i,
            "text": text,
            "source": ["a", "b", None][i % 3],
            "n_chars": len(text or ""),
        }
        for i, text in enumerate(CORPUS_TEXTS)
    ]
    edge_case_docs = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
    ]
    edge_case_pages = [
        {"page_id": i, "html": html} for i, html in enumerate(htmls, 10**6)
    ]
    tables = {
        ("odd", "documents"): (docs.to_pylist() + edge_case_docs, docs.schema),
        ("odd", "pages"): (pages.to_pylist() + edge_case_pages, pages.schema),
        ("planted", "documents"): (synthetic_docs + synthetic_docs[5:7], docs.schema),
        ("empty", "documents"): ([], docs.schema),
    }
    root = tmp_path_factory.mktemp("corpus")
    for (dataset, name), content in tables.items():
        (root / dataset).mkdir(exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(*content), root / dataset / f"{name}.parquet"
        )
    return root


@pytest.fixture(scope="module")
def runs(spark, folders):
    def run_case(case):
        if case in SQL_BY_JOB:
            return case(spark, f"{folders}/odd").toArrow()
        return corpus_pipeline.run(
            spark, f"{folders}/{case}", f"{folders}/{case}/out"
        ).collect()

    return run_concurrently(run_case, ["planted", "empty", *SQL_BY_JOB])


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, folders, job):
    assert_same_rows(runs[job].result(), run_sql(f"{folders}/odd", SQL_BY_JOB[job]))


def test_each_pipeline_stage_produces_expected_output(runs, folders):
    encoded = runs["planted"].result()
    stages = [
        pq.read_table(folders / "planted/out" / name)
        for name, _ in corpus_pipeline.STAGES
    ]
    schema = pq.read_schema(folders / "planted/documents.parquet")
    for stage in stages[:-1]:
        assert (stage.schema.names, stage.schema.types) == (schema.names, schema.types)

    filtered, deduplicated, cleaned, mixed = (
        stage.to_pylist() for stage in stages[:-1]
    )
    assert sorted(doc["doc_id"] for doc in filtered) == sorted([*range(33), 5, 6])
    assert sorted(doc["doc_id"] for doc in deduplicated) == [*range(30), 32]
    assert {doc["doc_id"]: doc["text"] for doc in cleaned} == dict(
        zip([*range(30), 32], CLEAN_TEXTS)
    )
    assert all(doc["n_chars"] == len(doc["text"]) for doc in cleaned)
    assert all(doc in cleaned for doc in mixed)
    expected_counts = {"a": 31 / 6, "b": 31 / 3, None: 31 / 2}
    assert dict(Counter(doc["source"] for doc in mixed)) == pytest.approx(
        expected_counts, abs=0.5
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (doc["doc_id"], hashlib.sha256(doc["text"].encode()).hexdigest())
        for doc in mixed
    )


def test_pipeline_returns_no_rows_for_empty_input(runs):
    assert runs["empty"].result() == []
