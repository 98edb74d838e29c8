"""Tests for the toxicity classifier on held-out documents. All toxic texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staycourse.llm import jobs, toxicity
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import run_concurrently

RNG = random.Random(8)
EXAMPLES = [
    (" ".join(random_words(RNG, 20) + ["NitWit"] * (i % 3 == 0)), int(i % 3 == 0))
    for i in range(300)
]


@pytest.fixture(scope="module")
def labels(medium_dir):
    labels_pdf = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    return labels_pdf.assign(
        in_fold=[zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels_pdf.doc_id]
    )


@pytest.fixture(scope="module")
def runs(spark, medium_dir, labels, tmp_path_factory):
    altered_dir = tmp_path_factory.mktemp("altered")
    labels.assign(toxic=labels.toxic ^ labels.in_fold.astype("int32")).to_parquet(
        altered_dir / "labels.parquet"
    )
    texts = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, altered_dir / "documents.parquet")

    def fit_model(rows):
        labelled_df = with_conflicting_columns(
            table(spark, rows, "text string, label int")
        )
        return toxicity.fit(labelled_df, max_features=12)

    cases = {
        "job": lambda: jobs.score_toxicity(spark, medium_dir).toPandas(),
        "altered": lambda: jobs.score_toxicity(spark, str(altered_dir)).toPandas(),
        "made up": lambda: fit_model(
            [*EXAMPLES, (None, 0), ("nitwit", None), ("nitwit", 7)]
        ),
        "one class": lambda: fit_model([("all is well", 0)] * 7),
        "no rows": lambda: fit_model([]),
    }
    return run_concurrently(lambda case: cases[case](), cases)


def test_classifies_held_out_documents(runs, labels):
    scored = runs["job"].result()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    labelled = scored.merge(labels)
    assert (labelled.held_out == labelled.in_fold).all()
    clean, toxic = (
        labelled[labelled.held_out & (labelled.toxic == label)] for label in (0, 1)
    )
    assert clean.predicted.mean() <= 0.02 and toxic.predicted.mean() >= 0.4
    assert (
        np.greater.outer(toxic.score.to_numpy(), clean.score.to_numpy()).mean() >= 0.75
    )


def test_scores_are_independent_of_held_out_labels_and_extra_columns(runs):
    baseline, altered = (
        runs[case].result().sort_values("doc_id") for case in ("job", "altered")
    )
    assert list(altered.score) == pytest.approx(list(baseline.score), abs=1e-4)


def test_detects_toxic_word_case_insensitively_and_at_end_of_long_text(spark, runs):
    long_text = " ".join(random_words(RNG, 60_000))
    rows = [
        *edge_case_rows(100),
        (100, "you\nNITWIT"),
        (101, long_text),
        (102, f"{long_text} nitwit"),
    ]
    scored = toxicity.score(
        make_documents(spark, rows), runs["made up"].result()
    ).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in scored[:-2] if row.score >= 0.5] == [100]
    assert scored[-1].score > scored[-2].score and scored[0].score == scored[1].score


def test_features_are_scaled_by_log_count_ratios(runs):
    features = runs["made up"].result().features
    counts = np.zeros((2, 1 << features.ngrams.hash_bits))
    for text, label in EXAMPLES:
        hashes, log_counts = features.ngrams.log_counts(text.encode())
        counts[label, hashes] += log_counts / np.sqrt(1 + len(text.encode()) / 1000)
    clean, toxic = counts[:, features.hashes] / [[201], [100]] + 0.5 / 100
    assert features.ratios == pytest.approx(np.log(toxic / clean), rel=0.01)
    ((indices, values),) = features.vectors(pa.array([b"nitwit nitwit nitwit"]))
    assert values[:-1] == pytest.approx(2 * features.ratios[indices[:-1]])


@pytest.mark.parametrize("case, share", [("one class", 0.1), ("no rows", 1 / 3)])
def test_single_class_or_empty_training_set_predicts_smoothed_prior(
    spark, runs, case, share
):
    model = runs[case].result()
    scored_df = toxicity.score(make_documents(spark, [(1, "any")]), model)
    assert scored_df.first().score == pytest.approx(share)
    assert toxicity.score(make_documents(spark, []), model).count() == 0
