"""Filter documents with a cascade of rules that stops at the first rejection.

Executors time every rule on a sample and record which texts it rejects. The rules then run in
descending order of rejections per second. The order affects the cost and which rule is reported,
but never whether a document is kept.
"""

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from staycourse.llm.frames import (
    limit_arrow_batch_size,
    alias_extra_columns,
    select_texts,
    utf8,
)
from staycourse.llm.quality_rules import RULES, TextMetrics, Rules

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class RuleProfile:
    """CPU seconds per rule and rejection counts per combination of rules, measured on a sample."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def order(self) -> list[str]:
        """Order rules greedily by rejections per second, ignoring texts already rejected."""
        ordered, pending, remaining = (
            [],
            sorted(self.seconds, key=self.seconds.get),
            self.rejections,
        )

        def rejections_per_second(name: str) -> float:
            n_rejected = sum(
                count for names, count in remaining.items() if name in names
            )
            return n_rejected / max(self.seconds[name], 1e-9)

        while pending:
            ordered.append(max(pending, key=rejections_per_second))
            pending.remove(ordered[-1])
            remaining = {
                names: n for names, n in remaining.items() if ordered[-1] not in names
            }
        return ordered


def profile_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> RuleProfile:
    """Profile each rule independently on about ``sample_rows`` texts sampled across the table."""

    def profile_text(text: bytes) -> dict[str, list]:
        failed_rules, seconds = [], []
        for name, rejects in rules.items():
            start_time = time.thread_time()
            if rejects(TextMetrics(text)):
                failed_rules.append(name)
            seconds.append(time.thread_time() - start_time)
        return {"rejecting": failed_rules, "seconds": seconds}

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"rejecting": pa.list_(pa.string()), "seconds": pa.list_(pa.float64())}
        )
        for batch in batches:
            results = [profile_text(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pylist(results, schema)

    texts = select_texts(docs).select(utf8("text"))
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed)
    results = sample.mapInArrow(
        profile_batches, "rejecting array<string>, seconds array<double>"
    )
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    stats = results.groupBy("rejecting").agg(F.count("*"), total_seconds).collect()
    return RuleProfile(
        {name: sum(row[2][i] for row in stats) for i, name in enumerate(rules)},
        {frozenset(names): count for names, count, _ in stats},
    )


def plan_cascade(
    docs: DataFrame, rules: Rules = RULES, sample_rows: int = SAMPLE_ROWS
) -> Rules:
    """Reorder the rules to reduce the cost of evaluating them on these documents."""
    return {
        name: rules[name] for name in profile_rules(docs, rules, sample_rows).order()
    }


def _first_rejection(cascade: Rules, metrics: TextMetrics) -> str | None:
    return next((name for name, rejects in cascade.items() if rejects(metrics)), None)


def evaluate_rules(
    docs: DataFrame, cascade: Rules, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics in ``metric_names``, and ``rejected_by``.

    ``rejected_by`` names the first rule that rejects the document, or is null if it passes. Null
    texts are treated as empty. Rows with null or duplicate ids are evaluated like any other.
    """

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        return *(getattr(metrics, name) for name in metric_names), _first_rejection(
            cascade, metrics
        )

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *metric_values, rules = zip(*map(evaluate_text, batch["text"].to_pylist()))
            columns = dict(
                zip(metric_names, metric_values),
                rejected_by=pa.array(rules, pa.string()),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = ", ".join(
        [
            *(f"{name} bigint" for name in ("doc_id", *metric_names)),
            "rejected_by string",
        ]
    )
    return (
        select_texts(docs)
        .select("doc_id", utf8("text"))
        .mapInArrow(evaluate_batches, schema)
    )


def filter_by_rules(docs: DataFrame, cascade: Rules) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. Requires no shuffle."""

    @arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        rejections = (
            _first_rejection(cascade, TextMetrics(text)) for text in texts.to_pylist()
        )
        return pa.array([rule is None for rule in rejections], pa.bool_())

    limit_arrow_batch_size(docs.sparkSession)
    return (
        alias_extra_columns(docs, "text")
        .filter(passes(utf8("text")))
        .toDF(*docs.columns)
    )
