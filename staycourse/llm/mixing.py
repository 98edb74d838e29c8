"""Mix sources to target weights, using only the DataFrame API.

Each source gets a word budget, filled first with as many full epochs as fit. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential random key divided by its quality, and the smallest keys are selected until the budget
is met. Sorts and prefix sums are range-partitioned, so neither a large source nor a large number
of sources overloads a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    max_by,
    nanvl,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from staycourse.llm.frames import (
    SALT_BUCKETS,
    alias_extra_columns,
    select_exact,
    word_count,
)
from staycourse.operators.lookup import join_lookup
from staycourse.operators.ordering import with_row_number, with_running_totals
from staycourse.storage import materialize

MAX_EPOCHS = 3
MIN_QUALITY = 1e-6


def prose_ratio() -> Column:
    """Return the fraction of letters and whitespace in ``text``, as a cheap quality weight."""
    non_prose_chars = length(regexp_replace("text", r"[\p{L}\s]+", ""))
    return 1 - try_divide(non_prose_chars, length("text"))


def _row_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias(
        "row_key"
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("source_key")


def compute_document_stats(
    docs: DataFrame, quality_col: str | None = None
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``size`` in words and ``quality``.

    Quality comes from ``quality_col`` if given, otherwise from ``prose_ratio``. Documents with
    missing or non-positive quality are almost certain to be sampled last.
    """
    aliased = alias_extra_columns(
        docs, "doc_id", "source", "text", *filter(None, [quality_col])
    )
    raw_quality = col(quality_col).cast("double") if quality_col else prose_ratio()
    quality = greatest(nanvl(raw_quality, lit(0.0)), lit(MIN_QUALITY)).alias("quality")
    doc_stats = aliased.select(
        "doc_id", "source", _row_key(), word_count("text").alias("size"), quality
    )
    return materialize(doc_stats, "document-sizes")


def assign_cyclic_weights(doc_stats: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = doc_stats.select("source").distinct()
    numbered = with_row_number(sources, [], [asc_nulls_last("source")], "number")
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def compute_source_targets(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    The budget, ``share`` times the total word count, is allocated in proportion to ``weight``.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight. A source without a positive weight gets a target of zero. If a
    source has multiple weights, the maximum is used.
    """
    source_sizes = doc_stats.groupBy(_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    valid_weights = select_exact(weights, "source", "weight").filter(
        "weight > 0 AND weight < double('inf')"
    )
    max_weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(max_weights, "source_key", "left").fillna(0.0, "weight")

    # Water-filling: sources reach their caps in this order. Capping a source raises the remaining
    # words per unit weight if and only if it would exceed its cap, so the maximum is the final rate.
    cap_order = [try_divide("source_size", "weight").asc_nulls_last(), "source_key"]
    cumulative = with_running_totals(sources, [], cap_order, ["source_size", "weight"])
    remaining_words = (
        col("source_size_total") * share - col("source_size_before") * max_epochs
    )
    remaining_weight = col("weight_total") - col("weight_before")
    max_rate = max_by(
        struct(remaining_words, remaining_weight),
        try_divide(remaining_words, remaining_weight),
    )
    words, weight = cumulative.filter("weight > 0").agg(max_rate).first()[0] or (
        0.0,
        1.0,
    )
    target = least(
        col("weight") * words / weight, col("source_size") * float(max_epochs)
    )
    return sources.select("source_key.source", "source_size", target.alias("target"))


def plan_mix(doc_stats: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to each row of ``doc_stats``.

    Each source's sampled word count is within half a document of its target. The random draw
    depends only on the seed and the row's id, source and text. Duplicate rows count separately,
    and rows with no words appear only in full epochs.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "row_key"), 12) + 0.5) / 2.0**52
    with_sample_key = doc_stats.withColumn("draw", -log(uniform) / col("quality"))
    cumulative = with_running_totals(
        with_sample_key, ["source"], ["draw", "row_key"], ["size"]
    )
    budgets = materialize(
        targets.select(_source_key(), "source_size", "target"), "source-targets"
    )
    keyed = cumulative.withColumn("source_key", _source_key())
    joined = join_lookup(
        keyed, budgets, "source_key", f"pmod(xxhash64(row_key), {SALT_BUCKETS})"
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = (col("size") > 0) & (col("size_before") + col("size") / 2 < remainder)
    copies = (epochs + is_sampled.cast("long")).alias("copies")
    return joined.select(*doc_stats.columns, "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the plan's ``copies``, preserving all columns."""
    aliased = alias_extra_columns(docs, "doc_id", "source", "text")
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    selected = (
        aliased.select("*", _row_key())
        .dropDuplicates(["row_key"])
        .join(copy_counts, "row_key")
    )
    replicated = selected.withColumn("copy", explode(sequence(lit(1), "copies")))
    return replicated.select(aliased.columns).toDF(*docs.columns)
