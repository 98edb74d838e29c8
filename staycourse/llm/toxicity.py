"""Score toxicity with a linear model over character n-grams (Wang and Manning, 2012).

Each feature is the log term frequency of a hashed n-gram, scaled by its naive Bayes log-count
ratio. Spark counts n-grams by class across all labelled texts, selects the most discriminative
ones, and fits a logistic regression on the same texts. Long texts contain many n-grams by chance,
so their counts are down-weighted, and text length is included as an extra feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staycourse.llm.frames import (
    limit_arrow_batch_size,
    select_exact,
    select_texts,
    utf8,
)
from staycourse.operators.iteration import repartition_for_iteration
from staycourse.storage import ScratchDir

CHARS_PER_BATCH = 1 << 18
MIN_TASK_ROWS = 10_000
FEATURES_PER_EXAMPLE = 12
SMOOTHING = 0.5
TYPICAL_TEXT_BYTES = 1000

# Scales the length feature to roughly match the others, so regularization affects them similarly.
LENGTH_SCALE = 2.5

# Added to an n-gram's sum of squares, so a handful of texts cannot make it look predictive.
UNCERTAINTY_FACTOR = 3.0

_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Lowercase character n-grams of the given lengths, hashed to ``2 ** hash_bits`` features."""

    lengths: tuple[int, ...] = (3, 5, 6)
    hash_bits: int = 21

    def _hashes(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield all n-gram hashes of the text, including duplicates, in batches of bounded size."""
        padded = f" {text.decode(errors='replace').lower()} "
        for start in range(0, len(padded), CHARS_PER_BATCH):
            chunk = padded[start : start + CHARS_PER_BATCH + max(self.lengths) - 1]
            # Treat line breaks and other control characters as spaces.
            codes = np.maximum(
                np.frombuffer(chunk.encode("utf-32-le"), "<u4"), ord(" ")
            )
            hashes = codes * _MULTIPLIER
            for length in range(1, max(self.lengths) + 1):
                if length > 1:
                    hashes = (hashes[:-1] ^ codes[length - 1 :]) * _MULTIPLIER
                if length in self.lengths:
                    yield hashes >> (32 - self.hash_bits)

    def log_counts(
        self, text: bytes, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct features and their ``log2(1 + count)``, filtered by ``mask`` if given."""
        hash_batches = self._hashes(text)
        selected = [
            batch if mask is None else batch[mask.take(batch)] for batch in hash_batches
        ]
        features, counts = np.unique(np.concatenate(selected), return_counts=True)
        return features, np.log2(1 + counts)


@dataclass(frozen=True)
class NGramFeatures:
    """A model's selected n-grams, as ascending ``hashes`` with their log-count ``ratios``."""

    ngrams: NGrams
    hashes: np.ndarray
    ratios: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse ``(indices, values)`` vector per text. The last feature is text length."""
        mask = np.zeros(1 << self.ngrams.hash_bits, bool)
        mask[self.hashes] = True
        for text in texts.to_pylist():
            hashes, log_counts = self.ngrams.log_counts(text, mask)
            indices = self.hashes.searchsorted(hashes)
            values = log_counts * self.ratios[indices]
            length_feature = LENGTH_SCALE * np.log1p(len(text) / TYPICAL_TEXT_BYTES)
            yield np.append(indices, len(self.hashes)), np.append(
                values, length_feature
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over the vectors produced by ``features``."""

    features: NGramFeatures
    weights: np.ndarray
    intercept: float


def _class_counts(examples: DataFrame, ngrams: NGrams) -> DataFrame:
    """Sum the weighted ``clean`` and ``toxic`` counts and the squared counts per ``feature``."""
    sum_cols = ("clean", "toxic", "squares")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 << ngrams.hash_bits, len(sum_cols)))
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                features, log_counts = ngrams.log_counts(text)
                # Multiples of 1/16 sum exactly as floats, so row order does not affect the model.
                counts = (
                    np.ceil(
                        16 * log_counts / np.sqrt(1 + len(text) / TYPICAL_TEXT_BYTES)
                    )
                    / 16
                )
                sums[features, label] += counts
                sums[features, -1] += counts**2
        seen = np.flatnonzero(sums[:, -1])
        yield pa.record_batch({"feature": seen, **dict(zip(sum_cols, sums[seen].T))})

    schema = "feature bigint, clean double, toxic double, squares double"
    partial_sums = examples.mapInArrow(count_partition, schema)
    return partial_sums.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _select_features(
    counts: DataFrame, n_clean: int, n_toxic: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most correlated with the label, and their log-count ratios."""
    clean, toxic = col("clean"), col("toxic")
    contrast = (toxic * n_clean - clean * n_toxic) ** 2
    variance = (col("squares") + UNCERTAINTY_FACTOR) * (n_clean + n_toxic) - (
        clean + toxic
    ) ** 2
    ranked = counts.where(contrast > 0).orderBy(desc(contrast / variance), "feature")
    prior = SMOOTHING / max(min(n_clean, n_toxic), 1)
    ratio = log(toxic / n_toxic + prior) - log(clean / n_clean + prior)
    top_features = ranked.limit(top_k).select("feature", ratio.alias("ratio")).toArrow()
    return tuple(
        column.to_numpy() for column in top_features.sort_by("feature").columns
    )


def _sparse_vectors(examples: DataFrame, features: NGramFeatures) -> DataFrame:
    """Convert each example to a ``label`` and a sparse MLlib ``features`` vector."""
    udt_type = to_arrow_type(VectorUDT.sqlType())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (0, len(features.hashes) + 1, indices.astype(np.int32), values)
                for indices, values in features.vectors(batch["text"])
            ]
            yield pa.record_batch(
                {"label": batch["label"], "features": pa.array(rows, udt_type)}
            )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorise, schema)


def fit(
    train_df: DataFrame,
    ngrams: NGrams = NGrams(),
    max_features: int = 2048,
    l2_penalty: float = 0.5,
    max_iterations: int = 50,
) -> ToxicityModel:
    """Fit a model on the ``text`` and ``label`` columns, using all rows labelled 0 or 1.

    Selects twelve features per minority-class row, up to ``max_features``. ``l2_penalty`` is
    relative to the summed log loss. Null text is treated as empty, and rows are not deduplicated.
    If no n-gram discriminates between the classes, or either class is empty, the model predicts
    the smoothed fraction of toxic rows for every text.
    """
    limit_arrow_batch_size(train_df.sparkSession)
    valid = select_exact(train_df, "text", "label").where("label IN (0, 1)")
    examples = valid.select(utf8("text"), col("label").cast("int"))
    n_clean, n_toxic = valid.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    top_k = min(max_features, FEATURES_PER_EXAMPLE * min(n_clean, n_toxic))
    counts = _class_counts(examples, ngrams)
    features = NGramFeatures(ngrams, *_select_features(counts, n_clean, n_toxic, top_k))
    if not len(features.hashes):
        return ToxicityModel(
            features, np.zeros(1), np.log((n_toxic + 1) / (n_clean + 2))
        )
    with ScratchDir(train_df.sparkSession) as scratch:
        vectors = scratch.table(_sparse_vectors(examples, features))
        lr_model = LogisticRegression(
            regParam=l2_penalty / (n_clean + n_toxic),
            standardization=False,
            maxIter=max_iterations,
        ).fit(repartition_for_iteration(vectors, n_clean + n_toxic, MIN_TASK_ROWS))
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Null or empty text is scored from the intercept alone. Rows with a null or duplicate ``doc_id``
    are scored normally. Does not shuffle.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = model.features.vectors(batch["text"])
            margins = np.array(
                [model.weights[indices] @ values for indices, values in vectors]
            )
            scores = np.exp(-np.logaddexp(0, -model.intercept - margins))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = select_texts(docs).select("doc_id", utf8("text"))
    return texts.mapInArrow(score_batches, "doc_id bigint, score double")
