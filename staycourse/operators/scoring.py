"""Score batch or streaming DataFrames with a boosted model. Scoring never shuffles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from staycourse.columns import (
    CLASSES,
    PREDICTION_COLUMNS,
    PREDICTION_HEADERS,
    PROBABILITY_COLUMNS,
    RAW_HEADERS,
    RISK_CLASS,
    RISK_THRESHOLD,
)
from staycourse.functions.classes import is_at_risk, class_name, argmax, softmax
from staycourse.functions.features import derive_vector, assemble_vector, require_flag
from staycourse.functions.sql import array_of, literal, nan_to_null, quoted
from staycourse.kernels.trees import (
    RowBitsets,
    add_leaf_values,
    coalesce_batches,
    to_matrix,
    to_vectors,
)
from staycourse.model import Model
from staycourse.operators.features import feature_vectors
from staycourse.operators.schema import (
    by_position,
    drop_columns,
    normalize_columns,
    require_columns,
)


def with_margins(df: DataFrame, model: Model) -> DataFrame:
    """Add per-class ``margins``. The ``features`` array must follow the model's feature order."""
    broadcast_trees = df.sparkSession.sparkContext.broadcast(model.trees)
    intercepts = np.array(model.intercepts)[:, None]

    @arrow_udf("array<double>")
    def tree_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in coalesce_batches(batches, pa.concat_arrays):
            margins = intercepts.repeat(len(vectors), axis=1)
            add_leaf_values(
                margins, broadcast_trees.value, RowBitsets(to_matrix(vectors))
            )
            yield to_vectors(margins)

    # Mark the UDF nondeterministic so a downstream probability filter does not duplicate the call.
    return df.withColumn("margins", tree_margins.asNondeterministic()("features"))


def with_outcome(df: DataFrame, threshold: float | str = RISK_THRESHOLD) -> DataFrame:
    """Derive class probabilities, the predicted code and outcome, and a risk flag from ``margins``.

    ``threshold`` is a probability, or the name of a column that holds one.
    """
    if not isinstance(threshold, str) and not 0 <= threshold <= 1:
        raise ValueError("The risk threshold must lie between 0 and 1")
    threshold_sql = (
        quoted(threshold) if isinstance(threshold, str) else literal(float(threshold))
    )
    probabilities = expr(softmax("margins", len(CLASSES)))
    predicted_code = argmax("probabilities")
    return df.withColumn("probabilities", probabilities).selectExpr(
        "*",
        f"{predicted_code} AS predicted_code",
        f"{class_name(predicted_code)} AS predicted_outcome",
        *(
            f"probabilities[{index}] AS {name}"
            for index, name in enumerate(PROBABILITY_COLUMNS)
        ),
        f"{is_at_risk(f'probabilities[{CLASSES.index(RISK_CLASS)}]', threshold_sql)} AS risk_flag",
    )


def with_predictions(
    df: DataFrame, model: Model, threshold: float | str = RISK_THRESHOLD
) -> DataFrame:
    """Add margins, probabilities, predicted outcome and risk flag to rows with ``features``."""
    return with_outcome(with_margins(df, model), threshold)


def score_records(
    df: DataFrame,
    model: Model,
    keep_cols: Sequence[str],
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Derive features for scorable raw records and add predictions, without imputation."""
    return with_predictions(
        feature_vectors(df, keep_cols, model.feature_names), model, threshold
    )


def score_batch(
    df: DataFrame,
    model: Model,
    file_kind: str = "raw",
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Score a DataFrame whose column names are file headers, and append the prediction columns.

    ``file_kind`` is 'raw' or 'engineered'. Every input column is kept under its normalised header,
    except existing predictions. A raw row with a missing flag value fails the query.
    """
    df = drop_columns(normalize_columns(df), PREDICTION_HEADERS, strict=False)
    aliased_df, aliases = by_position(df)
    if file_kind == "raw":
        require_columns(df, RAW_HEADERS.values())
        vector = derive_vector(
            model.feature_names,
            lambda name: require_flag(name, nan_to_null(aliases[RAW_HEADERS[name]])),
        )
    elif file_kind == "engineered":
        require_columns(df, model.feature_labels)
        vector = assemble_vector([aliases[label] for label in model.feature_labels])
    else:
        raise ValueError(f"file_kind must be 'raw' or 'engineered', not {file_kind!r}")
    scored_df = with_predictions(
        aliased_df.selectExpr("*", f"{vector} AS features"), model, threshold
    )
    return scored_df.select(*aliases.values(), *PREDICTION_COLUMNS).toDF(
        *aliases, *PREDICTION_HEADERS
    )


def rank_classes(scored_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per scored row and class, most likely first; ties go to the lower code."""
    entries = array_of(
        f"struct({name} AS probability, {-code} AS precedence)"
        for code, name in enumerate(PROBABILITY_COLUMNS)
    )
    ranked_df = scored_df.selectExpr(
        *keep_cols, f"posexplode(sort_array({entries}, false)) AS (place, entry)"
    )
    return ranked_df.selectExpr(
        *keep_cols,
        f"{class_name('-entry.precedence')} AS class_name",
        "entry.probability",
        "place + 1 AS rank_no",
    )
