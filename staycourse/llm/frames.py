"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, pmod, regexp_count, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SALT_BUCKETS = 4096
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_count(text: Column | str) -> Column:
    """Count the words in a text column."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b"")).alias(text_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless a limit is already set.

    Spark reads the limit at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def alias_extra_columns(rows: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all but the required columns by position, to avoid collisions with temporary columns.

    ``result.select(aliased.columns).toDF(*rows.columns)`` restores the original names.
    """
    if missing := [name for name in required_cols if name not in rows.columns]:
        raise ValueError(f"The table lacks the columns {missing}")
    index_to_name = {rows.columns.index(name): name for name in required_cols}
    return rows.toDF(
        *(
            index_to_name.get(index, f"_extra{index}")
            for index in range(len(rows.columns))
        )
    )


def select_exact(rows: DataFrame, *required_cols: str) -> DataFrame:
    """Select columns by exact, case-sensitive name."""
    return alias_extra_columns(rows, *required_cols).select(*required_cols)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, and limit the Arrow batch size for Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return select_exact(docs, "doc_id", "text").selectExpr(
        "bigint(doc_id) doc_id", "string(text) text"
    )


def with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, each given as (``F.min``, ``F.max`` or ``F.sum``, value).

    Groups are salted on ``salt_by`` and pre-aggregated per salt, so no task receives an entire
    skewed group. ``rows`` is scanned twice; rows with a null in ``group_cols`` are dropped.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    partial_aggs = salted.groupBy(*group_cols, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*group_cols)
    final_aggs = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return salted.join(
        partial_aggs.withColumns(final_aggs), [*group_cols, "_salt"]
    ).drop("_salt")
