"""Reshape arrays into rows, so that a single aggregation can cover any number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from staycourse.functions.sql import array_of, literal


def elements(df: DataFrame, array_sql: str, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``array_sql`` into one row per element, with a 0-based ``position`` and ``value``."""
    # Plain posexplode would make Spark add a filter that evaluates the array a second time.
    return df.selectExpr(
        *keep_cols, f"posexplode_outer({array_sql}) AS (position, value)"
    )


def attach_names_by_position(
    stats_df: DataFrame, names: Sequence[str], output_col: str
) -> DataFrame:
    """Join names to a table with one row per ``position``; unmatched names get null statistics."""
    spark = stats_df.sparkSession
    names_df = spark.sql(
        f"SELECT posexplode({literal(names)}) AS (position, {output_col})"
    )
    return names_df.join(broadcast(stats_df), "position", "left")


def explode_percentiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Explode the ``estimates`` array into one (``pct``, ``estimate``) row per percentile."""
    exploded_df = df.selectExpr(
        "*", f"posexplode({array_of(map(str, percentiles))}) AS (place, pct)"
    )
    return exploded_df.withColumn("estimate", expr("estimates[place]")).drop(
        "estimates", "place"
    )
