"""Join a table with skewed keys to a lookup table of any size that has one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_BYTES = 32 << 20


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, shard: str
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df`` using either a broadcast join or a salted join.

    The lookup's size is estimated first, so it should be cheap to read twice. Small lookups are
    broadcast. Otherwise the join key is salted with the SQL expression ``shard``, and each lookup
    row is replicated to its key's non-empty shards, so that hot keys are spread across tasks.
    """
    size_bytes = (
        lookup_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key)
    salted_df = rows.withColumn("_shard", expr(shard))
    salted_lookup_df = (
        salted_df.select(key, "_shard").distinct().join(lookup_df.hint("merge"), key)
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [key, "_shard"]).drop(
        "_shard"
    )
