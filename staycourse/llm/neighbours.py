"""Approximate cosine nearest neighbours using shifted space-filling curves (Liao et al., 2001).

Identical vectors are deduplicated into one *point*. Each curve sorts all points by Hilbert key,
range-partitioned in Spark. A query is compared with the points within a search radius of its
position on each curve, and the candidates are merged and reranked on the original vectors.

The radius is calibrated by running an exact search for a bounded sample of queries and taking the
smallest radius that achieves the target recall. It stays small for structured data, and grows with
the table size when the vectors have no structure.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    mode,
    size,
    struct,
    xxhash64,
)

from staycourse.llm.batches import iter_groups, lists_to_matrix
from staycourse.llm.frames import (
    limit_arrow_batch_size,
    select_exact,
    with_group_aggregates,
)
from staycourse.llm.hilbert import Curve, l2_normalize, top_k_cosine
from staycourse.operators.ordering import last_per_group, top_per_group, with_row_number
from staycourse.storage import ScratchDir, materialize

log = logging.getLogger(__name__)

QUERIES_PER_BATCH = 256
_MATCHES_SCHEMA = "query bigint, point bigint, score double"


@dataclass(frozen=True)
class CurveSearchParams:
    """Parameters for the nearest neighbour search.

    ``fit_points`` caps the sample used to scale the grids, and ``fit_queries`` caps the sample used
    to calibrate the search radius. Vectors are shuffled once per curve, in batches of
    ``curves_at_once`` curves.
    """

    curves: int = 16
    curves_at_once: int = 4
    target_recall: float = 0.97
    min_reach: int = 32
    block_points: int = 2048
    fit_points: int = 1024
    fit_queries: int = 256
    seed: int = 42


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors of the most common dimension, deduplicated by ``vec_id``."""
    rows = select_exact(embeddings, "vec_id", "embedding").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    )
    valid = rows.filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    dimension = valid.agg(mode(size("vector"), deterministic=True)).first()[0]
    return last_per_group(
        valid.filter(size("vector") == dimension), ["vec_id"], ["vector"]
    )


def _sample_points(points: DataFrame, sample_size: int, seed: int) -> pa.Table:
    sample = points.orderBy(xxhash64(lit(seed), "point")).limit(sample_size)
    return sample.select("point", "vector").toArrow()


def _search_block(
    queries: pa.RecordBatch, points: pa.RecordBatch, k: int, radius: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` points in a block, within ``radius`` positions if given."""
    ids = points["point"].to_numpy()
    vectors = lists_to_matrix(points["vector"])
    for start in range(0, len(queries), QUERIES_PER_BATCH):
        batch = queries.slice(start, QUERIES_PER_BATCH)
        mask = np.ones((len(batch), len(points)), bool)
        if radius is not None:
            mask = (
                abs(batch["place"].to_numpy()[:, None] - points["place"].to_numpy())
                <= radius
            )
        rows, columns, scores = top_k_cosine(
            lists_to_matrix(batch["vector"]), vectors, ids, mask, k
        )
        yield pa.record_batch(
            {"query": batch["point"].take(rows), "point": ids[columns], "score": scores}
        )


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches.distinct(), ["query"], [desc("score"), "point"], k)


def _curve_positions(points: DataFrame, curves: Sequence[Curve]) -> DataFrame:
    """Compute the position (``place``) of every ``point`` on every ``curve``."""

    def compute_hilbert_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = l2_normalize(lists_to_matrix(batch["vector"]))
            for curve_id, curve in enumerate(curves):
                keys = {
                    "curve": np.full(len(batch), curve_id),
                    "key": curve.keys(unit_vectors),
                }
                yield pa.record_batch({**keys, "point": batch["point"]})

    keys = points.mapInArrow(
        compute_hilbert_keys, "curve bigint, key bigint, point bigint"
    )
    return with_row_number(keys, ["curve"], ["key", "point"], "place").drop("key")


def _fit_search_radius(
    points: DataFrame, positions: DataFrame, k: int, params: CurveSearchParams
) -> int:
    """Return the search radius that achieves the target recall on a sample of queries."""
    sample = _sample_points(
        points.filter("is_query"), params.fit_queries, params.seed + 1
    )
    queries = sample.combine_chunks().to_batches()[0]
    block_points = params.block_points

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_points):
                yield from _search_block(queries, batch.slice(start, block_points), k)

    ground_truth = _top_matches(
        points.mapInArrow(search_exact, _MATCHES_SCHEMA), k
    ).filter("query != point")
    query_positions = positions.selectExpr("curve", "point AS query", "place AS origin")
    # Both broadcasts hold at most one row per sampled query, neighbour and curve.
    pairs = positions.join(
        broadcast(query_positions.join(broadcast(ground_truth), "query")),
        ["curve", "point"],
    )
    gaps = pairs.groupBy("query", "point").agg(expr("min(abs(place - origin)) AS gap"))
    required_radii = [row.gap for row in gaps.collect()] or [0]
    radius = int(np.quantile(required_radii, params.target_recall, method="higher"))
    return max(radius, params.min_reach, k)


def _search_windows(
    curve_points: DataFrame, k: int, radius: int, block_points: int
) -> DataFrame:
    """Replicate each query to the curve blocks that its window overlaps, and search each block.

    A block's own points sort first, with ``lot`` set to -1. Queries follow, with ``lot`` set to
    their source block, so a task holds only two blocks at a time regardless of the radius.
    """

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_cache = {}
        for rows in iter_groups(batches, "curve", "block", "lot"):
            curve, block, source_block = (
                rows[name][0].as_py() for name in ("curve", "block", "lot")
            )
            if source_block < 0:
                block_cache = {(curve, block): rows}
            elif (curve, block) in block_cache:
                yield from _search_block(rows, block_cache[curve, block], k, radius)

    own_block, first_block, last_block = (
        f"greatest(place + {offset}, 0) DIV {block_points}"
        for offset in (0, -radius, radius)
    )
    query_blocks = f"transform(sequence({first_block}, {last_block}), block -> struct(block, {own_block} AS lot))"
    all_blocks = f"array_append(if(is_query, {query_blocks}, array()), struct({own_block} AS block, -1L AS lot))"
    partitioned = curve_points.selectExpr(
        "*", f"inline({all_blocks}) AS (block, lot)"
    ).repartition("curve", "block")
    return partitioned.sortWithinPartitions("curve", "block", "lot").mapInArrow(
        search_blocks, _MATCHES_SCHEMA
    )


def _nearest_points(
    points: DataFrame, k: int, params: CurveSearchParams, scratch: ScratchDir
) -> DataFrame:
    """Return the top ``k`` matches for each query point, including the point itself."""
    if points.filter("is_query").isEmpty():
        return points.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    sample = lists_to_matrix(
        _sample_points(points, params.fit_points, params.seed)[
            "vector"
        ].combine_chunks()
    )
    rng = np.random.default_rng(params.seed)
    curves = [Curve.fit(sample, rng) for _ in range(params.curves)]
    positions = scratch.table(_curve_positions(points, curves))
    radius = _fit_search_radius(points, positions, k, params)
    log.info("Searching %d places to either side on %d curves", radius, params.curves)
    batch_matches = []
    for curve_ids in batched(range(params.curves), params.curves_at_once):
        curve_points = positions.filter(col("curve").isin(*curve_ids)).join(
            points, "point"
        )
        batch_matches.append(
            scratch.table(_search_windows(curve_points, k, radius, params.block_points))
        )
    return _top_matches(reduce(DataFrame.union, batch_matches), k)


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    params: CurveSearchParams = CurveSearchParams(),
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``vec_id`` that satisfies ``is_query``.

    ``embeddings`` must have ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact cosine similarity as ``score``. Self-matches are excluded,
    and ties go to the smaller id. Rows with a null id are ignored, as are vectors that are null or
    zero, have null or non-finite elements, or differ from the most common dimension. Rows are
    deduplicated by id, keeping the vector that sorts last.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    with ScratchDir(embeddings.sparkSession) as scratch:
        digest = struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
        rows = scratch.table(
            filter_valid_vectors(embeddings).withColumn("digest", digest)
        )
        ids = rows.select(
            "vec_id", "digest", coalesce(is_query, lit(False)).alias("asks")
        )
        members = scratch.table(
            with_group_aggregates(
                ids,
                ["digest"],
                "vec_id",
                point=(F.min, "vec_id"),
                is_query=(F.max, "asks"),
            )
        )
        representatives = members.filter("vec_id = point").join(rows, "vec_id")
        points = scratch.table(representatives.select("point", "is_query", "vector"))

        # Fetch k + 1 points and k + 1 rows per point, since the self-match is dropped below.
        matches = _nearest_points(points, k + 1, params, scratch)
        top_members = top_per_group(
            members.select("point", "vec_id"), ["point"], ["vec_id"], k + 1
        )
        candidates = scratch.table(
            matches.join(top_members, "point").select("query", "vec_id", "score")
        )
        queries = members.filter("asks").selectExpr(
            "vec_id AS query_id", "point AS query"
        )
        neighbours = queries.join(candidates, "query").filter("query_id != vec_id")
        ranked = top_per_group(
            neighbours, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return materialize(
            ranked.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )
