"""Cluster near-duplicate documents with b-bit MinHash, verifying matches on full shingle sets.

Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH band key
are candidates, but candidate pairs are never materialized. Instead, nodes are partitioned into
*blocks* of bounded size, and a task compares one *tile* (one or two blocks) at a time. It filters
by signature, verifies the remaining candidates on their texts, and emits only the edges that join
previously unconnected nodes.

1. Each band bucket picks its most central node as a pivot. Each node is assigned to a pivot's
   *cell* by a vote of its buckets, weighted by bucket size. Every block of a cell is compared with
   itself and with the cell's centre, which connects a cluster of any size in linear time.
2. The remaining candidates in each bucket are compared across blocks, so no bucket is capped.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from staycourse.llm.batches import iter_groups
from staycourse.llm.components import connected_components
from staycourse.llm.frames import (
    alias_extra_columns,
    select_texts,
    utf8,
    with_group_aggregates,
)
from staycourse.llm.signatures import SKETCH_SCHEMA, MinHash, Tile
from staycourse.operators.ordering import last_per_group
from staycourse.storage import ScratchDir, materialize

BLOCK_NODES = 512
# A text counts as one node per this many shingles, which also bounds a block's size in bytes.
SHINGLES_PER_NODE = 2_000

_SKETCHES_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, "
    "bands array<bigint>, signature array<bigint>"
)

# Each row assigns a node of ``block`` to the tile for the block pair (``low``, ``high``). Nodes
# with the same ``label`` are already known to be connected.
_TILE_ASSIGNMENT_COLUMNS = ("low", "high", "block", "node", "label", "is_centre")


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), utf8("text")
    )


def compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's shingle count, shingle set digest, band keys and packed signature."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [minhash.sketch(text) for text in batch["text"].to_pylist()]
            columns = pa.RecordBatch.from_pylist(rows, SKETCH_SCHEMA).columns
            keys = batch.drop_columns("text")
            yield pa.record_batch(
                keys.columns + columns, keys.column_names + SKETCH_SCHEMA.names
            )

    return _keyed_texts(docs).mapInArrow(sketch_batches, _SKETCHES_SCHEMA)


def _bucket_members(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row per ``bucket`` and ``node``, with the bucket ``size``, excluding singletons.

    ``company`` is the node's centrality score: the total size of the buckets it belongs to.
    """
    banded = nodes.select("node", explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    # Materialize the sizes before joining so that Spark can split skewed partitions.
    members = banded.join(scratch.table(sizes), "bucket")
    centrality = F.sum("size").over(Window.partitionBy("node"))
    return scratch.table(members.withColumn("company", centrality))


def _assign_cells(members: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``cell`` by weighted vote, keeping its ``company`` and ``buckets``."""
    with_pivots = with_group_aggregates(
        members, ["bucket"], "node", pivot=(F.max, _centrality_key())
    )
    votes = F.sum("size").over(Window.partitionBy("node", "pivot"))
    with_votes = with_pivots.repartition("node").withColumn("votes", votes)
    return with_votes.groupBy("node", "company").agg(
        max_by("pivot.node", struct("votes", "pivot")).alias("cell"),
        collect_list("bucket").alias("buckets"),
    )


def _centrality_key() -> Column:
    return struct("company", "node")


class _ComponentBuilder:
    """Builds the connected components of the near-duplicate graph."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        minhash: MinHash,
        block_nodes: int,
        scratch: ScratchDir,
    ):
        self._minhash = minhash
        self._block_nodes = block_nodes
        self._scratch = scratch
        cells = _assign_cells(_bucket_members(nodes, scratch))
        texts = _keyed_texts(docs).withColumnRenamed("doc_id", "node")
        with_texts = nodes.join(cells, "node").join(texts, ["node", "text_hash"])
        self._candidates = scratch.table(
            with_texts.dropDuplicates(["node", "text_hash"])
        )

    def _in_blocks(
        self, nodes: DataFrame, group_key: str, **aggregates: tuple
    ) -> DataFrame:
        weight = ceil(col("n_shingles") / SHINGLES_PER_NODE)
        sized = with_group_aggregates(
            nodes, [group_key], "node", load=(F.sum, weight), **aggregates
        )
        n_blocks = ceil(col("load") / self._block_nodes)
        block_id = xxhash64(group_key, pmod(xxhash64("node", group_key), n_blocks))
        return self._scratch.table(
            sized.withColumns({"blocks": n_blocks, "block": block_id})
        )

    def _tiles(self, assignments: DataFrame, *columns: str) -> DataFrame:
        joined = assignments.join(
            self._candidates.select("node", "bands", "signature", *columns), "node"
        )
        sort_keys = ["low", "high", desc("is_centre"), "node"]
        return joined.repartition("low", "high").sortWithinPartitions(sort_keys)

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Compare the nodes in each tile and return (``node``, ``other``) edges between labels."""
        minhash = self._minhash

        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_groups(batches, "low", "high"):
                if (has_candidate := Tile(rows, minhash).has_candidate()).any():
                    yield rows.select(_TILE_ASSIGNMENT_COLUMNS).filter(has_candidate)

        def verify_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_groups(batches, "low", "high"):
                tile = Tile(rows, minhash)
                tile.connect()
                labels = rows["label"]
                roots = rows["label"].take(tile.roots)
                yield pa.record_batch({"node": labels, "other": roots}).filter(
                    pc.not_equal(labels, roots)
                )

        assignments = assignments.select(*_TILE_ASSIGNMENT_COLUMNS)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in assignments.dtypes)
        candidates = self._tiles(assignments).mapInArrow(filter_candidates, schema)
        return self._tiles(candidates, "text").mapInArrow(
            verify_candidates, "node bigint, other bigint"
        )

    def _label_within_cells(self) -> DataFrame:
        """Assign each candidate a component ``label`` and a comparison group (``party``).

        ``is_closed`` marks groups that need no further internal comparisons: a single-block cell,
        or the nodes of a larger cell that are connected to its centre. The cell's remaining nodes
        form an open group.
        """
        blocked_nodes = self._in_blocks(
            self._candidates.select("node", "cell", "company", "buckets", "n_shingles"),
            "cell",
            centre=(F.max, _centrality_key()),
        ).withColumn("centre", col("centre.node"))
        with_centres = blocked_nodes.selectExpr(
            "block", "centre", "explode(array(node, centre)) AS node"
        )
        assignments = with_centres.distinct().selectExpr(
            "*",
            "block AS low",
            "block AS high",
            "node AS label",
            "node = centre AS is_centre",
        )
        labelled = blocked_nodes.join(
            self._links(assignments), "node", "left"
        ).selectExpr(
            "node",
            "buckets",
            "n_shingles",
            "coalesce(other, node) AS label",
            "blocks = 1 OR label = centre AS is_closed",
            "xxhash64(cell, is_closed) AS party",
        )
        return self._in_blocks(self._scratch.table(labelled), "party")

    def _seats_across_blocks(self, blocked_nodes: DataFrame) -> DataFrame:
        """Assign each node to one tile per block in which it has an unresolved candidate."""
        exploded = blocked_nodes.selectExpr(
            "explode(buckets) AS bucket", "party", "is_closed", "block"
        )
        bucket_blocks = self._scratch.table(exploded.distinct())
        partners = bucket_blocks.selectExpr(
            "bucket", "party AS host", "block AS partner"
        )
        # Join at the group level first to avoid generating block pairs within a closed group.
        group_pairs = bucket_blocks.drop("block").distinct().join(partners, "bucket")
        block_pairs = bucket_blocks.drop("is_closed").join(
            group_pairs.filter("party != host OR NOT is_closed"), ["bucket", "party"]
        )
        tiles = block_pairs.groupBy("block", "partner").agg(
            collect_list("bucket").alias("shared")
        )
        assignments = blocked_nodes.join(tiles, "block").filter(
            arrays_overlap("buckets", "shared")
        )
        return assignments.selectExpr(
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "node",
            "label",
            "false AS is_centre",
        )

    def components(self) -> DataFrame:
        """Map each candidate ``node`` to ``component_id``, the smallest node in its component."""
        blocked_nodes = self._label_within_cells()
        edges = self._links(self._seats_across_blocks(blocked_nodes))
        roots = connected_components(edges, self._scratch).withColumnRenamed(
            "node", "label"
        )
        node_roots = self._scratch.table(
            blocked_nodes.join(roots, "label", "left").selectExpr(
                "node", "coalesce(root, label) AS root"
            )
        )
        return with_group_aggregates(
            node_roots, ["root"], "node", component_id=(F.min, "node")
        )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``. The component
    id is the smallest ``doc_id`` in the component, and only that document is marked ``kept``. Texts
    without words never match. Rows are deduplicated by id, keeping the largest ``text_hash``, and
    rows with a null id are excluded. ``block_nodes`` affects only the execution plan.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sketches = compute_sketches(docs, minhash).filter("doc_id IS NOT NULL")
        documents = scratch.table(last_per_group(sketches, ["doc_id"], ["text_hash"]))
        doc_nodes = scratch.table(
            with_group_aggregates(
                documents.filter("n_shingles > 0").select("doc_id", "set_digest"),
                ["set_digest"],
                "doc_id",
                node=(F.min, "doc_id"),
            ).drop("set_digest")
        )
        nodes = (
            doc_nodes.filter("doc_id = node").join(documents, "doc_id").drop("doc_id")
        )
        components = scratch.table(
            _ComponentBuilder(docs, nodes, minhash, block_nodes, scratch).components()
        )
        result = documents.join(
            doc_nodes.join(components, "node", "left"), "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "node", "doc_id").alias("component_id"),
            (coalesce("component_id", "node", "doc_id") == col("doc_id")).alias("kept"),
            "text_hash",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate component and all null-id rows, preserving all columns."""
    rows = alias_extra_columns(docs, "doc_id", "text")
    representatives = find_near_duplicates(docs, minhash).filter("kept")
    join_keys = ["doc_id", "text_hash"]
    matched = rows.withColumn("text_hash", xxhash64("text")).join(
        representatives, join_keys, "left_semi"
    )
    deduplicated = matched.dropDuplicates(join_keys).select(rows.columns)
    return deduplicated.union(rows.filter("doc_id IS NULL")).toDF(*docs.columns)
