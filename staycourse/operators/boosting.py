"""Multiclass gradient-boosted trees, trained by distributed histogram aggregation.

This trainer exists because MLlib's boosted trees support neither multiclass targets nor missing
values. Rows are binned once and then stay in their partitions. Each pass sums gradients by tree
node, feature and bin, first within each task and then across tasks. The tasks that hold the merged
histograms select the splits, and only the selected splits are collected to the driver.

Growing one level per pass would take 2,100 passes for 300 rounds of depth 6. Rounds are therefore
pipelined: each pass finalizes the oldest round and grows each of the next six by one level. A
tree's splits are proposed from slightly stale gradients, but its leaf values, covers, gains and
pruning decisions use gradients that reflect all earlier rounds.
"""

import logging
import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from staycourse.columns import CLASSES
from staycourse.kernels.files import can_open
from staycourse.kernels.gradients import (
    Block,
    HistogramRequest,
    Output,
    advance_margins,
    merge_shares,
    sum_gradients,
    to_blocks,
    to_outputs,
)
from staycourse.kernels.splits import answer_requests
from staycourse.kernels.trees import LEAF
from staycourse.model import NODE_LIMIT_CONF, Model, get_node_limit
from staycourse.operators.frequencies import (
    bin_edges,
    cumulative_distribution,
    value_counts,
)
from staycourse.operators.growing import BoostingParams, GrowingTree
from staycourse.operators.iteration import repartition_for_iteration
from staycourse.operators.scoring import with_margins
from staycourse.session import WIDE_ROW_SETTINGS, default_settings, session_with
from staycourse.storage import ScratchDir, ScratchTable, create_marker, qualify_path

log = logging.getLogger(__name__)

MIN_TASK_ROWS = 10_000

# Margins are checkpointed after this many rounds; in between, each pass replays the newer trees.
# Writing has a fixed cost while replay cost scales with rows, so large tasks checkpoint more often.
ROUNDS_PER_REWRITE = 30
LARGE_TASK_ROUNDS_PER_REWRITE = 8
LARGE_TASK_ROWS = 150_000

# Partial sums from up to this many tasks are merged in one step. Beyond that, they are first
# reduced by tree aggregation with this fan-in.
MAX_UNMERGED_TASKS = 32

# Read one block file per task regardless of size, and one block per batch. Disable AQE because a
# training pass has only one possible plan.
_BLOCK_CONFS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.adaptive.enabled": "false",
}

_BLOCKS_SCHEMA = StructType([StructField(name, BinaryType()) for name in Block._fields])
_SUMS_SCHEMA = StructType(
    [StructField(name, BinaryType()) for name in ("cells", "sums")]
).add("class_code", IntegerType())
_RESPONSES_SCHEMA = (
    StructType().add("request_no", LongType()).add("answer", BinaryType())
)


def fit_boosted(
    rows: DataFrame,
    key: Sequence[str],
    params: BoostingParams = BoostingParams(),
    start: Model = Model(),
    on_progress: Callable[[Model], None] | None = None,
    progress_interval: int = 10,
) -> Model:
    """Train from the initial model ``start`` until it has ``params.rounds`` rounds.

    ``rows`` must contain ``target_code`` and ``features``, in the feature order of ``start``. The
    ``key`` columns determine which trees sample each row. ``on_progress`` receives the current
    model every ``progress_interval`` rounds and after the last, so an interrupted run can resume.
    """
    return _fit_with_shared_bins(
        rows, key, [params], start, on_progress, progress_interval
    )[0]


def fit_boosted_candidates(
    rows: DataFrame,
    key: Sequence[str],
    candidates: Sequence[BoostingParams],
    start: Model = Model(),
) -> list[Model]:
    """Fit one model per candidate parameter set, with the same results as ``fit_boosted``.

    Candidates with the same ``max_bins`` and ``seed`` share a binned table and every pass over it.
    """
    groups: dict[tuple[int, int], list[BoostingParams]] = {}
    for params in candidates:
        groups.setdefault((params.max_bins, params.seed), []).append(params)
    models = {}
    for group in groups.values():
        models.update(zip(group, _fit_with_shared_bins(rows, key, group, start)))
    return [models[params] for params in candidates]


def _fit_with_shared_bins(
    rows: DataFrame,
    key: Sequence[str],
    candidates: Sequence[BoostingParams],
    start: Model,
    on_progress: Callable[[Model], None] | None = None,
    progress_interval: int = 10,
) -> list[Model]:
    """Fit one model per candidate. All must have the same ``max_bins`` and ``seed``."""
    models = [start] * len(candidates)
    if all(start.rounds >= params.rounds for params in candidates):
        return models
    new_nodes = max(
        (params.rounds - start.rounds) * params.max_tree_nodes for params in candidates
    )
    max_nodes = sum(map(len, start.trees)) + new_nodes * len(CLASSES)
    if max_nodes > get_node_limit(rows.sparkSession):
        raise ValueError(
            f"The model could grow to {max_nodes} nodes; raise {NODE_LIMIT_CONF} first"
        )
    with default_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
        edges = _fit_bins(rows, len(start.features), candidates[0].max_bins)
        dataset = _TrainingRows(rows, key, start, edges, candidates)
    trees = [list(start.trees) for _ in candidates]
    with closing(dataset):
        for i, round_no, new_trees in _train_rounds(dataset, candidates):
            trees[i] += (_bins_to_thresholds(tree, edges) for tree in new_trees)
            if round_no % progress_interval == 0 or round_no == candidates[i].rounds:
                log.info(
                    "Finished boosting round %d of %d", round_no, candidates[i].rounds
                )
                models[i] = replace(start, trees=tuple(trees[i]))
                if on_progress:
                    on_progress(models[i])
    return models


def _fit_bins(rows: DataFrame, feature_count: int, max_bins: int) -> list[np.ndarray]:
    """Compute ascending bin edges for each feature from its exact distribution over all rows."""
    edges = bin_edges(
        cumulative_distribution(value_counts(rows, "features")), max_bins
    ).toArrow()
    positions = edges["position"].to_numpy()
    values = edges["value"].to_numpy()
    return [np.sort(values[positions == position]) for position in range(feature_count)]


def _bins_to_thresholds(tree: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Replace each split's bin number with the lower edge of that bin."""
    tree = tree.copy()
    tree["threshold"] = [
        0.0 if feature == LEAF else edges[feature][int(bin_no) - 1]
        for feature, bin_no in zip(tree["feature"].tolist(), tree["threshold"].tolist())
    ]
    return tree


def _train_rounds(
    dataset: "_TrainingRows", candidates: Sequence[BoostingParams]
) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Train all candidates, yielding (model index, round number, trees) as each round finishes."""
    pending: list[deque[list[GrowingTree]]] = [deque() for _ in candidates]
    class_codes = range(len(CLASSES))
    while any(
        dataset.rounds_done(i) < params.rounds for i, params in enumerate(candidates)
    ):
        finalizing: dict[int, list[GrowingTree]] = {}
        for i, (params, rounds) in enumerate(zip(candidates, pending)):
            completed_rounds = dataset.rounds_done(i)
            next_round = completed_rounds + len(rounds) + 1
            if len(rounds) <= params.lookahead and next_round <= params.rounds:
                tree_args = (
                    completed_rounds,
                    dataset.bin_counts,
                    params,
                    dataset.can_keep_sums,
                )
                rounds.append(
                    [
                        GrowingTree(i, next_round, code, *tree_args)
                        for code in class_codes
                    ]
                )
            if rounds and all(tree.is_shaped for tree in rounds[0]):
                finalizing[i] = rounds.popleft()
        fully_grown = list(chain(*finalizing.values()))
        for tree in fully_grown:
            tree.request_leaf_totals()
        growing = [
            tree for trees in chain(*pending) for tree in trees if not tree.is_shaped
        ]

        responses = iter(
            dataset.run_pass([tree.request for tree in growing + fully_grown])
        )
        for tree in growing:
            tree.split_level(next(responses))
        for i, trees in finalizing.items():
            finished_trees = [tree.finish(next(responses)) for tree in trees]
            dataset.add_round(i, finished_trees)
            yield i, dataset.rounds_done(i), finished_trees


def _tasks_can_share_files(spark: SparkSession) -> bool:
    """Check whether the shared directory is on a file system that tasks can access directly."""
    with ScratchDir(spark) as scratch:
        marker = qualify_path(spark, f"{scratch.path}/marker")
        create_marker(spark, marker)
        return can_open(marker)


class _TrainingRows:
    """Binned training rows and per-model margins, stored as a cached table in the shared directory.

    A pass depends only on that table, the trees sent with its tasks and the histograms that the
    previous pass wrote to the shared directory, so any task can be retried on any executor.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        start: Model,
        edges: Sequence[np.ndarray],
        candidates: Sequence[BoostingParams],
    ):
        row_count = rows.count()
        if not row_count:
            raise ValueError("There are no rows to train on")

        sampling_hash = xxhash64(lit(f"boosting/{candidates[0].seed}"), *key).alias(
            "draw"
        )
        hashed = rows.select("features", "target_code", sampling_hash)
        repartitioned = repartition_for_iteration(hashed, row_count, MIN_TASK_ROWS)
        bin_rows = partial(to_blocks, edges=edges, model_count=len(candidates))
        blocks = with_margins(repartitioned, start).mapInArrow(bin_rows, _BLOCKS_SCHEMA)
        self.bin_counts = np.array([len(feature_edges) + 1 for feature_edges in edges])
        self.can_keep_sums = _tasks_can_share_files(rows.sparkSession)
        self._rules = [params.split_rule for params in candidates]
        self._kept_sums = ScratchDir(rows.sparkSession)
        self._session = session_with(rows.sparkSession, _BLOCK_CONFS)
        self._table = ScratchTable(blocks, self._session)
        is_large = row_count >= LARGE_TASK_ROWS * self._table.partition_count
        self._rewrite_after = (
            LARGE_TASK_ROUNDS_PER_REWRITE if is_large else ROUNDS_PER_REWRITE
        )
        self._stored_rounds = [start.rounds] * len(candidates)
        self._newer_rounds: list[list[list[Output]]] = [[] for _ in candidates]

    def rounds_done(self, model_no: int) -> int:
        """Return the number of completed rounds for a model."""
        return self._stored_rounds[model_no] + len(self._newer_rounds[model_no])

    def add_round(self, model_no: int, trees: list[np.ndarray]) -> None:
        """Record a completed round so that its trees contribute to the model's margins."""
        self._newer_rounds[model_no].append(to_outputs(trees))

    def close(self) -> None:
        """Delete the scratch table and the cached histograms."""
        self._kept_sums.close()
        self._table.close()

    def run_pass(self, requests: Sequence[HistogramRequest]) -> list[bytes]:
        """Run one pass over the rows and return the splits or leaf totals for each request."""
        storable_rounds = [
            min(
                (req.after_round - stored for req in requests if req.model_no == i),
                default=0,
            )
            for i, stored in enumerate(self._stored_rounds)
        ]
        if max(storable_rounds) >= self._rewrite_after:
            self._store_margins(storable_rounds)
        replays = [
            dict(enumerate([[], *newer], start=stored))
            for stored, newer in zip(self._stored_rounds, self._newer_rounds)
        ]
        task = partial(
            sum_gradients,
            requests=requests,
            replays=replays,
            bin_counts=self.bin_counts,
        )
        partial_sums = self._table.rows.mapInArrow(task, _SUMS_SCHEMA)
        task_count = self._table.partition_count
        while task_count > MAX_UNMERGED_TASKS:
            task_count = math.ceil(task_count / max(MAX_UNMERGED_TASKS, 2))
            merge = partial(merge_shares, requests=requests)
            partial_sums = partial_sums.repartition(task_count).mapInArrow(
                merge, _SUMS_SCHEMA
            )
        return self._answers(partial_sums, requests)

    def _answers(
        self, partial_sums: DataFrame, requests: Sequence[HistogramRequest]
    ) -> list[bytes]:
        """Merge the partial histograms and search them for splits, using one task per class."""
        with self._kept_sums as previous_dir:
            self._kept_sums = ScratchDir(self._session)
            task = partial(
                answer_requests,
                requests=requests,
                rules=self._rules,
                last_folder=qualify_path(self._session, previous_dir.path),
                folder=qualify_path(self._session, self._kept_sums.path),
            )
            responses = partial_sums.repartitionById(
                len(CLASSES), "class_code"
            ).mapInArrow(task, _RESPONSES_SCHEMA)
            return responses.toArrow().sort_by("request_no")["answer"].to_pylist()

    def _store_margins(self, round_counts: Sequence[int]) -> None:
        """Rewrite the table, advancing each model's stored margins by its ``round_counts`` entry."""
        trees = [
            [*chain(*rounds[:count])]
            for rounds, count in zip(self._newer_rounds, round_counts)
        ]
        previous = self._table
        advance = partial(advance_margins, outputs=trees)
        self._table = ScratchTable(
            previous.rows.mapInArrow(advance, _BLOCKS_SCHEMA), self._session
        )
        previous.close()
        for i, count in enumerate(round_counts):
            self._stored_rounds[i] += count
            del self._newer_rounds[i][:count]
