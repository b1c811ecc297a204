"""Train multiple gradient-boosted tree models concurrently on Spark.

Bin edges are quantiles of all training rows. Rows are binned to one byte per cell before the shuffle. Models with the
same training rows form groups (``team`` in the data) that share one copy, partitioned to balance the load across cores.
Each pass is one Spark job: every shard computes gradient histograms, a tree reduction with as many levels as the shard
count requires merges them, and the final tasks select the splits. Only those decisions are collected to the driver.
Per-row margins are persisted every few passes and checkpointed, so a pass evaluates only the newest trees and recovery
from a lost executor is cheap.

MLlib's ``GBTClassifier`` takes one pass per level of each tree of each model: 1,600 for 400 trees of depth 4. Here trees
are pipelined, with one starting in every pass, for a total of 404 passes shared by all models in a sweep. Leaves are
always fitted to the residuals of all earlier trees, but a split ``k`` levels above the leaves uses gradients that exclude
the last ``k`` trees. Setting ``passes_per_tree`` above the tree depth removes this lag.

The passes run on an RDD of NumPy blocks, since query planning would often take longer than the pass itself.
"""

import gc
import math
import operator
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row

from riskloom.functions.frames import (
    extend,
    feature_array,
    feature_matrix,
    aggregate_by,
)
from riskloom.functions.hashing import shuffle_key
from riskloom.models.growth import TreeGrower
from riskloom.models.trees import TreeEnsemble
from riskloom.operators import quantiles
from riskloom.operators.balance import resolve_weight
from riskloom.profiles import LABEL, BoostingSettings
from riskloom.session import share
from riskloom.sources.storage import get_checkpoint_dir

SKETCH_ACCURACY = 10_000
# Downsampling sorted values by a smaller stride does not offset the cost of the more accurate sketch it requires.
MIN_STRIDE = 4
MIN_CELLS_PER_SHARD = 1 << 20
MAX_CELLS_PER_SHARD = 1 << 27
# Estimated cost of shuffling one model's histograms from one shard, as an equivalent number of cells sent to a task.
CELLS_PER_EXCHANGE = 40_000_000
ROWS_PER_BLOCK = 1 << 17
SHARDS_PER_BATCH = 16
SUMS_PER_REDUCER = 256
PASSES_PER_MARGIN = 8
PASSES_PER_CHECKPOINT = 64

_PACKED = "shard int, team int, bins binary, labels binary, keys binary"

# A block of rows: ``bins``, ``labels``, sampling ``keys``, the model group index (``team``) and per-model ``margins``.
Block = dict[str, Any]
# A histogram keyed by (model, tree, node, part), where part identifies the subset of rows that it covers.
Sums = tuple[tuple[int, int, int, int], np.ndarray]


@dataclass(frozen=True)
class FitSpec:
    """The settings for one model and the filter condition that selects its training rows."""

    settings: BoostingSettings
    where: str = "true"


@dataclass(frozen=True)
class ModelGroup:
    """Models that share one copy of a set of training rows.

    Rows are distributed evenly over ``[start, stop)``, where shard ``k`` covers the interval ``[k, k + 1)``.
    """

    row_set: int
    models: list[int]
    start: float
    stop: float

    @property
    def shards(self) -> range:
        """The indices of the shards that hold this group's rows."""
        return range(int(self.start), max(math.ceil(self.stop), int(self.start) + 1))


def fit_ensembles(
    df: DataFrame, features: Sequence[str], id_column: str, specs: Sequence[FitSpec]
) -> list[TreeEnsemble]:
    """Fit a weighted logistic-loss ensemble for each of ``specs``. Features must be finite and labels 0 or 1."""
    spark = df.sparkSession
    growers = [
        TreeGrower(resolve_weight(spec.settings, df.filter(spec.where)), len(features))
        for spec in specs
    ]
    row_sets = list(dict.fromkeys((spec.where, spec.settings.n_bins) for spec in specs))
    set_by_model = [
        row_sets.index((spec.where, spec.settings.n_bins)) for spec in specs
    ]
    conditions, n_bins = zip(*row_sets)
    train_df = df.filter(" OR ".join(f"({condition})" for condition in conditions))
    coalesced_df = quantiles.coalesce_for_sorted_runs(train_df, len(features))
    row_counts, strides = _sizes_and_strides(coalesced_df, conditions)
    edges = _compute_bin_edges(coalesced_df, features, conditions, n_bins, strides)
    forests = [grower.seedlings() for grower in growers]
    if any(row_counts):
        models_by_set = [
            [m for m, set_no in enumerate(set_by_model) if set_no == i]
            for i in range(len(row_counts))
        ]
        n_cells = [n_rows * len(features) for n_rows in row_counts]
        groups = plan_model_groups(
            n_cells, models_by_set, spark.sparkContext.defaultParallelism
        )
        _boost(
            _build_binned_blocks(
                train_df, features, id_column, conditions, edges, groups
            ),
            _ShardTasks(growers, groups),
            forests,
        )
    return [
        grower.finish(trees, features, edges[set_no])
        for grower, trees, set_no in zip(growers, forests, set_by_model)
    ]


def shard_count(n_cells: int, cores: int) -> int:
    """Return a shard count that caps shard size, using all cores if shards stay big enough to amortize histogram costs."""
    return max(
        math.ceil(n_cells / MAX_CELLS_PER_SHARD),
        min(n_cells // MIN_CELLS_PER_SHARD, cores),
    )


def plan_model_groups(
    n_cells: Sequence[int], models_by_set: Sequence[list[int]], cores: int
) -> list[ModelGroup]:
    """Split each row set's models into groups and assign their rows to load-balanced shards.

    Smaller groups span fewer shards and shuffle fewer histograms, but need more replicas of the rows. Rows are replicated
    only if all replicas fit into one shard per core. If the row sets are too small to split, each group gets one shard.
    """

    def build_groups(group_size: int) -> list[ModelGroup]:
        assignments = []
        for set_no, models in enumerate(models_by_set):
            n_groups = math.ceil(len(models) / group_size) if n_cells[set_no] else 0
            assignments += [
                (set_no, models[offset::n_groups]) for offset in range(n_groups)
            ]
        if shard_count(max(n_cells), cores) == 1:
            return [
                ModelGroup(*assignment, shard, shard + 1)
                for shard, assignment in enumerate(assignments)
            ]
        cumulative_work = [
            0,
            *accumulate(
                n_cells[set_no] * len(models) for set_no, models in assignments
            ),
        ]
        n_shards = shard_count(sum(n_cells[set_no] for set_no, _ in assignments), cores)
        n_shards = (
            math.ceil(n_shards / cores) * cores
            if n_shards > cores
            else min(shard_count(cumulative_work[-1], cores), cores)
        )
        bounds = [
            round(n_shards * work / cumulative_work[-1], 1) for work in cumulative_work
        ]
        return [
            ModelGroup(*assignment, *span)
            for assignment, span in zip(assignments, pairwise(bounds))
        ]

    def count_cells(groups: list[ModelGroup]) -> int:
        return sum(n_cells[group.row_set] for group in groups)

    def estimate_cost(groups: list[ModelGroup]) -> tuple[int, int]:
        idle_cores = max(cores - groups[-1].shards.stop, 0)
        n_exchanges = sum(len(group.models) * len(group.shards) for group in groups)
        return idle_cores, count_cells(groups) + n_exchanges * CELLS_PER_EXCHANGE

    *replicated_plans, base_plan = (
        build_groups(size + 1) for size in range(max(map(len, models_by_set)))
    )
    return min(
        [
            base_plan,
            *(
                plan
                for plan in replicated_plans
                if count_cells(plan) <= cores * MAX_CELLS_PER_SHARD
            ),
        ],
        key=estimate_cost,
    )


@dataclass(frozen=True)
class _ShardTasks:
    """The per-partition steps of a boosting pass."""

    growers: list[TreeGrower]
    teams: list[ModelGroup]

    def store_margins(
        self, finished: list[np.ndarray], _: int, blocks: Iterable[Block]
    ) -> Iterator[Block]:
        """Update the row margins with the predictions of each model's newly finished trees."""
        for block in blocks:
            models = self.teams[block["team"]].models
            yield {
                **block,
                "margins": {
                    model: self._margin(model, finished[model], block)
                    for model in models
                },
            }

    def sum_rows(
        self, state: tuple, shard: int, blocks: Iterable[Block]
    ) -> Iterator[Sums]:
        """Aggregate one shard's gradient histograms for the in-progress trees of its model groups."""
        _freeze_worker_gc()
        pass_no, finished, in_progress = state
        totals = {}
        for block in blocks:
            group = self.teams[block["team"]]
            for model in (model for model in group.models if len(in_progress[model])):
                margin = self._margin(model, finished[model], block)
                for tree, sums in self.growers[model].partial_sums(
                    pass_no, in_progress[model], margin, block
                ):
                    for node, node_sums in _split_histograms_by_node(sums):
                        key = model, tree, node, group.shards.index(shard)
                        totals[key] = (
                            totals[key] + node_sums
                            if key in totals
                            else np.ascontiguousarray(node_sums)
                        )
        return iter(totals.items())

    def decide(
        self, pass_no: int, _: int, totals: Iterable[Sums]
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Compute splits or leaf values from the fully aggregated sums."""
        for (model, tree, node, _), sums in totals:
            yield model, tree, node, self.growers[model].decide(pass_no, tree, sums)

    def _margin(self, model: int, finished: np.ndarray, block: Block) -> np.ndarray:
        return self.growers[model].add_trees(
            block["margins"].get(model, 0.0), finished, block["bins"]
        )


def _boost(blocks: RDD, tasks: _ShardTasks, forests: list[np.ndarray]) -> None:
    """Run all boosting passes. ``tasks`` is broadcast once; each pass sends only trees not yet in the cached margins."""
    sc, growers = blocks.context, tasks.growers
    broadcast_tasks = share(sc, tasks)

    def apply_step(rdd: RDD, step: str, argument: Any) -> RDD:
        return rdd.mapPartitionsWithIndex(
            partial(_run_step, broadcast_tasks, step, argument)
        )

    cached_rdds: list[RDD] = []
    n_applied = [0] * len(growers)
    try:
        for pass_no in range(max(grower.n_passes for grower in growers)):
            spans = [grower.growing(pass_no) for grower in growers]
            finished = [
                trees[offset : span.start]
                for trees, offset, span in zip(forests, n_applied, spans)
            ]
            if pass_no % PASSES_PER_MARGIN == 0:
                blocks = apply_step(blocks, "store_margins", finished).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
                if pass_no % PASSES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                cached_rdds.append(blocks)
                n_applied, finished = [span.start for span in spans], [
                    trees[:0] for trees in forests
                ]
            in_progress = [
                trees[span.start : span.stop] for trees, span in zip(forests, spans)
            ]
            sums = apply_step(blocks, "sum_rows", (pass_no, finished, in_progress))
            totals = _add_up(
                sums,
                max(len(group.shards) for group in tasks.teams),
                sum(map(len, spans)),
            )
            decisions = apply_step(totals, "decide", pass_no)
            for (model, tree), tree_decisions in groupby(
                sorted(decisions.collect()), operator.itemgetter(0, 1)
            ):
                growers[model].adopt(
                    pass_no,
                    tree,
                    np.hstack([decision for *_, decision in tree_decisions]),
                    forests[model],
                )
            decisions.cleanShuffleDependencies()
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for resource in (*cached_rdds, broadcast_tasks):
            resource.unpersist()


def _run_step(
    shared: Broadcast, step: str, argument: Any, task: int, items: Iterable
) -> Iterator:
    return getattr(shared.value, step)(argument, task, items)


def _split_histograms_by_node(sums: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Split a level's histograms by node, numbered consecutively across full levels. Leaf sums are not split."""
    return (
        enumerate([sums])
        if sums.ndim == 1
        else enumerate(np.split(sums, sums.shape[1], axis=1), sums.shape[1])
    )


def _add_up(sums: RDD, n_parts: int, n_trees: int) -> RDD:
    """Merge each node's partial sums with a tree reduction that bounds the fan-in per task.

    The deepest level has half of all nodes, so work is partitioned round-robin by node rather than by tree.
    """
    while n_parts > 1:
        n_parts = math.ceil(n_parts / SUMS_PER_REDUCER)
        n_tasks = max(min(n_trees * n_parts, sums.getNumPartitions()), 1)
        rekeyed = sums.map(
            lambda pair: ((*pair[0][:3], pair[0][3] // SUMS_PER_REDUCER), pair[1])
        )
        sums = rekeyed.reduceByKey(operator.add, n_tasks, _partition_for_key)
    return sums


def _partition_for_key(key: tuple[int, int, int, int]) -> int:
    model, _, node, part = key
    return model + node + part


def _sizes_and_strides(
    df: DataFrame, conditions: Sequence[str]
) -> tuple[list[int], list[int]]:
    """Return each row set's row count and the stride for downsampling its sorted runs.

    Each run adds at most half a stride of rank error, and all runs together add at most half the sketch's error bound.
    """
    count_exprs = {
        f"n_{set_no}": f"count_if({condition})"
        for set_no, condition in enumerate(conditions)
    }
    tagged_df = extend(df, _task="spark_partition_id()")
    partition_counts_df = aggregate_by(
        tagged_df,
        ["_task"],
        n_runs=f"ceil(count(*) / {quantiles.ROWS_PER_RUN})",
        **count_exprs,
    )
    totals = partition_counts_df.selectExpr(
        *(f"array(sum({name}), sum(if({name} > 0, n_runs, 0)))" for name in count_exprs)
    ).first()
    strides = [
        n_rows // (n_runs * SKETCH_ACCURACY) if n_rows else 1
        for n_rows, n_runs in totals
    ]
    return [n_rows or 0 for n_rows, _ in totals], [
        stride if stride >= MIN_STRIDE else 1 for stride in strides
    ]


def _compute_bin_edges(
    df: DataFrame,
    features: Sequence[str],
    conditions: Sequence[str],
    n_bins: Sequence[int],
    strides: Sequence[int],
) -> list[np.ndarray]:
    """Compute quantile bin edges per row set and feature, with finer bins in the tails, where rare classes occur.

    Sorting a value is far cheaper than adding it to a sketch, so tasks downsample sorted runs first. Downsampling
    uses half of the rank error budget of ``1 / SKETCH_ACCURACY``, and the sketch is limited to the other half.
    """

    def sample_midpoints(set_no: int, _: int, values: np.ndarray) -> list[np.ndarray]:
        return [values[strides[set_no] // 2 :: strides[set_no]]]

    levels = [np.sin(np.pi / 2 * np.arange(1, count) / count) ** 2 for count in n_bins]
    unique_levels = np.unique(np.concatenate(levels))
    accuracy = SKETCH_ACCURACY * (2 if max(strides) > 1 else 1)
    sketch_expr = f"percentile_approx(value, array({', '.join(f'{level}D' for level in unique_levels)}), {accuracy})"
    sampled_df = quantiles.from_sorted_runs(
        df, features, sample_midpoints, "value double", conditions
    )
    edges = [np.zeros((len(features), count - 1)) for count in n_bins]
    for set_no, feature, percentiles in aggregate_by(
        sampled_df, ["set_no", "feature_no"], found=sketch_expr
    ).collect():
        edges[set_no][feature] = np.take(
            percentiles, np.searchsorted(unique_levels, levels[set_no])
        )
    return edges


def _build_binned_blocks(
    df: DataFrame,
    features: Sequence[str],
    id_column: str,
    conditions: Sequence[str],
    edges: list[np.ndarray],
    groups: list[ModelGroup],
) -> RDD:
    """Build an RDD of ``Block``s with one partition per shard. Each Arrow batch is binned and split across a few shards."""

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels, *masks = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[:-1]
            )
            values = feature_matrix(batch["_cells"], len(features))
            nonempty_sets = [
                set_no for set_no, set_mask in enumerate(masks) if set_mask.any()
            ]
            for set_no, bins in zip(
                nonempty_sets,
                _assign_bins(values, [edges[set_no] for set_no in nonempty_sets]),
            ):
                mask = masks[set_no]
                columns = {
                    "bins": bins.T[mask],
                    "labels": labels[mask],
                    "keys": keys[mask],
                }
                yield from (
                    _distribute_to_shards(columns, i, group)
                    for i, group in enumerate(groups)
                    if group.row_set == set_no
                )

    projected_df = df.selectExpr(
        f"{shuffle_key(id_column, -1)} AS _key",
        f"{LABEL} <=> 1 AS _label",
        *(
            f"({condition}) IS TRUE AS _in_{set_no}"
            for set_no, condition in enumerate(conditions)
        ),
        f"{feature_array(features)} AS _cells",
    )
    get_checkpoint_dir(df.sparkSession)
    packed_df = projected_df.mapInArrow(bin_and_pack, _PACKED).repartitionById(
        groups[-1].shards.stop, "shard"
    )
    return packed_df.rdd.mapPartitions(_assemble_blocks)


def _assign_bins(
    values: Sequence[np.ndarray], edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the bin index (number of edges <= value) per edge set, feature and row, sorting each feature only once."""
    bins = np.empty((len(edges), len(values), len(values[0])), np.uint8)
    for feature, column in enumerate(values):
        order = column.argsort()
        sorted_values = column[order]
        for set_bins, set_edges in zip(bins, edges):
            bin_counts = np.diff(
                np.searchsorted(sorted_values, set_edges[feature]),
                prepend=0,
                append=len(column),
            )
            set_bins[feature, order] = np.arange(
                len(bin_counts), dtype=np.uint8
            ).repeat(bin_counts)
    return bins


def _distribute_to_shards(
    columns: dict[str, np.ndarray], group_no: int, team: ModelGroup
) -> pa.RecordBatch:
    """Distribute a batch evenly over a few of its group's shards, starting at an offset derived from its first key."""
    keys = columns["keys"]
    width = team.stop - team.start
    shard_fraction = SHARDS_PER_BATCH / max(width, SHARDS_PER_BATCH)
    positions = (
        int(keys[0]) / 2**64 + np.linspace(0, shard_fraction, len(keys), endpoint=False)
    ) % 1
    shards = np.minimum(team.start + positions * width, team.shards[-1]).astype(
        np.int32
    )
    offsets = np.flatnonzero(np.diff(shards, prepend=-1))
    chunks = {
        name: [chunk.tobytes() for chunk in np.split(column, offsets[1:])]
        for name, column in columns.items()
    }
    return pa.record_batch(
        {
            "shard": shards[offsets],
            "team": np.full(len(offsets), group_no, np.int32),
            **chunks,
        }
    )


def _assemble_blocks(pieces: Iterable[Row]) -> Iterator[Block]:
    def flush_block(team: int) -> Block:
        _, _, *columns = zip(*buffers.pop(team))
        bins, labels, keys = map(
            np.frombuffer, map(b"".join, columns), (np.uint8, bool, np.uint64)
        )
        bins = bins.reshape(n_rows.pop(team), -1).T.copy()
        return {
            "team": team,
            "bins": bins,
            "labels": labels,
            "keys": keys,
            "margins": {},
        }

    buffers, n_rows = defaultdict(list), Counter()
    for chunk in pieces:
        buffers[chunk.team].append(chunk)
        n_rows[chunk.team] += len(chunk.labels)
        if n_rows[chunk.team] >= ROWS_PER_BLOCK:
            yield flush_block(chunk.team)
    yield from map(flush_block, list(buffers))


def _freeze_worker_gc() -> None:
    """Exempt the imported libraries from garbage collection, once per Python worker.

    Workers run garbage collection after every task, and scanning the libraries takes longer than a pass over a small block.
    """
    if gc.get_freeze_count() < len(sys.modules):
        gc.freeze()
