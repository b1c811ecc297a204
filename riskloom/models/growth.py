"""NumPy routines run by the tasks of a boosting pass: gradient aggregation and split finding."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from riskloom.models.trees import (
    TreeEnsemble,
    logistic,
    node_sums,
    predict_leaf_indices,
)
from riskloom.profiles import BoostingSettings

# Gradients are quantized to multiples of this value, so their sums are exact and independent of row order.
GRADIENT_UNIT = 2.0**-24
MIN_GAIN = 1e-6
# Maximum node combinations for trees that share a histogram table, so that the table fits in the CPU cache.
MAX_NODE_COMBINATIONS = 72
# Minimum input rows per combination to justify its entry in that table.
MIN_ROWS_PER_COMBINATION = 512
# Rows in the most common node combinations are scanned once for all trees. This joint scan only amortizes the cost
# of its table if the block is large enough and the fraction of rows left for further scans is small enough.
MAX_COMMON_COMBINATIONS = 48
MIN_ROWS_PER_JOINT_SWEEP = 1 << 16
MAX_RARE_SHARE = 0.25
# Row-wise arithmetic runs in chunks of this size, which also fit in the CPU cache.
ROWS_PER_CHUNK = 1 << 14


class _Level(NamedTuple):
    """The splittable nodes of a tree level. ``slot`` is each row's 1-based index among them, or 0 if it has none."""

    number: int
    n_slots: int
    slot: np.ndarray


class TreeGrower:
    """Grow one model's trees on binned features. The trees are stored as records of a NumPy structured array.

    A tree starts every ``passes_per_tree`` passes, grows one level per pass and then gets its leaves. An unsplit node
    has the threshold ``n_bins``, which routes every row left. Gradient and Hessian sums are packed into the real and
    imaginary parts of one complex number, which halves the memory accesses.
    """

    def __init__(self, settings: BoostingSettings, n_features: int) -> None:
        self.settings = settings
        self.n_passes = (
            (settings.n_trees - 1) * settings.passes_per_tree + settings.max_depth + 1
        )
        rng = np.random.default_rng(settings.seed)
        n_sampled = max(int(settings.feature_share * n_features), 1)
        draws = rng.random((settings.n_trees, n_features))
        self.sampled_features = draws.argsort(axis=1)[:, :n_sampled].astype(np.int16)
        self.row_mixers = rng.integers(
            0, 2**64, settings.n_trees, np.uint64
        ) | np.uint64(1)

    def seedlings(self) -> np.ndarray:
        """Return all trees in their initial state, before the first pass."""
        n_leaves = 2**self.settings.max_depth
        split_fields = [
            ("splits", np.int16, (n_leaves - 1,)),
            ("cuts", np.uint8, (n_leaves - 1,)),
        ]
        tree_dtype = [
            *split_fields,
            ("is_open", bool, (2 * n_leaves - 1,)),
            ("leaf_sums", complex, (n_leaves,)),
        ]
        trees = np.zeros(self.settings.n_trees, tree_dtype)
        trees["cuts"], trees["is_open"][:, 0] = self.settings.n_bins, True
        return trees

    def growing(self, pass_idx: int) -> range:
        """Return the indices of the trees that are active in a pass. All earlier trees are complete."""
        stride = self.settings.passes_per_tree
        start = max(-((self.settings.max_depth - pass_idx) // stride), 0)
        return range(self.settings.n_trees)[start : pass_idx // stride + 1]

    def add_trees(
        self, margin: np.ndarray, trees: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Add completed trees to the margins one at a time, so results do not depend on when margins are persisted."""
        if not len(trees):
            return margin
        leaf_ids = predict_leaf_indices(bins, trees["splits"], trees["cuts"])
        outputs = list(zip(self._leaves(trees["leaf_sums"]), leaf_ids))
        margin = np.full(bins.shape[1], margin, float)
        for chunk in _chunk_slices(len(margin)):
            for leaf_values, tree_leaf_ids in outputs:
                margin[chunk] += leaf_values.take(tree_leaf_ids[chunk], mode="wrap")
        return margin

    def partial_sums(
        self,
        pass_idx: int,
        trees: np.ndarray,
        margin: np.ndarray,
        block: dict[str, np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a block's partial aggregates for each ``growing`` tree: histograms, or leaf sums at maximum depth."""
        bins = block["bins"]
        gradients = self._gradients(margin, block["labels"])
        levels = []
        for tree_idx, tree in zip(self.growing(pass_idx), trees):
            level = self._level(pass_idx, tree_idx)
            if level == self.settings.max_depth:
                sums = np.zeros(2**level + 1, complex)
                np.add.at(sums, self._nodes(tree_idx, tree, level, block), gradients)
                yield tree_idx, sums[1:]
            elif (is_splittable := _find_splittable_nodes(tree, level)).any():
                slot = self._nodes(tree_idx, tree, level, block)
                if not is_splittable.all():
                    slot = (
                        np.append(0, is_splittable * is_splittable.cumsum())
                        .astype(slot.dtype)
                        .take(slot)
                    )
                levels.append(_Level(tree_idx, int(is_splittable.sum()) + 1, slot))
        yield from self._sum_levels(levels, bins, gradients)

    def decide(self, pass_idx: int, tree_idx: int, sums: np.ndarray) -> np.ndarray:
        """Return the best splits given a tree's sums over all rows, or the unchanged leaf sums at maximum depth."""
        return (
            sums
            if self._level(pass_idx, tree_idx) == self.settings.max_depth
            else self._best_splits(sums)
        )

    def adopt(
        self, pass_idx: int, tree_idx: int, decision: np.ndarray, trees: np.ndarray
    ) -> None:
        """Apply a result of ``decide`` to ``trees`` in place."""
        level = self._level(pass_idx, tree_idx)
        tree = trees[tree_idx]
        if level == self.settings.max_depth:
            tree["leaf_sums"] = decision
        else:
            nodes = 2**level - 1 + np.flatnonzero(_find_splittable_nodes(tree, level))
            (
                sampled_idx,
                tree["cuts"][nodes],
                tree["is_open"][2 * nodes + 1],
                tree["is_open"][2 * nodes + 2],
            ) = decision
            tree["splits"][nodes] = self.sampled_features[tree_idx, sampled_idx]

    def finish(
        self, trees: np.ndarray, features: Sequence[str], bin_edges: np.ndarray
    ) -> TreeEnsemble:
        """Build the fitted ensemble, converting split thresholds from bin indices back to feature values."""
        thresholds = np.column_stack([bin_edges, np.full(len(bin_edges), np.inf)])
        scores = self._fit(node_sums(trees["leaf_sums"]))
        return TreeEnsemble(
            features=tuple(features),
            base_margin=0.0,
            splits=trees["splits"].copy(),
            cuts=thresholds[trees["splits"], trees["cuts"] - 1],
            leaves=self._leaves(trees["leaf_sums"]),
            covers=trees["leaf_sums"].imag.copy(),
            gains=np.maximum(
                scores[:, 1::2]
                + scores[:, 2::2]
                - scores[:, : trees["splits"].shape[1]],
                0,
            ),
        )

    def _level(self, pass_idx: int, tree_idx: int) -> int:
        return pass_idx - tree_idx * self.settings.passes_per_tree

    def _leaves(self, sums: np.ndarray) -> np.ndarray:
        return (
            -self.settings.learning_rate
            * sums.real
            / (sums.imag + self.settings.l2_penalty)
        )

    def _fit(self, sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + self.settings.l2_penalty)

    def _gradients(self, margin: np.ndarray, labels: np.ndarray) -> np.ndarray:
        margin = np.broadcast_to(margin, labels.shape)
        gradients = np.empty(len(labels), complex)
        for chunk in _chunk_slices(len(labels)):
            probs = logistic(margin[chunk])
            weight = np.full(len(probs), 1 / GRADIENT_UNIT)
            weight[labels[chunk]] = self.settings.positive_weight / GRADIENT_UNIT
            for part, values in (
                (gradients.real, probs - labels[chunk]),
                (gradients.imag, probs * (1 - probs)),
            ):
                values *= weight
                np.multiply(np.rint(values, out=values), GRADIENT_UNIT, out=part[chunk])
        return gradients

    def _nodes(
        self, tree_idx: int, tree: np.void, level: int, block: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Return each row's 1-based node index within a level, or 0 for rows outside the tree's subsample."""
        ancestors = np.s_[None, : 2**level - 1]
        (node,) = predict_leaf_indices(
            block["bins"], tree["splits"][ancestors], tree["cuts"][ancestors]
        )
        mask = np.empty(len(node), bool)
        seed = self.row_mixers[tree_idx]
        cutoff = int(self.settings.row_share * 2**64)
        for chunk in _chunk_slices(len(node)):
            mask[chunk] = block["keys"][chunk] * seed < cutoff
        return (node + np.uint16(1)) * mask

    def _sum_levels(
        self, levels: list[_Level], bins: np.ndarray, gradients: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the histograms of all levels.

        Splits tend to be skewed, so most rows share a few node combinations. Those rows are scanned once for all
        trees, and only the remaining rows once per group of trees. The sums are identical either way.
        """
        groups = _group_levels(levels, len(gradients))
        shape = [level.n_slots for level in levels]
        common_sums = {}
        if len(groups) > 1 and len(gradients) >= max(
            MIN_ROWS_PER_JOINT_SWEEP, math.prod(shape)
        ):
            combination = _combine_slots(levels).astype(np.intp)
            counts = np.bincount(combination)
            common = np.argsort(-counts)[:MAX_COMMON_COMBINATIONS]
            if counts[common].sum() >= (1 - MAX_RARE_SHARE) * len(gradients):
                bucket_lookup = np.zeros(len(counts), np.uint8)
                bucket_lookup[common] = np.arange(1, len(common) + 1)
                buckets = bucket_lookup.take(combination)
                common_sums = self._joint_histograms(
                    levels, common, buckets, bins, gradients
                )
                rare = np.flatnonzero(buckets == 0)
                bins = bins.take(rare, axis=1, mode="wrap")
                gradients = gradients.take(rare)
                groups = _group_levels(
                    [level._replace(slot=level.slot.take(rare)) for level in levels],
                    len(rare),
                )
        for group in groups:
            for tree_idx, sums in self._histograms(group, bins, gradients):
                if common_sums:
                    sums += common_sums[tree_idx]
                yield tree_idx, sums

    def _joint_histograms(
        self,
        levels: list[_Level],
        common: np.ndarray,
        buckets: np.ndarray,
        bins: np.ndarray,
        gradients: np.ndarray,
    ) -> dict[int, np.ndarray]:
        """Build each tree's histograms over the rows in ``common`` combinations, which ``buckets`` indexes from 1."""
        slots = np.unravel_index(common, [level.n_slots for level in levels])
        in_node = np.vstack(
            [
                slot == np.arange(1, n)[:, None]
                for (_, n, _), slot in zip(levels, slots)
            ],
            dtype=float,
        )
        table = np.empty((len(slots[0]) + 1, 256), complex)
        sums = np.empty((len(bins), len(in_node), 256), complex)
        flat_indices, bin_bytes = _histogram_indices(buckets)
        for feature in np.unique(
            self.sampled_features[[level.number for level in levels]]
        ):
            bin_bytes[:] = bins[feature]
            table.fill(0)
            np.add.at(table.ravel(), flat_indices, gradients)
            np.matmul(in_node, table[1:].view(float), out=sums[feature].view(float))
        per_level = np.split(
            sums[..., : self.settings.n_bins],
            np.cumsum([n - 1 for _, n, _ in levels]),
            axis=1,
        )
        return {
            level.number: hist[self.sampled_features[level.number]]
            for level, hist in zip(levels, per_level)
        }

    def _histograms(
        self, group: list[_Level], bins: np.ndarray, gradients: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Build each tree's histograms by sampled feature, splittable node and bin, with one scan per feature.

        The scan aggregates by combination of slots. Marginalizing over the other trees' slots gives each tree's sums.
        """
        n_bins = self.settings.n_bins
        shape = [level.n_slots for level in group]
        flat_indices, bin_bytes = _histogram_indices(_combine_slots(group))
        table = np.empty((*shape, 256), complex)
        features = self.sampled_features[[level.number for level in group]]
        histograms = [
            np.empty((features.shape[1], n_slots - 1, n_bins), complex)
            for n_slots in shape
        ]
        targets_by_feature = {}
        for axis, histogram in enumerate(histograms):
            other_axes = tuple(other for other in range(len(group)) if other != axis)
            for feature, sums in zip(features[axis].tolist(), histogram):
                targets_by_feature.setdefault(feature, []).append((other_axes, sums))
        for feature, targets in targets_by_feature.items():
            bin_bytes[:] = bins[feature]
            table.fill(0)
            np.add.at(table.ravel(), flat_indices, gradients)
            for other_axes, sums in targets:
                sums[:] = (
                    table.view(float).sum(other_axes).view(complex)
                    if other_axes
                    else table
                )[1:, :n_bins]
        return zip((level.number for level in group), histograms)

    def _best_splits(self, histograms: np.ndarray) -> np.ndarray:
        """Return a (4, n_nodes) array: sampled feature index, threshold, and whether each child is splittable."""
        n_bins = self.settings.n_bins
        min_weight = self.settings.min_child_weight
        decisions = []
        for node_histogram in histograms.swapaxes(0, 1):
            left = node_histogram.cumsum(axis=1).ravel()
            right = left[-1] - left
            scores = (self._fit(left) + self._fit(right)) * (
                np.minimum(left.imag, right.imag) >= min_weight
            )
            best = scores.argmax()
            if scores[best] - self._fit(left[-1]) > MIN_GAIN:
                is_splittable = (
                    side[best].imag >= 2 * min_weight for side in (left, right)
                )
                decisions.append((best // n_bins, best % n_bins + 1, *is_splittable))
            else:
                decisions.append((0, n_bins, False, False))
        return np.array(decisions, int).T


def _chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, n_rows, ROWS_PER_CHUNK)
    )


def _combine_slots(levels: list[_Level]) -> np.ndarray:
    """Encode each row's slots across several trees as one mixed-radix integer."""
    combination = levels[0].slot.astype(np.uint32)
    for level in levels[1:]:
        combination *= level.n_slots
        combination += level.slot
    return combination


def _histogram_indices(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices into a table of 256 bins per bucket, and a low-byte view for setting each feature's bins."""
    flat_indices = np.left_shift(buckets, 8, dtype=np.int64).astype("<i8", copy=False)
    return flat_indices, flat_indices.view(np.uint8)[::8]


def _group_levels(levels: list[_Level], n_rows: int) -> list[list[_Level]]:
    """Balance levels across the fewest groups whose table sizes suit ``n_rows``, falling back to one group each."""
    max_combinations = min(n_rows // MIN_ROWS_PER_COMBINATION, MAX_NODE_COMBINATIONS)

    def count_combinations(group: list[_Level]) -> int:
        return math.prod(level.n_slots for level in group)

    for n_groups in range(1, len(levels)):
        groups = [[] for _ in range(n_groups)]
        for level in sorted(levels, key=lambda level: -level.n_slots):
            min(groups, key=count_combinations).append(level)
        if all(
            len(group) == 1 or count_combinations(group) <= max_combinations
            for group in groups
        ):
            return groups
    return [[level] for level in levels]


def _find_splittable_nodes(tree: np.void, level: int) -> np.ndarray:
    """Return a mask of the nodes in a level that have enough weight to be split."""
    return tree["is_open"][2**level - 1 : 2 ** (level + 1) - 1]
