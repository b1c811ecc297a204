import numpy as np
import pytest

from riskloom.models.growth import GRADIENT_UNIT, TreeGrower
from riskloom.models.trees import logistic
from riskloom.profiles import BoostingSettings

N_ROWS, N_FEATURES = 40_003, 10


def make_partial_sums_args(depth):
    """Build a grower and ``partial_sums`` inputs with one tree per level and some nodes closed to further splits."""
    rng = np.random.default_rng(5)
    grower = TreeGrower(
        BoostingSettings(n_trees=depth + 1, max_depth=depth, positive_weight=24.0),
        N_FEATURES,
    )
    trees = grower.seedlings()
    trees["splits"] = rng.integers(0, N_FEATURES, trees["splits"].shape)
    trees["cuts"] = rng.integers(1, 160, trees["cuts"].shape)
    trees["is_open"] = np.arange(trees["is_open"].shape[1]) % 9 != 8
    block = {
        "bins": rng.integers(0, 255, (N_FEATURES, N_ROWS), np.uint8),
        "labels": rng.random(N_ROWS) < 0.1,
        "keys": rng.integers(0, 2**64, N_ROWS, np.uint64),
    }
    return grower, trees, rng.normal(-2, 3, N_ROWS), block


@pytest.mark.parametrize("depth", [1, 4, 6, 8])
def test_batched_partial_sums_match_per_tree_histograms(depth):
    grower, trees, margin, block = make_partial_sums_args(depth)
    probs = logistic(margin)
    labels = block["labels"]
    bins = block["bins"]
    exact_gradients = np.where(labels, 24, 1) * (
        probs - labels + 1j * probs * (1 - probs)
    )
    quantized_gradients = np.rint(exact_gradients / GRADIENT_UNIT) * GRADIENT_UNIT
    actual = dict(grower.partial_sums(depth, trees, margin, block))
    for tree_index, tree in enumerate(trees):
        level = depth - tree_index
        node_ids = np.zeros(N_ROWS, int)
        for _ in range(level):
            node_ids = (
                2 * node_ids
                + 1
                + (
                    bins[tree["splits"][node_ids], np.arange(N_ROWS)]
                    >= tree["cuts"][node_ids]
                )
            )
        sample_mask = block["keys"] * grower.row_mixers[tree_index] < int(0.8 * 2**64)
        histograms = np.zeros(
            (grower.sampled_features.shape[1], 2 ** (level + 1) - 1, 255), complex
        )
        for histogram, feature in zip(histograms, grower.sampled_features[tree_index]):
            np.add.at(
                histogram, (node_ids, bins[feature]), quantized_gradients * sample_mask
            )
        level_nodes = np.arange(2**level - 1, 2 ** (level + 1) - 1)
        expected = (
            histograms[0, level_nodes].sum(axis=1)
            if level == depth
            else histograms[:, level_nodes[tree["is_open"][level_nodes]]]
        )
        assert np.array_equal(actual[tree_index], expected)


@pytest.mark.parametrize("depth", [4, 6])
def test_each_feature_is_scanned_once_per_tree_pair(depth, monkeypatch):
    grower, trees, margin, block = make_partial_sums_args(depth)
    original_add, scan_sizes = np.add, []

    class CountingAdd:
        reduce = original_add.reduce

        def at(self, sums, indices, values):
            scan_sizes.append(len(indices))
            original_add.at(sums, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", CountingAdd())
        assert len(list(grower.partial_sums(depth, trees, margin, block))) == depth + 1
    assert 0 < sum(scan_sizes) <= (depth // 2 * N_FEATURES + 1) * N_ROWS


@pytest.mark.parametrize("depth", [4, 5])
def test_rows_in_common_nodes_are_scanned_once_for_all_trees(depth, monkeypatch):
    grower, trees, margin, block = make_partial_sums_args(depth)
    trees["cuts"] = 246
    baseline_sums = dict(grower.partial_sums(depth, trees, margin, block))
    doubled_block = {name: np.tile(column, 2) for name, column in block.items()}
    original_add, scan_sizes = np.add, []

    class CountingAdd:
        reduce = original_add.reduce

        def at(self, sums, indices, values):
            scan_sizes.append(len(indices))
            original_add.at(sums, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", CountingAdd())
        actual = dict(
            grower.partial_sums(depth, trees, np.tile(margin, 2), doubled_block)
        )
    assert actual.keys() == baseline_sums.keys()
    assert all(
        np.array_equal(actual[tree_index], 2 * sums)
        for tree_index, sums in baseline_sums.items()
    )
    assert sum(scan_sizes) <= (1.25 * N_FEATURES + 1) * 2 * N_ROWS
