from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from riskloom.functions.frames import create_local_dataframe
from riskloom.models import boosting, shapley
from riskloom.models.boosting import FitSpec, fit_ensembles
from riskloom.models.bundle import Bundle
from riskloom.models.trees import (
    TreeEnsemble,
    predict_probability_by_model,
    predict_leaf_indices,
    sum_leaves,
)
from riskloom.operators import quantiles
from riskloom.operators.scaling import Scaler
from riskloom.operators.validation import is_scorable
from riskloom.plans import serving
from riskloom.profiles import CARD, BoostingSettings
from riskloom.sources.storage import Location
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, assert_within_rank_error, collect_rows

FEATURES = ("a", "b", "noise", "constant")
SCHEMA = "id bigint, a double, b double, noise double, constant double, y_true int"
N_TRAIN = 1500
TRAIN_FILTER = f"id < {N_TRAIN}"
SUBSAMPLED_SETTINGS = BoostingSettings(
    n_trees=64, max_depth=3, learning_rate=0.1, positive_weight=3.0
)
FULL_SAMPLE_SETTINGS = replace(
    SUBSAMPLED_SETTINGS, n_trees=12, row_share=1.0, feature_share=1.0
)


@pytest.fixture(scope="module")
def rows():
    """Generate labels from an interaction of two low-cardinality features, so no single split isolates positives."""
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 8, (2, 2500)).astype(float)
    labels = rng.random(2500) < np.where((a > 4) & (b < 3), 0.95, 0.005)
    columns = {
        "id": range(2500),
        "a": a,
        "b": b,
        "noise": rng.integers(0, 5, 2500) / 2,
        "constant": np.ones(2500),
    }
    return [
        dict(zip([*columns, "y_true"], values))
        for values in zip(*columns.values(), labels.astype(int))
    ]


@pytest.fixture(scope="module")
def fitted(spark, rows):
    specs = {
        "sampled": FitSpec(SUBSAMPLED_SETTINGS, TRAIN_FILTER),
        "one_by_one": FitSpec(FULL_SAMPLE_SETTINGS, TRAIN_FILTER),
        "sequential": FitSpec(
            replace(FULL_SAMPLE_SETTINGS, passes_per_tree=4), TRAIN_FILTER
        ),
        "no_positives": FitSpec(FULL_SAMPLE_SETTINGS, "y_true = 0"),
        "no_rows": FitSpec(FULL_SAMPLE_SETTINGS, "false"),
    }
    return dict(
        zip(
            specs,
            fit_ensembles(
                create_local_dataframe(spark, rows, SCHEMA),
                FEATURES,
                "id",
                list(specs.values()),
            ),
        )
    )


def training_arrays(rows):
    labels = np.array([row["y_true"] for row in rows[:N_TRAIN]])
    return (
        np.array([[row[name] for row in rows[:N_TRAIN]] for name in FEATURES]),
        labels,
        np.where(labels, 3.0, 1.0),
    )


def test_holdout_auc_and_feature_importances(spark, rows, fitted):
    holdout_df = create_local_dataframe(spark, rows[N_TRAIN:], SCHEMA).withColumn(
        "score", predict_probability_by_model([fitted["sampled"]])
    )
    assert brute_force.roc_auc(collect_rows(holdout_df)) > 0.95
    importances = {
        row["feature"]: row["importance"]
        for row in collect_rows(fitted["sampled"].importances(spark))
    }
    assert (
        importances["a"] + importances["b"] > 0.95
        and "constant" not in importances
        and sum(importances.values()) == pytest.approx(1)
    )


def test_first_split_maximizes_gain(rows, fitted):
    values, labels, weights = training_arrays(rows)

    def node_score(mask):
        return (weights * (0.5 - labels))[mask].sum() ** 2 / (
            weights[mask].sum() / 4 + 1
        )

    gains = {
        (f, cut): node_score(column < cut) + node_score(column >= cut)
        for f, column in enumerate(values)
        for cut in np.unique(column)
    }
    trees = fitted["one_by_one"]
    assert (trees.splits[0, 0], trees.cuts[0, 0]) == max(gains, key=gains.get)


@pytest.mark.parametrize("name", ["one_by_one", "sequential"])
def test_leaf_values_are_newton_steps_from_previous_margins(rows, fitted, name):
    values, labels, weights = training_arrays(rows)
    trees, margin = fitted[name], np.zeros(N_TRAIN)
    for leaves, leaf_indices in zip(
        trees.leaves, predict_leaf_indices(values, trees.splits, trees.cuts)
    ):
        probability = 1 / (1 + np.exp(-margin))
        gradient = np.bincount(leaf_indices, weights * (probability - labels), 8)
        hessian = np.bincount(
            leaf_indices, weights * probability * (1 - probability), 8
        )
        assert leaves == pytest.approx(-0.1 * gradient / (hessian + 1), abs=1e-6)
        margin += leaves[leaf_indices]


def test_fit_is_independent_of_partitioning_and_excluded_rows(
    spark, rows, fitted, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_CELLS_PER_SHARD", 2000)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(boosting, "SUMS_PER_REDUCER", 2)
    monkeypatch.setattr(boosting, "PASSES_PER_MARGIN", 3)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 6)
    reordered_df = create_local_dataframe(
        spark, rows[:N_TRAIN][::-1], SCHEMA
    ).repartition(3)
    (standalone_model,) = fit_ensembles(
        reordered_df, FEATURES, "id", [FitSpec(SUBSAMPLED_SETTINGS)]
    )
    assert standalone_model.to_record() == fitted["sampled"].to_record()


def test_fit_without_pipelining_matches_sequential_boosting(rows, fitted):
    values, labels, _ = training_arrays(rows)
    trees = fitted["sequential"]
    expected = brute_force.boosted_margins(
        values, labels, FULL_SAMPLE_SETTINGS, N_TRAIN
    )
    assert sum_leaves(values, trees.splits, trees.cuts, trees.leaves) == pytest.approx(
        expected, abs=1e-5
    )


def test_default_fit_loss_is_within_tolerance_of_sequential_boosting(spark):
    rng, n_train = np.random.default_rng(3), 52_000
    values = rng.normal(size=(4, 80_000))
    log_odds = (
        2 * values[0] * values[1] + np.sin(3 * values[2]) + 4 * (values[3] > 2.5) - 4
    )
    labels = (rng.random(80_000) < 1 / (1 + np.exp(-log_odds))).astype(int)
    table = pa.table(
        {"id": np.arange(80_000), **dict(zip("abcd", values)), "y_true": labels}
    )
    settings = BoostingSettings(positive_weight=5.0)
    (trees,) = fit_ensembles(
        spark.createDataFrame(table[:n_train]), "abcd", "id", [FitSpec(settings)]
    )

    def compute_log_losses(margins):
        loss = np.where(labels, 5 * np.logaddexp(0, -margins), np.logaddexp(0, margins))
        return np.array([loss[:n_train].mean(), loss[n_train:].mean()])

    actual_losses = compute_log_losses(
        sum_leaves(values, trees.splits, trees.cuts, trees.leaves)
    )
    sequential_losses = compute_log_losses(
        brute_force.boosted_margins(values, labels, settings, n_train)
    )
    assert (actual_losses < 1.02 * sequential_losses).all(), (
        actual_losses,
        sequential_losses,
    )


def test_bin_edges_are_within_rank_error_after_downsampling(spark, monkeypatch):
    sketch_input_sizes = []
    downsample = quantiles.from_sorted_runs

    def record_size(*args):
        downsampled_df = downsample(*args)
        sketch_input_sizes.append(downsampled_df.count())
        return downsampled_df

    monkeypatch.setattr(boosting, "SKETCH_ACCURACY", 500)
    monkeypatch.setattr(quantiles, "ROWS_PER_RUN", 20_000)
    monkeypatch.setattr(quantiles, "from_sorted_runs", record_size)
    df = spark.range(0, 100_000, 1, 3).selectExpr(
        "double(id) AS a", "exp(hash(id) / 1e8) AS b", "id % 7 * 1D AS c"
    )
    conditions = ["true", "a < 25000"]
    sizes, strides = boosting._sizes_and_strides(df, conditions)
    edges = boosting._compute_bin_edges(df, "abc", conditions, [255, 255], strides)
    assert sizes == [100_000, 25_000] and sketch_input_sizes[0] < 3 * sum(sizes) / 20
    for condition, subset_edges in zip(conditions, edges):
        for column, feature_edges in zip(
            df.filter(condition).toArrow().columns, subset_edges
        ):
            values = np.sort(column)
            for edge_no, edge in enumerate(feature_edges, 1):
                assert_within_rank_error(
                    edge, values, np.sin(np.pi / 2 * edge_no / 255) ** 2, 1 / 500
                )


def test_wide_rows_in_small_partitions_are_downsampled_before_sketching(
    spark, monkeypatch
):
    sketch_input_sizes = []
    downsample = quantiles.from_sorted_runs

    def record_size(*args):
        downsampled_df = downsample(*args)
        sketch_input_sizes.append(downsampled_df.count())
        return downsampled_df

    monkeypatch.setattr(boosting, "SKETCH_ACCURACY", 200)
    monkeypatch.setattr(quantiles, "ROWS_PER_RUN", 4000)
    monkeypatch.setattr(quantiles, "MAX_RUN_WIDTH", 1)
    monkeypatch.setattr(quantiles, "from_sorted_runs", record_size)
    noise_exprs = [f"double(hash(id, '{name}')) AS {name}" for name in "abc"]
    df = spark.range(0, 8000, 1, 16).selectExpr(
        "id", *noise_exprs, "double(id) AS d", "int(id >= 6000) AS y_true"
    )
    (trees,) = fit_ensembles(
        df, "abcd", "id", [FitSpec(replace(FULL_SAMPLE_SETTINGS, n_trees=1))]
    )
    assert sketch_input_sizes[0] <= 4 * 8000 / 10
    assert trees.splits[0, 0] == 3 and abs(trees.cuts[0, 0] - 6000) <= 8000 / 200


def test_features_are_passed_to_tasks_as_single_array_column(spark, rows, monkeypatch):
    df = create_local_dataframe(spark, rows, SCHEMA)
    schemas, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda self, *args: schemas.append(self.dtypes) or map_in_arrow(self, *args),
    )
    fit_ensembles(
        df, FEATURES, "id", [FitSpec(replace(SUBSAMPLED_SETTINGS, n_trees=1))]
    )
    assert [
        [dtype for _, dtype in schema if "double" in dtype] for schema in schemas
    ] == [["array<double>"]] * 2


def test_shard_count_scales_with_data_size_regardless_of_cores():
    assert (
        boosting.shard_count(10**13, cores=2) * boosting.MAX_CELLS_PER_SHARD >= 10**13
    )
    assert boosting.shard_count(10**8, cores=16) == 16


def test_unequal_training_sets_are_balanced_across_cores(spark, rows, monkeypatch):
    settings = replace(SUBSAMPLED_SETTINGS, n_trees=3)
    df = create_local_dataframe(spark, rows, SCHEMA)
    specs = [
        FitSpec(replace(settings, positive_weight=weight), TRAIN_FILTER)
        for weight in range(1, 9)
    ]
    specs += [FitSpec(settings, f"id % 3 != {fold}") for fold in range(3)] + [
        FitSpec(settings, "id < 4")
    ]
    expected = [trees.to_record() for trees in fit_ensembles(df, FEATURES, "id", specs)]
    shard_loads, boost = [], boosting._boost

    def record_loads(blocks, tasks, forests):
        empty_ensembles = [trees[:0] for trees in forests]
        for shard, partition in enumerate(blocks.glom().collect()):
            stored_blocks = tasks.store_margins(empty_ensembles, shard, partition)
            shard_loads.append(
                sum(
                    len(block["keys"]) * len(block["margins"])
                    for block in stored_blocks
                )
            )
        boost(blocks, tasks, forests)

    monkeypatch.setattr(boosting, "MIN_CELLS_PER_SHARD", 100)
    monkeypatch.setattr(boosting, "_boost", record_loads)
    assert [
        trees.to_record() for trees in fit_ensembles(df, FEATURES, "id", specs)
    ] == expected
    assert sum(shard_loads) == 8 * N_TRAIN + 2 * len(rows) + 4
    assert (
        max(shard_loads)
        < 1.1 * sum(shard_loads) / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("n_cells", [10**8, 6 * 10**8, 10**11])
def test_five_training_sets_fill_task_waves_with_bounded_shards(n_cells):
    groups = boosting.plan_model_groups(
        [n_cells] * 5, [[model] for model in range(5)], cores=12
    )
    n_shards = groups[-1].shards.stop
    assert n_shards % 12 == 0 and 5 * n_cells / n_shards <= boosting.MAX_CELLS_PER_SHARD
    assert [group.stop - group.start for group in groups] == pytest.approx(
        [n_shards / 5] * 5
    )


def test_parameter_sweep_uses_all_cores_and_limits_row_replication():
    for n_cells in (10**7, 10**8, 10**11):
        groups = boosting.plan_model_groups([n_cells], [list(range(8))], cores=12)
        assert sorted(model for group in groups for model in group.models) == list(
            range(8)
        )
        assert groups[-1].shards.stop % 12 == 0
        assert (
            len(groups) == 1
            or len(groups) * n_cells <= 12 * boosting.MAX_CELLS_PER_SHARD
        )


def test_overlapping_folds_do_not_duplicate_task_input_rows(spark, rows, monkeypatch):
    df = create_local_dataframe(spark, rows, SCHEMA)
    settings = replace(SUBSAMPLED_SETTINGS, n_trees=2)
    (standalone_model,) = fit_ensembles(
        df.filter("id % 5 != 3"), FEATURES, "id", [FitSpec(settings)]
    )
    row_counts, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda self, *args: row_counts.append(self.count())
        or map_in_arrow(self, *args),
    )
    fold_models = fit_ensembles(
        df,
        FEATURES,
        "id",
        [FitSpec(settings, f"id % 5 != {fold}") for fold in range(5)],
    )
    assert (
        set(row_counts) == {len(rows)}
        and fold_models[3].to_record() == standalone_model.to_record()
    )


def test_values_on_bin_edge_are_assigned_to_upper_bin():
    rng = np.random.default_rng(2)
    values = rng.integers(-99, 99, (3, 500)) / 2
    edges = np.sort(rng.integers(-40, 40, (2, 3, 254)))
    expected = [
        [np.searchsorted(*pair, side="right") for pair in zip(subset_edges, values)]
        for subset_edges in edges
    ]
    assert np.array_equal(boosting._assign_bins(values, edges), expected)


def test_each_pass_cleans_up_shuffle_dependencies(spark, rows, monkeypatch):
    cleanup_calls = []
    clean_shuffle = RDD.cleanShuffleDependencies
    monkeypatch.setattr(
        RDD,
        "cleanShuffleDependencies",
        lambda rdd: cleanup_calls.append(clean_shuffle(rdd)),
    )
    monkeypatch.setattr(boosting, "MIN_CELLS_PER_SHARD", 100)
    settings = replace(SUBSAMPLED_SETTINGS, n_trees=2)
    specs = [FitSpec(settings, f"id % 5 != {fold}") for fold in range(5)]
    assert all(
        trees.leaves.any()
        for trees in fit_ensembles(
            create_local_dataframe(spark, rows, SCHEMA), FEATURES, "id", specs
        )
    )
    assert len(cleanup_calls) == settings.n_trees + settings.max_depth


def test_histogram_aggregation_is_balanced_across_partitions(spark, monkeypatch):
    partition_sizes, aggregate = [], boosting._add_up

    def record_sizes(sums, n_parts, n_trees):
        totals = aggregate(sums, n_parts, n_trees)
        if n_trees == 5:
            partition_sizes.extend(
                sum(chunk.size for _, chunk in partition)
                for partition in totals.glom().collect()
            )
        return totals

    monkeypatch.setattr(boosting, "MIN_CELLS_PER_SHARD", 100)
    monkeypatch.setattr(boosting, "_add_up", record_sizes)
    bit_exprs = [
        f"double(getbit(id, {bit})) AS {name}" for bit, name in enumerate("abcdefghij")
    ]
    df = spark.range(4096).selectExpr("id", *bit_exprs, "pmod(hash(id), 2) AS y_true")
    fit_ensembles(
        df,
        "abcdefghij",
        "id",
        [FitSpec(BoostingSettings(n_trees=5, positive_weight=1.0))],
    )
    assert max(partition_sizes) <= sum(partition_sizes) / 3


def test_fit_handles_no_positives_and_empty_input(fitted):
    assert (
        fitted["no_positives"].leaves.min() < 0 == fitted["no_positives"].leaves.max()
    )
    assert not fitted["no_rows"].leaves.any()


def test_bundle_round_trips_and_fails_to_load_without_scaler(
    spark, rows, fitted, tmp_path
):
    levels = spark.createDataFrame(
        [(0.1, 0.1, 0.0), (0.9, 0.9, 0.8)], "low double, high double, calibrated double"
    )
    bundle = Bundle(fitted["sampled"], Scaler({"a": 0.1}, {"a": 0.7}), 1 / 3, levels)
    location = Location(spark, str(tmp_path))
    bundle.save(location)
    df = create_local_dataframe(spark, rows, SCHEMA)
    predictions = [
        collect_rows(model.predict(df).drop("latency_ms"))
        for model in (bundle, Bundle.load(location))
    ]
    assert predictions[0] == predictions[1]
    assert max(row["fraud_probability"] for row in predictions[0]) == 0.8
    (tmp_path / "scaler.json").unlink()
    with pytest.raises(FileNotFoundError, match="scaler"):
        Bundle.load(location)


def test_shapley_values_match_brute_force(spark):
    rng = np.random.default_rng(11)
    features = (*FEATURES, "untested")
    trees = [
        {
            "features": rng.choice(FEATURES, 15).tolist(),
            "cuts": rng.integers(-2, 3, 15).tolist(),
            "leaves": rng.normal(size=16).tolist(),
            "covers": rng.integers(1, 99, 16).tolist(),
        }
        for _ in range(3)
    ]
    bundle = Bundle(
        TreeEnsemble.from_record(features, -1.0, trees), Scaler({}, {}), 0.5
    )
    inputs = [
        dict(zip(features, values))
        for values in rng.integers(-3, 4, (20, 5)).astype(float)
    ]
    df = create_local_dataframe(
        spark, inputs, ", ".join(f"{name} double" for name in features)
    )
    for row in collect_rows(shapley.with_contributions(df, bundle)):
        expected = [
            brute_force.shapley_value(trees, row, features, name) for name in features
        ]
        assert row["contributions"] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("depth", "n_sweeps"), [(1, 1), (3, 7), (4, 16), (5, 36), (6, 112)]
)
def test_shapley_shares_row_scans_across_adjacent_leaves(depth, n_sweeps):
    writes = []

    class WriteTrackingArray(np.ndarray):
        def __setitem__(self, key, value):
            writes.append(key)
            super().__setitem__(key, value)

    rng = np.random.default_rng(depth)
    n_leaves = 2**depth
    tree = {
        "features": rng.choice(FEATURES, n_leaves - 1).tolist(),
        "cuts": rng.integers(-2, 3, n_leaves - 1).tolist(),
        "leaves": rng.normal(size=n_leaves).tolist(),
        "covers": rng.integers(1, 99, n_leaves).tolist(),
    }
    values = rng.integers(-3, 4, (len(FEATURES), 10)).astype(float)
    actual = shapley._compute_contributions(
        TreeEnsemble.from_record(FEATURES, 0.0, [tree]), values.view(WriteTrackingArray)
    )
    assert len(writes) == n_sweeps
    for row, contributions in zip(values.T, actual.T.tolist()):
        expected = [
            brute_force.shapley_value([tree], dict(zip(FEATURES, row)), FEATURES, name)
            for name in FEATURES
        ]
        assert contributions == pytest.approx(expected, abs=1e-12)


def test_champion_shap_explanations(spark, tiny_data):
    champion = serving.load_champion(spark, tiny_data)
    transactions_df = read_table(spark, tiny_data, "card_txns").filter(
        is_scorable(CARD)
    )
    explained = collect_rows(
        shapley.with_contributions(champion.score(transactions_df), champion)
    )
    shap_values, scores = (
        np.array([row[name] for row in explained])
        for name in ("contributions", "score")
    )
    trees = champion.trees
    base_value = (
        trees.base_margin + np.average(trees.leaves, axis=1, weights=trees.covers).sum()
    )
    assert shap_values.sum(axis=1) == pytest.approx(
        np.log(scores / (1 - scores)) - base_value
    )

    top_contributions = [
        {"txn_id": row["txn_id"], "rank_no": rank, "feature": name, "shap_value": value}
        for row in explained
        if row["score"] >= champion.threshold
        for rank, (_, name, value) in enumerate(
            sorted(
                (-abs(value), name, value)
                for name, value in zip(CARD.features, row["contributions"])
            )[:3],
            1,
        )
    ]
    assert top_contributions
    assert_same_rows(
        serving.explain_flagged_transactions(spark, tiny_data), top_contributions
    )
    columns = ("feature", "n_rows", "mean_abs_shap", "min_shap", "max_shap")
    summary = [
        dict(
            zip(
                columns,
                (name, len(values), abs(values).mean(), min(values), max(values)),
            )
        )
        for name, values in zip(CARD.features, shap_values.T)
    ]
    assert_same_rows(serving.feature_contribution_summary(spark, tiny_data), summary)
