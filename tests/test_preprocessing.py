import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import sampling, splitting
from riskloom.operators.duplicates import deduplicate
from riskloom.operators.scaling import Scaler, fit_scaler_table
from riskloom.plans import preprocessing
from riskloom.plans.preprocessing_sql import CARDS_SPLIT_BY_TIME
from riskloom.profiles import CARD, CREDIT, Profile, SplitSettings
from riskloom.sources.storage import Location
from tests.brute_force import sorted_finite_values, group_rows
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    assert_within_rank_error,
    query_duckdb,
    collect_rows,
    read_table_rows,
)


def assert_stratified(rows):
    n = len(rows)
    n_positives = sum(row["y_true"] for row in rows)
    n_test = math.ceil(3 * n / 20)
    n_val = math.ceil(3 * (n - n_test) / 17)
    assert Counter(row["split"] for row in rows) == Counter(
        test=n_test, val=n_val, train=n - n_test - n_val
    )
    for split in group_rows(rows, "split").values():
        assert (
            abs(sum(row["y_true"] for row in split) - n_positives * len(split) / n) <= 1
        )
    for (split, _), stratum in group_rows(rows, "split", "y_true").items():
        if "in_reference" in stratum[0]:
            assert sum(row["in_reference"] for row in stratum) == (
                round(len(stratum) / 5) if split == "train" else 0
            )


def test_deduplicate_handles_null_nan_and_signed_zero(spark):
    values = [None, None, NAN, NAN, -0.0, 0.0, 1.0]
    rows = [{"id": i, "x": x, "note": str(i)} for i, x in enumerate(values)]
    deduplicated_df = deduplicate(
        create_local_dataframe(spark, rows[::-1], "id int, x double, note string"),
        ["x"],
        "id",
    )
    assert_same_rows(
        deduplicated_df,
        [{**rows[i], "n_copies": n} for i, n in [(0, 2), (2, 2), (4, 2), (6, 1)]],
    )


@pytest.mark.parametrize(("n_rows", "n_positives"), [(0, 0), (1, 1), (29_965, 6630)])
def test_stratified_split_sizes(spark, n_rows, n_positives):
    df = spark.range(n_rows).selectExpr("id", f"int(id < {n_positives}) AS y_true")
    assert_stratified(
        collect_rows(splitting.stratified_split(df, "id", SplitSettings()))
    )


def test_buckets_follow_sort_order_without_per_row_struct_keys(spark, capsys):
    times = [None, None, None, -INF, 0.0, -0.0, 0.0, INF, NAN, NAN]
    rows = [
        {"kind": kind, "time": time, "id": i}
        for kind in ("a", None)
        for i, time in enumerate(times)
    ]
    df = create_local_dataframe(
        spark, rows[::-1], "kind string, time double, id int"
    ).localCheckpoint()
    bucketed_df = sampling.assign_ordered_buckets(
        df, ["time", "id"], "array(1, 5, 9)", "part", ["kind"]
    )
    bucketed_df.explain("formatted")
    assert "struct(" not in capsys.readouterr().out
    assert_same_rows(
        bucketed_df,
        [
            {**row, "part": sum(row["id"] >= start for start in (1, 5, 9))}
            for row in rows
        ],
    )


def test_fold_assignment_depends_on_seed_but_not_on_order_or_id(spark):
    df = spark.range(2003).selectExpr(
        "concat('row-', id) AS name", "id", "id % 3 AS kind"
    )

    def get_folds(input_df, seed):
        return {
            row["id"]: row["fold_no"]
            for row in collect_rows(
                sampling.assign_folds(input_df, ["kind"], "name", 5, seed)
            )
        }

    folds = get_folds(df, 1)
    assert folds == get_folds(df.repartition(7), 1) != get_folds(df, 2)
    assert set(
        Counter((row_id % 3, fold) for row_id, fold in folds.items()).values()
    ) == {133, 134}
    assert np.mean(
        [row_id for row_id, fold in folds.items() if fold == 0]
    ) == pytest.approx(1001, abs=110)


def test_temporal_split_breaks_timestamp_ties_by_id(spark):
    df = spark.range(100).selectExpr("id", "timestamp_seconds(5) AS moment")
    rows = sorted(
        collect_rows(splitting.temporal_split(df, "moment", "id", SplitSettings())),
        key=lambda row: row["id"],
    )
    assert [row["split"] for row in rows] == ["train"] * 70 + ["val"] * 15 + [
        "test"
    ] * 15


def test_hash_split_depends_only_on_features(spark):
    profile = Profile("pairs", "id", ("a", "b"))
    rows = [
        {"a": a, "b": float(b)}
        for b in range(300)
        for a in (0.0, -0.0, None, None, NAN, NAN)
    ]
    full_df = splitting.hash_split(
        create_local_dataframe(spark, rows, "a double, b double"), profile
    )
    splits = [row["split"] for row in collect_rows(full_df)]
    assert splits[0::2] == splits[1::2]
    subset_df = splitting.hash_split(
        create_local_dataframe(spark, rows[900:], "a double, b double"), profile
    )
    assert [row["split"] for row in collect_rows(subset_df)] == splits[900:]


def test_stable_random_split_proportions(spark, small_data):
    for rows in group_rows(
        collect_rows(preprocessing.stable_random_split(spark, small_data)), "y_true"
    ).values():
        sizes = Counter(row["split"] for row in rows)
        n = len(rows)
        for split, fraction in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
            assert (
                abs(sizes[split] - n * fraction)
                <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 2
            )


def test_scaler_interpolates_and_handles_degenerate_features(spark, tmp_path):
    columns = {
        "spaced": [1, 2, 4, 8, NAN, INF],
        "flat": [5, 5, 5, 5, 5, None],
        "empty": [None, NAN] * 3,
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    df = create_local_dataframe(spark, rows, "spaced double, flat double, empty double")
    location = Location(spark, str(tmp_path))
    scaler = Scaler.from_table(
        (location / "table").write_table(fit_scaler_table(df, list(columns)))
    )
    assert scaler == Scaler(
        {"spaced": 3, "flat": 5, "empty": None},
        {"spaced": 3.25, "flat": 1, "empty": None},
    )
    assert collect_rows(scaler.apply(df))[3] == {
        "spaced": 5 / 3.25,
        "flat": 0,
        "empty": None,
    }
    scaler.save(location)
    assert Scaler.load(location) == scaler


def test_approximate_scaler_is_within_rank_error(spark, small_data):
    train_rows = [
        row
        for row in read_table_rows(small_data, "chain_features")
        if row["time_step"] <= 34
    ]
    estimates = collect_rows(preprocessing.fit_robust_scaler_approx(spark, small_data))
    assert len(estimates) == 165
    for estimate in estimates:
        values = sorted_finite_values(row[estimate["feature"]] for row in train_rows)
        assert estimate["n_values"] == len(values)
        assert estimate["spread"] == (estimate["q75"] - estimate["q25"] or 1)
        for name, quantile in {"q25": 0.25, "center": 0.5, "q75": 0.75}.items():
            assert_within_rank_error(estimate[name], values, quantile, 0.001)


def test_card_preprocessing_fits_scaler_on_train_split_and_writes_outputs(
    spark, small_data, tmp_path
):
    rows = collect_rows(
        preprocessing.preprocess_cards(spark, small_data, str(tmp_path))
    )
    amounts = {
        row["txn_id"]: row["amount"]
        for row in query_duckdb(CARDS_SPLIT_BY_TIME, small_data)
    }
    assert sorted(row["txn_id"] for row in rows) == sorted(amounts)
    assert_stratified(rows)
    splits = group_rows(rows, "split")
    q25, median, q75 = np.quantile(
        [amounts[row["txn_id"]] for row in splits["train"]], [0.25, 0.5, 0.75]
    )
    expected = [(amounts[row["txn_id"]] - median) / (q75 - q25) for row in rows]
    assert [row["amount_scaled"] for row in rows] == pytest.approx(expected)
    for name, split in splits.items():
        written = pq.read_table(tmp_path / "splits" / f"split={name}").to_pylist()
        assert {(row["txn_id"], row["amount"]) for row in written} == {
            (r["txn_id"], r["amount_scaled"]) for r in split
        }
    assert pq.read_table(tmp_path / "reference").num_rows == sum(
        row["in_reference"] for row in rows
    )
    n_duplicates = (
        spark.read.json(str(tmp_path / "duplicates_report.json")).first().n_removed
    )
    n_quarantined = pq.read_table(tmp_path / "quarantine").num_rows
    assert len(rows) + n_duplicates + n_quarantined == len(
        read_table_rows(small_data, "card_txns")
    )


def test_credit_preprocessing_falls_back_to_stratified_split(spark, small_data, caplog):
    rows = collect_rows(preprocessing.preprocess_credit(spark, small_data))
    assert "no time column" in caplog.text
    assert {row["strategy"] for row in rows} == {"stratified"}
    assert_stratified(rows)
    for name in CREDIT.features:
        q25, median, q75 = np.quantile(
            [row[name] for row in rows if row["split"] == "train"], [0.25, 0.5, 0.75]
        )
        assert median == pytest.approx(0) and round(q75 - q25, 9) in (0, 1)


def test_stratified_sample_is_exact(spark, small_data, tmp_path):
    rows = collect_rows(
        preprocessing.stratified_sample(spark, small_data, str(tmp_path))
    )
    for stratum in group_rows(rows, "tx_class").values():
        assert {row["n_sampled"] for row in stratum} == {round(len(stratum) / 5)}
        assert sum(row["sampled"] for row in stratum) == round(len(stratum) / 5)
    written = pq.read_table(tmp_path / "sample")
    assert "f165" in written.column_names
    assert sorted(written["tx_id"].to_pylist()) == sorted(
        row["tx_id"] for row in rows if row["sampled"]
    )


@pytest.mark.parametrize("size", [50, 100_000])
def test_traffic_sample_selects_rows_with_lowest_hashes(
    spark, tiny_data, tmp_path, size
):
    sample = collect_rows(
        preprocessing.sample_traffic(spark, tiny_data, str(tmp_path), size).orderBy(
            "draw_no"
        )
    )
    transactions_df = spark.read.parquet(f"{tiny_data}/card_txns.parquet")
    expected = sorted(
        transactions_df.selectExpr("xxhash64(0L, txn_id)", "txn_id").collect()
    )[:size]
    assert [(row["draw_no"], row["txn_id"]) for row in sample] == [
        (i, row[1]) for i, row in enumerate(expected, 1)
    ]
    assert (
        tuple(pq.read_table(tmp_path / "current_traffic").column_names) == CARD.features
    )
