import hashlib
import math
import re
from datetime import date

import numpy as np
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import binned_drift, drift, value_counts
from riskloom.operators.ordering import RANGE, running
from riskloom.operators.quantiles import value_ranges
from riskloom.plans import monitoring
from riskloom.profiles import CARD, CHAIN, CREDIT
from riskloom.sources.datasets import read_canonical_rows
from riskloom.sources.storage import Location, materialize
from tests import brute_force
from tests.brute_force import sorted_finite_values, group_rows
from tests.helpers import INF, NAN, assert_same_rows, collect_rows, read_table_rows


def expected_drift_result(feature, reference, current):
    n = len(reference)
    m = len(current)
    values = np.union1d(reference, current)
    row = {
        "feature": feature,
        "n_distinct": len(values),
        "test_name": None,
        "drift_score": None,
        "drifted": False,
    }
    if not n or not m:
        return row
    statistic, distance = brute_force.distribution_distances(reference, current)
    p, q = (
        np.array([np.mean(dataset == value) for value in values])
        for dataset in (reference, current)
    )
    if n > 1000:
        if len(values) > 5:
            test_name = "wasserstein"
            score = distance / max(reference.std(), 0.001)
        else:
            divergence = sum(
                prob * math.log(prob / mean)
                for pmf in (p, q)
                for prob, mean in zip(pmf, (p + q) / 2)
                if prob
            )
            test_name = "jensen_shannon"
            score = math.sqrt(divergence / 2)
        return {
            **row,
            "test_name": test_name,
            "drift_score": score,
            "drifted": score >= 0.1,
        }
    if len(values) > 5:
        test_name = "ks"
        p_value = brute_force.kolmogorov_tail(statistic * math.sqrt(n * m / (n + m)))
    elif len(values) > 2:
        test_name = "chi_square"
        p_value = p.all() and brute_force.chi_square_tail(
            sum(m * (q - p) ** 2 / p), len(values) - 1
        )
    else:
        pooled = (n * p[0] + m * q[0]) / (n + m)
        z = (
            abs(p[0] - q[0]) / math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
            if len(values) == 2
            else 0
        )
        test_name = "z"
        p_value = math.erfc(z / math.sqrt(2))
    return {
        **row,
        "test_name": test_name,
        "drift_score": max(float(p_value), 1e-6),
        "drifted": p_value < 0.05,
    }


def sample(size, shift, seed):
    rng = np.random.default_rng(seed)
    columns = {
        "steady": rng.normal(size=size),
        "shifted": rng.normal(4 * shift, size=size),
        "far_from_zero": 1e9 + rng.normal(size=size).round(1),
        "coded": rng.integers(0, 4, size),
        "new_code": rng.integers(0, 3 + shift, size),
        "flag": rng.random(size) < 0.3 + shift / 20,
        "constant": np.ones(size),
        "dirty": rng.choice([NAN, INF, -0.0, 0.0, 1.0], size),
        "vanished": np.full(size, NAN if shift else 1),
        "never_there": np.full(size, NAN),
    }
    return [dict(zip(columns, map(float, values))) for values in zip(*columns.values())]


def create_df(spark, rows):
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in rows[0])
    )


@pytest.mark.parametrize("n_reference", [400, 1500])
def test_each_feature_gets_expected_drift_test_and_score(spark, n_reference):
    datasets = sample(n_reference, 0, seed=1), sample(200, 1, seed=2)
    features = list(datasets[0][0])
    report = materialize(
        drift.run_auto_drift_tests(
            drift.compare_features(
                *(create_df(spark, rows) for rows in datasets), features
            )
        )
    )
    expected = [
        expected_drift_result(
            name,
            *(sorted_finite_values(row[name] for row in rows) for rows in datasets),
        )
        for name in features
    ]
    assert_same_rows(report.drop("n_reference", "n_current"), expected)
    assert {"shifted", "new_code"} <= set(
        drift.drift_summary(report, len(features), 0.3).first().drifted_columns
    )


def test_feature_values_are_shuffled_once(spark, capsys):
    stats_df = drift.compare_features(
        *(create_df(spark, sample(300, k, seed=k)) for k in (0, 1)), ["steady", "coded"]
    )
    stats_df.collect()
    stats_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert sorted(re.findall(r"- (\w*Exchange) .*REPARTITION_BY_COL", final_plan)) == [
        "Exchange",
        "ReusedExchange",
    ]
    assert not re.search(
        r"hashpartitioning\(feature_no#\d+, _range#\d+, \d+\), ENSURE_REQUIREMENTS",
        final_plan,
    )


def test_feature_values_are_shuffled_in_batches(spark, monkeypatch):
    dfs = [
        spark.range(start, start + 20_000, 1, 2).selectExpr("double(id) AS x")
        for start in (0, 5000)
    ]
    shuffled_dfs = []
    original_repartition = type(dfs[0]).repartition
    monkeypatch.setattr(
        type(dfs[0]),
        "repartition",
        lambda *args: shuffled_dfs.append(args[0]) or original_repartition(*args),
    )
    actual = drift.compare_features(*dfs, ["x"]).first()
    assert (actual.ks_statistic, actual.distance, actual.n_distinct) == pytest.approx(
        (0.25, 5000, 25_000)
    )
    assert 0 < sum(df.count() for df in shuffled_dfs) <= 4 * 32


def test_cumulative_counts_are_exact_across_runs_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(value_counts, "CELLS_PER_RUN", 1)
    edge_cases = "array(NULL, double('nan'), double('inf'), double('-0.0'), 7D, 7D, 7D)"
    value_expr = f"if(id % 10 < 7, {edge_cases}[int(id % 10)], id % 101 - 50) AS x"
    dfs = [
        spark.range(n_rows, numPartitions=1).selectExpr(value_expr)
        for n_rows in (25_000, 300)
    ]
    reference, current = (
        column[np.isfinite(column)]
        for column in (df.toArrow()["x"].to_numpy() for df in dfs)
    )
    values = np.union1d(reference, current).tolist()
    actual = sorted(
        value_counts.cumulative_value_counts(*dfs, ["x"]).collect(),
        key=lambda row: row.value,
    )
    assert [(row.previous, row.value) for row in actual] == list(
        zip([None, *values], values)
    )
    for row in actual:
        assert (row.r, row.c) == (
            (reference == row.value).sum(),
            (current == row.value).sum(),
        )
        assert (row.r_through, row.c_through) == (
            (reference <= row.value).sum(),
            (current <= row.value).sum(),
        )
        assert (row.n, row.m, row.r_total) == (
            len(reference),
            len(current),
            reference.sum(),
        )


def test_frequent_value_becomes_range_boundary_to_limit_skew(spark):
    values_df = value_ranges(
        spark.range(30_000).selectExpr("double(if(id % 3 = 0, 12345, id)) AS x"), ["x"]
    )
    assert values_df.filter("opens_range AND value = 12345").count() == 10_000
    assert (
        max(
            row["count"]
            for row in values_df.filter("NOT opens_range")
            .groupBy(RANGE)
            .count()
            .collect()
        )
        < 3000
    )


def test_psi_of_constant_and_missing_features(spark):
    dfs = [create_df(spark, sample(50, shift, seed=shift)) for shift in (0, 1)]
    psi_df = binned_drift.compute_psi(*dfs, ["constant", "vanished", "never_there"])
    expected = [
        ("constant", 50, 50, 2, 0),
        ("never_there", 0, 0, None, None),
        ("vanished", 50, 0, None, None),
    ]
    assert sorted(map(tuple, psi_df.collect())) == expected


def test_each_period_is_compared_with_full_reference(spark):
    reference = sample(300, 0, seed=1)
    current = [
        {**row, "period": float(k)}
        for k, n in enumerate([1, 40, 300])
        for row in sample(n, k % 2, seed=k)
    ]
    features = list(reference[0])
    dfs = create_df(spark, reference), create_df(spark, current)
    result = drift.drift_by_period(*dfs, features, "period")
    actual = {
        (row["period"], row["feature"]): row["normalized_distance"]
        for row in collect_rows(result)
    }
    for period, rows in group_rows(current, "period").items():
        for name in features:
            reference_values = sorted_finite_values(row[name] for row in reference)
            current_values = sorted_finite_values(row[name] for row in rows)
            both_nonempty = len(reference_values) and len(current_values)
            expected = (
                brute_force.distribution_distances(reference_values, current_values)[1]
                / max(reference_values.std(), 0.001)
                if both_nonempty
                else None
            )
            assert actual.get((period, name)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("n_drifted", "expected"), [(3, (False, "no_action")), (5, (True, "retrain"))]
)
def test_retraining_requires_drift_share_strictly_above_threshold(
    spark, n_drifted, expected
):
    rows = [{"feature": f"f{i}", "drifted": i < n_drifted} for i in range(10)]
    summary = drift.drift_summary(
        create_local_dataframe(spark, rows, "feature string, drifted boolean"), 10, 0.3
    ).first()
    assert (summary.dataset_drift, summary.decision) == expected


def test_chain_drift_report(spark, small_data, tmp_path):
    transfers = read_table_rows(small_data, "chain_features")
    datasets = group_rows(
        ({**row, "late": row["time_step"] > 34} for row in transfers), "late"
    )
    expected = [
        expected_drift_result(
            name,
            *(
                sorted_finite_values(row[name] for row in datasets[is_current])
                for is_current in (False, True)
            ),
        )
        for name in CHAIN.features
    ]
    assert_same_rows(
        monitoring.drift_report(spark, small_data, str(tmp_path)), expected
    )
    summary = spark.read.json(str(tmp_path / "drift_summary")).first()
    assert summary.drifted_columns == sorted(
        row["feature"] for row in expected if row["drifted"]
    )
    assert (summary.n_reference, summary.n_current) == (
        len(datasets[False]),
        len(datasets[True]),
    )
    assert spark.read.json(summary.report_path).count() == 165


def test_random_holdout_does_not_trigger_retraining(spark, small_data):
    report = collect_rows(monitoring.holdout_drift_check(spark, small_data))
    assert len(report) == 30 and sum(row["drifted"] for row in report) <= 9


def test_detects_drift_in_temporal_holdout(spark, tiny_data):
    report = monitoring.holdout_drift_check(
        spark, tiny_data, profile=CARD.changed(split={"strategy": "temporal"})
    )
    assert "time_s" in {row.feature for row in report.filter("drifted").collect()}


def test_reference_is_shuffled_once_regardless_of_period_count(spark, monkeypatch):
    row_counts = []

    def record_row_count(df, *args, **kwargs):
        row_counts.append(df.count())
        return running(df, *args, **kwargs)

    monkeypatch.setattr(drift, "running", record_row_count)
    reference_df = spark.range(5000).selectExpr("double(id) AS x")
    current_df = spark.range(100).selectExpr(
        "double(id * 50) AS x", "id % 50 AS period"
    )
    assert (
        drift.drift_by_period(reference_df, current_df, ["x"], "period").count() == 50
    )
    assert max(row_counts) <= 5100


def test_monitors_saved_references_for_all_profiles(spark, tiny_data, tmp_path):
    reports = group_rows(
        collect_rows(
            monitoring.monitor_saved_references(spark, tiny_data, str(tmp_path))
        ),
        "profile",
    )
    assert {name: len(rows) for name, rows in reports.items()} == {
        "card": 30,
        "credit": 23,
        "chain": 165,
    }
    id_hash_by_record, current = {}, []
    for account in sorted(
        read_table_rows(tiny_data, "credit_accounts"), key=lambda row: row["account_id"]
    ):
        *values, label = record = tuple(
            brute_force.number(account[name]) for name in CREDIT.source_columns
        )
        if account["loaded_on"] >= date(2024, 1, 29):
            current.append(values)
        elif len(sorted_finite_values(values)) == 23 and label in (0, 1):
            id_hash_by_record.setdefault(
                record, hashlib.sha256(str(account["account_id"]).encode()).hexdigest()
            )
    rows_by_class = [
        sorted(
            (record for record in id_hash_by_record if record[-1] == label),
            key=id_hash_by_record.get,
        )
        for label in (0, 1)
    ]
    train = [rows[: 7 * len(rows) // 10] for rows in rows_by_class]
    reference = np.array(
        [record for rows in train for record in rows[: round(len(rows) / 5)]]
    )
    for row in reports["credit"]:
        feature_index = CREDIT.features.index(row["feature"])
        q1, median, q3 = np.percentile(
            [record[feature_index] for rows in train for record in rows], [25, 50, 75]
        )
        raw_datasets = sorted_finite_values(
            reference[:, feature_index]
        ), sorted_finite_values(values[feature_index] for values in current)
        scaled_datasets = [
            (dataset - median) / (q3 - q1 or 1) for dataset in raw_datasets
        ]
        expected = expected_drift_result(row["feature"], *scaled_datasets)
        assert (row["center"], row["spread"]) == pytest.approx((median, q3 - q1 or 1))
        assert (row["n_reference"], row["n_current"], row["test_name"]) == (
            *map(len, scaled_datasets),
            expected["test_name"],
        )
        assert row["drift_score"] == pytest.approx(expected["drift_score"])
        assert (
            row["drift_share"]
            == sum(other["drifted"] for other in reports["credit"]) / 23
        )


@pytest.mark.parametrize(
    ("profile", "moved"), [(CARD, "amount"), (CREDIT, "x1")], ids=["card", "credit"]
)
def test_saved_reference_detects_injected_shift_without_source_tables(
    spark, tiny_data, tmp_path, profile, moved
):
    profile_dir = Location(spark, str(tmp_path / "out" / profile.name))
    monitoring.save_reference(
        read_canonical_rows(spark, tiny_data, profile), profile, profile_dir
    )
    baseline_df = (
        (profile_dir / "clean_rows")
        .read_table()
        .join((profile_dir / "reference").read_table(), profile.id_column, "semi")
    )

    def get_drifted_features(name, current_df):
        current_df.write.parquet(path := str(tmp_path / name))
        report = monitoring.monitor_saved_references(
            spark, "no tables", str(tmp_path / "out"), profile, path
        )
        return [row.feature for row in report.filter("drifted").collect()]

    assert get_drifted_features("same", baseline_df) == []
    assert get_drifted_features(
        "shifted", baseline_df.withColumn(moved, baseline_df[moved] * 3 + 500)
    ) == [moved]
    with pytest.raises(KeyError, match=moved):
        get_drifted_features("incomplete", baseline_df.drop(moved))
    (tmp_path / "out" / profile.name / "scaler.json").unlink()
    with pytest.raises(FileNotFoundError, match="scaler"):
        get_drifted_features("unscaled", baseline_df)


def test_chi_square_of_categorical_credit_features(spark, small_data):
    accounts = read_table_rows(small_data, "credit_accounts")
    results = collect_rows(monitoring.drift_chi_square(spark, small_data))
    assert len(results) == 9
    for result in results:
        observations = [
            (
                row["loaded_on"] < date(2024, 1, 29),
                brute_force.number(row[result["feature"]]),
            )
            for row in accounts
        ]
        reference, current = (
            sorted_finite_values(
                value for is_reference, value in observations if is_reference == flag
            )
            for flag in (True, False)
        )
        categories, counts = np.unique(reference, return_counts=True)
        expected = counts / len(reference) * len(current)
        statistic = sum(
            (np.array([sum(current == category) for category in categories]) - expected)
            ** 2
            / expected
        )
        n_unseen = sum(~np.isin(current, categories))
        p_value = (
            0
            if n_unseen
            else brute_force.chi_square_tail(statistic, len(categories) - 1)
        )
        assert [
            result[name] for name in ("n_unseen", "chi_square", "p_value")
        ] == pytest.approx([n_unseen, statistic, max(p_value, 1e-6)])


def test_approximate_ks_is_within_error_bound(spark, small_data):
    transfers = read_table_rows(small_data, "chain_features")
    reference = {
        name: sorted_finite_values(
            row[name] for row in transfers if row["time_step"] <= 34
        )
        for name in CHAIN.features
    }
    rows_by_step = group_rows(
        [row for row in transfers if row["time_step"] > 34], "time_step"
    )
    estimates = collect_rows(monitoring.drift_ks_approx(spark, small_data))
    assert len(estimates) == 165 * len(rows_by_step)
    for estimate in estimates:
        reference_values = reference[estimate["feature"]]
        current_values = sorted_finite_values(
            row[estimate["feature"]] for row in rows_by_step[estimate["time_step"]]
        )
        assert (estimate["n_reference"], estimate["n_current"]) == (
            len(reference_values),
            len(current_values),
        )
        assert estimate["ks_statistic"] == pytest.approx(
            brute_force.distribution_distances(reference_values, current_values)[0],
            abs=0.01,
        )
