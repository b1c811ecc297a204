"""Tests for jobs that consume upstream outputs: raw files, runs, registries and models. All fit small models."""

import shutil
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from riskloom.cli import main
from riskloom.models.registry import Registry
from riskloom.plans import (
    acquisition,
    evaluation,
    release,
    serving,
    training,
    training_run,
    validation_sql,
)
from riskloom.profiles import CARD, CARD_DELIVERY, CREDIT
from riskloom.sources.storage import Location
from riskloom.streaming import ingestion_sql
from tests import brute_force
from tests.brute_force import group_rows
from tests.helpers import query_duckdb, collect_rows, read_table_rows

SMALL_BOOSTING_SETTINGS = {"n_trees": 16, "max_depth": 2, "learning_rate": 0.3}
UNGATED_PROFILE = CARD.changed(
    boosting=SMALL_BOOSTING_SETTINGS, staging_f1=0.0, benchmarks={}
)


def make_registry(spark, out_dir):
    return Registry.within(Location(spark, str(out_dir)))


def assert_consistent(registry):
    history = collect_rows(registry.history.read())
    assert len({row["change_id"] for row in history}) == len(history)
    versions = {
        (row["model_name"], row["model_version"], row["run_id"]) for row in history
    }
    assert len({version[:2] for version in versions}) == len(versions)


def test_cli_trains_promotes_serves_and_monitors(spark, small_data, tmp_path):
    config = tmp_path / "small.toml"
    out_dir = tmp_path / "card"
    config.write_text(
        "[card]\nstaging_f1 = 0.0\nbenchmarks = {}\nboosting = { n_trees = 16, max_depth = 2 }\n"
    )
    imported = [
        row
        for row in read_table_rows(small_data, "registry_events")
        if row["model_name"] == CARD.model_name
    ]
    version = max(row["model_version"] for row in imported) + 1
    assert (
        main(
            [
                "full_training_run",
                small_data,
                "--out-dir",
                str(out_dir),
                "--config",
                str(config),
            ]
        )
        == 0
    )
    holdout = evaluation.evaluate_holdout(
        spark, small_data, profile=UNGATED_PROFILE, registry_dir=f"{out_dir}/registry"
    ).first()
    assert (
        holdout.f1_fraud
        == Location(spark, f"{out_dir}/holdout_metrics.json").read_document()[
            "f1_fraud"
        ]
    )
    assert holdout.verdict == (
        "regression" if holdout.f1_fraud < holdout.champion_f1 else "passed"
    )
    assert (
        main(
            [
                "compare_and_promote",
                small_data,
                "--out-dir",
                str(out_dir),
                "--margin=-1",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "serve_requests",
                small_data,
                "--out-dir",
                str(tmp_path),
                "--registry-dir",
                f"{out_dir}/registry",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "monitor_saved_references",
                small_data,
                "--out-dir",
                str(tmp_path),
                "--profile",
                "card",
            ]
        )
        == 0
    )
    assert set(
        pq.read_table(tmp_path / "results/serve_requests")["model_version"].to_pylist()
    ) == {str(version)}
    assert_consistent(make_registry(spark, out_dir))


def test_registry_rejects_conflicting_history_and_missing_models(
    spark, tiny_data, tmp_path
):
    make_registry(spark, tmp_path / "own").register(
        CARD.model_name, -1, serving.load_champion(spark, tiny_data)
    )
    with pytest.raises(ValueError, match="collides"):
        release.compare_and_promote(spark, tiny_data, str(tmp_path / "own"))
    shutil.copy(f"{tiny_data}/registry_events.parquet", tmp_path)
    with pytest.raises(LookupError, match="model is not in the registry"):
        release.open_registry(
            str(tmp_path), Location(spark, str(tmp_path / "copied"))
        ).load(CARD.model_name)


def test_release_cycles_compare_against_promoted_champion_and_are_idempotent(
    spark, small_data, tmp_path, monkeypatch
):
    shutil.copy(f"{small_data}/card_txns.parquet", tmp_path)
    out_dir = tmp_path / "out"
    profile = UNGATED_PROFILE.changed(promotion_margin=1.0)
    first, second = cycles = sorted(
        training.release_cycles(spark, str(tmp_path), str(out_dir), profile).collect()
    )
    assert (
        first.new_version,
        first.champion_version,
        first.champion_f1,
        first.action,
    ) == (1, None, None, "promote")
    assert (second.new_version, second.champion_version, second.champion_val_f1) == (
        2,
        1,
        first.val_f1,
    )
    assert second.action == (
        "regression" if second.f1_fraud < second.champion_f1 else "keep"
    )
    monkeypatch.setattr(training_run, "fit_ensembles", None)
    assert (
        sorted(
            training.release_cycles(
                spark, str(tmp_path), str(out_dir), profile
            ).collect()
        )
        == cycles
    )
    history_df = (
        make_registry(spark, out_dir)
        .history.read()
        .orderBy("change_id")
        .select("model_version", "stage")
    )
    assert list(map(tuple, history_df.collect())) == [
        (1, "Staging"),
        (1, "Production"),
        (2, "Staging"),
    ]


def test_registered_credit_model_scores_newer_accounts(spark, small_data, tmp_path):
    profile = CREDIT.changed(boosting=SMALL_BOOSTING_SETTINGS)
    scored = collect_rows(
        training.score_registered_profiles(spark, small_data, str(tmp_path), profile)
    )
    new_rows = [
        row
        for row in read_table_rows(small_data, "credit_accounts")
        if row["loaded_on"] >= date(2024, 1, 29)
    ]
    valid_rows = [
        row
        for row in new_rows
        if len(
            brute_force.sorted_finite_values(
                brute_force.number(row[x]) for x in CREDIT.features
            )
        )
        == 23
    ]
    scores = {row["row_id"]: row["fraud_probability"] for row in scored}
    assert sorted(scores) == sorted(row["account_id"] for row in valid_rows)
    labeled_scores = [
        {"y_true": row["y"] == "1", "score": scores[row["account_id"]]}
        for row in valid_rows
    ]
    assert brute_force.roc_auc(labeled_scores) > 0.65
    assert pq.read_table(tmp_path / "credit/scoring/quarantine").num_rows == len(
        new_rows
    ) - len(valid_rows)
    standalone_df = serving.score_table(
        spark, small_data, str(tmp_path / "later"), profile, str(tmp_path / "registry")
    )
    assert {
        row.account_id: row.fraud_probability for row in standalone_df.collect()
    } == scores


def test_training_on_acquired_csv_preserves_row_counts(spark, tiny_data, tmp_path):
    profile = CREDIT.changed(boosting=SMALL_BOOSTING_SETTINGS, min_rows=10)
    accounts = acquisition.acquire_credit_accounts(spark, tiny_data, str(tmp_path))
    run = training.full_training_run(
        spark,
        "no tables",
        str(tmp_path / "run"),
        profile,
        raw_csv=str(tmp_path / "raw"),
    )
    summary = run.first()
    assert (summary.n_raw, summary.n_valid) == (
        accounts.count(),
        accounts.dropna().filter("y_true IN (0, 1)").count(),
    )
    assert summary.validated and summary.roc_auc is not None


@pytest.mark.parametrize("min_rows", [100, 10**6])
def test_training_combines_and_deduplicates_valid_files(spark, small_data, min_rows):
    profile = CARD_DELIVERY.changed(boosting=SMALL_BOOSTING_SETTINGS, min_rows=min_rows)
    rows = collect_rows(
        training.train_from_card_files(spark, small_data, profile=profile)
    )
    reports = query_duckdb(validation_sql.VALIDATE_CARD_FILES, small_data)
    valid_files = {
        report["file_name"]
        for report in reports
        if set(report["errors"]) <= {"extra_column"}
    }
    deduplicated = {}
    for row in sorted(
        tuple(row.values())
        for row in query_duckdb(ingestion_sql.INGEST_CARD_FILES_STREAM, small_data)
    ):
        if row[0] in valid_files:
            deduplicated.setdefault(row[2:], (*row[:2], row[-1]))
    assert sorted(
        (row["file_name"], row["line_no"], row["y_true"]) for row in rows
    ) == sorted(deduplicated.values())
    if min_rows > len(rows):
        assert {tuple(row.values())[3:] for row in rows} == {(None,) * 5}
    else:
        assert Counter(row["split"] for row in rows)["test"] == -(-3 * len(rows) // 20)
        assert brute_force.roc_auc(group_rows(rows, "split")["train"]) > 0.9
