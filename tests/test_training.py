"""Tests for the training jobs. One test fits the full model; the others check job logic with a small model."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.models.registry import Registry
from riskloom.operators.validation import ValidationError
from riskloom.plans import release, serving, training, training_run
from riskloom.profiles import CARD, CARD_DELIVERY, CREDIT
from riskloom.sources.storage import Location
from tests import brute_force
from tests.brute_force import group_rows
from tests.helpers import collect_rows, read_table_rows


def small(profile, **overrides):
    return profile.changed(
        boosting={"n_trees": 32, "max_depth": 2, "learning_rate": 0.2}, **overrides
    )


def stop(*_):
    raise InterruptedError


def test_calibrated_model_selects_minimum_cost_threshold(spark, small_data):
    rows = collect_rows(
        training.train_calibrated_cost_model(
            spark, small_data, profile=small(training.CALIBRATED_COST)
        )
    )
    val_rows = group_rows(rows, "split")["val"]
    calibration = brute_force.isotonic(
        [{**row, "score": row["raw_score"]} for row in val_rows]
    )
    expected = np.interp(
        [row["raw_score"] for row in rows],
        list(calibration),
        list(calibration.values()),
    )
    assert [row["score"] for row in rows] == pytest.approx(expected)
    costs = {
        threshold: np.dot([0, 1, 10], brute_force.confusion_counts(val_rows, threshold))
        for threshold in calibration.values()
    }
    assert rows[0]["threshold"] == min(costs, key=costs.get)


def test_full_run_resumes_and_reruns_only_changed_stages(
    spark, small_data, tmp_path, monkeypatch
):
    profile = small(CARD_DELIVERY, benchmarks={"roc_auc": 0.8})

    def run_training(run_profile, **options):
        return training.full_training_run(
            spark, small_data, str(tmp_path), run_profile, **options
        ).first()

    with monkeypatch.context() as patch:
        patch.setattr(training_run, "fit_ensembles", stop)
        assert run_training(profile, stage="validate").n_train is None
        with pytest.raises(InterruptedError):
            run_training(profile)
    monkeypatch.setattr(training_run, "preprocess", stop)
    summary = run_training(profile)
    assert (
        summary.passed
        and summary.n_raw
        > summary.n_valid
        > summary.n_train + summary.n_val + summary.n_test
    )
    monkeypatch.setattr(training_run, "fit_ensembles", stop)
    assert run_training(profile) == summary
    assert run_training(profile.changed(benchmarks={"roc_auc": 1.01})).passed is False
    with pytest.raises(InterruptedError):
        run_training(profile.changed(split={"seed": 1}))


def test_trained_model_is_staged_promoted_and_served(spark, small_data, tmp_path):
    shutil.copy(f"{small_data}/card_txns.parquet", tmp_path)
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    summary = training.full_training_run(
        spark, data_dir, output_dir, small(CARD_DELIVERY, staging_f1=0.3)
    ).first()
    with pytest.raises(LookupError, match="Production"):
        serving.score_card_table(spark, data_dir, registry_dir=f"{output_dir}/registry")
    decision = release.compare_and_promote(spark, data_dir, output_dir).first()
    assert (
        decision.challenger_version,
        decision.champion_version,
        decision.action,
    ) == (1, None, "promote")
    prediction = serving.score_card_table(
        spark, data_dir, registry_dir=f"{output_dir}/registry"
    ).first()
    assert (prediction.model_version, prediction.threshold_used) == (
        "1",
        summary.threshold,
    )


def test_failed_validation_stops_the_run(spark, tiny_data, tmp_path):
    summary = training.full_training_run(spark, tiny_data, str(tmp_path)).first()
    assert summary.validated is False and set(summary[3:]) == {None}
    assert json.loads((tmp_path / "validation_report.json").read_text())["errors"] == [
        "too_few_rows"
    ]
    assert not (tmp_path / "splits").exists()


def test_strict_training_writes_report_then_raises_on_invalid_rows(
    spark, tiny_data, tmp_path
):
    with pytest.raises(ValidationError, match="bad_feature"):
        training.train_card_model(spark, tiny_data, str(tmp_path), strict=True)
    assert (tmp_path / "raw_validation_report/_SUCCESS").exists() and not (
        tmp_path / "splits"
    ).exists()


def test_training_uses_per_profile_class_weight_and_output_dir(
    spark, small_data, tmp_path
):
    (result,) = collect_rows(
        training.train_all_profiles(spark, small_data, str(tmp_path), small(CREDIT))
    )
    labels = pq.read_table(tmp_path / "credit/splits/split=train")["y_true"].to_pylist()
    assert result["positive_weight"] == round(labels.count(0) / labels.count(1), 2)
    predictions = pq.read_table(tmp_path / "credit/test_predictions").to_pylist()
    assert (
        result["roc_auc"] == pytest.approx(brute_force.roc_auc(predictions))
        and result["roc_auc"] > 0.65
    )


def test_drift_triggers_one_retrain_and_at_most_one_promotion(
    spark, small_data, tmp_path, monkeypatch
):
    def run_retraining(**overrides):
        return (
            training.retrain_on_drift(
                spark, small_data, str(tmp_path), small(CARD, **overrides)
            )
            .first()
            .action
        )

    registry = Registry(Location(spark, str(tmp_path / "registry")))
    assert run_retraining(retrain_share=1.0) == "no_action"
    assert (
        run_retraining(retrain_share=0.0, benchmarks={"roc_auc": 1.01}) == "gate_failed"
    )
    monkeypatch.setattr(training_run, "fit_ensembles", stop)
    assert (
        run_retraining(retrain_share=0.0, benchmarks={}, promotion_margin=1.0) == "keep"
    )
    assert registry.history.load_ids() == []
    for margin in (-1.0, -0.9):
        assert (
            run_retraining(retrain_share=0.0, benchmarks={}, promotion_margin=margin)
            == "promote"
        )
    stages = {row.model_version: row.stage for row in registry.stages.read().collect()}
    assert stages == {4: "Archived", 5: "Production"}
    assert registry.history.read().count() == 4

    monkeypatch.undo()
    assert (
        run_retraining(
            retrain_share=0.0,
            benchmarks={},
            promotion_margin=1.0,
            threshold={"min_recall": 1.0},
        )
        == "keep"
    )
    assert json.loads((tmp_path / "challenger/stages/champion.json").read_text())[
        "result"
    ] == {"champion_version": 5}


def test_first_model_is_trained_registered_and_served(spark, small_data):
    predictions = collect_rows(
        training.train_register_serve(
            spark, small_data, profile=small(training.FIRST_RELEASE)
        )
    )
    champion_flags = {
        row[:2]: row.is_fraud
        for row in serving.serve_requests(spark, small_data).collect()
    }
    scored_rows = [
        {
            "y_true": champion_flags[row["delivery_id"], row["item_no"]],
            "score": row["fraud_probability"],
        }
        for row in predictions
    ]
    assert brute_force.roc_auc(scored_rows) >= 0.85
    validation_results = map(
        brute_force.judge_request, read_table_rows(small_data, "score_requests")
    )
    assert len(predictions) == sum(
        len(items) for reason, _, items in validation_results if not reason
    )
    for prediction in predictions:
        assert (
            prediction["model_version"] == "1"
            and 0 < prediction["fraud_probability"] < 1
        )
        assert prediction["is_fraud"] == (
            prediction["fraud_probability"] >= prediction["threshold_used"]
        )
