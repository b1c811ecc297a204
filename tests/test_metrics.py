import random

import numpy as np
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import calibration, gates, metrics
from riskloom.operators.curves import score_counts, score_curve
from riskloom.operators.thresholds import choose_thresholds, compute_grid_metrics
from riskloom.plans import evaluation, thresholding
from riskloom.plans.evaluation_sql import EXACT_RANKING_METRICS
from riskloom.profiles import CARD, ThresholdPolicy
from riskloom.sources.storage import materialize
from tests import brute_force
from tests.brute_force import group_rows, filter_usable_scores
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    read_table_rows,
)

SCHEMA = "run string, y_true int, score double"
RUN_KEY = ["run"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    runs = {
        "distinct": [
            (int(rng.random() < score), score)
            for score in (rng.random() for _ in range(300))
        ],
        "tied": [
            (int(rng.random() < score), score)
            for score in (round(rng.random(), 1) for _ in range(300))
        ],
        "separable": list(zip([0, 0, 1, 1, 0, 1], [0.1, 0.2, 0.9, 0.8, 0.3, 0.6])),
        "constant": [(0, 0.5), (1, 0.5), (0, 0.5)],
        "negatives": [(0, 0.1), (0, 0.2)],
        "positives": [(1, 0.9)],
        "dirty": [
            (1, NAN),
            (1, None),
            (0, INF),
            (1, 1.5),
            (None, 0.4),
            (-1, 0.4),
            (0, -0.0),
            (1, 0.0),
            (1, 1.0),
        ],
    }
    return [
        {"run": run, "y_true": y, "score": score}
        for run, pairs in runs.items()
        for y, score in pairs
    ]


@pytest.fixture(scope="module")
def curve(spark, rows):
    return materialize(
        score_curve(create_local_dataframe(spark, rows, SCHEMA), RUN_KEY)
    )


def test_metric_suite_matches_brute_force(curve, rows):
    suites = {
        row["run"]: row
        for row in collect_rows(metrics.metric_suite(curve, 0.5, RUN_KEY))
    }
    for run, scored in group_rows(filter_usable_scores(rows), "run").items():
        tp, fp, fn = brute_force.confusion_counts(scored, 0.5)
        assert suites[run]["roc_auc"] == pytest.approx(brute_force.roc_auc(scored))
        assert suites[run]["avg_precision"] == pytest.approx(
            brute_force.average_precision(scored)
        )
        assert suites[run]["f1_fraud"] == pytest.approx(
            tp and 2 * tp / (2 * tp + fp + fn)
        )
    assert tuple(suites["separable"].values())[1:] == (1, 1, 1, 1, 1, 1, 3, 0.5)
    assert suites["constant"]["recall_fraud"] == 1
    assert suites["negatives"]["f1_macro"] == suites["positives"]["f1_macro"] == 1


def test_metrics_and_threshold_on_empty_input(spark):
    empty_curve = materialize(score_curve(create_local_dataframe(spark, [], SCHEMA)))
    assert tuple(metrics.metric_suite(empty_curve, 0.3).first()) == (
        None,
        None,
        0,
        0,
        0,
        0,
        0,
        0.3,
    )
    assert tuple(choose_thresholds(empty_curve, ThresholdPolicy()).first())[:5] == (
        "default",
        0.5,
        0,
        0,
        0,
    )


def best_threshold(scored, policy):
    counts = {
        score: brute_force.confusion_counts(scored, score)
        for score in sorted({row["score"] for row in scored})
    }
    if not any(row["y_true"] for row in scored):
        return 0.5
    if policy.strategy == "cost":
        return min(
            counts,
            key=lambda t: policy.cost_fp * counts[t][1] + policy.cost_fn * counts[t][2],
        )
    rates = {t: (tp / (tp + fp), tp / (tp + fn)) for t, (tp, fp, fn) in counts.items()}
    eligible = [
        t
        for t, (_, recall) in rates.items()
        if recall >= policy.min_recall and policy.strategy == "recall"
    ]
    return (
        max(eligible)
        if eligible
        else max(
            rates, key=lambda t: 2 * rates[t][0] * rates[t][1] / (sum(rates[t]) + 1e-8)
        )
    )


@pytest.mark.parametrize(
    "policy",
    [
        ThresholdPolicy("recall", 0.85),
        ThresholdPolicy("recall", 1.01),
        ThresholdPolicy("max_f1"),
        ThresholdPolicy("cost", cost_fn=100, cost_fp=1),
        ThresholdPolicy("cost", cost_fn=1, cost_fp=100),
    ],
    ids=str,
)
def test_thresholds_match_brute_force(curve, rows, policy):
    actual = {
        row["run"]: row["threshold"]
        for row in collect_rows(choose_thresholds(curve, policy, RUN_KEY))
    }
    assert actual == {
        run: best_threshold(scored, policy)
        for run, scored in group_rows(filter_usable_scores(rows), "run").items()
    }


def test_grid_thresholds_are_inclusive(spark):
    scores = [
        score
        for k in range(1, 100)
        for score in (k / 100, float(np.nextafter(k / 100, 0)))
    ]
    grid_df = compute_grid_metrics(
        create_local_dataframe(
            spark, [{"y_true": 1, "score": score} for score in scores], SCHEMA
        )
    )
    assert all(
        row["tp"] == sum(score >= row["grid_no"] / 100 for score in scores)
        for row in collect_rows(grid_df)
    )


def test_approximate_metrics_are_within_tolerance(spark, small_data):
    exact = group_rows(
        query_duckdb(EXACT_RANKING_METRICS, small_data), "run_id", "split"
    )
    estimates = group_rows(
        collect_rows(evaluation.ranking_metrics_approx(spark, small_data)),
        "run_id",
        "split",
    )
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        assert_same_rows(estimate, exact[key], tolerance=0.005)


def test_approximate_metrics_distinguish_scores_in_same_bin(spark):
    near_ties = [
        {"run": "crowded", "y_true": int(i > 80), "score": 0.3 + i * 1e-12}
        for i in range(100)
    ]
    (row,) = collect_rows(
        metrics.approximate_ranking_metrics(
            create_local_dataframe(spark, near_ties, SCHEMA), RUN_KEY
        )
    )
    assert (row["roc_auc"], row["avg_precision"]) == (1, 1)


@pytest.mark.parametrize(
    ("changes", "failures", "verdict"),
    [
        ({}, [], "passed"),
        ({"champion_f1": None}, [], "passed"),
        ({"champion_f1": 0.71}, [], "regression"),
        (
            {"roc_auc": None, "recall_fraud": 0.5, "champion_f1": 0.9},
            ["recall_fraud", "roc_auc"],
            "benchmark_failed",
        ),
    ],
)
def test_holdout_verdict_uses_inclusive_thresholds(spark, changes, failures, verdict):
    suite = {**CARD.benchmarks, "f1_fraud": 0.7, "champion_f1": 0.7, **changes}
    df = create_local_dataframe(
        spark, [suite], ", ".join(f"{name} double" for name in suite)
    )
    result = gates.holdout_verdict(df, CARD.benchmarks).first()
    assert (result.failures, result.verdict) == (failures, verdict)


def test_isotonic_fit_converges_over_several_passes(spark, rows, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_BLOCKS_PER_MERGE", 1)
    counts = materialize(
        score_counts(create_local_dataframe(spark, rows, SCHEMA), RUN_KEY)
    )
    fitted = collect_rows(
        calibration.calibrate(
            counts, calibration.fit_isotonic_levels(counts, RUN_KEY), RUN_KEY
        )
    )
    for run, scored in group_rows(filter_usable_scores(rows), "run").items():
        assert {
            row["score"]: row["calibrated"] for row in fitted if row["run"] == run
        } == brute_force.isotonic(scored)


@pytest.fixture(scope="module")
def validation_runs(small_data):
    return group_rows(
        [
            row
            for row in filter_usable_scores(read_table_rows(small_data, "eval_scores"))
            if row["split"] == "val"
        ],
        "run_id",
    )


def test_isotonic_fit_matches_brute_force_for_all_runs(
    spark, small_data, validation_runs
):
    fitted = group_rows(
        collect_rows(thresholding.fit_isotonic(spark, small_data)), "run_id"
    )
    assert fitted.keys() == validation_runs.keys()
    for run, scored in validation_runs.items():
        assert {
            row["score"]: row["calibrated"] for row in fitted[run]
        } == brute_force.isotonic(scored)


def test_calibration_interpolates_and_clips(spark, small_data, validation_runs):
    for run, calibrated in group_rows(
        collect_rows(thresholding.apply_isotonic(spark, small_data)), "run_id"
    ).items():
        fit = brute_force.isotonic(validation_runs[run])
        expected = np.interp(
            [row["score"] for row in calibrated], list(fit), list(fit.values())
        )
        assert [row["calibrated"] for row in calibrated] == pytest.approx(expected)


def test_metrics_on_calibrated_scores(spark, small_data, validation_runs):
    results = collect_rows(thresholding.calibrated_threshold_metrics(spark, small_data))
    assert len(results) == len(validation_runs)
    for result in results:
        fit = brute_force.isotonic(validation_runs[result["run_id"]])
        scored = [
            {**row, "score": fit[row["score"]]}
            for row in validation_runs[result["run_id"]]
        ]
        assert result["n_levels"] == len(set(fit.values()))
        assert result["threshold"] == best_threshold(scored, ThresholdPolicy())
        assert result["roc_auc"] == pytest.approx(brute_force.roc_auc(scored))
        assert result["avg_precision"] == pytest.approx(
            brute_force.average_precision(scored)
        )
