"""Jobs that tune decision thresholds and calibrate scores using each run's validation split."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import aggregate_by
from riskloom.functions.numbers import double
from riskloom.jobs import job
from riskloom.operators import calibration
from riskloom.operators.curves import curve_from_counts, score_counts, score_curve
from riskloom.operators.metrics import RANKING_METRICS, decision_metrics
from riskloom.operators.thresholds import choose_thresholds, compute_grid_metrics
from riskloom.profiles import ThresholdPolicy
from riskloom.sources.datasets import read_run_scores
from riskloom.sources.storage import resolve_output_dir, materialize
from riskloom.sources.tables import read_table

RUN_KEY = ["run_id"]


def _tune_thresholds(
    spark: SparkSession, data_dir: str, policy: ThresholdPolicy | DataFrame
) -> DataFrame:
    return choose_thresholds(
        score_curve(read_run_scores(spark, data_dir, "val"), RUN_KEY), policy, RUN_KEY
    )


@job()
def threshold_recall_floor(
    spark: SparkSession, data_dir: str, min_recall: float = 0.85
) -> DataFrame:
    """Find each run's highest threshold with a validation recall of at least ``min_recall``."""
    thresholds = _tune_thresholds(
        spark, data_dir, ThresholdPolicy("recall", min_recall)
    )
    return thresholds.select(
        *RUN_KEY, "threshold", "tp", "fp", "fn", "precision_fraud", "recall_fraud"
    )


@job()
def threshold_max_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises validation F1 for each run."""
    thresholds = _tune_thresholds(spark, data_dir, ThresholdPolicy("max_f1"))
    return thresholds.select(
        *RUN_KEY, "threshold", "precision_fraud", "recall_fraud", "f1_fraud"
    )


@job()
def threshold_min_cost(
    spark: SparkSession, data_dir: str, cost_fn: float = 10.0, cost_fp: float = 1.0
) -> DataFrame:
    """Find the threshold that minimises the total cost of false negatives and false positives for each run."""
    thresholds = _tune_thresholds(
        spark, data_dir, ThresholdPolicy("cost", cost_fn=cost_fn, cost_fp=cost_fp)
    )
    total_cost = f"{double(cost_fn)} * fn + {double(cost_fp)} * fp AS total_cost"
    return thresholds.selectExpr(*RUN_KEY, "threshold", "fn", "fp", total_cost)


@job()
def choose_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune and save each run's threshold using its configured strategy, then count test TP, FP and FN."""
    policies = read_table(spark, data_dir, "model_runs").selectExpr(
        *RUN_KEY,
        "if(threshold_strategy = 'cost', 'cost', 'recall') AS strategy",
        "min_recall",
        "cost_fn",
        "cost_fp",
    )
    tuned_thresholds = _tune_thresholds(spark, data_dir, policies).select(
        *RUN_KEY, "rule_used", "threshold"
    )
    thresholds = (resolve_output_dir(spark, out_dir) / "thresholds").write_report(
        tuned_thresholds
    )
    test_metrics = decision_metrics(
        read_run_scores(spark, data_dir, "test"), thresholds.drop("rule_used"), RUN_KEY
    )
    return thresholds.join(
        test_metrics.select(*RUN_KEY, "tp", "fp", "fn"), RUN_KEY, "left"
    ).fillna(0, ["tp", "fp", "fn"])


@job()
def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation precision, recall and F1 at thresholds from 0.01 to 0.99."""
    return compute_grid_metrics(read_run_scores(spark, data_dir, "val"), RUN_KEY)


@job()
def fit_isotonic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibrator per run, mapping validation scores to observed positive rates."""
    counts = materialize(score_counts(read_run_scores(spark, data_dir, "val"), RUN_KEY))
    levels = (resolve_output_dir(spark, out_dir) / "calibrators").write_table(
        calibration.fit_isotonic_levels(counts, RUN_KEY)
    )
    calibrated = calibration.calibrate(counts, levels, RUN_KEY)
    return calibrated.selectExpr(
        *RUN_KEY,
        "score",
        "n_pos + n_neg AS n_rows",
        "n_pos AS n_positives",
        "calibrated",
    )


@job()
def apply_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's test scores with an isotonic calibrator fitted on its validation split."""
    levels = calibration.fit_isotonic_levels(
        score_counts(read_run_scores(spark, data_dir, "val"), RUN_KEY), RUN_KEY
    )
    test_scores = (
        read_run_scores(spark, data_dir, "test")
        .filter("score >= 0 AND score <= 1")
        .select("score_id", *RUN_KEY, "score")
    )
    return calibration.calibrate(test_scores, levels, RUN_KEY)


@job()
def calibrated_threshold_metrics(
    spark: SparkSession, data_dir: str, min_recall: float = 0.85
) -> DataFrame:
    """Tune each run's threshold to meet ``min_recall`` and compute validation metrics, using calibrated scores."""
    levels = calibration.fit_isotonic_levels(
        score_counts(read_run_scores(spark, data_dir, "val"), RUN_KEY), RUN_KEY
    )
    curve = materialize(
        curve_from_counts(calibration.level_counts(levels, RUN_KEY), RUN_KEY)
    )
    thresholds = choose_thresholds(
        curve, ThresholdPolicy("recall", min_recall), RUN_KEY
    )
    return thresholds.join(
        aggregate_by(curve, RUN_KEY, n_levels="count(*)", **RANKING_METRICS), RUN_KEY
    ).select(
        *RUN_KEY,
        "n_levels",
        "threshold",
        "precision_fraud",
        "recall_fraud",
        "f1_fraud",
        *RANKING_METRICS,
    )


@job()
def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's test scores with the observed positive rate per score bin."""
    return calibration.reliability_table(
        read_run_scores(spark, data_dir, "test"), RUN_KEY
    )
