"""Metrics, curves and quality gates for the predictions saved by training runs, covering all runs in one job."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import extend
from riskloom.jobs import job
from riskloom.models.registry import Registry
from riskloom.operators import curves, gates, metrics
from riskloom.operators.splitting import split_rows, temporal_split
from riskloom.plans.preprocessing import clean_rows
from riskloom.profiles import CARD, PROFILES, Profile
from riskloom.session import run_concurrently
from riskloom.sources.datasets import read_canonical_rows, read_run_scores, load_bundles
from riskloom.sources.storage import Location, resolve_output_dir, materialize
from riskloom.sources.tables import read_table

RUN_KEY = ["run_id"]
HEADLINE_METRICS = [
    "roc_auc",
    "avg_precision",
    "f1_fraud",
    "recall_fraud",
    "precision_fraud",
]

_SPLIT_OF_STAGE = {"val": "val", "holdout": "test"}


def _read_deployed_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs").select(*RUN_KEY, "threshold")


def _build_test_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.score_curve(read_run_scores(spark, data_dir, "test"), RUN_KEY)


def _metrics_with_profile(
    runs_df: DataFrame, curve_df: DataFrame, how: str = "inner"
) -> DataFrame:
    metrics_df = metrics.metric_suite(
        curve_df, runs_df.select(*RUN_KEY, "threshold"), RUN_KEY
    )
    return runs_df.select(*RUN_KEY, "profile").join(metrics_df, RUN_KEY, how)


@job()
def evaluate_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stage: str = "val"
) -> DataFrame:
    """Compute every run's metric suite at its own threshold, for the ``val`` or the ``holdout`` stage."""
    if stage not in _SPLIT_OF_STAGE:
        raise ValueError(f"stage must be val or holdout, not {stage!r}")
    curve_df = curves.score_curve(
        read_run_scores(spark, data_dir, _SPLIT_OF_STAGE[stage]), RUN_KEY
    )
    metrics_df = metrics.metric_suite(
        curve_df, _read_deployed_thresholds(spark, data_dir), RUN_KEY
    )
    return (resolve_output_dir(spark, out_dir) / f"{stage}_metrics").write_report(
        metrics_df
    )


@job(fails_when="verdict != 'passed'")
def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
    registry_dir: str | None = None,
) -> DataFrame:
    """Evaluate the stored challenger on the latest payments against the benchmarks, then against the champion's F1.

    If ``registry_dir`` is given, compare the Staging and Production versions on the test split held out in training.
    """
    out = resolve_output_dir(spark, out_dir)
    if registry_dir:
        registry = Registry(Location(spark, registry_dir))
        bundles = {"challenger": registry.load(profile.model_name, "Staging")}
        if registry.latest_version(profile.model_name, "Production") is not None:
            bundles["champion"] = registry.load(profile.model_name, "Production")
    else:
        bundles = load_bundles(spark, data_dir, "challenger")
    clean_df = clean_rows(
        read_canonical_rows(spark, data_dir, profile), profile, out / "holdout"
    )
    temporal_args = profile.time_column, profile.id_column, profile.split
    split_df = (
        split_rows(clean_df, profile)
        if registry_dir
        else temporal_split(clean_df, *temporal_args)
    )
    holdout_df = split_df.filter("split = 'test'")
    scored_df = bundles["challenger"].score(holdout_df)
    if "champion" in bundles:
        scored_df = bundles["champion"].score(scored_df, "champion_score")
    else:
        scored_df = extend(scored_df, champion_score="double(NULL)")
    comparison_df, n_rows = run_concurrently(
        spark,
        lambda: materialize(
            gates.compare_challenger_to_champion(
                scored_df, bundles["challenger"].threshold
            )
        ),
        holdout_df.count,
    )
    champion_f1 = (
        "coalesce(champion.f1_fraud, 0D)" if "champion" in bundles else "double(NULL)"
    )
    decision_metric_cols = ["precision_fraud", "recall_fraud", "f1_fraud"]
    metrics_df = comparison_df.selectExpr(
        f"{n_rows}L AS n_rows", "challenger.*", f"{champion_f1} AS champion_f1"
    )
    metrics_df = metrics_df.fillna(0, ["support_fraud", *decision_metric_cols])
    run_concurrently(
        spark,
        lambda: (out / "holdout_metrics").write_json(metrics_df),
        lambda: (out / "comparison").write_csv(gates.comparison_table(comparison_df)),
    )
    return gates.holdout_verdict(metrics_df, profile.benchmarks).select(
        "n_rows",
        "support_fraud",
        "roc_auc",
        "avg_precision",
        *decision_metric_cols,
        "champion_f1",
        "failures",
        "verdict",
    )


@job()
def compare_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare test metrics across all runs and data sets, and write their ROC and precision-recall curves."""
    out = resolve_output_dir(spark, out_dir)
    curve_df = materialize(_build_test_curves(spark, data_dir))
    metrics_df = _metrics_with_profile(
        read_table(spark, data_dir, "model_runs"), curve_df
    )
    unpivoted_df = metrics_df.unpivot(
        [*RUN_KEY, "profile"], HEADLINE_METRICS, "metric", "metric_value"
    )
    return run_concurrently(
        spark,
        lambda: (out / "comparison").write_table(
            unpivoted_df.select(*RUN_KEY, "metric", "profile", "metric_value")
        ),
        lambda: (out / "roc_points").write_table(curves.roc_points(curve_df, RUN_KEY)),
        lambda: (out / "pr_points").write_table(curves.pr_points(curve_df, RUN_KEY)),
    )[0]


@job()
def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every run's exact precision-recall curve on its test split."""
    return curves.pr_points(_build_test_curves(spark, data_dir), RUN_KEY)


@job()
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every run's exact ROC curve on its test split, starting at the origin."""
    return curves.roc_points(_build_test_curves(spark, data_dir), RUN_KEY)


@job()
def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point on each run's test curve that is nearest to its deployed threshold."""
    return curves.nearest_point(
        _build_test_curves(spark, data_dir),
        _read_deployed_thresholds(spark, data_dir),
        RUN_KEY,
    )


@job()
def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.005 and average precision within 0.01 for all runs and splits."""
    return metrics.approximate_ranking_metrics(
        read_table(spark, data_dir, "eval_scores"), [*RUN_KEY, "split"]
    )


@job()
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and split, both as counts and normalized by true class."""
    group_cols = [*RUN_KEY, "split"]
    scores_df = read_table(spark, data_dir, "eval_scores")
    return metrics.confusion_cells(
        metrics.decision_metrics(
            scores_df, _read_deployed_thresholds(spark, data_dir), group_cols
        ),
        group_cols,
    )


@job()
def metrics_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every run's test recall and precision for each time step with positives, to detect concept drift."""
    group_cols = [*RUN_KEY, "time_step"]
    scores_df = read_run_scores(spark, data_dir, "test").filter("time_step IS NOT NULL")
    step_metrics_df = metrics.decision_metrics(
        scores_df, _read_deployed_thresholds(spark, data_dir), group_cols
    ).filter("n_positives > 0")
    return step_metrics_df.select(
        *group_cols, "n_rows", "n_positives", "recall_fraud", "precision_fraud"
    )


@job(fails_when="outcome != 'passed'")
def benchmark_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every run's test metrics against its profile's targets, reporting each failed or missing metric."""
    metrics_df = _metrics_with_profile(
        read_table(spark, data_dir, "model_runs"),
        _build_test_curves(spark, data_dir),
        "left",
    )
    return gates.benchmark_outcomes(metrics_df, PROFILES, RUN_KEY)


@job(fails_when="NOT passed")
def regression_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the champion on the test rows that both scored, and fail it if its F1 is lower."""
    paired_scores_df = read_run_scores(spark, data_dir, "test").filter(
        f"{curves.HAS_VALID_LABEL_AND_SCORE} AND champion_score BETWEEN 0 AND 1"
    )
    return gates.comparison_table(
        gates.compare_challenger_to_champion(
            paired_scores_df, _read_deployed_thresholds(spark, data_dir), RUN_KEY
        ),
        RUN_KEY,
    )


@job()
def metric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each benchmarked test metric varies across runs per data set, to help set realistic targets."""
    metrics_df = _metrics_with_profile(
        read_table(spark, data_dir, "model_runs"), _build_test_curves(spark, data_dir)
    )
    return metrics.metric_variability(metrics_df, list(CARD.benchmarks), ["profile"])
