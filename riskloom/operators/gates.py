"""Quality gates that a trained model must pass before release."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, create_local_dataframe, aggregate_by
from riskloom.functions.numbers import double
from riskloom.functions.text import names_where, string
from riskloom.operators.curves import Threshold, score_curve
from riskloom.operators.metrics import SUITE_METRICS, metric_suite
from riskloom.profiles import Profile

COMPARED_METRICS = ("f1_fraud", "roc_auc", "precision_fraud", "recall_fraud")


def benchmark_failures(targets: Mapping[str, float]) -> str:
    """Return SQL for the sorted names of the metric columns that are null or below their target."""
    return names_where(
        **{
            name: f"{name} IS NULL OR {name} < {double(target)}"
            for name, target in targets.items()
        }
    )


def benchmark_outcomes(
    metrics: DataFrame, profiles: Sequence[Profile], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and ``profile`` benchmark, with the outcome ``passed``, ``failed`` or ``missing``."""
    targets = [
        {"profile": profile.name, "metric": metric, "target_value": target}
        for profile in profiles
        for metric, target in profile.benchmarks.items()
    ]
    values = metrics.unpivot(
        [*by, "profile"],
        sorted({row["metric"] for row in targets}),
        "metric",
        "metric_value",
    )
    targets_df = create_local_dataframe(
        metrics.sparkSession,
        targets,
        "profile string, metric string, target_value double",
    )
    return values.join(F.broadcast(targets_df), ["profile", "metric"]).selectExpr(
        *by,
        "metric",
        "metric_value",
        "target_value",
        """CASE
            WHEN metric_value IS NULL THEN 'missing' WHEN metric_value < target_value THEN 'failed' ELSE 'passed'
        END AS outcome""",
    )


def compare_challenger_to_champion(
    scored: DataFrame, threshold: Threshold, by: Sequence[str] = ()
) -> DataFrame:
    """Compute metric suites for ``score`` and ``champion_score`` as the structs ``challenger`` and ``champion``.

    Both models are evaluated at the challenger's threshold. The struct is null for a model with no valid scores.
    """
    stacked = scored.selectExpr(
        *by,
        "y_true",
        "stack(2, false, score, true, champion_score) AS (is_champion, score)",
    )
    keys = [*by, "is_champion"]
    metrics_struct = f"struct({', '.join(SUITE_METRICS)})"
    return aggregate_by(
        metric_suite(score_curve(stacked, keys), threshold, keys),
        by,
        challenger=f"max(if(is_champion, NULL, {metrics_struct}))",
        champion=f"max(if(is_champion, {metrics_struct}, NULL))",
    )


def comparison_table(comparisons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return both models' values and their delta per metric. ``passed`` is true unless the challenger's F1 is lower."""
    stack_args = ", ".join(
        f"{string(name)}, challenger.{name}, champion.{name}"
        for name in COMPARED_METRICS
    )
    stacked = comparisons.selectExpr(
        *by,
        f"stack({len(COMPARED_METRICS)}, {stack_args}) AS (metric, ours, theirs)",
        "coalesce(challenger.f1_fraud >= champion.f1_fraud, true) AS passed",
    )
    return stacked.selectExpr(
        *by,
        "metric",
        "ours AS challenger",
        "theirs AS champion",
        "ours - theirs AS delta",
        "passed",
    )


def holdout_verdict(metrics: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Add ``failures`` and the ``verdict`` of the benchmark and regression gates to metrics with ``champion_f1``."""
    return extend(
        extend(metrics, failures=benchmark_failures(targets)),
        verdict="""CASE
            WHEN size(failures) > 0 THEN 'benchmark_failed' WHEN f1_fraud < champion_f1 THEN 'regression' ELSE 'passed'
        END""",
    )


def beats_champion(margin: float) -> str:
    """Return SQL that is true if there is no champion or the challenger's absolute F1 gain is at least ``margin``."""
    return f"(champion_f1 IS NULL OR challenger_f1 - champion_f1 >= {double(margin)})"
