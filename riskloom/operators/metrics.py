"""Classification metrics for imbalanced classes, for any number of groups in one job.

Accuracy is intentionally omitted: with rare positives it rewards a model that flags nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import (
    DECISION_METRICS,
    double,
    log_odds_bin,
    ratio_or_zero,
)
from riskloom.operators.curves import (
    HAS_VALID_LABEL_AND_SCORE,
    Threshold,
    score_curve,
    with_threshold,
)
from riskloom.operators.joins import lookup_join
from riskloom.sources.storage import materialize

SUITE_METRICS = (
    "roc_auc",
    "avg_precision",
    "f1_fraud",
    "precision_fraud",
    "recall_fraud",
    "f1_macro",
    "support_fraud",
    "threshold",
)

# Aggregates over a score curve. Ties count half towards ROC AUC. Average precision is the step-wise sum, which the
# interpolated area of MLlib's evaluator overestimates.
RANKING_METRICS = {
    "roc_auc": "try_divide(sum(n_neg * (tp - n_pos / 2)), double(sum(n_pos)) * sum(n_neg))",
    "avg_precision": "try_divide(sum(n_pos * (tp / (tp + fp))), sum(n_pos))",
}

# Confusion matrix counts over rows with a label (y_true) and a prediction (flagged).
OUTCOME_COUNTS = {
    "tp": "count_if(y_true = 1 AND flagged)",
    "fp": "count_if(y_true = 0 AND flagged)",
    "fn": "count_if(y_true = 1 AND NOT flagged)",
    "tn": "count_if(y_true = 0 AND NOT flagged)",
}

_CURVE_OUTCOMES = {
    "tp": "coalesce(sum(if(flagged, n_pos, 0)), 0)",
    "fp": "coalesce(sum(if(flagged, n_neg, 0)), 0)",
    "fn": "coalesce(sum(if(flagged, 0, n_pos)), 0)",
    "tn": "coalesce(sum(if(flagged, 0, n_neg)), 0)",
}

BINS_PER_LOG_ODDS = 1024


def classify(scored_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Add ``threshold`` and ``flagged`` columns. A score equal to the threshold is flagged."""
    return extend(with_threshold(scored_df, threshold), flagged="score >= threshold")


def decision_metrics(
    scored_df: DataFrame, threshold: Threshold, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 in a single aggregation, without sorting."""
    counts_df = aggregate_by(
        classify(scored_df.filter(HAS_VALID_LABEL_AND_SCORE), threshold),
        by,
        **OUTCOME_COUNTS,
    )
    return extend(
        counts_df, n_rows="tp + fp + fn + tn", n_positives="tp + fn", **DECISION_METRICS
    )


def outcomes_at_threshold(
    curve_df: DataFrame, threshold: Threshold, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts from a score curve."""
    return aggregate_by(classify(curve_df, threshold), by, **_CURVE_OUTCOMES)


def confusion_cells(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the counts into one row per (true, predicted) class pair, with its fraction of the true class."""
    cells_df = outcomes_df.selectExpr(
        *by,
        """stack(4, 0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp)
            AS (y_true, y_pred, n_rows, n_class)""",
    )
    return extend(cells_df, row_share=ratio_or_zero("n_rows", "n_class")).drop(
        "n_class"
    )


def ranking_metrics(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, ROC AUC (null unless both classes occur) and average precision (null without positives)."""
    return aggregate_by(
        curve_df,
        by,
        n_rows="sum(n_pos + n_neg)",
        n_positives="sum(n_pos)",
        **RANKING_METRICS,
    )


def metric_suite(
    curve_df: DataFrame, threshold: Threshold, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``SUITE_METRICS`` per group. Macro F1 averages over the classes present in labels or predictions."""
    totals_df = aggregate_by(
        classify(curve_df, threshold),
        by,
        threshold=(
            "max(threshold)" if isinstance(threshold, DataFrame) else double(threshold)
        ),
        **_CURVE_OUTCOMES,
        **RANKING_METRICS,
    )
    f1_sum = f"{DECISION_METRICS['f1_fraud']} + {ratio_or_zero('2 * tn', '2 * tn + fp + fn')}"
    f1_macro = ratio_or_zero(f1_sum, "sign(tp + fp + fn) + sign(tn + fp + fn)")
    return extend(
        totals_df, f1_macro=f1_macro, support_fraud="tp + fn", **DECISION_METRICS
    ).select(*by, *SUITE_METRICS)


def approximate_ranking_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    auc_error: float = 0.005,
    precision_error: float = 0.01,
) -> DataFrame:
    """Approximate ``ranking_metrics`` within the given absolute errors, using one scan and a bounded number of bins.

    Row order within a score bin is unknown, so the best-case and worst-case orderings bound the true values. Groups
    whose bounds exceed the error tolerance fall back to the exact computation.
    """
    bins_df = aggregate_by(
        extend(
            scored_df.filter(HAS_VALID_LABEL_AND_SCORE),
            cell=log_odds_bin("score", BINS_PER_LOG_ODDS),
        ),
        [*by, "cell"],
        n_pos="count_if(y_true = 1)",
        n_neg="count_if(y_true = 0)",
        tied="min(score) = max(score)",
    )
    desc_window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY cell DESC)"
    bounds_df = extend(
        extend(bins_df, tp=f"sum(n_pos) {desc_window}", fp=f"sum(n_neg) {desc_window}"),
        best="if(tied OR n_pos = 0, tp / (tp + fp), tp / (tp + fp - n_neg))",
        worst="if(tied OR n_pos = 0, tp / (tp + fp), (tp - n_pos + 1) / (tp - n_pos + 1 + fp))",
    )
    estimates_df = materialize(
        aggregate_by(
            bounds_df,
            by,
            n_rows="sum(n_pos + n_neg)",
            n_positives="sum(n_pos)",
            roc_auc=RANKING_METRICS["roc_auc"],
            avg_precision="try_divide(sum(n_pos * (best + worst) / 2), sum(n_pos))",
            close_enough=f"""sum(if(tied, 0D, n_pos / 2 * n_neg)) <= {double(auc_error)} * sum(n_pos) * sum(n_neg)
                AND sum(n_pos * (best - worst) / 2) <= {double(precision_error)} * sum(n_pos)""",
        )
    )
    accepted_df = estimates_df.filter("close_enough").drop("close_enough")
    imprecise_df = estimates_df.filter("NOT close_enough")
    if imprecise_df.isEmpty():
        return accepted_df
    fallback_df = lookup_join(
        scored_df, imprecise_df.select(*by), by, spread_by="score"
    )
    return accepted_df.unionByName(ranking_metrics(score_curve(fallback_df, by), by))


def metric_variability(
    metrics_df: DataFrame, metric_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics for each named metric across the rows of a metrics table, ignoring nulls."""
    return aggregate_by(
        metrics_df.unpivot(list(by), list(metric_names), "metric", "metric_value"),
        [*by, "metric"],
        n_runs="count(metric_value)",
        mean_value="avg(metric_value)",
        std_value="stddev_samp(metric_value)",
        min_value="min(metric_value)",
        max_value="max(metric_value)",
    )
