"""Delayed ground truth: labels arrive weeks after a prediction, out of order, and may be corrected."""

from pyspark.sql import DataFrame

from riskloom.functions.calendar import SECOND_MICROS, utc_week
from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import DECISION_METRICS, double
from riskloom.operators.audit import IS_PROBABILITY
from riskloom.operators.curves import score_curve
from riskloom.operators.metrics import OUTCOME_COUNTS, ranking_metrics
from riskloom.sources.storage import materialize

MATCH_WINDOW_HOURS = 720
HAS_LABEL = "y_true IN (0, 1)"
PREDICTION_KEY = ("request_id", "logged_at", "model_version", "is_fraud")
LABEL_KEY = ("request_id", "labelled_at", "event_id", "y_true")


def to_label_store_rows(events: DataFrame) -> DataFrame:
    """Convert valid label events to the label store schema, treating each as the only event for its request."""
    return extend(
        events.filter(HAS_LABEL), first_labelled_at="labelled_at", corrected="false"
    )


def current_labels(store_rows: DataFrame) -> DataFrame:
    """Return each request's latest label, when it was first labelled, and whether the label ever changed.

    The merge is idempotent and order-independent, so applying it incrementally to its own output gives the same
    result as applying it to all events, even with duplicates.
    """
    merged = aggregate_by(
        store_rows,
        ["request_id"],
        latest="max(struct(labelled_at, event_id, y_true, channel))",
        first_labelled_at="min(first_labelled_at)",
        corrected="any(corrected) OR min(y_true) != max(y_true)",
    )
    latest_fields = (
        f"latest.{name}" for name in ("event_id", "labelled_at", "y_true", "channel")
    )
    return merged.selectExpr(
        "request_id", *latest_fields, "first_labelled_at", "corrected"
    )


def match_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join predictions to their request's labels within the following ``MATCH_WINDOW_HOURS`` (batch or streaming)."""
    within_window = f"labelled_at >= logged_at AND labelled_at <= logged_at + INTERVAL {MATCH_WINDOW_HOURS} HOURS"
    return (
        predictions.join(labels, "request_id")
        .filter(within_window)
        .selectExpr(
            "event_id",
            "logged_at",
            "model_version",
            "is_fraud",
            "request_id",
            "y_true",
            "if(is_fraud, if(y_true = 1, 'tp', 'fp'), if(y_true = 1, 'fn', 'tn')) AS outcome",
            f"(unix_micros(labelled_at) - unix_micros(logged_at)) div {SECOND_MICROS} AS delay_seconds",
        )
    )


def weekly_outcomes(
    predictions: DataFrame, labels: DataFrame, min_recall: float
) -> DataFrame:
    """Compute weekly metrics for each request's first prediction against ``current_labels`` output.

    Unlabelled predictions are not treated as legitimate.
    """
    first_predictions = aggregate_by(
        predictions.filter(IS_PROBABILITY),
        ["request_id"],
        record="min(struct(logged_at, fraud_probability, is_fraud))",
    )
    joined = materialize(
        first_predictions.join(labels, "request_id", "left").selectExpr(
            f"{utc_week('record.logged_at')} AS week_start",
            "record.fraud_probability AS score",
            "record.is_fraud AS flagged",
            "y_true",
        )
    )
    keys = ["week_start"]
    counts = aggregate_by(
        joined,
        keys,
        n_predictions="count(*)",
        n_labelled="count(y_true)",
        **OUTCOME_COUNTS,
    )
    metrics = extend(
        counts.join(ranking_metrics(score_curve(joined, keys), keys), keys, "left"),
        **DECISION_METRICS,
    )
    return metrics.selectExpr(
        *keys,
        "n_predictions",
        "n_labelled",
        "tp + fn AS support_fraud",
        *DECISION_METRICS,
        "roc_auc",
        "avg_precision",
        f"tp + fn > 0 AND recall_fraud < {double(min_recall)} AS recall_alert",
    )
