"""The score curve underlying all ranking metrics and threshold rules, and the derived PR and ROC curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import DECISION_METRICS, double
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import RunningAggregate, running

HAS_VALID_LABEL_AND_SCORE = "y_true IN (0, 1) AND score >= 0 AND score <= 1"

Threshold = float | DataFrame


def with_threshold(df: DataFrame, threshold: Threshold) -> DataFrame:
    """Add ``threshold`` from a constant or a per-group lookup table. Groups missing from the table are dropped."""
    if isinstance(threshold, DataFrame):
        return lookup_join(
            df,
            threshold,
            [key for key in threshold.columns if key != "threshold"],
            spread_by="score",
        )
    return extend(df, threshold=double(threshold))


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positives (``n_pos``) and negatives (``n_neg``) per distinct score, ignoring invalid labels and scores."""
    return aggregate_by(
        scored.filter(HAS_VALID_LABEL_AND_SCORE),
        [*by, "score"],
        n_pos="count_if(y_true = 1)",
        n_neg="count_if(y_true = 0)",
    )


def score_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the score curve from rows with ``y_true`` and ``score``; see ``curve_from_counts``."""
    return curve_from_counts(score_counts(scored, by), by)


def curve_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts using each distinct score as an inclusive threshold.

    Adds ``tp``, ``fp`` and ``fn``, the group's ``positives`` and ``negatives``, and ``point_no``, which is 1 at
    the highest score.
    """
    curve = running(
        counts,
        by,
        ["score"],
        tp=RunningAggregate("n_pos", "onward"),
        fp=RunningAggregate("n_neg", "onward"),
        point_no=RunningAggregate("1", "onward"),
        positives=RunningAggregate("n_pos", "group"),
        negatives=RunningAggregate("n_neg", "group"),
    )
    return extend(curve, fn="positives - tp")


def pr_points(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision and recall at each distinct score."""
    points = extend(curve, threshold="score", **DECISION_METRICS)
    return points.select(
        *by, "threshold", "tp", "fp", "precision_fraud", "recall_fraud"
    )


def roc_points(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return false and true positive rates from the origin (point 0) to (1, 1), for groups with both classes."""
    point = "struct(point_no, score AS threshold, fp / negatives AS fpr, tp / positives AS tpr)"
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    two_class_curve = curve.filter("positives > 0 AND negatives > 0")
    return two_class_curve.selectExpr(
        *by, f"inline(if(point_no = 1, array({origin}, {point}), array({point})))"
    )


def nearest_point(
    curve: DataFrame, threshold: Threshold, by: Sequence[str] = ()
) -> DataFrame:
    """Return the curve point whose score is closest to the threshold, breaking ties by the lower score."""
    nearest = aggregate_by(
        with_threshold(curve, threshold),
        [*by, "threshold"],
        point="min(struct(abs(score - threshold) AS gap, score AS nearest_score, tp, fp, fn))",
    )
    point = extend(nearest.select(*by, "threshold", "point.*"), **DECISION_METRICS)
    return point.select(
        *by, "threshold", "nearest_score", "precision_fraud", "recall_fraud"
    )
