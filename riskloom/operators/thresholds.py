"""Decision threshold selection. All candidates are evaluated in a single pass over the score curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import DECISION_METRICS, double
from riskloom.functions.text import string
from riskloom.operators.curves import HAS_VALID_LABEL_AND_SCORE
from riskloom.operators.joins import lookup_join
from riskloom.profiles import ThresholdPolicy

DEFAULT_THRESHOLD = 0.5


def choose_thresholds(
    curve_df: DataFrame,
    policy: ThresholdPolicy | DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Select a ``threshold`` per group and return it with ``rule_used`` and the resulting counts and metrics.

    The first matching rule is used, with ties broken by the lowest score:

    * ``default``: use 0.5 if the group has no positives;
    * ``cost``: minimize the total cost of false negatives and false positives, if the strategy is ``cost``;
    * ``recall``: use the highest score that meets ``min_recall``, unless the strategy is ``max_f1``;
    * ``max_f1``: maximize F1.

    ``policy`` is either a single policy for all groups or a DataFrame with ``group_cols`` and the
    ``ThresholdPolicy`` fields. Every policy row produces a result, even if its group has no scores.
    """
    if isinstance(policy, DataFrame):
        with_policy_df = lookup_join(curve_df, policy, group_cols, spread_by="score")
    else:
        settings = {
            name: double(getattr(policy, name))
            for name in ("min_recall", "cost_fn", "cost_fp")
        }
        with_policy_df = extend(curve_df, **settings)
    point_expr = "struct(score AS threshold, tp, fp, fn)"
    smoothed_f1 = (
        "2 * precision_fraud * recall_fraud / (precision_fraud + recall_fraud + 1e-8D)"
    )
    fallback = double(DEFAULT_THRESHOLD)
    candidates_df = aggregate_by(
        extend(with_policy_df, **DECISION_METRICS),
        group_cols,
        positives="sum(n_pos)",
        default_fp=f"sum(if(score >= {fallback}, n_neg, 0))",
        by_cost=f"min_by({point_expr}, struct(cost_fn * fn + cost_fp * fp, score))",
        by_recall=f"max(if(recall_fraud >= min_recall, {point_expr}, NULL))",
        by_f1=f"min_by({point_expr}, struct(-({smoothed_f1}), score))",
    )
    if isinstance(policy, DataFrame):
        candidates_df = policy.join(candidates_df, list(group_cols), "left")
    else:
        candidates_df = extend(candidates_df, strategy=string(policy.strategy))
    with_rule_df = extend(
        candidates_df,
        rule_used="""CASE
            WHEN coalesce(positives, 0) = 0 THEN 'default'
            WHEN strategy IN ('cost', 'max_f1') THEN strategy
            WHEN by_recall IS NOT NULL THEN 'recall'
            ELSE 'max_f1'
        END""",
    )
    selected_df = extend(
        with_rule_df,
        point=f"""CASE rule_used
            WHEN 'cost' THEN by_cost
            WHEN 'recall' THEN by_recall
            WHEN 'max_f1' THEN by_f1
            ELSE struct({fallback} AS threshold, 0L AS tp, coalesce(default_fp, 0) AS fp, 0L AS fn)
        END""",
    )
    return extend(
        selected_df.select(*group_cols, "rule_used", "point.*"), **DECISION_METRICS
    )


def compute_grid_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Compute smoothed precision, recall and F1 at thresholds 1/steps to (steps - 1)/steps; flag the ``best`` F1."""
    # The product only finds the nearest grid threshold; a direct comparison with that threshold determines the bin.
    nearest_index = f"floor(score * {steps} + 0.5D)"
    binned_df = extend(
        scored_df.filter(HAS_VALID_LABEL_AND_SCORE),
        reached=f"{nearest_index} - int(score < {nearest_index} / {steps}D)",
    )
    counts_df = aggregate_by(
        binned_df,
        [*group_cols, "reached"],
        n_pos="count_if(y_true = 1)",
        n_neg="count_if(y_true = 0)",
    )
    histograms_df = aggregate_by(
        counts_df, group_cols, bins="collect_list(struct(reached, n_pos, n_neg))"
    )
    grid_df = extend(
        histograms_df.selectExpr("*", f"explode(sequence(1, {steps - 1})) AS grid_no"),
        threshold=f"grid_no / {steps}D",
        tp="aggregate(bins, 0L, (total, bin) -> total + if(bin.reached >= grid_no, bin.n_pos, 0))",
        fp="aggregate(bins, 0L, (total, bin) -> total + if(bin.reached >= grid_no, bin.n_neg, 0))",
        fn="aggregate(bins, 0L, (total, bin) -> total + if(bin.reached < grid_no, bin.n_pos, 0))",
    ).drop("bins")
    rates_df = extend(
        grid_df,
        precision_fraud="tp / (tp + fp + 1e-9D)",
        recall_fraud="tp / (tp + fn + 1e-9D)",
    )
    metrics_df = extend(
        rates_df,
        f1_fraud="2 * precision_fraud * recall_fraud / (precision_fraud + recall_fraud + 1e-9D)",
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return extend(
        metrics_df,
        best=f"row_number() OVER ({partition_clause} ORDER BY f1_fraud DESC, grid_no) = 1",
    )
