"""DuckDB SQL equivalents of the threshold tuning and calibration reliability jobs."""

from riskloom.plans.shared_sql import (
    PRECISION,
    RECALL,
    USABLE_SCORES,
    score_curve_sql,
    metrics_sql,
)

_VAL_SCORES = f"{USABLE_SCORES} AND split = 'val'"
_CANDIDATES = f"SELECT *, {PRECISION} AS p, {RECALL} AS r FROM ({score_curve_sql(_VAL_SCORES, 'run_id')}) WHERE tp + fn > 0"
_BEST_F1 = "first(score ORDER BY 2 * p * r / (p + r + 1e-8) DESC, score)"


def _metrics_at_threshold_sql(threshold_expr: str) -> str:
    scores_query = f"""
    SELECT run_id, y_true, score, coalesce(chosen, 0.5) AS threshold
    FROM ({_VAL_SCORES}) LEFT JOIN (SELECT run_id, {threshold_expr} AS chosen FROM ({_CANDIDATES}) GROUP BY ALL) USING (run_id)
    """
    return metrics_sql(scores_query, "run_id")


THRESHOLD_RECALL_FLOOR = f"""
SELECT run_id, threshold, tp, fp, fn, precision_fraud, recall_fraud
FROM ({_metrics_at_threshold_sql("max(score) FILTER (r >= 0.85)")})
"""

THRESHOLD_MAX_F1 = f"SELECT run_id, threshold, precision_fraud, recall_fraud, f1_fraud FROM ({_metrics_at_threshold_sql(_BEST_F1)})"

THRESHOLD_MIN_COST = f"""
SELECT run_id, threshold, fn, fp, (10 * fn + fp)::DOUBLE AS total_cost
FROM ({_metrics_at_threshold_sql("first(score ORDER BY 10 * fn + fp, score)")})
"""

CHOOSE_THRESHOLD = f"""
WITH options AS (
    SELECT run_id, threshold_strategy, first(score ORDER BY cost_fn * fn + cost_fp * fp, score) AS by_cost,
           max(score) FILTER (r >= min_recall) AS by_recall, {_BEST_F1} AS by_f1
    FROM model_runs LEFT JOIN ({_CANDIDATES}) USING (run_id) GROUP BY ALL
),
chosen AS (
    SELECT run_id,
           CASE WHEN by_f1 IS NULL THEN 'default' WHEN threshold_strategy = 'cost' THEN 'cost'
                WHEN by_recall IS NOT NULL THEN 'recall' ELSE 'max_f1' END AS rule_used,
           if(rule_used = 'cost', by_cost, coalesce(by_recall, by_f1, 0.5)) AS threshold
    FROM options
)
SELECT run_id, rule_used, threshold, count(*) FILTER (y_true = 1 AND score >= threshold) AS tp,
       count(*) FILTER (y_true = 0 AND score >= threshold) AS fp,
       count(*) FILTER (y_true = 1 AND score < threshold) AS fn
FROM chosen LEFT JOIN ({USABLE_SCORES} AND split = 'test') USING (run_id) GROUP BY ALL
"""

THRESHOLD_GRID = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1_fraud DESC, grid_no) = 1 AS best
FROM (
    SELECT run_id, grid_no, threshold, count(*) FILTER (y_true = 1 AND score >= threshold) AS tp,
           count(*) FILTER (y_true = 0 AND score >= threshold) AS fp,
           count(*) FILTER (y_true = 1 AND score < threshold) AS fn,
           tp / (tp + fp + 1e-9) AS precision_fraud, tp / (tp + fn + 1e-9) AS recall_fraud,
           2 * precision_fraud * recall_fraud / (precision_fraud + recall_fraud + 1e-9) AS f1_fraud
    FROM (SELECT *, unnest(range(1, 100))::INT AS grid_no, grid_no / 100 AS threshold FROM ({_VAL_SCORES}))
    GROUP BY run_id, grid_no, threshold
)
"""

CALIBRATION_RELIABILITY = f"""
SELECT run_id, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positives,
       avg(score) AS mean_score, avg(y_true) AS observed_rate, avg((score - y_true) ** 2) AS brier
FROM ({USABLE_SCORES} AND split = 'test') GROUP BY ALL
"""
