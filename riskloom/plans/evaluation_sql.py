"""DuckDB reference queries for the evaluation jobs."""

from riskloom.plans.preprocessing_sql import CARDS_SPLIT_BY_TIME
from riskloom.plans.shared_sql import (
    PRECISION,
    RECALL,
    USABLE_SCORES,
    bundle_scores_sql,
    score_curve_sql,
    metrics_sql,
)

_RUN_SCORES = f"SELECT * FROM ({USABLE_SCORES}) JOIN model_runs USING (run_id)"
_TEST_CURVES = score_curve_sql(f"{USABLE_SCORES} AND split = 'test'", "run_id")
_TEST_METRICS = f"""
SELECT run_id, metric, profile, metric_value
FROM ({metrics_sql(f"{_RUN_SCORES} WHERE split = 'test'", "run_id, profile")})
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (roc_auc, avg_precision, f1_fraud, recall_fraud, precision_fraud))
"""

EVALUATE_VALIDATION = f"""
SELECT run_id, roc_auc, avg_precision, f1_fraud, precision_fraud, recall_fraud,
       list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS f1_macro,
       tp + fn AS support_fraud, threshold
FROM ({metrics_sql(f"{_RUN_SCORES} WHERE split = 'val'", "run_id")})
"""

EVALUATE_HOLDOUT = f"""
WITH scored AS (
    SELECT bundle_name, y_true, probability AS score,
           (SELECT threshold FROM model_bundles WHERE bundle_name = 'challenger') AS threshold
    FROM ({bundle_scores_sql(f"{CARDS_SPLIT_BY_TIME} WHERE split = 'test'", "txn_id, y_true")})
),
suites AS ({metrics_sql("FROM scored", "bundle_name")})
SELECT *, CASE WHEN len(failures) > 0 THEN 'benchmark_failed' WHEN f1_fraud < champion_f1 THEN 'regression'
               ELSE 'passed' END AS verdict
FROM (
    SELECT tp + fp + fn + tn AS n_rows, tp + fn AS support_fraud, roc_auc, avg_precision, precision_fraud,
           recall_fraud, f1_fraud, (SELECT f1_fraud FROM suites WHERE bundle_name = 'champion') AS champion_f1,
           list_filter([if(avg_precision >= 0.80, NULL, 'avg_precision'),
                        if(precision_fraud >= 0.60, NULL, 'precision_fraud'),
                        if(recall_fraud >= 0.78, NULL, 'recall_fraud'),
                        if(roc_auc >= 0.96, NULL, 'roc_auc')], lambda name: name IS NOT NULL) AS failures
    FROM suites WHERE bundle_name = 'challenger'
)
"""

COMPARE_RUNS = _TEST_METRICS

PR_CURVE = f"""
SELECT run_id, score AS threshold, tp, fp, {PRECISION} AS precision_fraud, {RECALL} AS recall_fraud
FROM ({_TEST_CURVES})
"""

ROC_CURVE = f"""
WITH points AS (FROM ({_TEST_CURVES}) WHERE tp + fn > 0 AND fp + tn > 0)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS point_no, score AS threshold,
       fp / (fp + tn) AS fpr, tp / (tp + fn) AS tpr
FROM points
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM points
"""

OPERATING_POINT = f"""
SELECT run_id, threshold, score AS nearest_score, {PRECISION} AS precision_fraud, {RECALL} AS recall_fraud
FROM ({_TEST_CURVES}) JOIN model_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY abs(score - threshold), score) = 1
"""

EXACT_RANKING_METRICS = f"""
SELECT run_id, split, tp + fp + fn + tn AS n_rows, tp + fn AS n_positives, roc_auc, avg_precision
FROM ({metrics_sql(f"SELECT *, 0 AS threshold FROM ({USABLE_SCORES})", "run_id, split")})
"""

CONFUSION_MATRIX = f"""
SELECT run_id, split, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred,
       unnest([tn, fp, fn, tp]) AS n_rows,
       coalesce(n_rows / nullif(unnest([tn + fp, tn + fp, fn + tp, fn + tp]), 0), 0) AS row_share
FROM ({metrics_sql(_RUN_SCORES, "run_id, split")})
"""

METRICS_BY_STEP = f"""
SELECT run_id, time_step, tp + fp + fn + tn AS n_rows, tp + fn AS n_positives, recall_fraud, precision_fraud
FROM ({metrics_sql(f"{_RUN_SCORES} WHERE split = 'test' AND time_step IS NOT NULL", "run_id, time_step")})
WHERE tp + fn > 0
"""

BENCHMARK_GATE = f"""
WITH targets AS (
    SELECT run_id, unnest(['roc_auc', 'avg_precision', 'recall_fraud', 'precision_fraud']) AS metric,
           unnest(CASE profile WHEN 'card' THEN [0.96, 0.80, 0.78, 0.60] WHEN 'credit' THEN [0.74, 0.50, 0.55, 0.30]
                               WHEN 'chain' THEN [0.95, 0.90, 0.60, 0.80] END)::DOUBLE AS target_value
    FROM model_runs
)
SELECT run_id, metric, metric_value, target_value,
       if(metric_value IS NULL, 'missing', if(metric_value < target_value, 'failed', 'passed')) AS outcome
FROM targets LEFT JOIN ({_TEST_METRICS}) USING (run_id, metric)
"""

_SHARED_ROWS = f"{_RUN_SCORES} WHERE split = 'test' AND isfinite(champion_score) AND champion_score BETWEEN 0 AND 1"

REGRESSION_GATE = f"""
SELECT run_id, unnest(['f1_fraud', 'precision_fraud', 'recall_fraud', 'roc_auc']) AS metric,
       unnest([a.f1_fraud, a.precision_fraud, a.recall_fraud, a.roc_auc]) AS challenger,
       unnest([b.f1_fraud, b.precision_fraud, b.recall_fraud, b.roc_auc]) AS champion,
       challenger - champion AS delta, a.f1_fraud >= b.f1_fraud AS passed
FROM ({metrics_sql(_SHARED_ROWS, "run_id")}) a
JOIN ({metrics_sql(f"SELECT * REPLACE (champion_score AS score) FROM ({_SHARED_ROWS})", "run_id")}) b USING (run_id)
"""

METRIC_STABILITY = f"""
SELECT profile, metric, count(metric_value) AS n_runs, avg(metric_value) AS mean_value,
       stddev_samp(metric_value) AS std_value, min(metric_value) AS min_value, max(metric_value) AS max_value
FROM ({_TEST_METRICS}) WHERE metric <> 'f1_fraud' GROUP BY ALL
"""
