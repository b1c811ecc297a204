"""DuckDB SQL equivalents of the audit and label jobs."""

from riskloom.plans.shared_sql import F1, PRECISION, RECALL, metrics_sql, to_utc

SERVED_VERSION_AUDIT = """
SELECT model_version, coalesce(stage, 'unregistered') AS stage, count(*) AS n_predictions,
       count(*) FILTER (is_fraud) AS n_alerts, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (
    SELECT *, (
        SELECT stage FROM registry_events e
        WHERE model_name = 'card-main' AND e.model_version::VARCHAR = a.model_version AND changed_at <= logged_at
        ORDER BY changed_at DESC, change_id DESC LIMIT 1) AS stage
    FROM (SELECT DISTINCT * FROM audit_log) a
)
GROUP BY ALL
"""

CANARY_GUARDRAILS = f"""
WITH daily AS (
    SELECT {to_utc("logged_at")}::DATE AS log_date, model_version, count(*) AS n, count(*) FILTER (is_fraud) AS alerts
    FROM (SELECT DISTINCT * FROM audit_log) GROUP BY ALL
),
baselines AS (FROM daily QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY n DESC, model_version) = 1)
SELECT log_date, d.model_version, d.n AS n_predictions, d.n / sum(d.n) OVER (PARTITION BY log_date) AS traffic_share,
       d.alerts / d.n AS alert_rate, b.model_version AS baseline_version,
       alert_rate / nullif(b.alerts / b.n, 0) AS alert_ratio,
       b.alerts > 0 AND d.alerts * b.n > 2 * b.alerts * d.n AS roll_back
FROM daily d JOIN baselines b USING (log_date)
"""

LABEL_STORE_UPSERT = """
SELECT request_id, event_id, labelled_at, y_true, channel, min(labelled_at) OVER request AS first_labelled_at,
       count(DISTINCT y_true) OVER request = 2 AS corrected
FROM label_events WHERE y_true IN (0, 1)
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labelled_at DESC, event_id DESC) = 1
"""

DELAYED_LABEL_METRICS = f"""
WITH judged AS (
    SELECT date_trunc('week', {to_utc("logged_at")})::DATE AS week_start, fraud_probability AS score, is_fraud, y_true
    FROM audit_log LEFT JOIN ({LABEL_STORE_UPSERT}) USING (request_id)
    WHERE isfinite(fraud_probability) AND fraud_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at, fraud_probability, is_fraud) = 1
),
counts AS (
    SELECT week_start, count(*) AS n_predictions, count(y_true) AS n_labelled,
           count(*) FILTER (y_true = 1 AND is_fraud) AS tp, count(*) FILTER (y_true = 0 AND is_fraud) AS fp,
           count(*) FILTER (y_true = 1 AND NOT is_fraud) AS fn
    FROM judged GROUP BY ALL
),
ranking AS (
    SELECT week_start, roc_auc, avg_precision
    FROM ({metrics_sql("SELECT *, 0 AS threshold FROM judged WHERE y_true IS NOT NULL", "week_start")})
)
SELECT week_start, n_predictions, n_labelled, tp + fn AS support_fraud, {PRECISION} AS precision_fraud,
       {RECALL} AS recall_fraud, {F1} AS f1_fraud, roc_auc, avg_precision,
       support_fraud > 0 AND recall_fraud < 0.78 AS recall_alert
FROM counts LEFT JOIN ranking USING (week_start)
"""
