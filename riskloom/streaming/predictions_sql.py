"""DuckDB SQL equivalents of the prediction streams' final results."""

ALERT_RATES_STREAM = """
SELECT to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, model_version, count(*) AS n_predictions,
       count(*) FILTER (is_fraud) AS n_alerts, avg(is_fraud::INT) AS alert_rate,
       avg(fraud_probability) FILTER (fraud_probability BETWEEN 0 AND 1) AS mean_probability
FROM (SELECT DISTINCT * FROM audit_log) GROUP BY ALL
"""

LABEL_JOIN_STREAM = """
SELECT DISTINCT event_id, logged_at, model_version, is_fraud, request_id, y_true,
       ['tn', 'fn', 'fp', 'tp'][1 + y_true + 2 * is_fraud::INT] AS outcome,
       (epoch_us(labelled_at) - epoch_us(logged_at)) // 1000000 AS delay_seconds
FROM audit_log JOIN label_events USING (request_id)
WHERE y_true IN (0, 1) AND epoch_us(labelled_at) - epoch_us(logged_at) BETWEEN 0 AND 720 * 3600000000
"""
