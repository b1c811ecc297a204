"""DuckDB SQL equivalents of the payment streams' final results."""

from riskloom.plans.features_sql import ELIGIBLE_PAYMENTS
from riskloom.plans.monitoring_sql import psi_sql

DRIFT_STREAM = (
    f"SELECT period AS txn_date, feature, n_current, psi FROM ({psi_sql('day')})"
)

CARD_VELOCITY_STREAM = f"""
SELECT card_id, max(txn_ts) AS last_ts, max(txn_id) FILTER (age = 0) AS last_txn_id,
       count(*) FILTER (age <= 3600000000) AS n_last_hour,
       avg(amount) FILTER (age <= 720 * 3600000000) AS baseline_amount
FROM (SELECT *, max(t) OVER (PARTITION BY card_id) - t AS age FROM ({ELIGIBLE_PAYMENTS})) GROUP BY card_id
"""
