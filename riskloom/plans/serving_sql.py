"""DuckDB SQL equivalents of the batch scoring jobs."""

from riskloom.plans.shared_sql import SCORABLE_CARD, bundle_scores_sql, to_utc

_SCORES = bundle_scores_sql(
    f"FROM card_txns WHERE {SCORABLE_CARD}", "txn_id, txn_ts, time_s, amount"
)

SCORE_CARD_TABLE = f"""
SELECT txn_id, (time_s - time_center) / time_scale AS time_scaled,
       (amount - amount_center) / amount_scale AS amount_scaled, probability AS fraud_probability,
       probability >= s.threshold AS is_fraud, s.threshold AS threshold_used, s.model_version
FROM ({_SCORES}) s JOIN model_bundles USING (bundle_name) WHERE bundle_name = 'champion'
"""

SHADOW_SCORING = f"""
WITH scores AS (SELECT *, probability >= threshold AS flags FROM ({_SCORES}))
SELECT {to_utc("a.txn_ts")}::DATE AS txn_date, count(*) AS n_rows, count(*) FILTER (a.flags AND b.flags) AS n_both,
       count(*) FILTER (a.flags AND NOT b.flags) AS n_champion_only,
       count(*) FILTER (b.flags AND NOT a.flags) AS n_challenger_only,
       avg((a.flags = b.flags)::INT) AS agreement, avg(abs(a.probability - b.probability)) AS mean_abs_gap
FROM scores a JOIN scores b USING (txn_id)
WHERE a.bundle_name = 'champion' AND b.bundle_name = 'challenger' GROUP BY ALL
"""
