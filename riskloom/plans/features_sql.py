"""DuckDB SQL reference queries for the feature jobs."""

from riskloom.plans.preprocessing_sql import CARDS_SPLIT_BY_TIME
from riskloom.plans.shared_sql import to_utc

ELIGIBLE_PAYMENTS = """
SELECT txn_id, card_id, txn_ts, epoch_us(txn_ts) AS t, amount,
       if(place.lat BETWEEN -90 AND 90 AND place.lon BETWEEN -180 AND 180, place, NULL) AS here
FROM card_txns WHERE card_id IS NOT NULL AND isfinite(amount) AND amount >= 0
"""

CARD_VELOCITY = f"""
SELECT txn_id, card_id, n_last_hour, baseline_amount, amount / nullif(baseline_amount, 0) AS amount_ratio,
       2 * 6371 * asin(sqrt(sin(radians(here.lat - seen.lat) / 2) ** 2 + cos(radians(here.lat))
           * cos(radians(seen.lat)) * sin(radians(here.lon - seen.lon) / 2) ** 2)) AS km_from_last
FROM (
    SELECT *, count(*) OVER (card RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS n_last_hour,
           avg(amount) OVER (card RANGE BETWEEN 720 * 3600000000 PRECEDING AND 1 PRECEDING) AS baseline_amount,
           max(struct_pack(t, txn_id, lat := here.lat, lon := here.lon)) FILTER (here IS NOT NULL)
               OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM ({ELIGIBLE_PAYMENTS}) WINDOW card AS (PARTITION BY card_id ORDER BY t)
)
"""

MERCHANT_RISK_RATES = f"""
SELECT DISTINCT merchant_id, txn_date, count(*) OVER (PARTITION BY merchant_id, txn_date) AS n_txns,
       count(*) FILTER (y_true IN (0, 1)) OVER earlier AS prior_labelled,
       count(*) FILTER (y_true = 1) OVER earlier AS prior_frauds, prior_frauds / nullif(prior_labelled, 0) AS risk_rate
FROM (SELECT *, {to_utc("txn_ts")}::DATE AS txn_date FROM card_txns WHERE merchant_id IS NOT NULL)
WINDOW earlier AS (
    PARTITION BY merchant_id ORDER BY txn_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

POINT_IN_TIME_TRAINING_SET = f"""
SELECT txn_id, y_true, split, n_last_hour, amount_ratio, km_from_last,
       prior_labelled AS merchant_labelled, risk_rate AS merchant_risk_rate
FROM ({CARDS_SPLIT_BY_TIME})
JOIN (SELECT txn_id, merchant_id, {to_utc("txn_ts")}::DATE AS txn_date FROM card_txns) USING (txn_id)
LEFT JOIN ({CARD_VELOCITY}) USING (txn_id)
LEFT JOIN ({MERCHANT_RISK_RATES}) USING (merchant_id, txn_date)
"""
