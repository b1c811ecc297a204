"""DuckDB SQL reference queries for the preprocessing jobs whose results do not depend on random sampling."""

from riskloom.plans.shared_sql import (
    CARD_FEATURES,
    CHAIN_FEATURES,
    LABELLED_TRANSFERS,
    SCORABLE_CARD,
)

_SPLIT_BY_ROW_NUMBER = """CASE
    WHEN row_no > n - 3 * n // 20 THEN 'test' WHEN row_no > n - 2 * (3 * n // 20) THEN 'val' ELSE 'train' END"""

CARDS_SPLIT_BY_TIME = f"""
SELECT *, {_SPLIT_BY_ROW_NUMBER} AS split
FROM (
    SELECT *, row_number() OVER (ORDER BY time_s, txn_id) AS row_no, count(*) OVER () AS n
    FROM (
        SELECT min(txn_id) AS txn_id, {CARD_FEATURES}, y_true
        FROM card_txns WHERE {SCORABLE_CARD} AND y_true IN (0, 1) GROUP BY ALL
    )
)
"""

PREPROCESS_CARDS_TEMPORAL = f"""
WITH cards AS ({CARDS_SPLIT_BY_TIME}),
quartiles AS (
    SELECT quantile_cont(time_s, [0.25, 0.5, 0.75]) AS t, quantile_cont(amount, [0.25, 0.5, 0.75]) AS a
    FROM cards WHERE split = 'train'
)
SELECT txn_id, row_no, split, y_true,
       (time_s - t[2]) / coalesce(nullif(t[3] - t[1], 0), 1) AS time_scaled,
       (amount - a[2]) / coalesce(nullif(a[3] - a[1], 0), 1) AS amount_scaled
FROM (SELECT *, (SELECT t FROM quartiles) AS t, (SELECT a FROM quartiles) AS a FROM cards)
"""

DROP_DUPLICATE_ROWS = f"""
SELECT min(txn_id) AS txn_id, y_true, count(*) AS n_copies FROM card_txns GROUP BY {CARD_FEATURES}, y_true
"""

TEMPORAL_SPLIT_SUMMARY = f"""
WITH transfers AS (
    SELECT *, {_SPLIT_BY_ROW_NUMBER} AS split
    FROM (
        SELECT tx_id, time_step, y_true, row_number() OVER (ORDER BY time_step, tx_id) AS row_no, count(*) OVER () AS n
        FROM ({LABELLED_TRANSFERS})
    )
)
SELECT split, count(tx_id) AS n_rows, count(*) FILTER (y_true = 1) AS n_positives,
       coalesce(avg(y_true), 0) AS positive_rate, min(time_step) AS first_step, max(time_step) AS last_step,
       arg_max(tx_id, row_no) AS last_tx_id
FROM (SELECT unnest(['train', 'val', 'test']) AS split) LEFT JOIN transfers USING (split)
GROUP BY split
"""

STEP_SPLIT_WEIGHTS = f"""
WITH transfers AS (
    SELECT tx_id, time_step, y_true, if(time_step <= 34, 'train', 'test') AS split FROM ({LABELLED_TRANSFERS})
)
SELECT *, CASE WHEN split = 'test' THEN NULL WHEN y_true = 0 THEN 1
               ELSE (SELECT sum(1 - y_true) / sum(y_true) FROM transfers WHERE split = 'train') END AS row_weight
FROM transfers
"""

FIT_ROBUST_SCALER = f"""
SELECT feature, count(x) AS n_values, quantile_cont(x, 0.5) AS center,
       if(quantile_cont(x, 0.75) = quantile_cont(x, 0.25), 1, quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS spread
FROM (
    SELECT feature, if(isfinite(value) AND time_step <= 34, value, NULL) AS x
    FROM chain_features UNPIVOT INCLUDE NULLS (value FOR feature IN ({CHAIN_FEATURES}))
)
GROUP BY feature
"""
