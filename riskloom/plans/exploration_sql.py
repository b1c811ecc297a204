"""DuckDB SQL reference queries for the exploration jobs."""

from riskloom.plans.shared_sql import LABELLED_TRANSFERS, number

EXPLORE_CARDS = """
SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value, count(*) AS n_rows, count(*) FILTER (y_true = 0) AS n_negatives,
       count(*) FILTER (y_true = 1) AS n_positives, n_negatives / nullif(n_positives, 0) AS imbalance_ratio
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS x
    FROM card_txns UNPIVOT INCLUDE NULLS (value FOR feature IN (time_s, amount))
)
GROUP BY feature
"""

CLASS_BALANCE = f"""
SELECT profile, count(*) FILTER (y = 0) AS n_negatives, count(*) FILTER (y = 1) AS n_positives,
       coalesce(n_positives / nullif(n_negatives + n_positives, 0), 0) AS positive_rate,
       n_negatives / nullif(n_positives, 0) AS imbalance_ratio,
       floor(100 * n_negatives / greatest(n_positives, 1) + 0.5) / 100 AS positive_weight
FROM (
    SELECT 'card' AS profile, y_true::DOUBLE AS y FROM card_txns
    UNION ALL SELECT 'credit', {number("y")} FROM credit_accounts
    UNION ALL SELECT 'chain', y_true FROM ({LABELLED_TRANSFERS})
    UNION ALL SELECT unnest(['card', 'credit', 'chain']), NULL
)
GROUP BY profile
"""

AMOUNT_HISTOGRAM_BY_CLASS = """
WITH grid AS (
    SELECT p, y_true, unnest(range(59))::INT AS bin_no
    FROM (SELECT quantile_cont(amount, 0.99) AS p, unnest([0, 1]) AS y_true FROM card_txns WHERE isfinite(amount))
    WHERE p > 0
),
counts AS (
    SELECT g.y_true, bin_no, p, count(amount) AS n_rows
    FROM grid g LEFT JOIN card_txns t
        ON t.y_true = g.y_true AND amount BETWEEN 0 AND p AND least(floor(59 * amount / p), 58) = bin_no
    GROUP BY ALL
)
SELECT y_true, bin_no, bin_no * p / 59 AS bin_low, (bin_no + 1) * p / 59 AS bin_high, n_rows,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY y_true) * p / 59, 0) AS density
FROM counts
"""
