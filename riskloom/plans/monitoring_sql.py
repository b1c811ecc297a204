"""DuckDB SQL reference queries for the drift jobs."""

from riskloom.plans.shared_sql import CARD_FEATURES, number, to_utc
from riskloom.profiles import CARD, CREDIT

_PAYMENTS = f"SELECT *, {to_utc('txn_ts')}::DATE AS day, day < DATE '2024-01-29' AS early FROM card_txns"
_CARD_VALUES = f"""
SELECT day, early, feature, value
FROM ({_PAYMENTS}) UNPIVOT (value FOR feature IN ({CARD_FEATURES})) WHERE isfinite(value)
"""
_CARD_FEATURE_NAMES = f"SELECT unnest({list(CARD.features)}) AS feature"


def _cdf_distances_sql(values_sql: str, group_by: str) -> str:
    """Build a query for the sample sizes, KS statistic and Wasserstein distance of each group."""
    return f"""
    SELECT {group_by}, count(*) FILTER (early) AS n, count(*) FILTER (NOT early) AS m, max(gap) AS d,
           sum(gap * coalesce(following - value, 0)) AS distance,
           if(m > 0, stddev_pop(value) FILTER (early), NULL) AS reference_std,
           distance / greatest(reference_std, 0.001) AS normalized_distance
    FROM (
        SELECT *, lead(value) OVER up AS following,
               abs(sum(early::INT) OVER up / nullif(sum(early::INT) OVER whole, 0)
                   - sum((NOT early)::INT) OVER up / nullif(sum((NOT early)::INT) OVER whole, 0)) AS gap
        FROM ({values_sql}) WINDOW up AS (PARTITION BY {group_by} ORDER BY value), whole AS (PARTITION BY {group_by})
    )
    GROUP BY {group_by}
    """


_CARD_TESTS = f"""
SELECT *, coalesce(n, 0) AS n_reference, coalesce(m, 0) AS n_current,
       CASE WHEN d = 0 THEN 1 WHEN d > 0 THEN greatest(1e-6, 2 * list_sum(list_transform(
           range(1, 2000), lambda k: (-1) ** (k - 1) * exp(-2 * k * k * d * d * n * m / (n + m))))) END AS p_value
FROM ({_CARD_FEATURE_NAMES}) LEFT JOIN ({_cdf_distances_sql(_CARD_VALUES, "feature")}) USING (feature)
"""

DRIFT_KS = f"""
SELECT feature, n_reference, n_current, d AS ks_statistic, p_value, coalesce(p_value < 0.05, false) AS drifted
FROM ({_CARD_TESTS})
"""

DRIFT_WASSERSTEIN = f"""
SELECT feature, n_reference, n_current, distance, reference_std, normalized_distance,
       coalesce(normalized_distance >= 0.1, false) AS drifted
FROM ({_CARD_TESTS})
"""

MONITOR_DRIFT = f"""
SELECT (SELECT count(*) FROM ({_PAYMENTS}) WHERE early) AS n_reference,
       (SELECT count(*) FROM ({_PAYMENTS}) WHERE NOT early) AS n_current,
       count(*) / 30 AS drift_share, coalesce(list(feature ORDER BY feature), []) AS drifted_columns,
       count(*) >= 15 AS dataset_drift, if(count(*) > 9, 'retrain', 'no_action') AS decision
FROM ({_CARD_TESTS}) WHERE if(n > 1000, normalized_distance >= 0.1, p_value < 0.05)
"""

WEEKLY_DRIFT_DECISIONS = f"""
WITH weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS n_current
    FROM ({_PAYMENTS}) WHERE NOT early GROUP BY ALL
),
compared AS (SELECT * FROM weeks JOIN ({_CARD_VALUES}) ON early OR date_trunc('week', day) = week_start),
drifted AS (FROM ({_cdf_distances_sql("FROM compared", "week_start, feature")}) WHERE normalized_distance >= 0.1)
SELECT week_start, n_current, count(feature) / 30 AS drift_share,
       coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS drifted_columns,
       if(count(feature) > 9, 'retrain', 'no_action') AS decision
FROM weeks LEFT JOIN drifted USING (week_start) GROUP BY ALL
"""


def psi_sql(period: str) -> str:
    """Build a population stability index query per feature and current ``period``, where both samples are non-empty."""
    return f"""
    WITH card_values AS ({_CARD_VALUES}),
    deciles AS (
        SELECT feature, list_distinct(list_transform(range(1, 10), lambda k: v[ceil(k * len(v) / 10)::BIGINT])) AS edges
        FROM (SELECT feature, list(value ORDER BY value) AS v FROM card_values WHERE early GROUP BY ALL)
    ),
    binned AS (
        SELECT early, if(early, NULL, {period}) AS period, feature, len(edges) + 1 AS n_bins, count(*) AS n,
               histogram(len(list_filter(edges, lambda edge: edge < value))) AS sizes
        FROM card_values JOIN deciles USING (feature) GROUP BY ALL
    ),
    shares AS (
        SELECT *, greatest(coalesce(sizes[bin_no], 0) / n, 0.0001) AS part
        FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM binned)
    )
    SELECT c.period, feature, c.n AS n_current, c.n_bins::INT AS n_bins,
           sum((c.part - r.part) * ln(c.part / r.part)) AS psi
    FROM shares r JOIN shares c USING (feature, bin_no) WHERE r.early AND NOT c.early GROUP BY ALL
    """


DRIFT_PSI = f"""
SELECT feature, n_reference, t.n_current, n_bins, psi
FROM ({_CARD_TESTS}) t LEFT JOIN ({psi_sql("0")}) USING (feature)
"""

DRIFT_JENSEN_SHANNON = f"""
WITH categories AS (
    SELECT feature, {number("cell")} AS code, count(*) FILTER (loaded_on < DATE '2024-01-29') AS r, count(*) - r AS c
    FROM credit_accounts UNPIVOT (cell FOR feature IN ({", ".join(CREDIT.coded)}))
    WHERE code IS NOT NULL GROUP BY feature, code
),
shares AS (
    SELECT *, r / nullif(sum(r) OVER whole, 0) AS p, c / nullif(sum(c) OVER whole, 0) AS q
    FROM categories WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(r), 0)::BIGINT AS n_reference, coalesce(sum(c), 0)::BIGINT AS n_current,
       count(code) AS n_categories,
       sqrt(sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2) AS js_distance,
       coalesce(js_distance >= 0.1, false) AS drifted
FROM (SELECT unnest({list(CREDIT.coded)}) AS feature) LEFT JOIN shares USING (feature) GROUP BY feature
"""
