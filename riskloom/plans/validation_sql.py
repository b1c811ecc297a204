"""DuckDB SQL equivalents of the validation jobs."""

from riskloom.plans.shared_sql import (
    CARD_FEATURES,
    CHAIN_FEATURES,
    CREDIT_FEATURES,
    DECLARED_COLUMNS,
    PARSED_FILES_CTES,
    LABELLED_TRANSFERS,
    number,
    is_non_finite_text,
)
from riskloom.profiles import CARD

CHECK_FILE_HEADERS = f"""
WITH {PARSED_FILES_CTES}
SELECT file_name,
       list_filter({DECLARED_COLUMNS}, lambda c: NOT list_contains(header, c)) AS missing_columns,
       list_filter(header, lambda c: NOT list_contains({DECLARED_COLUMNS}, c)) AS extra_columns,
       header = {DECLARED_COLUMNS} AS in_order,
       missing_columns IN ([], ['Class']) AS scorable
FROM headers
"""

VALIDATE_CARD_FILES = f"""
WITH {PARSED_FILES_CTES},
cells AS (
    SELECT file_name, name, fields[list_position(header, name)] AS cell, {number("cell")} AS value
    FROM (SELECT *, unnest({DECLARED_COLUMNS}) AS name FROM data_lines) WHERE list_contains(header, name)
),
sizes AS (
    SELECT file_name, header,
           (SELECT count(*) FROM data_lines d WHERE d.file_name = h.file_name) AS n_rows,
           (SELECT count(*) FROM cells c WHERE c.file_name = h.file_name AND name = 'Class' AND value = 1)
               AS n_positives
    FROM headers h
),
rated AS (SELECT *, coalesce(n_positives / nullif(n_rows, 0), 0) AS positive_rate FROM sizes),
faults AS (
    SELECT file_name, CASE
        WHEN coalesce(trim(cell, ' '), '') = '' THEN 'null_value'
        WHEN {is_non_finite_text("cell")} OR isinf(try_cast(cell AS DOUBLE)) THEN 'non_finite'
        WHEN value IS NULL THEN 'not_numeric'
        WHEN name IN ('Time', 'Amount') AND value < 0 THEN 'negative_value'
        WHEN name = 'Class' AND value NOT IN (0, 1) THEN 'bad_target' END AS fault
    FROM cells
    UNION SELECT file_name, 'missing_column' FROM rated WHERE NOT list_has_all(header, {DECLARED_COLUMNS})
    UNION SELECT file_name, 'extra_column' FROM rated WHERE NOT list_has_all({DECLARED_COLUMNS}, header)
    UNION SELECT file_name, 'implausible_positive_rate' FROM rated WHERE positive_rate <= 0.005 OR positive_rate >= 0.1
)
SELECT file_name, count(fault) = 0 AS passed, n_rows, n_positives, positive_rate,
       coalesce(list(fault ORDER BY fault) FILTER (fault IS NOT NULL), []) AS errors
FROM rated LEFT JOIN faults USING (file_name) GROUP BY ALL
"""

COLUMN_CHECK_COUNTS = f"""
SELECT column_name, count(value) AS n_numbers,
       count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS n_null,
       count(*) FILTER ({is_non_finite_text("cell")}) AS n_non_finite,
       count(*) - n_numbers - n_null - n_non_finite AS n_not_numeric,
       count(*) FILTER (value < 0) AS n_negative,
       if(column_name = 'y', count(*) FILTER (value NOT IN (0, 1)), NULL) AS n_not_binary
FROM (
    SELECT *, {number("cell")} AS value
    FROM credit_accounts UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({CREDIT_FEATURES}, y))
)
GROUP BY column_name
"""

VALIDATE_PROFILES = f"""
WITH all_rows AS (
    SELECT 'card' AS profile, [{CARD_FEATURES}] AS x, y_true::DOUBLE AS y FROM card_txns
    UNION ALL
    SELECT 'credit', list_transform([{CREDIT_FEATURES}], lambda c: {number("c")}), {number("y")} FROM credit_accounts
    UNION ALL
    SELECT 'chain', [{CHAIN_FEATURES}], y_true FROM ({LABELLED_TRANSFERS})
),
bounds(profile, min_rows, low, high) AS (
    VALUES ('card', 200000, 0.0005, 0.05), ('credit', 25000, 0.05, 0.5), ('chain', 40000, 0.05, 0.20)
),
totals AS (
    SELECT profile, count(x) AS n_rows, count(*) FILTER (y = 1) AS n_positives,
           coalesce(n_positives / nullif(n_rows, 0), 0) AS positive_rate,
           [if(bool_or(len(list_filter(x, lambda v: isfinite(v))) < len(x)), 'bad_feature', NULL),
            if(count(*) FILTER (y IN (0, 1)) < n_rows, 'bad_target', NULL),
            if(positive_rate > low AND positive_rate < high, NULL, 'implausible_positive_rate'),
            if(profile = 'card' AND bool_or(isfinite(x[1]) AND x[1] < 0 OR isfinite(x[2]) AND x[2] < 0),
               'negative_value', NULL),
            if(n_rows < min_rows, 'too_few_rows', NULL)] AS checks
    FROM bounds LEFT JOIN all_rows USING (profile) GROUP BY profile, min_rows, low, high
)
SELECT profile, list_count(checks) = 0 AS passed, n_rows, n_positives, positive_rate,
       list_filter(checks, lambda e: e IS NOT NULL) AS errors
FROM totals
"""

_FEATURE_ERRORS = ", ".join(
    f"""CASE WHEN {name} IS NULL THEN '{name}:null_value' WHEN NOT isfinite({name}) THEN '{name}:non_finite'
             WHEN {name} < 0 AND {name in CARD.non_negative} THEN '{name}:negative_value' END"""
    for name in CARD.features
)

QUARANTINE_CARD_ROWS = f"""
SELECT txn_id, list_filter(
    [{_FEATURE_ERRORS},
     CASE WHEN y_true IS NULL THEN 'y_true:null_value' WHEN y_true NOT IN (0, 1) THEN 'y_true:bad_target' END],
    lambda reason: reason IS NOT NULL) AS reasons
FROM card_txns WHERE len(reasons) > 0
"""
