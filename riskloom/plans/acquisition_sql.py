"""DuckDB reference queries for the acquisition jobs."""

from riskloom.plans.shared_sql import (
    DECLARED_COLUMNS,
    PARSED_FILES_CTES,
    LABELLED_TRANSFERS,
    number,
)
from riskloom.profiles import CREDIT

ACQUIRE_CARD_FILES = f"""
WITH {PARSED_FILES_CTES}
SELECT file_name, list_has_all(h.header, {DECLARED_COLUMNS}) AS canonical, count(line_no) AS n_rows,
       if(canonical, 31, len(h.header))::INT AS n_columns,
       avg({number("fields[list_position(h.header, 'Class')]")}) AS positive_rate, n_rows >= 1000 AS passed
FROM headers h LEFT JOIN data_lines USING (file_name)
GROUP BY file_name, h.header
"""

_CREDIT_CELLS = ", ".join(
    f"""CASE WHEN regexp_full_match(lower({name}), ' *[+]?inf(inity)? *') THEN 'inf'::DOUBLE
             WHEN regexp_full_match(lower({name}), ' *-inf(inity)? *') THEN '-inf'::DOUBLE
             ELSE {number(name)} END AS {name}"""
    for name in CREDIT.features
)

ACQUIRE_CREDIT_ACCOUNTS = f"""
SELECT account_id, {_CREDIT_CELLS}, TRY_CAST(trunc({number("y")}) AS INT) AS y_true FROM credit_accounts
"""

ACQUIRE_CHAIN_TRANSFERS = LABELLED_TRANSFERS
