"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from riskloom.profiles import CARD, CHAIN, CREDIT

CARD_FEATURES = ", ".join(CARD.features)
CREDIT_FEATURES = ", ".join(CREDIT.features)
CHAIN_FEATURES = ", ".join(CHAIN.features)
DECLARED_COLUMNS = str(list(CARD.source_columns))

SCORABLE_CARD = (
    " AND ".join(f"isfinite({name})" for name in CARD.features)
    + " AND time_s >= 0 AND amount >= 0"
)

LABELLED_TRANSFERS = """
SELECT f.*, (tx_class = '1')::INT AS y_true
FROM chain_features f JOIN chain_classes USING (tx_id) WHERE tx_class <> 'unknown'
"""

USABLE_SCORES = "SELECT * FROM eval_scores WHERE y_true IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1"

PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

# CTEs that parse the source CSV files into `headers` and `data_lines`.
PARSED_FILES_CTES = """
parsed AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM card_csv_lines WHERE trim(line, ' ') <> ''
),
headers AS (
    SELECT file_name, coalesce(fields, []) AS header
    FROM (SELECT DISTINCT file_name FROM card_csv_lines)
    LEFT JOIN (FROM parsed WHERE line_no = 1) USING (file_name)
),
data_lines AS (SELECT * FROM parsed JOIN headers USING (file_name) WHERE line_no <> 1)
"""


def number(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or returns null if invalid."""
    is_decimal = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"if({is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)), TRY_CAST({expr} AS DOUBLE), NULL)"


def is_non_finite_text(expr: str) -> str:
    """Build a predicate that checks whether a string represents NaN or infinity."""
    return f"regexp_full_match(lower({expr}), ' *[+-]?(nan|inf|infinity) *')"


def to_utc(timestamp: str) -> str:
    """Build an expression that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def score_curve_sql(scores_query: str, group_by: str) -> str:
    """Build a query for each group's confusion matrix counts, using every distinct score as a threshold."""
    return f"""
    SELECT {group_by}, score, pos, neg, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           (sum(pos) OVER whole - sum(pos) OVER down)::BIGINT AS fn,
           (sum(neg) OVER whole - sum(neg) OVER down)::BIGINT AS tn
    FROM (SELECT {group_by}, score, sum(y_true) AS pos, sum(1 - y_true) AS neg FROM ({scores_query}) GROUP BY ALL)
    WINDOW down AS (PARTITION BY {group_by} ORDER BY score DESC), whole AS (PARTITION BY {group_by})
    """


def metrics_sql(scores_query: str, group_by: str) -> str:
    """Build a query for per-group classification metrics from rows with a label, score and threshold."""
    return f"""
    SELECT *, {PRECISION} AS precision_fraud, {RECALL} AS recall_fraud, {F1} AS f1_fraud
    FROM (
        SELECT {group_by}, threshold,
               sum(pos * (tn + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
               sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) AS avg_precision,
               sum(if(score >= threshold, pos, 0))::BIGINT AS tp, sum(if(score >= threshold, neg, 0))::BIGINT AS fp,
               sum(if(score < threshold, pos, 0))::BIGINT AS fn, sum(if(score < threshold, neg, 0))::BIGINT AS tn
        FROM ({score_curve_sql(scores_query, f"{group_by}, threshold")}) GROUP BY ALL
    )
    """


def bundle_scores_sql(txns_query: str, key_columns: str) -> str:
    """Build a query that scores each transaction with each saved bundle, traversing the trees level by level."""
    feature_exprs = ", ".join(
        [
            "(time_s - time_center) / time_scale",
            "(amount - amount_center) / amount_scale",
            *CARD.features[2:],
        ]
    )
    traversal_query = f"""
    SELECT {key_columns}, bundle_name, model_version, threshold, base_margin, [{feature_exprs}] AS x, tree, 1 AS node
    FROM ({txns_query}), (SELECT * EXCLUDE (trees), unnest(trees) AS tree FROM model_bundles)
    """
    feature_value = f"x[list_position({list(CARD.features)}, tree.features[node])]"
    for _ in range(4):
        traversal_query = f"SELECT * REPLACE (2 * node + if({feature_value} < tree.cuts[node], 0, 1) AS node) FROM ({traversal_query})"
    return f"""
    SELECT {key_columns}, bundle_name, model_version, threshold,
           1 / (1 + exp(-any_value(base_margin) - sum(tree.leaves[node - 15]))) AS probability
    FROM ({traversal_query}) GROUP BY ALL
    """
