"""Exact deduplication before splitting, to prevent train/test leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate_by
from riskloom.functions.numbers import ratio_or_zero

# Aggregate expressions over the output of ``deduplicate``.
DEDUP_COUNTS = {
    "n_rows": "coalesce(sum(n_copies), 0)",
    "n_kept": "count(*)",
    "n_removed": "coalesce(sum(n_copies - 1), 0)",
    "removed_share": ratio_or_zero("sum(n_copies - 1)", "sum(n_copies)"),
}


def deduplicate(df: DataFrame, key_columns: Sequence[str], id_column: str) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the row with the lowest id and adding the group size as ``n_copies``.

    Null equals null, NaN equals NaN and -0.0 equals 0.0. Duplicates are partially aggregated before the shuffle,
    so heavily duplicated rows do not cause skew.
    """
    value_columns = [
        name for name in df.columns if name not in {*key_columns, id_column}
    ]
    # Per-column min_by allows hash aggregation for numbers and dates. A struct would require sorting all rows.
    value_aggs = {name: f"min_by({name}, {id_column})" for name in value_columns}
    deduplicated = aggregate_by(
        df,
        key_columns,
        **value_aggs,
        **{id_column: f"min({id_column})"},
        _n_copies="count(*)",
    )
    return deduplicated.selectExpr(*df.columns, "_n_copies AS n_copies")


def deduplication_report(deduplicated: DataFrame) -> DataFrame:
    """Return one row with the input, kept and removed row counts from ``deduplicate``."""
    return aggregate_by(deduplicated, [], **DEDUP_COUNTS)
