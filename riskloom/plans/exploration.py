"""Exploratory analysis of the raw data: row counts, class imbalance and distributions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import union_all
from riskloom.functions.text import string
from riskloom.jobs import job
from riskloom.operators.balance import class_counts
from riskloom.operators.profiling import describe, histogram_by_class
from riskloom.profiles import CARD, PROFILES
from riskloom.session import run_concurrently
from riskloom.sources.datasets import read_canonical_rows
from riskloom.sources.storage import resolve_output_dir
from riskloom.sources.tables import read_table

HEAD_ROWS = 5


@job()
def explore_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize time, amount, row count and class imbalance in the raw card table; write its shape and first rows."""
    out = resolve_output_dir(spark, out_dir)
    payments_df = read_table(spark, data_dir, "card_txns")
    shape_df = class_counts(payments_df).selectExpr(
        "*", f"{len(payments_df.columns)} AS n_columns"
    )
    stats_df, shape_df, _ = run_concurrently(
        spark,
        lambda: describe(payments_df, CARD.scaled),
        lambda: (out / "shape").write_report(shape_df),
        lambda: (out / "head").write_json(
            payments_df.orderBy("txn_id").limit(HEAD_ROWS)
        ),
    )
    counts_col = shape_df.selectExpr(
        "struct(n_rows, n_negatives, n_positives, imbalance_ratio)"
    ).scalar()
    return stats_df.withColumn("sizes", counts_col).select(*stats_df.columns, "sizes.*")


@job()
def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each data set's class imbalance and the positive class weight that offsets it."""
    return union_all(
        class_counts(read_canonical_rows(spark, data_dir, profile.narrowed(())))
        .selectExpr(f"{string(profile.name)} AS profile", "*")
        .drop("n_rows")
        for profile in PROFILES
    )


@job()
def amount_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of fraudulent and legitimate payment amounts up to the 99th percentile."""
    return histogram_by_class(read_table(spark, data_dir, "card_txns"), "amount")
