"""Point-in-time behavioural features for model training."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import utc_date
from riskloom.functions.frames import extend
from riskloom.jobs import job
from riskloom.operators import activity
from riskloom.operators.joins import lookup_join
from riskloom.operators.splitting import temporal_split
from riskloom.plans.preprocessing import clean_rows
from riskloom.profiles import CARD, LABEL
from riskloom.session import run_concurrently, shuffles_sized_for
from riskloom.sources.storage import resolve_output_dir
from riskloom.sources.tables import read_table

CARD_HISTORY = ("n_last_hour", "amount_ratio", "km_from_last")
MERCHANT_HISTORY = {
    "prior_labelled": "merchant_labelled",
    "risk_rate": "merchant_risk_rate",
}


@job()
def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features per payment: last-hour count, amount-to-baseline ratio and distance."""
    return activity.payment_velocity(read_table(spark, data_dir, "card_txns")).drop(
        "as_of"
    )


@job()
def merchant_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's fraud rate as of the start of each day on which it has payments."""
    return activity.merchant_risk(read_table(spark, data_dir, "card_txns"))


@job()
def point_in_time_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join point-in-time card and merchant features to clean labelled payments, with a temporal split.

    Features are computed from all payments and first written to two timestamped feature tables. To prevent leakage,
    the history excludes a payment's own label and any payment with the same or a later timestamp.
    """
    out = resolve_output_dir(spark, out_dir)
    payments = read_table(spark, data_dir, "card_txns")
    join_keys = ["merchant_id", "txn_date"]
    dated_payments = extend(payments, txn_date=utc_date("txn_ts")).select(
        "txn_id", *join_keys, *CARD.columns
    )
    with shuffles_sized_for(spark, payments.count()):
        card_features, merchant_features, clean_df = run_concurrently(
            spark,
            lambda: (out / "card_features").write_table(
                activity.payment_velocity(payments)
            ),
            lambda: (out / "merchant_features").write_table(
                activity.merchant_risk(payments)
            ),
            lambda: clean_rows(dated_payments, CARD, out),
        )
        splits = temporal_split(clean_df, CARD.time_column, CARD.id_column, CARD.split)
        rates = merchant_features.select(
            *join_keys, *MERCHANT_HISTORY
        ).withColumnsRenamed(MERCHANT_HISTORY)
        df = lookup_join(splits, rates, join_keys, spread_by="txn_id", how="left").join(
            card_features, "txn_id", "left"
        )
        history_columns = [*CARD_HISTORY, *MERCHANT_HISTORY.values()]
        training_set = (out / "training_set").write_table(
            df.select("txn_id", *CARD.columns, *history_columns, "split"), ["split"]
        )
    return training_set.select("txn_id", LABEL, "split", *history_columns)
