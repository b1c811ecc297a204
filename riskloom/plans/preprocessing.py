"""Preprocess raw rows into training data: deduplicate, split, scale and sample."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.text import string
from riskloom.jobs import job
from riskloom.operators import sampling, splitting
from riskloom.operators.balance import with_row_weights
from riskloom.operators.duplicates import (
    DEDUP_COUNTS,
    deduplicate,
    deduplication_report,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import RunningAggregate, running
from riskloom.operators.scaling import Scaler, estimate_scaler_table, fit_scaler_table
from riskloom.operators.validation import is_valid, select_features
from riskloom.plans.validation import quarantine
from riskloom.profiles import CARD, CHAIN, CREDIT, LABEL, Profile
from riskloom.session import run_concurrently
from riskloom.sources.datasets import (
    LAST_TRAIN_STEP,
    read_canonical_rows,
    read_labelled_transfers,
)
from riskloom.sources.storage import (
    Location,
    resolve_output_dir,
    materialize,
    materialize_as_parquet,
)
from riskloom.sources.tables import read_table

_CLEAN_COUNTS = {**DEDUP_COUNTS, "n_positives": f"count_if({LABEL} = 1)"}
_SPLIT_COUNTS = {
    name: sql
    for split in splitting.SPLITS
    for name, sql in (
        (f"n_{split}", f"count_if(split = '{split}')"),
        (f"n_{split}_positives", f"count_if(split = '{split}' AND {LABEL} = 1)"),
        (
            f"{split}_positive_rate",
            f"coalesce(avg(if(split = '{split}', {LABEL}, NULL)), 0)",
        ),
    )
}


@dataclass(frozen=True)
class PreparedData:
    """Unscaled rows with ``split`` and ``in_reference`` columns, and a scaler fitted on the train split only."""

    rows: DataFrame
    scaler: Scaler

    @property
    def scaled(self) -> DataFrame:
        """The rows with the fitted scaler applied."""
        return self.scaler.apply(self.rows)


def clean_rows(
    df: DataFrame, profile: Profile, out: Location | None = None
) -> DataFrame:
    """Return valid, deduplicated canonical rows with ``n_copies``, materialized in ``out`` or the shared directory."""
    deduplicated = _filter_and_deduplicate(df, profile)
    return (
        (out / "clean_rows").write_table(deduplicated)
        if out
        else materialize_as_parquet(deduplicated)
    )


def _filter_and_deduplicate(df: DataFrame, profile: Profile) -> DataFrame:
    valid_df = extend(df.filter(is_valid(profile)), **{LABEL: f"int({LABEL})"})
    return deduplicate(valid_df, profile.columns, profile.id_column)


def split_and_fit_scaler(
    clean_df: DataFrame, profile: Profile, counts: tuple[int, int] | None = None
) -> PreparedData:
    """Split clean rows and fit the scaler on the train split."""
    splits = splitting.split_rows(clean_df.drop("n_copies"), profile, counts)
    return PreparedData(
        splits, Scaler.fit(splits.filter("split = 'train'"), profile.scaled)
    )


def preprocess(df: DataFrame, profile: Profile, out: Location) -> PreparedData:
    """Preprocess canonical rows and write the scaled splits, drift reference, scaler, and duplicate and split reports.

    All counts are collected during the table writes.
    """
    clean_df, counts = (out / "clean_rows").write_counted(
        _filter_and_deduplicate(df, profile), **_CLEAN_COUNTS
    )
    (out / "duplicates_report.json").write_document(counts)
    prepared = split_and_fit_scaler(
        clean_df, profile, (counts["n_kept"], counts["n_positives"])
    )
    prepared.scaler.save(out)
    scaled = prepared.scaled
    (_, split_stats), _ = run_concurrently(
        out.spark,
        lambda: (out / "splits").write_counted(
            scaled.drop("in_reference"), ["split"], **_SPLIT_COUNTS
        ),
        lambda: (out / "reference").write_table(
            scaled.filter("in_reference").drop("split", "in_reference")
        ),
    )
    (out / "split_report.json").write_document(split_stats)
    return prepared


def read_splits(out: Location, profile: Profile, id_type: str = "bigint") -> DataFrame:
    """Read the splits written by ``preprocess``. Filtering on ``split`` prunes the other partitions."""
    feature_ddl = "".join(f"{name} double, " for name in profile.features)
    return (out / "splits").read_table(
        f"{profile.id_column} {id_type}, {feature_ddl}{LABEL} int, split string"
    )


def _quarantine_and_preprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None, profile: Profile
) -> PreparedData:
    out = resolve_output_dir(spark, out_dir)
    df = read_canonical_rows(spark, data_dir, profile)
    return run_concurrently(
        spark,
        lambda: preprocess(df, profile, out),
        lambda: quarantine(df, profile, out),
    )[0]


def scaled_time_and_amount(scaler: Scaler) -> list[str]:
    """Return select expressions for the scaled card time and amount columns."""
    return [
        f"{scaler.scaled('time_s')} AS time_scaled",
        f"{scaler.scaled('amount')} AS amount_scaled",
    ]


@job()
def preprocess_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
) -> DataFrame:
    """Deduplicate card payments, apply a stratified split, scale by train statistics and sample the drift reference."""
    prepared = _quarantine_and_preprocess(spark, data_dir, out_dir, profile)
    return prepared.rows.selectExpr(
        "txn_id",
        LABEL,
        "split",
        "in_reference",
        *scaled_time_and_amount(prepared.scaler),
    )


@job()
def preprocess_cards_temporal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
) -> DataFrame:
    """Preprocess card payments with a temporal split for out-of-time evaluation."""
    prepared = _quarantine_and_preprocess(
        spark, data_dir, out_dir, profile.changed(split={"strategy": "temporal"})
    )
    projected = prepared.rows.select("txn_id", "split", LABEL, "time_s", "amount")
    numbered = running(
        projected, [], ["time_s", "txn_id"], row_no=RunningAggregate("1")
    )
    return numbered.selectExpr(
        "txn_id", "row_no", "split", LABEL, *scaled_time_and_amount(prepared.scaler)
    )


@job()
def preprocess_credit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CREDIT,
) -> DataFrame:
    """Preprocess credit accounts, scaling every feature. With no time column, the split falls back to stratified."""
    profile = profile.changed(split={"strategy": "temporal"})
    strategy_expr = f"{string(splitting.resolve_split_strategy(profile))} AS strategy"
    scaled = _quarantine_and_preprocess(spark, data_dir, out_dir, profile).scaled
    return scaled.selectExpr(
        profile.id_column, LABEL, strategy_expr, "split", *profile.features
    )


@job()
def drop_duplicate_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate card payments on features and label, keeping the lowest ID, and report the number removed."""
    out = resolve_output_dir(spark, out_dir)
    payments = read_table(spark, data_dir, "card_txns")
    deduplicated = (out / "deduplicated").write_table(
        deduplicate(payments, CARD.columns, CARD.id_column)
    )
    (out / "duplicates_report").write_json(deduplication_report(deduplicated))
    return deduplicated.select(CARD.id_column, LABEL, "n_copies")


@job()
def stable_random_split(
    spark: SparkSession, data_dir: str, profile: Profile = CARD
) -> DataFrame:
    """Split labelled rows by hash so that assignments stay stable as the table grows."""
    labelled = read_canonical_rows(spark, data_dir, profile).filter(
        f"{LABEL} IN (0, 1)"
    )
    return splitting.hash_split(labelled, profile).selectExpr(
        profile.id_column, f"int({LABEL}) AS {LABEL}", "split"
    )


@job()
def temporal_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, positive rate and time range of each temporal split of the ledger transfers."""
    transfers = materialize(
        read_labelled_transfers(spark, data_dir).select("tx_id", "time_step", LABEL)
    )
    return splitting.summarize_splits(
        splitting.temporal_split(transfers, "time_step", "tx_id", CHAIN.split),
        first_step="min(time_step)",
        last_step="max(time_step)",
        last_tx_id="max(struct(time_step, tx_id)).tx_id",
    )


@job()
def step_split_weights(
    spark: SparkSession, data_dir: str, last_train_step: int = LAST_TRAIN_STEP
) -> DataFrame:
    """Split labelled transfers at a fixed time step and add row weights that balance the training classes."""
    transfers = read_labelled_transfers(spark, data_dir).select(
        "tx_id", "time_step", LABEL
    )
    return with_row_weights(
        splitting.step_split(transfers, "time_step", last_train_step)
    )


@job()
def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Sample an exact fraction of each transfer class, including the unknown class, as a drift baseline."""
    features = read_table(spark, data_dir, "chain_features")
    classes = materialize(
        read_table(spark, data_dir, "chain_classes").join(
            features, "tx_id", "left_semi"
        )
    )
    flagged = sampling.mark_sample(classes, ["tx_class"], "tx_id", share, seed)
    sample = features.join(flagged.filter("sampled").drop("sampled"), "tx_id")
    (resolve_output_dir(spark, out_dir) / "sample").write_table(sample)
    sample_sizes = aggregate_by(
        classes, ["tx_class"], n_sampled=sampling.sample_size_expr("count(*)", share)
    )
    return lookup_join(flagged, sample_sizes, ["tx_class"], spread_by="tx_id").select(
        "tx_id", "tx_class", "n_sampled", "sampled"
    )


@job()
def sample_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Take a fixed-size random sample of card payments for a drift check or manual inspection."""
    sample = materialize(
        sampling.sample_rows(
            read_table(spark, data_dir, "card_txns"), CARD.id_column, size, seed
        )
    )
    (resolve_output_dir(spark, out_dir) / "current_traffic").write_table(
        select_features(sample, CARD)
    )
    return sample.select("draw_no", "txn_id", "txn_ts", "amount")


@job()
def fit_robust_scaler(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_train_step: int = LAST_TRAIN_STEP,
) -> DataFrame:
    """Fit exact medians and interquartile ranges of the chain features. ``Scaler.from_table`` reloads them."""
    train = read_table(spark, data_dir, "chain_features").filter(
        f"time_step <= {last_train_step}"
    )
    return (resolve_output_dir(spark, out_dir) / "scaler").write_table(
        fit_scaler_table(train, CHAIN.features)
    )


@job()
def fit_robust_scaler_approx(
    spark: SparkSession,
    data_dir: str,
    last_train_step: int = LAST_TRAIN_STEP,
    rank_error: float = 0.001,
) -> DataFrame:
    """Fit the chain feature scaler in a single scan, using approximate quantiles within ``rank_error``."""
    train = read_table(spark, data_dir, "chain_features").filter(
        f"time_step <= {last_train_step}"
    )
    return estimate_scaler_table(train, CHAIN.features, rank_error)
