"""Feature drift monitoring, which gives early warning of model degradation before labels arrive."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import utc_midnight, utc_week
from riskloom.functions.frames import (
    extend,
    create_local_dataframe,
    aggregate_by,
    union_all,
)
from riskloom.functions.text import string
from riskloom.jobs import job
from riskloom.operators import binned_drift, drift, sampling
from riskloom.operators.scaling import Scaler
from riskloom.operators.validation import require_columns, cast_to_canonical
from riskloom.plans.preprocessing import clean_rows, split_and_fit_scaler
from riskloom.profiles import CARD, CHAIN, CREDIT, LABEL, PROFILES, Profile
from riskloom.session import run_concurrently
from riskloom.sources.datasets import (
    LAST_TRAIN_STEP,
    read_canonical_rows,
    read_feature_rows,
)
from riskloom.sources.storage import Location, resolve_output_dir, materialize
from riskloom.sources.tables import read_table
from riskloom.sources.upsert import UpsertTable, latest_by

# Start date of the current period; all earlier data is the reference.
CURRENT_FROM = CARD.current_from

DriftFrames = tuple[DataFrame, DataFrame]

_WEEKLY_HISTORY_SCHEMA = """week_start date, n_current bigint, drift_share double, drifted_columns array<string>,
    decision string, inputs bigint, revision int"""


def split_payments_by_period(payments: DataFrame, current_from: str) -> DriftFrames:
    """Split payments into reference and current periods at ``current_from``."""
    start = utc_midnight(current_from)
    return payments.filter(f"txn_ts < {start}"), payments.filter(f"txn_ts >= {start}")


def _read_card_periods(
    spark: SparkSession, data_dir: str, current_from: str
) -> DriftFrames:
    return split_payments_by_period(
        read_table(spark, data_dir, "card_txns"), current_from
    )


def _read_chain_periods(
    spark: SparkSession, data_dir: str, last_train_step: int
) -> DriftFrames:
    transfers = read_table(spark, data_dir, "chain_features")
    return transfers.filter(f"time_step <= {last_train_step}"), transfers.filter(
        f"time_step > {last_train_step}"
    )


def _compare_categorical_credit_features(
    spark: SparkSession, data_dir: str, current_from: str
) -> DataFrame:
    accounts = cast_to_canonical(
        read_table(spark, data_dir, "credit_accounts"),
        CREDIT.narrowed(CREDIT.coded),
        "loaded_on",
    )
    start = f"DATE {string(current_from)}"
    reference = accounts.filter(f"loaded_on < {start}")
    current = accounts.filter(f"loaded_on >= {start}")
    return drift.compare_features(reference, current, CREDIT.coded)


def report_drift(
    frames: DriftFrames,
    profile: Profile,
    out: Location,
    cardinality_threshold: int = drift.FEW_VALUES,
) -> tuple[DataFrame, DataFrame]:
    """Write today's per-feature report and the summary with the retraining decision, and return both."""
    reference, current = frames
    now = datetime.now(UTC)
    report_dir = out / f"drift_{now.date()}"

    def write_feature_report() -> DataFrame:
        statistics = drift.compare_features(reference, current, profile.features)
        return report_dir.write_report(
            drift.run_auto_drift_tests(statistics, cardinality_threshold)
        )

    report, n_reference, n_current = run_concurrently(
        out.spark, write_feature_report, reference.count, current.count
    )
    summary = drift.drift_summary(
        report, len(profile.features), profile.retrain_share
    ).selectExpr(
        f"{n_reference}L AS n_reference",
        f"{n_current}L AS n_current",
        "*",
        f"{string(now.isoformat())} AS checked_at",
        f"{string(report_dir.path)} AS report_path",
    )
    return report, (out / "drift_summary").write_report(summary).drop(
        "checked_at", "report_path"
    )


@job()
def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
    current_from: str | None = None,
) -> DataFrame:
    """Test a profile's current data for drift against all its historical data, and decide whether to retrain.

    Unless the profile has categorical features, every feature is tested as continuous.
    """
    profile = profile.changed(current_from=current_from or profile.current_from)
    frames = read_feature_rows(spark, data_dir, profile, "old"), read_feature_rows(
        spark, data_dir, profile, "current"
    )
    return report_drift(
        frames,
        profile,
        resolve_output_dir(spark, out_dir),
        drift.FEW_VALUES if profile.coded else 0,
    )[1]


def save_reference(df: DataFrame, profile: Profile, artifact_dir: Location) -> None:
    """Build a scaler and scaled drift reference from canonical rows and save them in the training run layout.

    Rows in each class are ordered by the SHA-256 of their ID, so other tools can reproduce the sample. The train
    split is a prefix of that ordering, and the reference is a prefix of the train split.
    """
    split_config = profile.split
    id_column = profile.id_column
    train_fraction = (
        1
        - sampling.exact_share(split_config.test_size)
        - sampling.exact_share(split_config.val_size)
    )
    n_train = f"(n * {train_fraction.numerator} div {train_fraction.denominator})"
    bucket_bounds = f"array({sampling.sample_size_expr(n_train, split_config.reference_share)}, {n_train})"
    hashed = extend(
        clean_rows(df, profile, artifact_dir), draw=f"sha2(string({id_column}), 256)"
    )
    bucketed = sampling.assign_ordered_buckets(
        hashed, ["draw"], bucket_bounds, "part", by=[LABEL]
    )
    train = bucketed.filter("part <= 1")
    scaler = Scaler.fit(train, () if train.isEmpty() else profile.scaled)
    scaler.save(artifact_dir)
    (artifact_dir / "reference").write_table(
        scaler.apply(
            bucketed.filter("part = 0").selectExpr(id_column, *profile.columns)
        )
    )


def check_saved_reference(
    current: DataFrame, profile: Profile, artifact_dir: Location
) -> DataFrame:
    """Apply the saved scaler to typed rows and test for drift against the saved reference; return one row per feature.

    ``artifact_dir`` holds the output of ``save_reference`` or of a preprocessing or training job. Raises an error if
    the scaler, the reference or a feature column is missing.
    """
    scaler = Scaler.load(artifact_dir)
    reference = (artifact_dir / "reference").read_table()
    for df in (reference, current):
        require_columns(df, profile.features)
    report, summary = report_drift(
        (reference, scaler.apply(current)), profile, artifact_dir
    )
    summary_row = summary.first().asDict()
    feature_rows = [
        {
            "feature": name,
            "center": scaler.center.get(name, 0.0),
            "spread": scaler.spread.get(name, 1.0),
            **summary_row,
        }
        for name in profile.features
    ]
    schema = "feature string, center double, spread double, drift_share double, decision string"
    return report.join(
        create_local_dataframe(artifact_dir.spark, feature_rows, schema), "feature"
    ).selectExpr(
        f"{string(profile.name)} AS profile",
        *("feature", "center", "spread", "n_reference", "n_current"),
        *("test_name", "drift_score", "drifted", "drift_share", "decision"),
    )


@job()
def monitor_saved_references(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile | None = None,
    table_path: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Test current data for drift against the saved reference, for the given profile or all profiles.

    Historical data is read only to create a missing reference or when ``refresh`` is set. With ``table_path``, a
    missing reference is not created automatically.
    """
    if table_path and not profile:
        raise ValueError("table_path needs a profile")
    out = resolve_output_dir(spark, out_dir)

    def monitor(target_profile: Profile) -> DataFrame:
        artifact_dir = out / target_profile.name
        if (
            refresh
            or not table_path
            and "reference" not in artifact_dir.finished_tables()
        ):
            save_reference(
                read_canonical_rows(spark, data_dir, target_profile, "old"),
                target_profile,
                artifact_dir,
            )
        return check_saved_reference(
            read_feature_rows(spark, data_dir, target_profile, "current", table_path),
            target_profile,
            artifact_dir,
        )

    return union_all(
        run_concurrently(
            spark, *(partial(monitor, p) for p in ([profile] if profile else PROFILES))
        )
    )


@job()
def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_train_step: int = LAST_TRAIN_STEP,
) -> DataFrame:
    """Report drift for all chain features, selecting each test by sample size and cardinality."""
    report, _ = report_drift(
        _read_chain_periods(spark, data_dir, last_train_step),
        CHAIN,
        resolve_output_dir(spark, out_dir),
    )
    return report.drop("n_reference", "n_current")


@job()
def holdout_drift_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
) -> DataFrame:
    """Compare the scaled test split with the drift reference sampled from the train split.

    With a stratified split the distributions should match, so any detected drift is a false positive. With a
    temporal split this measures the drift a model would face at deployment.
    """
    out = resolve_output_dir(spark, out_dir)
    scaled = split_and_fit_scaler(
        clean_rows(read_canonical_rows(spark, data_dir, profile), profile, out), profile
    ).scaled
    frames = scaled.filter("in_reference"), scaled.filter("split = 'test'")
    return report_drift(frames, profile, out)[0].drop("n_reference", "n_current")


@job()
def weekly_drift_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_from: str = CURRENT_FROM,
) -> DataFrame:
    """Test each week of current payments against the reference and upsert the decisions into a history table.

    A rerun tests only new weeks and weeks with late-arriving rows. Late rows in the reference invalidate all weeks.
    """
    reference, current = _read_card_periods(spark, data_dir, current_from)
    weekly = extend(current, week_start=utc_week("txn_ts"))
    week_key = ["week_start"]
    history_dir = resolve_output_dir(spark, out_dir) / "drift_history"
    history = UpsertTable(
        history_dir, _WEEKLY_HISTORY_SCHEMA, latest_by("revision", *week_key)
    )
    checksum_expr = "coalesce(bit_xor(xxhash64(txn_id)), 0)"
    fingerprint_expr = (
        f"xxhash64({checksum_expr}, {reference.selectExpr(checksum_expr).first()[0]}L)"
    )
    weeks = aggregate_by(
        weekly, week_key, n_current="count(*)", inputs=fingerprint_expr
    )
    pending_weeks = materialize(
        weeks.join(history.read(), [*week_key, "inputs"], "left_anti")
    )
    if week_starts := [row.week_start for row in pending_weeks.collect()]:
        pending_payments = weekly.filter(
            f"txn_ts >= {utc_midnight(str(min(week_starts)))}"
        ).filter(weekly.week_start.isin(week_starts))
        results = pending_weeks.join(
            drift.drift_by_period(
                reference, pending_payments, CARD.features, "week_start"
            ),
            week_key,
            "left",
        )
        decisions = drift.drift_summary(
            results, len(CARD.features), CARD.retrain_share, pending_weeks.columns
        )
        revision = len(history.load_ids())
        history.upsert(revision, extend(decisions, revision=str(revision)))
    return history.read().drop("inputs", "revision")


@job()
def drift_ks(
    spark: SparkSession, data_dir: str, current_from: str = CURRENT_FROM
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on every card feature."""
    return drift.ks_test(
        drift.compare_features(
            *_read_card_periods(spark, data_dir, current_from), CARD.features
        )
    )


@job()
def drift_wasserstein(
    spark: SparkSession, data_dir: str, current_from: str = CURRENT_FROM
) -> DataFrame:
    """Compute each card feature's Wasserstein distance, normalized by the reference standard deviation."""
    return drift.wasserstein_test(
        drift.compare_features(
            *_read_card_periods(spark, data_dir, current_from), CARD.features
        )
    )


@job()
def drift_psi(
    spark: SparkSession, data_dir: str, current_from: str = CURRENT_FROM
) -> DataFrame:
    """Compute the population stability index of every card feature, binned by reference deciles."""
    return binned_drift.compute_psi(
        *_read_card_periods(spark, data_dir, current_from), CARD.features
    )


@job()
def drift_jensen_shannon(
    spark: SparkSession, data_dir: str, current_from: str = CURRENT_FROM
) -> DataFrame:
    """Measure drift in the categorical credit features by Jensen-Shannon distance."""
    return drift.jensen_shannon_test(
        _compare_categorical_credit_features(spark, data_dir, current_from)
    )


@job()
def drift_chi_square(
    spark: SparkSession, data_dir: str, current_from: str = CURRENT_FROM
) -> DataFrame:
    """Run a chi-square goodness-of-fit test of each categorical credit feature against its reference distribution."""
    return drift.chi_square_test(
        _compare_categorical_credit_features(spark, data_dir, current_from)
    )


@job()
def drift_ks_approx(
    spark: SparkSession,
    data_dir: str,
    last_train_step: int = LAST_TRAIN_STEP,
    error: float = 0.01,
) -> DataFrame:
    """Approximate the KS statistic against the training period for each chain feature and later time step."""
    reference, current = _read_chain_periods(spark, data_dir, last_train_step)
    return binned_drift.approximate_ks(
        reference, current, CHAIN.features, "time_step", error
    )
