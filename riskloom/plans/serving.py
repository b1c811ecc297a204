"""Inference jobs for saved models: request scoring, batch scoring, shadow scoring and explanations."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import utc_date
from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import double
from riskloom.jobs import job
from riskloom.models import shapley
from riskloom.models.bundle import Bundle
from riskloom.models.registry import Registry
from riskloom.operators.requests import (
    validate_requests,
    get_rejected_requests,
    transactions,
)
from riskloom.operators.validation import is_scorable, require_columns
from riskloom.plans.preprocessing import scaled_time_and_amount
from riskloom.plans.validation import quarantine
from riskloom.profiles import CARD, Profile
from riskloom.session import run_concurrently
from riskloom.sources.datasets import read_feature_rows, load_bundles
from riskloom.sources.storage import Location, resolve_output_dir, materialize
from riskloom.sources.tables import read_table, ensure_parallelism

RESPONSE_COLUMNS = ("fraud_probability", "is_fraud", "threshold_used", "model_version")


def load_champion(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> Bundle:
    """Load the Production model from ``registry_dir`` if given, otherwise the bundle named ``champion``.

    Fails if the model is missing or incomplete, so nothing is scored.
    """
    if registry_dir:
        return Registry(Location(spark, registry_dir)).load(
            CARD.model_name, "Production"
        )
    return load_bundles(spark, data_dir, "champion")["champion"]


def _filter_scorable(txns: DataFrame) -> DataFrame:
    require_columns(txns, CARD.features)
    return txns.filter(is_scorable(CARD))


def score_requests(
    requests: DataFrame, bundle: Bundle, profile: Profile, out: Location
) -> DataFrame:
    """Score valid requests, write rejected requests, and append an audit record for each prediction."""
    validated = materialize(validate_requests(ensure_parallelism(requests), profile))
    scored = bundle.predict(transactions(validated, profile))
    responses, _ = run_concurrently(
        out.spark,
        lambda: materialize(
            scored.select(
                "delivery_id",
                "item_no",
                "audit_id",
                "input_hash",
                *RESPONSE_COLUMNS,
                "latency_ms",
            )
        ),
        lambda: (out / "rejected").write_table(get_rejected_requests(validated)),
    )
    audit_records = responses.selectExpr(
        "audit_id AS request_id",
        "current_timestamp() AS logged_at",
        *("input_hash", "fraud_probability", "is_fraud", "latency_ms", "model_version"),
    )
    (out / "audit_log").write_json(audit_records, mode="append")
    return responses.drop("latency_ms")


@job()
def serve_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Validate pending single and batch requests, score them with the champion, and append to the audit log."""
    champion = load_champion(spark, data_dir, registry_dir)
    return score_requests(
        read_table(spark, data_dir, "score_requests"),
        champion,
        CARD,
        resolve_output_dir(spark, out_dir),
    )


@job()
def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that fail schema validation, with the rejection reason and invalid fields."""
    return get_rejected_requests(
        validate_requests(
            ensure_parallelism(read_table(spark, data_dir, "score_requests")), CARD
        )
    )


@job()
def score_card_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score all card transactions with the champion, and quarantine rows that cannot be scored."""
    out = resolve_output_dir(spark, out_dir)
    champion = load_champion(spark, data_dir, registry_dir)
    txns = read_table(spark, data_dir, "card_txns")
    scored = champion.predict(_filter_scorable(txns))
    predictions = scored.selectExpr(
        "txn_id", *scaled_time_and_amount(champion.scaler), *RESPONSE_COLUMNS
    )
    return run_concurrently(
        spark,
        lambda: (out / "predictions").write_table(predictions),
        lambda: quarantine(txns, CARD, out, check_label=False),
    )[0]


def score_rows(
    df: DataFrame,
    profile: Profile,
    registry: Registry,
    out: Location,
    stage: str = "Production",
) -> DataFrame:
    """Score typed rows with the profile's registered model, write predictions, and quarantine unscorable rows."""
    bundle = registry.load(profile.model_name, stage)
    require_columns(df, [profile.id_column, *profile.features])
    predictions = bundle.predict(df.filter(is_scorable(profile))).select(
        profile.id_column, *RESPONSE_COLUMNS
    )
    return run_concurrently(
        out.spark,
        lambda: (out / "predictions").write_table(predictions),
        lambda: quarantine(df, profile, out, check_label=False),
    )[0]


@job()
def score_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
    registry_dir: str | None = None,
    model_stage: str = "Production",
    table_path: str | None = None,
) -> DataFrame:
    """Score a profile's current data, or the table at ``table_path``, with the profile's registered model."""
    out = resolve_output_dir(spark, out_dir)
    registry = (
        Registry(Location(spark, registry_dir))
        if registry_dir
        else Registry.within(out)
    )
    df = read_feature_rows(spark, data_dir, profile, "current", table_path)
    return score_rows(
        df, profile, registry, out / profile.name / "scoring", model_stage
    )


@job()
def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions with both the champion and the challenger, and report daily agreement metrics."""
    bundles = load_bundles(spark, data_dir, "champion", "challenger")
    txns = extend(
        _filter_scorable(read_table(spark, data_dir, "card_txns")),
        txn_date=utc_date("txn_ts"),
    )
    predictions = extend(
        bundles["challenger"].score(
            bundles["champion"].score(txns, "champion"), "challenger"
        ),
        champion_flags=f"champion >= {double(bundles['champion'].threshold)}",
        challenger_flags=f"challenger >= {double(bundles['challenger'].threshold)}",
    )
    return aggregate_by(
        predictions,
        ["txn_date"],
        n_rows="count(*)",
        n_both="count_if(champion_flags AND challenger_flags)",
        n_champion_only="count_if(champion_flags AND NOT challenger_flags)",
        n_challenger_only="count_if(challenger_flags AND NOT champion_flags)",
        agreement="avg(int(champion_flags = challenger_flags))",
        mean_abs_gap="avg(abs(champion - challenger))",
    )


@job()
def explain_flagged_transactions(
    spark: SparkSession,
    data_dir: str,
    n_features: int = 3,
    registry_dir: str | None = None,
) -> DataFrame:
    """Return the top Shapley feature contributions for each transaction flagged by the champion."""
    champion = load_champion(spark, data_dir, registry_dir)
    scored = champion.score(_filter_scorable(read_table(spark, data_dir, "card_txns")))
    contributions = shapley.with_contributions(
        scored.filter(f"score >= {double(champion.threshold)}"), champion
    )
    return shapley.top_contributions(contributions, champion, "txn_id", n_features)


@job()
def feature_contribution_summary(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Summarise each feature's Shapley contribution to the champion's output across all transactions."""
    champion = load_champion(spark, data_dir, registry_dir)
    txns = ensure_parallelism(
        _filter_scorable(read_table(spark, data_dir, "card_txns"))
    )
    return shapley.contribution_summary(
        shapley.with_contributions(txns, champion), champion
    )
