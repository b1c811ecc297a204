"""Tables updated incrementally from the stream of card payments."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import utc_date
from riskloom.functions.frames import extend, aggregate_by
from riskloom.jobs import job
from riskloom.operators.activity import (
    BASELINE_DAYS,
    EDGE_DAYS,
    card_days,
    card_instants,
    latest_velocity,
)
from riskloom.operators.binned_drift import DecileBaseline
from riskloom.operators.joins import materialize_with_size
from riskloom.plans.monitoring import CURRENT_FROM, split_payments_by_period
from riskloom.profiles import CARD
from riskloom.session import run_concurrently
from riskloom.sources.daily import DailyTable, get_distinct_days, shifted
from riskloom.sources.storage import resolve_output_dir, materialize
from riskloom.sources.tables import read_table, stream_table
from riskloom.sources.upsert import UpsertTable, latest_by
from riskloom.streaming.runner import process_available_batches

_DAILY_DRIFT_SCHEMA = "txn_date date, feature string, n_current bigint, psi double"
_CARD_HISTORY_SCHEMA = (
    "card_id bigint, txn_ts timestamp, n bigint, total double, txn_id bigint"
)
_CARD_LOOKUP_SCHEMA = """card_id bigint, last_ts timestamp, last_txn_id bigint, n_last_hour bigint, baseline_amount double,
    batch_id bigint"""


@job()
def drift_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_from: str = CURRENT_FROM,
) -> DataFrame:
    """Maintain the daily population stability index per feature against a fixed baseline, without needing labels.

    The state is ten bin counts per day and feature. They depend on the baseline's bins, which are therefore fitted
    once and saved beside the checkpoint.
    """
    out = resolve_output_dir(spark, out_dir)
    baseline_file = out / "drift_baseline.json"
    if not baseline_file.find_document():
        reference, _ = split_payments_by_period(
            read_table(spark, data_dir, "card_txns"), current_from
        )
        baseline_file.write_document(
            asdict(DecileBaseline.fit(reference, CARD.features))
        )
    baseline = DecileBaseline(**baseline_file.read_document())
    _, current = split_payments_by_period(
        stream_table(spark, data_dir, "card_txns"), current_from
    )
    group_cols = ["txn_date"]
    bin_counts = baseline.count_bins(
        extend(current, txn_date=utc_date("txn_ts")), group_cols
    )
    daily_drift = UpsertTable(
        out / "daily_drift",
        _DAILY_DRIFT_SCHEMA,
        latest_by("n_current", *group_cols, "feature"),
    )

    def upsert_drift(updated_counts: DataFrame, batch_id: int) -> None:
        # Materializing runs the batch even if its load is already stored; otherwise a replay would not commit state.
        daily_drift.upsert(
            batch_id,
            materialize(
                baseline.stability_index(updated_counts, group_cols).filter(
                    "psi IS NOT NULL"
                )
            ),
        )

    process_available_batches(
        bin_counts, out / "drift_checkpoint", upsert_drift, mode="update"
    )
    return daily_drift.read()


@job()
def card_velocity_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each card's latest velocity features in a lookup table for use at scoring time.

    A high-volume card's 720 hours of payments would not fit in one state entry, so they are stored in tables,
    aggregated per timestamp and per day. A batch reads the daily aggregates for its cards' windows, and the
    per-timestamp aggregates only at the window boundaries.
    """
    out = resolve_output_dir(spark, out_dir)
    timestamp_totals = DailyTable(out / "card_instants", _CARD_HISTORY_SCHEMA, "txn_ts")
    daily_totals = DailyTable(out / "card_days", _CARD_HISTORY_SCHEMA, "txn_ts")
    lookup = UpsertTable(
        out / "card_lookup", _CARD_LOOKUP_SCHEMA, latest_by("batch_id", "card_id")
    )

    def update_velocity(payments: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(card_instants(payments))
        affected_cards, *_ = run_concurrently(
            spark,
            lambda: materialize_with_size(
                aggregate_by(batch_totals, ["card_id"], newest="max(txn_ts)")
            ),
            lambda: timestamp_totals.put(batch_id, batch_totals),
            lambda: daily_totals.put(batch_id, card_days(batch_totals)),
        )
        previous_state = lookup.read(
            before=batch_id, keys=affected_cards.for_join().select("card_id")
        )
        cards_with_state = affected_cards.table.join(previous_state, "card_id", "left")
        cards = materialize(
            cards_with_state.selectExpr(
                "card_id", "greatest(newest, last_ts) AS last_ts"
            )
        )
        last_days = get_distinct_days(cards, "last_ts")
        boundary_rows = timestamp_totals.read(shifted(last_days, EDGE_DAYS))
        interior_rows = daily_totals.read(
            shifted(last_days, set(range(-BASELINE_DAYS, 0)) - set(EDGE_DAYS))
        )
        lookup.upsert(
            batch_id,
            extend(
                latest_velocity(boundary_rows, interior_rows, cards),
                batch_id=f"{batch_id}L",
            ),
        )

    stream = stream_table(spark, data_dir, "card_txns").select(
        "txn_id", "txn_ts", "card_id", "amount"
    )
    process_available_batches(stream, out / "velocity_checkpoint", update_velocity)
    return lookup.read().drop("batch_id")
