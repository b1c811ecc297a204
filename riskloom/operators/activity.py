"""Point-in-time activity features for cards and merchants. A row's lookback excludes its own and later payments."""

from pyspark.sql import DataFrame

from riskloom.functions.calendar import DAY_MICROS, HOUR_MICROS, period_number, utc_date
from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.geo import great_circle_km, is_valid_location
from riskloom.functions.numbers import INFINITY
from riskloom.operators.joins import lookup_join, materialize_with_size
from riskloom.operators.ordering import (
    RunningAggregate,
    partition_small_groups,
    max_unsplit_group_rows,
    running_counted,
)
from riskloom.sources.storage import materialize

BASELINE_DAYS = 30
BASELINE_MICROS = BASELINE_DAYS * DAY_MICROS
# Day offsets from a payment's date on which its baseline or last-hour window can start or end.
EDGE_DAYS = (-BASELINE_DAYS, -1, 0)
# Sliding frames are recomputed per payment. Up to this many payments in 720 hours, they are cheaper than events.
MAX_QUIET_PER_BLOCK = 500

_COUNTED = f"card_id IS NOT NULL AND amount >= 0 AND amount < {INFINITY}"
_SIGHTING = "if(place IS NOT NULL, struct(instant, txn_id, place), NULL)"

# Event types that each payment emits on its card's timeline, in tie-break order for equal timestamps.
_LOOKS_BACK, _ARRIVES, _LEAVES_HOUR, _LEAVES_BASELINE = range(4)


def payment_velocity(payments: DataFrame) -> DataFrame:
    """For each payment, compute the card's last-hour payment count, 720-hour mean amount and distance travelled.

    Sliding window frames are cheapest for cold (low-volume) cards, but would put a hot card in a single task at
    quadratic cost. Hot cards therefore use running totals over events. To avoid losing precision, amounts are never
    subtracted: time is bucketed into window-sized blocks, and a window's total is the amount that has entered it
    during the current block plus the amount still to expire in that block.
    """
    place = f"if({is_valid_location('place')}, place, NULL) AS place"
    valid_df = payments.filter(_COUNTED).selectExpr(
        "txn_id", "card_id", "amount", "unix_micros(txn_ts) AS t", place
    )
    hot_cards = materialize_with_size(_find_hot_cards(valid_df))
    cold, hot = (
        lookup_join(valid_df, hot_cards, ["card_id"], spread_by="txn_id", how=how)
        for how in ("anti", "semi")
    )
    n_payments = payments.count()
    totals = _totals_from_frames(cold, n_payments).unionByName(
        _totals_from_events(materialize(hot), n_payments)
    )
    return extend(
        totals, baseline_amount="try_divide(arrived + to_leave, n_baseline)"
    ).selectExpr(
        "txn_id",
        "card_id",
        "n_last_hour",
        "baseline_amount",
        "try_divide(amount, baseline_amount) AS amount_ratio",
        f"{great_circle_km('last_seen.place', 'place')} AS km_from_last",
        "timestamp_micros(instant) AS as_of",
    )


def _find_hot_cards(df: DataFrame) -> DataFrame:
    """Find cards with too many payments in any block for a sliding frame, or too many overall for a single task."""
    blocks = aggregate_by(
        extend(df, block=period_number("t", BASELINE_MICROS)),
        ["card_id", "block"],
        n="count(*)",
    )
    cards = aggregate_by(
        blocks,
        ["card_id"],
        busy=f"max(n) > {MAX_QUIET_PER_BLOCK} OR sum(n) > {max_unsplit_group_rows()}",
    )
    return cards.filter("busy").select("card_id")


def _totals_from_frames(df: DataFrame, n_payments: int) -> DataFrame:
    """Compute window totals for low-volume cards using sliding frames. ``df`` has at most ``n_payments`` rows.

    ``position`` adds a block-sized gap after every block, so a frame covers only the current block's or only the
    previous block's part of a window. The former is summed oldest first and the latter newest first, matching the
    event-based implementation so that floating-point rounding is identical.
    """

    def preceding_window(lookback: int | str) -> str:
        return f"OVER (PARTITION BY card_id ORDER BY position RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"

    def previous_block_window(lookback: int) -> str:
        frame = f"BETWEEN {BASELINE_MICROS} FOLLOWING AND {BASELINE_MICROS + lookback} FOLLOWING"
        return f"OVER (PARTITION BY card_id ORDER BY position DESC RANGE {frame})"

    by_card = partition_small_groups(df, ["card_id"], n_payments).withColumnRenamed(
        "t", "instant"
    )
    offset_df = extend(
        by_card,
        position=f"instant + {period_number('instant', BASELINE_MICROS)} * {BASELINE_MICROS}L",
    )
    partial_totals = extend(
        offset_df.sortWithinPartitions("card_id", "position", "txn_id"),
        n_last_hour=f"count(position) {preceding_window(HOUR_MICROS)}",
        n_baseline=f"count(position) {preceding_window(BASELINE_MICROS)}",
        last_seen=f"if(instant IS NULL, NULL, max({_SIGHTING}) {preceding_window('UNBOUNDED')})",
        arrived=f"coalesce(sum(amount) {preceding_window(BASELINE_MICROS)}, 0)",
    )
    return extend(
        partial_totals.sortWithinPartitions(
            "card_id", "position", "txn_id", ascending=[True, False, False]
        ),
        n_last_hour=f"n_last_hour + count(position) {previous_block_window(HOUR_MICROS)}",
        n_baseline=f"n_baseline + count(position) {previous_block_window(BASELINE_MICROS)}",
        to_leave=f"coalesce(sum(amount) {previous_block_window(BASELINE_MICROS)}, 0)",
    ).drop("position")


def _totals_from_events(df: DataFrame, n_payments: int) -> DataFrame:
    """Compute the same totals for cards of any volume, using running aggregates over window entry and exit events."""
    # The outer explode makes ``kind`` nullable to match the range boundaries. Otherwise each comparison copies the key.
    events = df.selectExpr(
        "*",
        f"posexplode_outer(array(t, t, t + {HOUR_MICROS}L, t + {BASELINE_MICROS}L)) AS (kind, instant)",
    )
    timeline = extend(
        events,
        block=period_number("instant", BASELINE_MICROS),
        place=f"if(kind <= {_ARRIVES}, place, NULL)",
    ).drop("t")
    sort_keys = ["instant", "kind", "txn_id"]
    totals = running_counted(
        timeline,
        ["card_id"],
        sort_keys,
        4 * n_payments,
        n_last_hour=RunningAggregate(
            f"int(kind = {_ARRIVES}) - int(kind = {_LEAVES_HOUR})"
        ),
        n_baseline=RunningAggregate(
            f"int(kind = {_ARRIVES}) - int(kind = {_LEAVES_BASELINE})"
        ),
        last_seen=RunningAggregate(
            f"if(kind = {_ARRIVES}, {_SIGHTING}, NULL)", aggregate="max"
        ),
        arrived=RunningAggregate(
            f"if(kind = {_ARRIVES}, amount, 0D)", within=("block",)
        ),
        to_leave=RunningAggregate(
            f"if(kind = {_LEAVES_BASELINE}, amount, 0D)", "onward", within=("block",)
        ),
    )
    return totals.filter(f"kind = {_LOOKS_BACK}").drop("kind", "block")


def card_instants(payments: DataFrame) -> DataFrame:
    """Aggregate payments by card and timestamp, retaining only the state that ``latest_velocity`` needs."""
    return aggregate_by(
        payments.filter(_COUNTED),
        ["card_id", "txn_ts"],
        n="count(*)",
        total="sum(amount)",
        txn_id="max(txn_id)",
    )


def card_days(timestamp_totals: DataFrame) -> DataFrame:
    """Roll up ``card_instants`` by card and UTC day, keeping the day's latest timestamp."""
    dated_df = extend(timestamp_totals, day=utc_date("txn_ts"))
    aggregates = {
        "txn_ts": "max(txn_ts)",
        "n": "sum(n)",
        "total": "sum(total)",
        "txn_id": "max(txn_id)",
    }
    return aggregate_by(dated_df, ["card_id", "day"], **aggregates).drop("day")


def latest_velocity(
    timestamp_totals: DataFrame, daily_totals: DataFrame, cards: DataFrame
) -> DataFrame:
    """Compute velocity features for ``cards`` (``card_id``, ``last_ts``) up to and including their latest payment.

    Uses ``timestamp_totals`` on a card's ``EDGE_DAYS`` and ``daily_totals`` on all other days.
    """
    history = extend(timestamp_totals, is_instant="true").unionByName(
        extend(daily_totals, is_instant="false")
    )
    history_with_age = extend(
        lookup_join(history, cards, ["card_id"], spread_by="txn_ts"),
        age="unix_micros(last_ts) - unix_micros(txn_ts)",
        on_edge=f"datediff({utc_date('txn_ts')}, {utc_date('last_ts')}) IN {EDGE_DAYS}",
    )
    return aggregate_by(
        history_with_age.filter(f"age <= {BASELINE_MICROS}L AND is_instant = on_edge"),
        ["card_id", "last_ts"],
        last_txn_id="max(if(age = 0, txn_id, NULL))",
        n_last_hour=f"sum(if(age <= {HOUR_MICROS}L, n, 0))",
        baseline_amount="sum(total) / sum(n)",
    )


def merchant_risk(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate over prior days for each merchant and day. The window runs over daily aggregates."""
    daily = aggregate_by(
        extend(payments.filter("merchant_id IS NOT NULL"), txn_date=utc_date("txn_ts")),
        ["merchant_id", "txn_date"],
        n_txns="count(*)",
        n_labelled="count_if(y_true IN (0, 1))",
        n_frauds="count_if(y_true = 1)",
    )
    cumulative_window = (
        "OVER (PARTITION BY merchant_id ORDER BY txn_date ROWS UNBOUNDED PRECEDING)"
    )
    prior_totals = extend(
        daily,
        prior_labelled=f"sum(n_labelled) {cumulative_window} - n_labelled",
        prior_frauds=f"sum(n_frauds) {cumulative_window} - n_frauds",
    )
    return extend(
        prior_totals, risk_rate="try_divide(prior_frauds, prior_labelled)"
    ).drop("n_labelled", "n_frauds")
