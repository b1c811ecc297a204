import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from riskloom import session
from riskloom.operators import activity, joins, ordering
from riskloom.plans.features import card_velocity, point_in_time_training_set
from riskloom.plans.features_sql import CARD_VELOCITY
from riskloom.profiles import CARD
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming.payments import card_velocity_stream
from riskloom.streaming.payments_sql import CARD_VELOCITY_STREAM
from tests.helpers import (
    INF,
    NAN,
    add_rows,
    assert_same_rows,
    query_duckdb,
    collect_rows,
)


@pytest.fixture(scope="module")
def payments():
    """Return payments skewed toward one hot card, with timestamps on and near the window boundaries.

    The amounts expose precision loss if window sums are computed by subtracting running totals.
    """
    rng = random.Random(9)
    hours = [0, 1, 2, 719, 720, 721, 1440, 1441, 3000]
    locations = [
        None,
        (10.0, 20.0),
        (10.0, 20.0),
        (-33.5, 151.0),
        (91.0, 0.0),
        (5.0, None),
        (NAN, 1.0),
    ]
    rows = []
    for txn_id in range(600):
        hour = rng.choice(hours)
        rows.append(
            {
                "txn_id": txn_id,
                "txn_ts": datetime(1969, 12, 1, tzinfo=UTC)
                + timedelta(hours=hour, microseconds=rng.randrange(2)),
                "card_id": rng.choice([1, 1, 1, None, rng.randrange(2, 40)]),
                "place": rng.choice(locations),
                "amount": (
                    1e30
                    if hour == 0
                    else rng.choice([0.0, -0.0, 0.0, 0.01, 12.5, -1.0, None, NAN, INF])
                ),
            }
        )
    return rows


@pytest.fixture(scope="module")
def burst(payments):
    """Return enough same-timestamp payments for card 1 to exceed the sliding window frame limit."""
    return [
        {**payments[0], "txn_id": txn_id, "card_id": 1, "amount": 2.5}
        for txn_id in range(1000, 1600)
    ]


def test_velocity_at_window_boundaries(spark, payments, tmp_path):
    add_rows(tmp_path, "card_txns", payments, SCHEMAS["card_txns"])
    assert_same_rows(
        card_velocity(spark, str(tmp_path)), query_duckdb(CARD_VELOCITY, tmp_path)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_only_hot_cards_use_event_timeline(
    spark, payments, burst, tmp_path, monkeypatch, broadcast_limit
):
    cards_with_events = set()

    def record_card_ids(timeline_df, *args, **kwargs):
        cards_with_events.update(row.card_id for row in timeline_df.collect())
        return ordering.running_counted(timeline_df, *args, **kwargs)

    monkeypatch.setattr(activity, "running_counted", record_card_ids)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    add_rows(tmp_path, "card_txns", payments + burst, SCHEMAS["card_txns"])
    assert_same_rows(
        card_velocity(spark, str(tmp_path)), query_duckdb(CARD_VELOCITY, tmp_path)
    )
    assert cards_with_events == {1}


def test_window_frames_and_event_timeline_match_exactly(spark, tiny_data, monkeypatch):
    window_frame_rows = collect_rows(card_velocity(spark, tiny_data))
    monkeypatch.setattr(activity, "MAX_QUIET_PER_BLOCK", 0)
    # A range boundary within a card's rows would change its floating-point summation order.
    monkeypatch.setattr(ordering, "MIN_RANGES", 0)
    assert_same_rows(card_velocity(spark, tiny_data), window_frame_rows, tolerance=0)


@pytest.mark.parametrize("max_quiet", [0, 500])
def test_velocity_handles_duplicates_null_timestamps_and_null_card_ids(
    spark, tmp_path, monkeypatch, max_quiet
):
    monkeypatch.setattr(activity, "MAX_QUIET_PER_BLOCK", max_quiet)

    def make_payment(txn_id, card_id, minute, amount, location=None):
        txn_ts = None if minute is None else datetime(2024, 1, 1, 0, minute, tzinfo=UTC)
        return {
            "txn_id": txn_id,
            "card_id": card_id,
            "txn_ts": txn_ts,
            "amount": amount,
            "place": location,
        }

    add_rows(
        tmp_path,
        "card_txns",
        [make_payment(8, None, 0, 1.0), make_payment(9, 1, 0, None), {}],
        SCHEMAS["card_txns"],
    )
    assert_same_rows(card_velocity(spark, str(tmp_path)), [])

    duplicate = make_payment(2, 1, 0, 10.0, (0.0, 90.0))
    rows = [
        make_payment(1, 1, None, 99.0, (0.0, 0.0)),
        duplicate,
        duplicate,
        make_payment(2, 1, 1, 40.0),
        make_payment(None, 1, 2, 5.0),
    ]
    add_rows(tmp_path, "card_txns", rows, SCHEMAS["card_txns"])
    result = card_velocity(spark, str(tmp_path))
    expected = [
        (1, 1, 0, None, None, None),
        *[(2, 1, 0, None, None, 6371 * math.pi / 2)] * 2,
        (2, 1, 2, 10.0, 4.0, None),
        (None, 1, 3, 20.0, 0.25, None),
    ]
    assert_same_rows(result, [dict(zip(result.columns, row)) for row in expected])


def test_velocity_range_lookup_does_not_cast_key(spark, burst, tmp_path, capsys):
    add_rows(tmp_path, "card_txns", burst, SCHEMAS["card_txns"])
    card_velocity(spark, str(tmp_path)).explain("formatted")
    plan = capsys.readouterr().out
    assert "<= _key#" in plan and "cast(_key#" not in plan


def test_velocity_partitions_stay_small_for_hot_card(
    spark, payments, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW_TASK", 80)
    add_rows(tmp_path, "card_txns", payments, SCHEMAS["card_txns"])
    result = card_velocity(spark, str(tmp_path))
    assert max(result.rdd.glom().map(len).collect()) <= 40
    assert_same_rows(result, query_duckdb(CARD_VELOCITY, tmp_path))


def test_training_set_builds_card_features_in_small_partitions(
    spark, payments, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW_TASK", 80)
    add_rows(tmp_path, "card_txns", payments, SCHEMAS["card_txns"])
    point_in_time_training_set(spark, str(tmp_path), str(tmp_path / "out"))
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("out/card_features/*.parquet")
    ]
    assert (
        sum(row_counts) == len(query_duckdb(CARD_VELOCITY, tmp_path))
        and max(row_counts) <= 40
    )


def test_training_set_is_deduplicated_and_joined_in_small_partitions(
    spark, payments, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_SHUFFLE_PARTITION", 30)
    valid_rows = [
        {**row, **dict.fromkeys(CARD.features, float(row["txn_id"])), "y_true": 0}
        for row in payments
    ]
    add_rows(tmp_path, "card_txns", valid_rows, SCHEMAS["card_txns"])
    large_scale_session = spark.newSession()
    large_scale_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    large_scale_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    point_in_time_training_set(
        large_scale_session, str(tmp_path), str(tmp_path / "out")
    )
    for table in ("clean_rows", "training_set"):
        row_counts = [
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob(f"out/{table}/**/*.parquet")
        ]
        assert sum(row_counts) == len(valid_rows) and max(row_counts) <= 60
    assert large_scale_session.conf.get("spark.sql.shuffle.partitions") == "4"


def test_late_payments_are_counted_without_overwriting_newer_card_state(
    spark, payments, tmp_path
):
    newest_first = sorted(payments, key=lambda row: row["txn_ts"], reverse=True)
    for batch in (newest_first[:250], newest_first[250:]):
        add_rows(tmp_path, "card_txns", batch, SCHEMAS["card_txns"])
        result = card_velocity_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result, query_duckdb(CARD_VELOCITY_STREAM, tmp_path))
