import random
from collections import Counter

import numpy as np
import pytest

from riskloom.functions.frames import create_local_dataframe, union_all
from riskloom.operators import joins, ordering, quantiles
from riskloom.operators.ordering import (
    RANGE,
    RunningAggregate,
    find_keys_at_ranks,
    running,
    running_in_ranges,
    with_ranges,
)
from tests.brute_force import group_rows
from tests.helpers import assert_same_rows, collect_rows

SCHEMA = "key string, position int, amount int"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed data: one hot key covering half the rows, a null key and many rare keys."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 400 + [None] * 150 + [f"rare-{rng.randrange(90)}" for _ in range(250)]
    )
    positions = rng.sample(range(-5000, 5000), len(keys))
    return [
        {"key": key, "position": position, "amount": rng.randrange(-9, 9)}
        for key, position in zip(keys, positions)
    ]


def running_in_two_frames(frame, by, order, **columns):
    small_groups_df, large_groups_df = ordering.running_by_group_size(
        frame, by, order, 100, **columns
    )
    assert {row.key for row in large_groups_df.collect()} == {"hot", None}
    return union_all([small_groups_df, large_groups_df])


@pytest.mark.parametrize("add_running", [running, running_in_two_frames])
def test_running_aggregates_match_per_group_windows(spark, rows, add_running):
    expected = []
    for group in group_rows(
        sorted(rows, key=lambda row: row["position"]), "key"
    ).values():
        amounts = [row["amount"] for row in group]
        for i, row in enumerate(group):
            sums = {
                "so_far": sum(amounts[: i + 1]),
                "rest": sum(amounts[i:]),
                "total": sum(amounts),
            }
            expected.append({**row, **sums, "record": max(amounts[:i], default=None)})
    result_df = add_running(
        create_local_dataframe(spark, rows, SCHEMA),
        ["key"],
        ["position"],
        so_far=RunningAggregate("amount"),
        rest=RunningAggregate("amount", "onward"),
        total=RunningAggregate("amount", "group"),
        record=RunningAggregate("amount", "before", "max"),
    )
    assert_same_rows(result_df, expected)


def test_running_aggregates_on_empty_input(spark):
    assert (
        running(
            create_local_dataframe(spark, [], SCHEMA),
            [],
            ["position"],
            total=RunningAggregate("amount"),
        ).count()
        == 0
    )


def test_range_partitioning_splits_hot_key(spark, rows):
    partitioned_rows = collect_rows(
        with_ranges(
            create_local_dataframe(spark, rows, SCHEMA), ["key", "position"], len(rows)
        )
    )
    assert max(Counter(row[RANGE] for row in partitioned_rows).values()) < len(rows) / 4


def test_range_size_stays_bounded_as_row_count_grows(spark):
    assert all(
        n / ordering.range_count(spark, n) <= ordering.MAX_ROWS_PER_RANGE
        for n in (10**7, 10**9, 10**12)
    )


@pytest.mark.parametrize("n_rows", [5_000, 50_000])
def test_quantile_ranges_are_split_until_within_size_limit(spark, monkeypatch, n_rows):
    range_sizes = []

    def record_sizes(partitioned_df, *args, **columns):
        range_sizes.extend(
            row["count"] for row in partitioned_df.groupBy(RANGE).count().collect()
        )
        return running_in_ranges(partitioned_df, *args, **columns)

    monkeypatch.setattr(ordering, "MAX_ROWS_PER_RANGE", 100)
    monkeypatch.setattr(quantiles, "MAX_EDGES", 3)
    monkeypatch.setattr(ordering, "running_in_ranges", record_sizes)
    df = spark.range(n_rows).selectExpr("double(id) AS x")
    assert (
        quantiles.exact_quantiles(df, ["x"], median=0.5).first().median
        == (n_rows - 1) / 2
    )
    assert sum(range_sizes) > n_rows / 10 and max(range_sizes) <= 100


def test_exact_quantiles_avoid_exploding_full_input(spark, monkeypatch):
    explode_input_sizes = []
    explode = quantiles.feature_values

    def record_size(frame, *args):
        explode_input_sizes.append(frame.count())
        return explode(frame, *args)

    monkeypatch.setattr(quantiles, "feature_values", record_size)
    monkeypatch.setattr(quantiles, "ROWS_PER_RUN", 10_000)
    monkeypatch.setattr(quantiles, "MAX_RUN_WIDTH", 2)
    edge_case_expr = "array(NULL, double('nan'), double('-inf'), -0D, 0D, id / 8, -id / 8)[int(id % 7)] AS odd"
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "hash(id) / 4 AS spread", "double(id % 3) AS tied", edge_case_expr
    )
    results = quantiles.exact_quantiles(
        df, df.columns, low=0.0, q25=0.25, median=0.5, high=1.0
    ).collect()
    assert len(results) == 3 and sum(explode_input_sizes) < 6_000
    table = df.toArrow()
    for feature, *stats in results:
        values = table[feature].to_numpy()
        values = values[np.isfinite(values)]
        assert stats == [len(values), *np.quantile(values, [0, 0.25, 0.5, 1])]


def test_few_but_large_rows_are_not_broadcast(spark):
    assert joins.materialize_with_size(
        spark.range(3).selectExpr("id", "array(struct('x')) AS pieces")
    ).is_small
    assert not joins.materialize_with_size(
        spark.range(3).selectExpr("id", "array(struct(repeat('x', 6000000))) AS pieces")
    ).is_small


@pytest.mark.parametrize(
    ("broadcast_limit", "range_limit"), [(0, 10**6), (1000, 10**6), (1000, 20)]
)
def test_keys_at_ranks_with_ties(
    spark, rows, monkeypatch, broadcast_limit, range_limit
):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_RANGE", range_limit)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    expected = []
    for key, group in group_rows(rows, "key").items():
        amounts, n = sorted(row["amount"] for row in group), len(group)
        for slot, rank in enumerate([1, n // 2, n, n + 1]):
            if 1 <= rank <= n:
                cum_count = sum(amount <= amounts[rank - 1] for amount in amounts)
                expected.append(
                    {
                        "key": key,
                        "n": n,
                        "slot": slot,
                        "amount": amounts[rank - 1],
                        "n_through": cum_count,
                    }
                )
    partitioned_df = with_ranges(
        create_local_dataframe(spark, rows, SCHEMA), ["key", "amount"], len(rows)
    )
    assert_same_rows(
        find_keys_at_ranks(
            partitioned_df, ["key"], ["amount"], "array(1, n div 2, n, n + 1)"
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_salted_and_broadcast_joins_return_same_rows(
    spark, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    notes = {"hot": "busy", None: "nameless", "absent": "unused"}
    lookup_df = create_local_dataframe(
        spark,
        [{"key": key, "note": note} for key, note in notes.items()],
        "key string, note string",
    )
    joined_df = joins.lookup_join(
        create_local_dataframe(spark, rows, SCHEMA),
        lookup_df,
        ["key"],
        spread_by="position",
        how="left",
    )
    assert_same_rows(
        joined_df, [{**row, "note": notes.get(row["key"])} for row in rows]
    )
