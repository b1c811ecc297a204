"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from riskloom.llm import chat
from riskloom.llm.chat import format_conversations, parse_windows
from riskloom.llm.queries import chat_round_trip
from tests.llm.corpora import create_df, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, turns, schema=TURNS_SCHEMA, **options):
    windows_df = parse_windows(
        format_conversations(create_df(spark, turns, schema), **options)
    )
    return windows_df.orderBy("conv_id", "window_no").collect()


def test_later_windows_keep_system_turn_and_mask_history(spark):
    messages = [
        ("system", "S"),
        *((role, f"{role[0]}{i}") for i in range(3) for role in ("user", "assistant")),
    ]
    first, second = collect_windows(
        spark,
        [(1, i, *turn) for i, turn in enumerate(messages)],
        max_tokens=19,
        history_tokens=6,
    )
    assert (
        first.text
        == "<s>[SYS]S[/SYS][INST]u0[/INST][ANS]a0</s>[INST]u1[/INST][ANS]a1</s>"
    )
    assert (
        second.text
        == "<s>[SYS]S[/SYS][INST]u1[/INST][ANS]a1</s>[INST]u2[/INST][ANS]a2</s>"
    )
    assert (first.targets, first.n_context_turns, first.n_tokens) == (
        ["a0", "a1"],
        0,
        16,
    )
    assert (second.targets, second.n_context_turns, second.n_tokens) == (["a2"], 3, 16)


def test_control_tokens_round_trip_without_injecting_turns(spark):
    rng = random.Random(0)
    fragments = ["</s>", "<s>", "[INST]", "[/INST]", "[/ROLE]", "[TEXT]", "[ANS]"]
    fragments += ["<", "[", "\\", "/s>", "SYS]", "$1", "😀\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)]
    messages = [
        (rng.choice(["user", "assistant", text[::2], text]), text) for text in texts
    ]
    (window,) = collect_windows(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], max_tokens=10**6
    )
    assert list(map(tuple, window.new_turns)) == messages
    assert window.targets == [text for role, text in messages if role == "assistant"]
    assert (
        window.text.count("</s>") == len(window.targets)
        and window.text.count("<s>") == 1
    )


@pytest.mark.parametrize(("max_tokens", "history_tokens"), [(100, 30), (40, 0)])
def test_windows_introduce_each_turn_once_and_respect_token_budget(
    spark, many_tasks, max_tokens, history_tokens
):
    rng = random.Random(max_tokens)
    turns = [
        (conv_id, i, role, f"t{i}", rng.choice([0, 3, 8, 8, 15, 25, 70, 150]))
        for conv_id, n_turns in enumerate(
            [3000, *(rng.randrange(1, 15) for _ in range(100))]
        )
        for i, role in enumerate(
            rng.choices(["system", "user", "assistant"], [1, 10, 10], k=n_turns)
        )
    ]
    turns = [
        (*turn[:4], turn[4] % 12 if turn[:3:2] == (0, "system") else turn[4])
        for turn in turns
    ]
    options = {
        "max_tokens": max_tokens,
        "history_tokens": history_tokens,
        "tokens_col": "n",
    }
    windows = collect_windows(
        spark, rng.sample(turns, len(turns)), f"{TURNS_SCHEMA}, n long", **options
    )
    assert (max(window.n_context_turns for window in windows) > 1) == (
        history_tokens > 0
    )
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        conv_turns, offset = [turn for turn in turns if turn[0] == conv_id], 0
        for window in conv_windows:
            new_turns = conv_turns[offset : offset + window.n_new_turns]
            system = [
                turn
                for turn in conv_turns[:offset]
                if turn[2] == "system" != new_turns[0][2]
            ][-1:]
            history = [turn for turn in conv_turns[:offset] if turn[2] != "system"][
                ::-1
            ][: window.n_context_turns - len(system)]
            assert [tuple(turn) for turn in window.new_turns] == [
                turn[2:4] for turn in new_turns
            ]
            assert window.targets == [
                turn[3] for turn in new_turns if turn[2] == "assistant"
            ]
            assert all(
                window.text.startswith(f"<s>[SYS]{turn[3]}[/SYS]") for turn in system
            )
            assert window.n_tokens == 1 + sum(
                turn[4] + 2 for turn in system + history + new_turns
            )
            assert sum(turn[4] + 2 for turn in history) <= history_tokens
            assert window.over_budget == (window.n_tokens > max_tokens)
            assert not window.over_budget or len(history + new_turns) == 1
            offset += len(new_turns)
        assert offset == len(conv_turns)


def test_short_conversations_are_shuffled_once(spark):
    turns_df = create_df(
        spark,
        [(conv_id, i, "user", "hello") for conv_id in range(20) for i in range(5)],
        TURNS_SCHEMA,
    )
    assert (
        chat_round_trip(turns_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hash")
        == 1
    )


def test_long_conversation_adds_no_shuffle_for_short_conversations(spark):
    turns = [
        (conv_id, i, "user", "hello")
        for conv_id in range(200)
        for i in range(5 if conv_id else 600)
    ]
    plan = (
        chat_round_trip(create_df(spark, turns, TURNS_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert (
        plan.nodeName() == "Union"
        and plan.children().head().toString().count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize("turns_per_range", [1, 500])
def test_digests_of_edge_case_rows(spark, monkeypatch, turns_per_range):
    monkeypatch.setattr(chat, "MIN_TURNS_PER_RANGE", turns_per_range)
    long_text = "word " * 100_000
    turns = [
        (1, 2, "assistant", long_text),
        (1, 1, "user", None),
        (1, None, None, "first"),
        (1, 3, "assistant", "é"),
    ]
    turns += [
        (None, 0, "user", "b"),
        (None, 0, "assistant", "a"),
        (None, 0, "assistant", "a"),
        (2, 0, "system", ""),
    ]
    expected = [
        (
            1,
            4,
            f"\nfirst\nuser\n\nassistant\n{long_text}\nassistant\né\n",
            f"{long_text}é",
        ),
        (2, 1, "system\n\n", ""),
        (None, 3, "assistant\na\nassistant\na\nuser\nb\n", "aa"),
    ]
    result_df = chat_round_trip(create_df(spark, turns, TURNS_SCHEMA))
    assert collect_tuples(
        result_df, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    ) == [
        (
            conv_id,
            n_turns,
            len(texts[1]),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
        for conv_id, n_turns, *texts in expected
    ]


def test_empty_table(spark):
    assert chat_round_trip(create_df(spark, [], TURNS_SCHEMA)).count() == 0
