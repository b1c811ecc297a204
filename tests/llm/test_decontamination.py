import random

import pytest
import regex

from riskloom.llm import decontamination
from riskloom.llm.decontamination import drop_contaminated, flag_contamination
from riskloom.llm.queries import benchmark_contamination
from riskloom.operators import joins
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_df,
    in_order,
    random_text,
    collect_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"
FLAG_COLUMNS = ("doc_id", "contaminated", "n_items", "item_id", "containment")


def shingles(text, length=5):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return (
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        if words
        else set()
    )


def brute_force_flags(docs, items):
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    for doc_id, text in docs:
        doc_shingles = set().union(*(shingles(text, length) for length in range(1, 6)))
        matches = sorted(
            (-containment, item_id)
            for item_id, item in item_shingles
            if (containment := len(item & doc_shingles) / len(item)) >= 0.8
        )
        yield (
            (doc_id, True, len(matches), matches[0][1], -matches[0][0])
            if matches
            else (doc_id, False, 0, None, 0.0)
        )


def test_varied_item_sizes_near_threshold_without_broadcast(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    items = [
        (
            size,
            "choose the one best answer to this " * (size % 2)
            + random_text(size, size),
        )
        for size in range(1, 90)
    ]
    docs = []
    for doc_id in range(600):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(1000 + doc_id, 50),
                        *words[rng.randrange(len(words) // 4 + 1) :],
                    ]
                ),
            )
        )
    expected = in_order(brute_force_flags(docs, items))
    assert 100 < sum(row[1] for row in expected) < 500 and any(
        row[4] == 0.8 for row in expected
    )
    assert (
        collect_tuples(
            flag_contamination(
                create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
            ),
            *FLAG_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_detects_items_shorter_than_a_shingle_in_longer_documents(
    spark, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    items = [(1, "a"), (2, "b c"), (3, "d e f"), (4, "g h i j"), (5, "k l m n o")]
    docs = [
        (1, "a x x x x x"),
        (2, "x x x B, c x x"),
        (3, "x x x x d e f"),
        (4, "x g h i j k l m n o"),
    ]
    docs += [(5, "c b x d e x f g h i aa bc")]
    flags_df = flag_contamination(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    )
    expected = [(n, True, 1, n, 1.0) for n in (1, 2, 3)] + [
        (4, True, 2, 4, 1.0),
        (5, False, 0, None, 0.0),
    ]
    assert collect_tuples(flags_df, *FLAG_COLUMNS) == expected


def test_edge_case_rows(spark):
    # Synthetic benchmark question.
    question = "Which river runs through the old town of Ambleton?"
    items = [
        (2, question),
        (1, question),
        (1, question),
        (3, None),
        (4, "?!"),
        (5, "too short"),
    ]
    long_text = f"{random_text(1, 50_000)} WHICH river,\nruns through the old town of ambleton {random_text(2, 50_000)}"
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, question),
        (4, question),
        (4, question),
        (4, "too short to count"),
    ]
    docs += [(5, "Too short."), (None, "clean")]
    input_dfs = create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    assert collect_tuples(flag_contamination(*input_dfs), *FLAG_COLUMNS) == in_order(
        brute_force_flags(docs, items)
    )
    clean_df = drop_contaminated(*input_dfs)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_tuples(clean_df, "doc_id", "text") == in_order(
        docs[index] for index in (0, 1, 8)
    )


def test_document_containing_entire_benchmark(spark):
    items = [(item_id, random_text(item_id, 30)) for item_id in range(3000)]
    docs = [(1, "\n".join(text for _, text in items)), (2, random_text(3000, 1000))]
    flags_df = flag_contamination(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_tuples(flags_df, *FLAG_COLUMNS) == [
        (1, True, 3000, 0, 1.0),
        (2, False, 0, None, 0.0),
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_df(spark, [(1, "a b c d e")]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_df(spark, []), create_df(spark, [(None, "a b c d e")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, small_data):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(small_data, "benchmark")
    ]
    assert collect_tuples(
        benchmark_contamination(spark, small_data), *FLAG_COLUMNS
    ) == in_order(brute_force_flags(docs, items))
