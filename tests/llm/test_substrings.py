import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import substrings
from riskloom.llm.arrays import Ragged
from riskloom.llm.fm_index import FMIndex, WaveletTree
from riskloom.llm.queries import substring_dedup
from riskloom.llm.substrings import drop_repeated_substrings
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    create_df,
    in_order,
    random_text,
    collect_tuples,
    split_words,
)

SEQUENCES_WITH_IDS = st.lists(
    st.tuples(st.integers(-2, 3), st.lists(st.integers(0, 2), max_size=12)), min_size=1
)


def brute_force_deduplicate_substrings(docs, width):
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            min_doc_id_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if min_doc_id_by_ngram[tuple(words[start : start + width])] < doc_id:
                removed_positions.update(range(start, start + width))
        yield doc_id, len(words), sorted(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def assert_matches_brute_force(spark, docs, width):
    actual = []
    for row in drop_repeated_substrings(create_df(spark, docs), width).collect():
        removed_positions = [
            pos for start, stop in row.removed for pos in range(start, stop)
        ]
        assert row.n_removed == len(removed_positions)
        actual.append(
            (row.doc_id, row.n_words, removed_positions, split_words(row.text))
        )
    assert in_order(actual) == in_order(brute_force_deduplicate_substrings(docs, width))


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.5, 20_000), 1000) - 1
    tree = WaveletTree(sequence, 1001)
    symbols = np.array([0, 1, 7, 999, 1000])
    positions = np.array([[0, 5, 19_999, 20_000, 300]])
    assert tree.rank(symbols, positions)[0].tolist() == [
        (sequence[:p] == s).sum() for s, p in zip(symbols, *positions)
    ]
    frequencies = np.unique(sequence, return_counts=True)[1] / len(sequence)
    assert (
        len(tree.bits) / len(sequence)
        < -(frequencies * np.log2(frequencies)).sum() + 2
        < np.log2(1000)
    )


@settings(deadline=None, database=None, max_examples=150)
@given(SEQUENCES_WITH_IDS, SEQUENCES_WITH_IDS)
def test_matching_statistics_find_longest_match_in_docs_with_lower_ids(corpus, queries):
    def to_arrays(docs):
        return Ragged.of([symbols for _, symbols in docs]), np.array(
            [doc_id for doc_id, _ in docs]
        )

    def get_longest_match_length(doc_id, symbols):
        earlier_docs = [
            b"",
            *(bytes(other) for other_id, other in corpus if other_id < doc_id),
        ]
        return max(
            n
            for n in range(len(symbols) + 1)
            if any(bytes(symbols[:n]) in other for other in earlier_docs)
        )

    expected = [
        get_longest_match_length(doc_id, symbols[start:])
        for doc_id, symbols in queries
        for start in range(len(symbols))
    ]
    assert (
        FMIndex(*to_arrays(corpus), 3).matching_statistics(*to_arrays(queries)).tolist()
        == expected
    )


def test_removes_only_full_width_matches_and_preserves_remaining_whitespace(spark):
    docs = [
        (1, "a b c d"),
        (2, "x\n a  b\tc y"),
        (3, "a b X c d"),
        (4, " b c d "),
        (5, None),
        (0, "p q r p q r"),
    ]
    assert dict(
        collect_tuples(
            drop_repeated_substrings(create_df(spark, docs), 3), "doc_id", "text"
        )
    ) == {
        **dict(docs),
        2: "x\n y",
        4: " ",
    }


def test_edge_cases_match_brute_force(spark):
    long_text = random_text(1, 60_000)
    passage = random_text(2, 30)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, f"é x {long_text} end"),
        (6, "la " * 500),
        (7, "la " * 14),
    ]
    docs += [
        (None, passage),
        (-8, passage),
        (-8, passage),
        (9, passage),
        (9, random_text(3, 40)),
        (10, random_text(2, 12)),
    ]
    assert_matches_brute_force(spark, docs, 13)


@pytest.mark.parametrize(("width", "crowded_from"), [(13, 5), (7, 10**6), (2, 5)])
def test_skewed_anchors_and_small_shards_match_brute_force(
    spark, many_tasks, monkeypatch, width, crowded_from
):
    monkeypatch.setattr(substrings, "CROWDED_SAMPLE", 1.0)
    monkeypatch.setattr(substrings, "CROWDED_DOCUMENTS", crowded_from)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 500)
    rng = random.Random(width)
    shared_words = split_words(random_text(0, 40))
    docs = [
        (
            doc_id,
            " ".join(
                [
                    random_text(doc_id, 20, 2),
                    *shared_words[rng.randrange(25) :],
                    random_text(-doc_id, 9, 30),
                ]
            ),
        )
        for doc_id in rng.sample(range(1000), 120)
    ]
    docs += [
        (1000 - n, f"{n} {rng.choice(['la ', 'la di ']) * rng.randrange(40)}end")
        for n in range(0, 900, 30)
    ]
    rng.shuffle(docs)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    try:
        assert_matches_brute_force(spark, docs, width)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert drop_repeated_substrings(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(removed_positions),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, removed_positions, remaining_words in brute_force_deduplicate_substrings(
            docs, 13
        )
    ]
    assert collect_tuples(substring_dedup(spark, small_data), "*") == in_order(expected)
