import hashlib
import random
from collections import Counter
from itertools import pairwise, takewhile

import pytest

from riskloom.llm import suffix_array
from riskloom.llm.lines import drop_repeated_lines, find_repeated_line_runs
from riskloom.llm.queries import line_dedup
from riskloom.llm.suffix_array import repeated_suffixes
from tests.helpers import read_table_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, create_df, in_order, collect_tuples


def brute_force_deduplicate_lines(
    docs, min_lines, long_line_chars, frequent_line_count=20
):
    seen = set()
    counts = Counter(
        line.strip(" \t\r") for _, text in set(docs) for line in text.split("\n")
    )
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        non_blank = [
            (pos, line.strip(" \t\r"))
            for pos, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start, (pos, line) in enumerate(non_blank):
            is_long_or_frequent = (
                len(line) >= long_line_chars or counts[line] >= frequent_line_count
            )
            for run_length in {min_lines, 1 if is_long_or_frequent else min_lines}:
                run = tuple(
                    content for _, content in non_blank[start : start + run_length]
                )
                if len(run) == run_length:
                    if run in seen:
                        removed.update(
                            range(pos, non_blank[start + run_length - 1][0] + 1)
                        )
                    seen.add(run)
        for (pos, _), (next_pos, _) in pairwise(non_blank):
            removed.update(range(pos, next_pos) if {pos, next_pos} <= removed else ())
        deduplicated_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        yield doc_id, deduplicated_text, sum(pos in removed for pos, _ in non_blank)


def test_ranks_match_suffix_array_order(spark, many_tasks):
    texts = ["banana", "bandana", "nab", "banana", "aaaaa"]
    digests = [
        [hashlib.md5(letter.encode()).digest() for letter in text] for text in texts
    ]
    counts = Counter(symbol for symbols in digests for symbol in symbols)
    rows = [
        (seq_id, pos, symbol)
        for seq_id, symbols in enumerate(digests)
        for pos, symbol in enumerate(symbols)
    ]
    actual = repeated_suffixes(
        spark.createDataFrame(rows, "sequence int, position int, symbol binary")
    ).collect()

    def get_suffix(sequence, position):
        return list(
            takewhile(lambda symbol: counts[symbol] > 1, digests[sequence][position:])
        )

    assert len(actual) == len(rows) - 1
    for row in actual:
        suffix = get_suffix(row.sequence, row.position)
        assert all(
            (row.rank < other.rank)
            == (suffix < get_suffix(other.sequence, other.position))
            for other in actual
        )
        if row.match_length:
            assert row.source < (row.sequence, row.position)
            assert (
                get_suffix(*row.source)[: row.match_length]
                == suffix[: row.match_length]
            )


def test_runs_are_maximal_and_reference_their_source(spark):
    docs = [
        (1, "\n".join("qabcdefgr")),
        (2, "\n".join("xyabcdefgz")),
        (3, "\n".join("cdeMbNfg")),
    ]
    runs = collect_tuples(find_repeated_line_runs(create_df(spark, docs)), "*")
    assert runs == [(2, 2, 7, 1, 1), (3, 0, 3, 1, 3), (3, 6, 2, 1, 6)]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_random_lines_match_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", " a\r", "c", "", "a much longer line"]
    docs = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(14))))
        for n in range(40)
    ]
    result_df = drop_repeated_lines(
        create_df(spark, docs), min_lines, long_line_chars=10
    )
    assert collect_tuples(result_df, "doc_id", "text", "n_lines_removed") == in_order(
        brute_force_deduplicate_lines(docs, min_lines, 10)
    )


def test_salting_frequent_lines_does_not_change_result(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(suffix_array, "MIN_SUFFIXES_PER_SALT", 10)
    docs = [
        (n, f"own {n}\nhome\nabout\nsection {n % 30}\ncontact\nend {n}")
        for n in range(100)
    ]
    result_df = drop_repeated_lines(create_df(spark, docs))
    assert collect_tuples(result_df, "doc_id", "text", "n_lines_removed") == in_order(
        brute_force_deduplicate_lines(docs, 2, 40)
    )


def test_removes_frequent_short_lines_and_counts_duplicate_rows_once(spark):
    frequent = [(n, f"own {n}\nShare this\nend {n}") for n in range(20)]
    rare = [(n, f"own {n}\nYes.\nend {n}") for n in range(20, 39)]
    result_df = drop_repeated_lines(create_df(spark, frequent + rare * 2))
    expected = [(*doc, 0) for doc in frequent[:1] + rare * 2] + [
        (n, f"own {n}\nend {n}", 1) for n in range(1, 20)
    ]
    assert collect_tuples(result_df, "doc_id", "text", "n_lines_removed") == in_order(
        expected
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}\np\nq" for i in range(20_000))
    docs = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (None, "a\nb"),
        (4, "a\n\nb\nc"),
        (5, "x\ny"),
        (5, "x\ny"),
        (6, "x\ny"),
    ]
    result_df = drop_repeated_lines(create_df(spark, [*docs, (7, long_text)]))
    deduplicated_text = "line 0\np\nq\n" + "\n".join(
        f"line {i}" for i in range(1, 20_000)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines_removed",
        "longest_run",
    ]
    assert collect_tuples(result_df, "doc_id", "text", "runs") == in_order(
        (doc_id, text, "runs")
        for doc_id, text in [
            *docs[:4],
            (4, "c"),
            *docs[5:7],
            (6, ""),
            (7, deduplicated_text),
        ]
    )


def test_empty_table(spark):
    assert drop_repeated_lines(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_data):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_data, "documents")
    ]
    actual = collect_tuples(
        line_dedup(spark, tiny_data), "doc_id", "text", "n_lines_removed"
    )
    assert actual == in_order(brute_force_deduplicate_lines(docs, 2, 40))
