import random
import re
from itertools import combinations

import pytest
import xxhash

from riskloom.llm import components, simhash
from riskloom.llm.components import EDGES, connected_components
from riskloom.llm.queries import simhash_near_duplicates
from riskloom.llm.simhash import (
    drop_near_duplicates,
    near_fingerprint_edges,
    group_by_simhash,
)
from riskloom.operators import joins
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_df,
    find_connected_components,
    in_order,
    random_text,
    collect_tuples,
    split_words,
)

UINT64_MASK = 2**64 - 1
LONG_TEXT = random_text(1, 70_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t"),
    (4, "Ab É"),
    (5, "ab  É"),
    (6, "ab é"),
    (None, "ab é"),
    (None, "alone"),
]
EDGE_CASE_DOCS += [
    (8, LONG_TEXT),
    (7, f"{LONG_TEXT} more"),
    (9, "x y"),
    (9, "x y"),
    (9, "other words"),
]


def brute_force_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def brute_force_groups(docs):
    hashed_docs = [(doc_id, brute_force_simhash(text)) for doc_id, text in docs]
    fingerprints = {fingerprint for _, fingerprint in hashed_docs}
    groups = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    for doc_id, fingerprint in hashed_docs:
        ids = [
            other_id
            for other_id, other_fingerprint in hashed_docs
            if other_fingerprint in groups[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


def find_component_roots(nodes, edges):
    return in_order(
        (node, min(group))
        for node, group in find_connected_components(nodes, edges).items()
        if node != min(group)
    )


def test_connected_components_of_chain_star_and_random_graphs(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 1)
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 2000))]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        actual = collect_tuples(
            connected_components(spark.createDataFrame(edges, EDGES)), "node", "root"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == find_component_roots(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 5), (4, 1000), (1, 1000), (7, 1000)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, block_size
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_BLOCK", block_size)
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centers = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = {
        *centers,
        *(
            flip_random_bits(center, distance + index % 2)
            for index, center in enumerate(centers)
        ),
    }
    fingerprints |= {flip_random_bits(centers[2], rng.randrange(8)) for _ in range(500)}
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges = near_fingerprint_edges(
        spark.createDataFrame(zip(signed), "node long"), distance
    ).collect()
    assert find_component_roots(signed, edges) == find_component_roots(
        signed, brute_force_near_pairs(signed, distance)
    )


def test_edge_cases_match_brute_force(spark):
    assert collect_tuples(
        group_by_simhash(create_df(spark, EDGE_CASE_DOCS)), "*"
    ) == in_order(brute_force_groups(EDGE_CASE_DOCS))


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(create_df(spark, EDGE_CASE_DOCS))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_tuples(deduplicated_df, "doc_id", "text") == in_order(
        EDGE_CASE_DOCS[index] for index in (0, 3, 5, 7, 9, 10, 12)
    )


def test_text_column_is_shuffled_once(spark, many_tasks, tiny_data, capsys):
    drop_near_duplicates(spark.read.parquet(f"{tiny_data}/documents.parquet")).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert (
        sum(bool(re.search("_row#|text#", columns)) for columns in exchange_inputs) == 1
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_data):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_data, "documents")
    ]
    assert collect_tuples(simhash_near_duplicates(spark, tiny_data), "*") == in_order(
        brute_force_groups(docs)
    )
