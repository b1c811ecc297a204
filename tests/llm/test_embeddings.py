import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import embeddings
from riskloom.llm.embeddings import (
    group_similar_embeddings,
    max_sketch_distance,
    passes_needed,
)
from riskloom.llm.queries import embedding_near_duplicates
from tests.helpers import INF, NAN, read_table_rows
from tests.llm.corpora import (
    create_df,
    find_connected_components,
    in_order,
    collect_tuples,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_groups(ids, vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = find_connected_components(
        range(len(ids)), np.argwhere(adjacency).tolist()
    )
    for i, vec_id in enumerate(ids):
        component_id = min(ids[member] for member in components[i])
        yield vec_id, int(adjacency[i].sum()) - 1, component_id, vec_id == component_id


def test_recall_of_pairs_at_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    bases, noise = l2_normalize(rng.standard_normal((2, 4000, 48)))
    orthogonal = l2_normalize(
        noise - (noise * bases).sum(axis=1, keepdims=True) * bases
    )
    cosines = np.where(np.arange(4000) % 2, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        [bases, 3 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    result_df = group_similar_embeddings(
        create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        window=16,
        recall=0.99,
    )
    duplicates = result_df.filter("NOT kept").collect()
    assert all(
        row.vec_id % 2 and row.component_id == row.vec_id - 4000 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.98 * 2000


@pytest.mark.parametrize("n_vectors", [3000, 12_000])
def test_recall_of_isolated_pairs_in_dense_region(
    spark, monkeypatch, tmp_path, n_vectors
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CROWD_BLOCK", 300)
    rng = np.random.default_rng(3)
    centroid = l2_normalize(rng.standard_normal(64))
    offsets, noise = l2_normalize(rng.standard_normal((2, n_vectors // 6, 64)))
    bases = l2_normalize(np.sqrt(0.85) * centroid + np.sqrt(0.15) * offsets)
    orthogonal = l2_normalize(
        noise - (noise * bases).sum(axis=1, keepdims=True) * bases
    )
    dense_cluster = np.vstack(
        [bases, 0.9501 * bases + np.sqrt(1 - 0.9501**2) * orthogonal]
    )
    vectors = np.vstack(
        [
            dense_cluster,
            l2_normalize(rng.standard_normal((n_vectors - len(dense_cluster), 64))),
        ]
    )
    adjacency = np.vstack(
        [block @ vectors.T >= 0.95 for block in np.array_split(vectors, 20)]
    )
    pq.write_table(
        pa.table({"vec_id": range(n_vectors), "embedding": vectors.tolist()}),
        tmp_path / "vectors.parquet",
    )
    result_df = group_similar_embeddings(spark.read.parquet(str(tmp_path)), window=16)
    _, n_links, component_ids = np.array(
        sorted(result_df.select("vec_id", "n_links", "component_id").collect())
    ).T
    src, dst = np.nonzero(np.triu(adjacency, 1))
    missed = component_ids[src] != component_ids[dst]
    assert len(src) >= len(bases) and missed.mean() <= 0.002
    n_missed_links = np.bincount(
        np.append(src[missed], dst[missed]), minlength=n_vectors
    )
    assert np.array_equal(n_links + n_missed_links, adjacency.sum(axis=1) - 1)


def test_counts_all_links_in_clusters_larger_than_window_and_block(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((3, 16))
    tight_cluster = centroids[0] + 0.02 * rng.standard_normal((150, 16))
    loose_cluster = centroids[1] + rng.uniform(
        0.02, 0.2, (200, 1)
    ) * rng.standard_normal((200, 16))
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            loose_cluster[:30],
            centroids[[2] * 90],
            rng.standard_normal((100, 16)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result_df = group_similar_embeddings(
        create_df(spark, zip(ids, vectors.tolist()), VECTORS_SCHEMA), window=32
    )
    assert collect_tuples(result_df, "*") == in_order(brute_force_groups(ids, vectors))


def test_compares_only_vectors_with_similar_sketches_and_isolated_pairs_once(
    spark, monkeypatch
):
    original_verify = embeddings._verified_edges
    compared = []

    def record_candidates(candidates_df, *args):
        compared.extend(candidates_df.selectExpr("first", "size(passes)").collect())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(embeddings, "_verified_edges", record_candidates)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 256))
    vectors[:50] = vectors[50:100] + 0.1 * rng.standard_normal((50, 256))
    result_df = group_similar_embeddings(
        create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    assert collect_tuples(
        result_df.filter("NOT kept"), "vec_id", "component_id"
    ) == in_order((n + 50, n) for n in range(50))
    assert sorted(map(tuple, compared)) == [(vec_id, 1) for vec_id in range(100)]


def test_max_sketch_distance_increases_at_lower_thresholds():
    assert (
        0
        == max_sketch_distance(1.0)
        < max_sketch_distance(0.95)
        < max_sketch_distance(0.5)
        < 189 // 2
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [2.0, 2.0]),
        (21, [1e300, 1e300]),
    ]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (None, [-1.0, 0.0]),
        (31, [1.0, 0, 0, 0, 0]),
        (30, [19.0, 5, 3, 2, 1]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)] + [
        (None, 0, None, False)
    ]
    expected += [(20, 3, 20, True)] * 2 + [(None, 3, 20, False), (21, 3, 20, False)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert collect_tuples(
        group_similar_embeddings(create_df(spark, rows, VECTORS_SCHEMA)), "*"
    ) == in_order(expected)


def test_empty_table(spark):
    assert group_similar_embeddings(create_df(spark, [], VECTORS_SCHEMA)).count() == 0


def test_larger_tables_need_more_passes():
    assert (
        passes_needed(10**4, 0.95, 128, 0.999)
        < passes_needed(10**9, 0.95, 128, 0.999)
        < 100
    )


def test_query_matches_brute_force(spark, small_data):
    rows = read_table_rows(small_data, "embeddings")
    expected = brute_force_groups(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_tuples(
        embedding_near_duplicates(spark, small_data), "*"
    ) == in_order(expected)
