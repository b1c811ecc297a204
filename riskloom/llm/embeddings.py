"""Detect near-duplicate vectors using random-projection LSH and a multi-pass sorted neighbourhood search.

In each pass, a vector's sort key packs the signs of its random projections into one integer. Similar vectors share
long prefixes and so sort close together, and each is compared with a bounded sliding window of its predecessors. The
verified pairs from all passes are merged into connected components. The number of passes grows with the table, so the
probability that a pair shares a prefix in at least one pass is the same at every size.

A *hot bucket* is a prefix shared by more vectors than fit in a window. Its vectors are also compared block by block,
so recall does not depend on the data distribution. The cost is quadratic in the bucket size, excluding its largest
component, whose members the sliding windows have already connected.

Shuffling every vector in every pass would move many times the table's size, so the passes first run on a sketch of
sign bits. A full vector is shuffled only in the passes where its sketch is close to a new set of neighbours.

A window cannot cover all of a vector's matches in a large group, so the links within each component are then counted
exactly, in tiles (pairs of blocks) and without materializing them. Exact duplicates are merged first. The *core* of a
large component is the set of vectors within half the threshold angle of its centroid. It is fully connected by the
triangle inequality, so core-to-core comparisons are skipped.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by
from riskloom.llm.arrays import split_batch_by_keys
from riskloom.llm.components import (
    EDGES,
    EdgeArrays,
    connected_components,
    label_nodes,
    find_spanning_edges,
    reduce_to_star_batches,
)
from riskloom.llm.frames import let, materialize_and_count, add_range_overlap
from riskloom.operators.joins import lookup_join, materialize_with_size
from riskloom.operators.ordering import MIN_RANGES, RANGE, with_ranges
from riskloom.sources.storage import materialize_as_parquet

KEY_BITS = 63
KEYS_PER_SKETCH = 3
SKETCH_MISS_CHANCE = 1e-4
MIN_PREFIX_BITS = 6
MIN_WINDOWS_PER_RANGE = 20
VECTORS_PER_BLOCK = 512
VECTORS_PER_CROWD_BLOCK = 2048
_MEETING = ["node", "partners", "pass_no"]
_CROWD = ["width", "pass_no", "prefix"]
_NORM = "sqrt(aggregate({0}, 0D, (total, x) -> total + double(x) * x))"


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    window: int = 128,
    recall: float = 0.999,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per vector: its id, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``.

    Vectors are linked if their cosine similarity, in double precision, is at least ``min_cosine``; there are no false
    positives. ``recall`` is the target probability of finding an isolated pair exactly at the threshold, regardless of
    the surrounding density. A vector that is null, empty or zero, or that has a null or non-finite element, is never
    linked, and vectors of different lengths are never linked to each other.
    Every row is treated as a separate vector, so duplicate rows link to each other. A row with a null id never supplies
    a component id and is not kept. Empty input yields no rows, and other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "min_cosine must lie in (0, 1], recall in (0, 1), and window must be positive"
        )
    is_valid_vector = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    hashed_df = extend(
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")),
        digest=f"if({is_valid_vector}, struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low), NULL)",
    )
    n_vectors = hashed_df.count()
    n_passes = passes_needed(n_vectors, min_cosine, window, recall)

    @F.arrow_udf("array<long>")
    def pass_keys(lists: pa.Array) -> pa.Array:
        return _compute_pass_keys(lists, n_passes + KEYS_PER_SKETCH - 1, seed)

    deduplicated_df = aggregate_by(
        hashed_df.where("digest IS NOT NULL"),
        ["digest"],
        vector="first(vector)",
        first="min(id)",
        n_rows="count(*)",
    )
    indexed_df = extend(
        deduplicated_df, node="monotonically_increasing_id()", width="size(vector)"
    )
    nodes, n_nodes = materialize_and_count(
        indexed_df.withColumn("keys", pass_keys("vector"))
    )

    candidates_df = _find_candidate_nodes(nodes, n_nodes, n_passes, window, min_cosine)
    edges = _verified_edges(candidates_df, window, min_cosine)
    prefix_expr = f"shiftright(key, {KEY_BITS - prefix_bits(n_vectors, window)})"
    sketches = extend(_compute_sketches(nodes, n_passes), prefix=prefix_expr).drop(
        "key"
    )
    hot_buckets = materialize_with_size(
        aggregate_by(sketches, _CROWD, size="count(*)")
        .where(f"size > {window}")
        .drop("size")
    )
    if hot_buckets.n_rows:
        edges = _add_hot_bucket_edges(
            edges,
            lookup_join(sketches, hot_buckets, _CROWD, "node"),
            nodes,
            window,
            min_cosine,
        )
        linked_nodes = materialize_with_size(
            edges.selectExpr(
                "explode(array(child, parent)) AS node", "true AS is_linked"
            ).distinct()
        )
        candidates_df = (
            nodes.join(linked_nodes.for_join(), "node", "left")
            .where("is_linked OR n_rows > 1")
            .drop("is_linked")
        )
    labelled_df = label_nodes(candidates_df.drop("keys", "passes"), edges).where(
        "component_rows > 1"
    )
    link_counts_df = _count_links(labelled_df, min_cosine).select(
        "digest", "component_first", "n_links"
    )
    return lookup_join(
        hashed_df.drop("vector"), link_counts_df, ["digest"], "id", "left"
    ).select(
        F.col("id").alias(id_col),
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component_first, id) AS component_id"),
        F.expr("coalesce(id = coalesce(component_first, id), false) AS kept"),
    )


def prefix_bits(n_vectors: int, window: int) -> int:
    """Return the prefix length that splits uniform data into buckets of half a window, so that few buckets are hot."""
    return max(math.ceil(math.log2(2 * max(n_vectors, 1) / window)), MIN_PREFIX_BITS)


def passes_needed(n_vectors: int, min_cosine: float, window: int, recall: float) -> int:
    """Return the passes needed to reach ``recall``. A pair sharing a prefix is compared in a window or a hot bucket."""
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** prefix_bits(
        n_vectors, window
    )
    recall_per_pass = min(collision_prob * (1 - SKETCH_MISS_CHANCE), recall)
    return math.ceil(math.log1p(-recall) / math.log1p(-recall_per_pass))


def max_sketch_distance(min_cosine: float) -> int:
    """Return the Hamming distance a pair at the threshold exceeds with probability at most ``SKETCH_MISS_CHANCE``."""
    n_bits = KEYS_PER_SKETCH * KEY_BITS
    mismatch_prob = math.acos(min_cosine) / math.pi
    distance_pmf = [
        math.comb(n_bits, n) * mismatch_prob**n * (1 - mismatch_prob) ** (n_bits - n)
        for n in range(n_bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(distance_pmf), 1 - SKETCH_MISS_CHANCE))


def _compute_sketches(nodes: DataFrame, n_passes: int) -> DataFrame:
    """Return the sort ``key`` and ``sketch`` of each node in each pass."""
    passes = nodes.selectExpr(
        "node",
        "width",
        "keys",
        f"posexplode(slice(keys, 1, {n_passes})) AS (pass_no, key)",
    )
    return extend(passes, sketch=f"slice(keys, pass_no + 1, {KEYS_PER_SKETCH})").drop(
        "keys"
    )


def _find_candidate_nodes(
    nodes: DataFrame, n_nodes: int, n_passes: int, window: int, min_cosine: float
) -> DataFrame:
    """Return the nodes with exact duplicates or candidate matches, and the ``passes`` in which to verify them.

    If several passes give a node the same candidate set, only the first is kept. No pair is lost, because both of its
    nodes have a new candidate set in the first pass that pairs them.
    """
    max_distance = max_sketch_distance(min_cosine)
    candidate_sets_df = _sort_into_overlapping_ranges(
        _compute_sketches(nodes, n_passes), n_nodes * n_passes, window
    ).mapInArrow(
        lambda batches: _find_window_candidates(batches, window, max_distance),
        ", ".join(f"{name} long" for name in _MEETING),
    )
    first_passes_df = aggregate_by(
        candidate_sets_df.repartition("node"),
        ["node", "partners"],
        pass_no="int(min(pass_no))",
    )
    passes_by_node = materialize_with_size(
        aggregate_by(first_passes_df, ["node"], passes="collect_set(pass_no)")
    )
    return materialize_as_parquet(
        nodes.join(passes_by_node.for_join(), "node", "left").where(
            "passes IS NOT NULL OR n_rows > 1"
        )
    )


def _verified_edges(suspects: DataFrame, window: int, min_cosine: float) -> DataFrame:
    """Rerun the passes on the candidates' full vectors. Omitting other nodes only moves them closer in sort order."""
    passes = suspects.selectExpr(
        "node", "width", "vector", "keys", "explode(passes) AS pass_no"
    )
    passes = extend(passes, key="keys[pass_no]").drop("keys")

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[EdgeArrays]:
        chunk_matches = _window_matches(
            batches,
            window,
            "vector",
            _to_scaled_matrix,
            lambda *matrices: _cosine_similarities(*matrices) >= min_cosine,
        )
        return (
            find_spanning_edges(matches, nodes, neighbours)
            for _, matches, nodes, neighbours in chunk_matches
        )

    sorted_df = _sort_into_overlapping_ranges(passes, passes.count(), window)
    return sorted_df.mapInArrow(
        lambda batches: reduce_to_star_batches(generate_edges(batches)), EDGES
    )


def _add_hot_bucket_edges(
    edges: DataFrame,
    members: DataFrame,
    nodes: DataFrame,
    window: int,
    min_cosine: float,
) -> DataFrame:
    """Add edges between matching ``members`` of each hot bucket that ``edges`` leaves in different components.

    As in the sliding windows, sketches are compared first, and full vectors only for the nodes with a sketch match.
    """
    max_distance = max_sketch_distance(min_cosine)

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        matches, left, right = _tile_matches(
            tile,
            "sketch",
            _to_sketch_matrix,
            lambda *matrices: _hamming_distances(*matrices) <= max_distance,
        )
        matched_indices = np.union1d(
            left[matches.any(axis=1)], right[matches.any(axis=0)]
        )
        return tile.select([*_CROWD, "node", "root"]).take(matched_indices)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        matches, left, right = _tile_matches(
            tile,
            "vector",
            _to_scaled_matrix,
            lambda *matrices: _cosine_similarities(*matrices) >= min_cosine,
        )
        root = tile["root"].to_numpy()
        return pa.Table.from_batches(
            reduce_to_star_batches(
                [find_spanning_edges(matches, root[left], root[right])]
            )
        )

    roots_df = connected_components(edges)
    members = materialize_as_parquet(
        extend(members.join(roots_df, "node", "left"), root="coalesce(root, node)")
    )
    schema = "width int, pass_no int, prefix long, node long, root long"
    sketch_matches = materialize_with_size(
        _build_hot_bucket_tiles(members, "sketch", window)
        .applyInArrow(find_tile_candidates, schema)
        .distinct()
    )
    existing_edges_df = roots_df.selectExpr("node AS child", "root AS parent")
    if not sketch_matches.n_rows:
        return existing_edges_df
    candidates_df = nodes.select("node", "vector").join(
        sketch_matches.for_join(), "node"
    )
    return existing_edges_df.unionByName(
        materialize_as_parquet(
            _build_hot_bucket_tiles(candidates_df, "vector", window).applyInArrow(
                find_tile_edges, EDGES
            )
        )
    )


def _build_hot_bucket_tiles(
    members: DataFrame, column: str, window: int
) -> GroupedData:
    """Tile each hot bucket for all-pairs comparison. Its largest component is the core if it exceeds ``window``."""
    component_sizes_df = aggregate_by(members, [*_CROWD, "root"], size="count(*)")
    core_size_expr = f"if(max(size) > {window}, max(size), 0)"
    block_counts_df = aggregate_by(
        component_sizes_df,
        _CROWD,
        core="max(struct(size, root)).root",
        outer_blocks=f"ceil((sum(size) - {core_size_expr}) / {VECTORS_PER_CROWD_BLOCK})",
        core_blocks=f"ceil({core_size_expr} / {VECTORS_PER_CROWD_BLOCK})",
    )
    with_block_counts_df = extend(
        lookup_join(members, block_counts_df, _CROWD, "node"),
        in_core="core_blocks > 0 AND root = core",
    )
    return _build_tiles(with_block_counts_df, _CROWD, "root", column)


def _build_tiles(
    with_block_counts_df: DataFrame, by: list[str], *columns: str
) -> GroupedData:
    """Hash each group into outer and core blocks, then group by block pair (``low``, ``high``) unless both are core."""
    blocks_df = extend(
        with_block_counts_df,
        block="if(in_core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks))",
    )
    paired_blocks_expr = "sequence(0, outer_blocks + if(in_core, 0, core_blocks) - 1)"
    block_pairs_df = blocks_df.where("outer_blocks > 0").selectExpr(
        "*", f"explode({paired_blocks_expr}) AS partner"
    )
    return block_pairs_df.selectExpr(
        *by,
        "node",
        *columns,
        "block",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    ).groupBy(*by, "low", "high")


def _tile_matches(
    tile: pa.Table,
    column: str,
    to_matrix: Callable[[pa.Array], np.ndarray],
    match_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a boolean matrix of cross-component matches, and the tile's row indices along each of its two axes."""
    values = to_matrix(tile[column])
    block = tile["block"].to_numpy()
    root = tile["root"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    return (
        match_fn(values[left], values[right]) & (root[left, None] != root[right]),
        left,
        right,
    )


def _sort_into_overlapping_ranges(
    passes: DataFrame, n_rows: int, window: int
) -> DataFrame:
    """Partition into sorted ranges that overlap by ``window`` rows, or by pass if the ranges would be too small."""
    sort_cols = ["width", "pass_no", "key", "node"]
    min_rows = MIN_WINDOWS_PER_RANGE * window
    if n_rows < MIN_RANGES * min_rows:
        ranges_df = passes.withColumn(RANGE, F.col("pass_no"))
    else:
        ranges_df = add_range_overlap(
            with_ranges(passes, sort_cols, n_rows, min_rows), sort_cols, before=window
        )
    return ranges_df.repartition(RANGE).sortWithinPartitions(RANGE, *sort_cols)


def _to_scaled_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix. Power-of-two scaling avoids overflow and preserves cosines."""
    values = (
        pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return pc.list_flatten(sketches).to_numpy().reshape(len(sketches), -1)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        (
            np.bitwise_count(left_keys[:, None] ^ right_keys)
            for left_keys, right_keys in zip(left.T, right.T)
        ),
        np.int16(0),
    )


def _compute_pass_keys(lists: pa.Array, n_passes: int, seed: int) -> pa.Array:
    keys = np.zeros((len(lists), n_passes), np.int64)
    dims = pc.list_value_length(lists).to_numpy()
    for dim in np.unique(dims):
        vectors = _to_scaled_matrix(lists.filter(dims == dim))
        rng = np.random.default_rng(seed)
        for pass_no in range(n_passes):
            sign_bits = vectors @ rng.standard_normal((dim, KEY_BITS)) > 0
            keys[dims == dim, pass_no] = sign_bits @ (1 << np.arange(KEY_BITS))
    return pa.ListArray.from_arrays(
        np.arange(len(lists) + 1, dtype=np.int32) * n_passes, keys.ravel()
    )


def _window_matches(
    batches: Iterable[pa.RecordBatch],
    window: int,
    column: str,
    to_matrix: Callable[[pa.Array], np.ndarray],
    match_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Compare ``column`` in each row of a sorted stream with the preceding ``window`` rows of the same pass.

    For each chunk with matches, yield the pass number, a boolean matrix, and the node ids of its rows and columns.
    """
    current_key = None
    for batch in batches:
        for group_key, group_rows in split_batch_by_keys(
            batch, [RANGE, "width", "pass_no"]
        ):
            for chunk in (
                group_rows[start : start + window]
                for start in range(0, len(group_rows), window)
            ):
                values = to_matrix(chunk[column])
                nodes = chunk["node"].to_numpy()
                if group_key != current_key:
                    current_key = group_key
                    buffered_values = values[:0]
                    buffered_nodes = nodes[:0]
                buffered_values = np.vstack([buffered_values[-window:], values])
                buffered_nodes = np.append(buffered_nodes[-window:], nodes)
                n_preceding = len(buffered_values) - len(chunk)
                matches = np.triu(
                    np.tril(match_fn(values, buffered_values), n_preceding - 1),
                    n_preceding - window,
                )
                if matches.any():
                    yield group_key[2], matches, nodes, buffered_nodes


def _find_window_candidates(
    batches: Iterable[pa.RecordBatch], window: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes with sketch matches in their window, each with a hash of its candidate set as ``partners``."""
    chunk_matches = _window_matches(
        batches,
        window,
        "sketch",
        _to_sketch_matrix,
        lambda *matrices: _hamming_distances(*matrices) <= max_distance,
    )
    for pass_no, matches, nodes, neighbours in chunk_matches:
        rows, columns = np.nonzero(matches)
        rows += len(neighbours) - len(nodes)
        # Offset the ids by 1, since node 0 would hash to 0 and not affect the sum.
        hashes = pd.util.hash_array(neighbours + 1).view(np.int64)
        src = np.append(rows, columns)
        dst = np.append(columns, rows)
        candidate_set_hashes = np.zeros(len(neighbours), np.int64)
        np.add.at(candidate_set_hashes, src, hashes[dst])
        matched_indices = np.flatnonzero(np.bincount(src))
        yield pa.record_batch(
            [
                neighbours[matched_indices],
                candidate_set_hashes[matched_indices],
                np.full(len(matched_indices), pass_no),
            ],
            _MEETING,
        )


def _count_links(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``n_links``, the exact number of other rows in a node's component that are linked to each of its rows."""
    nodes = materialize_as_parquet(_mark_cores(nodes, min_cosine))
    block_counts_df = aggregate_by(
        nodes.where(f"component_nodes > {VECTORS_PER_BLOCK}"),
        ["root"],
        outer_blocks=f"ceil(count_if(NOT in_core) / {VECTORS_PER_BLOCK})",
        core_blocks=f"ceil(count_if(in_core) / {VECTORS_PER_BLOCK})",
        core_rows="sum(if(in_core, n_rows, 0))",
    )
    with_block_counts_df = lookup_join(
        nodes, block_counts_df, ["root"], "node", "left"
    ).fillna({"outer_blocks": 1, "core_blocks": 0})

    def count_tile_matches(tile: pa.Table) -> pa.Table:
        vectors = _to_scaled_matrix(tile["vector"])
        block = tile["block"].to_numpy()
        matches = _cosine_similarities(vectors, vectors) >= min_cosine
        np.fill_diagonal(matches, True)
        if tile["low"][0] != tile["high"][0]:
            matches &= block[:, None] != block
        return pa.table(
            {"node": tile["node"], "n_matches": matches @ tile["n_rows"].to_numpy()}
        )

    tile_counts_df = _build_tiles(
        with_block_counts_df, ["root"], "n_rows", "vector"
    ).applyInArrow(count_tile_matches, "node long, n_matches long")
    match_counts_df = with_block_counts_df.join(
        aggregate_by(tile_counts_df, ["node"], n_matches="sum(n_matches)"),
        "node",
        "left",
    )
    return extend(
        match_counts_df,
        n_links="coalesce(n_matches, 0) + if(in_core, core_rows, 0) - 1",
    )


def _mark_cores(nodes: DataFrame, min_cosine: float) -> DataFrame:
    unit_vector_expr = let(
        "norm", _NORM.format("vector"), "transform(vector, x -> try_divide(x, norm))"
    )
    large_components_df = nodes.where(f"component_nodes > {VECTORS_PER_BLOCK}")
    axis_sums_df = aggregate_by(
        large_components_df.selectExpr(
            "root", f"posexplode({unit_vector_expr}) AS (axis, x)"
        ),
        ["root", "axis"],
        x="sum(x)",
    )
    centroids_df = aggregate_by(
        axis_sums_df, ["root"], centre="sort_array(collect_list(struct(axis, x))).x"
    )
    dot_product_expr = f"aggregate(zip_with({unit_vector_expr}, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    cosine_expr = f"try_divide({dot_product_expr}, {_NORM.format('centre')})"
    in_core = f"centre IS NOT NULL AND ({cosine_expr} >= {half_angle_cosine}D) IS TRUE"
    return extend(
        lookup_join(nodes, centroids_df, ["root"], "node", "left"), in_core=in_core
    ).drop("centre")
