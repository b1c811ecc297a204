"""Connected components of a graph with 64-bit integer node ids.

Each round contracts the edges within each partition into stars, then applies pointer jumping: a join points every node
at its grandparent. Rounds repeat until only stars remain, which takes a logarithmic number of iterations. Edges are
always partitioned by child, so a component of any size is distributed across all tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.operators.joins import lookup_join, materialize_with_size
from riskloom.sources.storage import materialize_as_parquet

EDGES = "child long, parent long"
EDGES_IN_MEMORY = 1 << 20

EdgeArrays = tuple[np.ndarray, np.ndarray]


def find_spanning_edges(
    matches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> EdgeArrays:
    """Return a sparse edge list with the same connectivity as a boolean ``left`` by ``right`` adjacency matrix."""
    rows, columns = np.nonzero(matches)
    if len(rows) <= len(left) + len(right):
        return left[rows], right[columns]
    first_match = matches.argmax(axis=0)
    matched_columns = np.flatnonzero(matches.any(axis=0))
    left_adjacency = np.zeros((len(left), len(left)), bool)
    left_adjacency[rows, first_match[columns]] = True
    src, dst = np.nonzero(left_adjacency)
    return (
        np.concatenate([right[matched_columns], left[src]]),
        left[np.concatenate([first_match[matched_columns], dst])],
    )


def reduce_to_star_batches(
    edge_batches: Iterable[EdgeArrays],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into ``EDGES`` batches with the same components, using a bounded buffer."""
    buffer: list[EdgeArrays] = []
    buffer_size = 0
    for batch in edge_batches:
        buffer.append(batch)
        buffer_size += len(batch[0]) + 16
        if buffer_size >= EDGES_IN_MEMORY:
            yield _build_star_edges(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _build_star_edges(buffer)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of an ``EDGES`` DataFrame to its ``root``, the smallest node in its component."""
    while True:
        sorted_edges_df = edges.repartition("child").sortWithinPartitions(
            "child", "parent"
        )
        edges = materialize_as_parquet(
            sorted_edges_df.mapInArrow(
                lambda batches: reduce_to_star_batches(
                    _edges_from_sorted_batches(batches)
                ),
                EDGES,
            )
        )
        endpoints_df = edges.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (node, up)"
        )
        nodes = aggregate_by(endpoints_df, ["node"], up="min(up)", n_edges="count(*)")
        unconverged_nodes = materialize_with_size(
            nodes.filter("up IS NOT NULL AND n_edges > 1").selectExpr(
                "node AS parent", "up"
            )
        )
        if not unconverged_nodes.n_rows:
            return edges.selectExpr("child AS node", "parent AS root")
        grandparents_df = lookup_join(
            edges, unconverged_nodes, ["parent"], "child", "left"
        )
        edges = grandparents_df.selectExpr("child", "coalesce(up, parent) AS parent")


def label_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label nodes with their component. Each node represents ``n_rows`` rows, of which ``first`` is the smallest.

    Adds the columns ``root``, ``component_first``, ``component_rows`` and ``component_nodes``.
    """
    labelled_df = materialize_as_parquet(
        extend(
            nodes.join(connected_components(edges), "node", "left"),
            root="coalesce(root, node)",
        )
    )
    component_stats_df = aggregate_by(
        labelled_df,
        ["root"],
        component_first="min(first)",
        component_rows="sum(n_rows)",
        component_nodes="count(*)",
    )
    return extend(
        lookup_join(
            labelled_df,
            component_stats_df.filter("component_nodes > 1"),
            ["root"],
            "node",
            "left",
        ),
        component_first="coalesce(component_first, first)",
        component_rows="coalesce(component_rows, n_rows)",
        component_nodes="coalesce(component_nodes, 1)",
    )


def _edges_from_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[EdgeArrays]:
    """Yield edge arrays. A child continuing into the next batch is replaced by its last parent so it keeps one edge."""
    last_edge = None
    for batch in filter(len, batches):
        child = batch["child"].to_numpy()
        parent = batch["parent"].to_numpy()
        yield (
            child
            if last_edge is None
            else np.where(child == last_edge[0], last_edge[1], child)
        ), parent
        last_edge = child[-1], parent[-1]


def _build_star_edges(edge_batches: list[EdgeArrays]) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node reachable through the given edges."""
    left, right = zip(*edge_batches)
    nodes, endpoints = np.unique(np.concatenate(left + right), return_inverse=True)
    endpoints = endpoints.reshape(2, len(endpoints) // 2)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root[is_child]]})
