"""Exact Shapley (SHAP) values of a tree ensemble's margin, computed over DataFrames.

The value of a feature subset is the margin obtained by following the row at nodes that split on those features and
taking the cover-weighted average of both children elsewhere. A leaf's contribution involves only the features on
its path and depends only on which of the path's split conditions the row satisfies, so it is precomputed as a
lookup table. Adjacent leaves share most of their path, so they also share a table.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import feature_matrix, aggregate_by
from riskloom.functions.text import string_array_literal
from riskloom.models.bundle import Bundle
from riskloom.models.trees import TreeEnsemble, node_sums
from riskloom.operators.quantiles import add_feature_names


def with_contributions(df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``contributions``, one SHAP value per feature. They sum to the row's margin minus the expected margin."""
    trees = bundle.trees

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        values = _compute_contributions(
            trees, feature_matrix(vectors, len(trees.features))
        )
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, len(values), np.int32), values.T.ravel()
        )

    return df.withColumn("contributions", shapley_values(bundle.model_input(df)))


def top_contributions(
    shap_df: DataFrame, bundle: Bundle, id_column: str, top_n: int
) -> DataFrame:
    """Return each row's top contributions by absolute value, ranked from 1 with ties broken by feature name."""
    structs = f"""zip_with(
        contributions, {string_array_literal(bundle.trees.features)},
        (value, name) -> struct(0D - abs(value) AS weakness, name AS feature, value AS shap_value)
    )"""
    top_df = shap_df.selectExpr(
        id_column,
        f"posexplode_outer(slice(sort_array({structs}), 1, {top_n})) AS (i, top)",
    )
    return top_df.selectExpr(
        id_column, "i + 1 AS rank_no", "top.feature", "top.shap_value"
    )


def contribution_summary(shap_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the mean absolute, minimum and maximum contribution of each feature."""
    summary = aggregate_by(
        shap_df.selectExpr("posexplode_outer(contributions) AS (feature_no, value)"),
        ["feature_no"],
        n_rows="count(*)",
        mean_abs_shap="avg(abs(value))",
        min_shap="min(value)",
        max_shap="max(value)",
    )
    return add_feature_names(summary, bundle.trees.features, ["n_rows"])


def _compute_contributions(trees: TreeEnsemble, values: np.ndarray) -> np.ndarray:
    n_leaves = trees.leaves.shape[1]
    depth = n_leaves.bit_length() - 1
    path = ((n_leaves + np.arange(n_leaves))[:, None] >> np.arange(depth, -1, -1)) - 1
    parents, children = path[:, :-1], path[:, 1:]
    groups = _leaf_groups(parents, children % 2 == 0)
    contributions = np.zeros_like(values)
    for splits, cuts, leaves, covers in zip(
        trees.splits, trees.cuts, trees.leaves, node_sums(trees.covers)
    ):
        branch_probs = covers[children] / np.maximum(
            covers[parents], np.finfo(float).tiny
        )
        tables = leaves[:, None, None] * _path_shapley_values(
            splits[parents], branch_probs
        )
        for nodes, indices, offsets in groups:
            split_masks = np.zeros(values.shape[1], np.uint16)
            for node in nodes[::-1]:
                split_masks += split_masks
                split_masks += values[splits[node]] >= cuts[node]
            split_masks = split_masks.astype(int)
            for feature, shap_lookup in zip(
                splits[nodes], np.add.reduceat(tables.take(indices), offsets)
            ):
                contributions[feature] += shap_lookup.take(split_masks)
    return contributions


def _leaf_groups(
    parents: np.ndarray, is_right_child: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group adjacent leaves so that each group's paths span at most nine nodes.

    Each group holds its nodes, its indices into the flattened leaf tables, and each node's row offset in the indices.
    The indices have a row per leaf and path step, sorted by node, and a column per bitmask of nodes that branch right.
    """
    n_leaves, depth = parents.shape
    steps, groups = np.arange(depth), []
    for leaves in np.arange(n_leaves).reshape(
        -1, min(n_leaves, 8 if depth <= 5 else 4)
    ):
        nodes, bits = np.unique(parents[leaves], return_inverse=True)
        goes_right = (np.arange(2 ** len(nodes)) >> bits.reshape(-1, depth, 1)) & 1
        path_masks = (
            (goes_right == is_right_child[leaves, :, None]) << steps[:, None]
        ).sum(axis=1, keepdims=True)
        indices = (
            (leaves[:, None] * depth + steps)[..., None] * 2**depth + path_masks
        ).reshape(bits.size, -1)
        node_order = bits.argsort(axis=None, kind="stable")
        groups.append(
            (
                nodes,
                indices[node_order],
                np.searchsorted(bits.take(node_order), np.arange(len(nodes))),
            )
        )
    return groups


def _path_shapley_values(features: np.ndarray, branch_probs: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a leaf value of 1, indexed by leaf, path step and bitmask of satisfied conditions.

    A feature that repeats on a path is one player, attributed to its first step. The value function is a product, so
    a player's value is its own effect times the integral over t of the other players' factors, each present with
    probability t. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    depth = features.shape[1]
    same_feature = features[:, :, None] == features[:, None, :]
    player_mask = (
        same_feature & (same_feature.argmax(axis=2) == np.arange(depth))[:, :, None]
    )
    follows_path = (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1
    present = np.where(player_mask[..., None], follows_path, 1).prod(axis=2)
    absent = np.where(player_mask, branch_probs[:, None, :], 1).prod(axis=2)[..., None]
    other_players = ~np.eye(depth, dtype=bool)[..., None]
    integral = 0
    for point, weight in zip(*np.polynomial.legendre.leggauss((depth + 1) // 2)):
        factors = absent + (point + 1) / 2 * (present - absent)
        integral += (
            weight / 2 * np.where(other_players, factors[:, None], 1).prod(axis=2)
        )
    return (present - absent) * integral
