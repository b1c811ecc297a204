"""Array-backed tree ensembles and batch scoring with Arrow UDFs."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.frames import feature_matrix, create_local_dataframe

# Trees are traversed in batches of this many (tree, row) pairs, which fit in the CPU cache.
PAIRS_PER_TRAVERSAL = 1 << 16


def predict_leaf_indices(
    values: np.ndarray, splits: np.ndarray, cuts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every input row for each tree. ``values`` has shape (n_features, n_rows).

    The rows at a node are stored as a bitset, so applying a split costs little more than the comparison itself.
    """
    n_rows = values.shape[1]
    depth = splits.shape[1].bit_length()
    batch_size = max(PAIRS_PER_TRAVERSAL // max(n_rows, 1), 1)
    for start in range(0, len(splits), batch_size):
        features = splits[start : start + batch_size]
        thresholds = cuts[start : start + batch_size]
        leaf_ids = np.zeros((len(features), n_rows), np.uint8)
        node_masks = [np.uint8(255)]
        for level in range(depth):
            child_masks = []
            for node, node_mask in enumerate(node_masks, 2**level - 1):
                feature_values = (
                    values[features[:, node]]
                    if len(features) > 1
                    else values[features[0, node]]
                )
                right_mask = node_mask & np.packbits(
                    feature_values >= thresholds[:, node, None], axis=1
                )
                child_masks += [node_mask ^ right_mask, right_mask]
            leaf_ids += leaf_ids
            leaf_ids += np.unpackbits(
                reduce(np.bitwise_or, child_masks[1::2]), axis=1, count=n_rows
            )
            node_masks = child_masks
        yield from leaf_ids


def sum_leaves(
    values: np.ndarray, splits: np.ndarray, cuts: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values one tree at a time, so that the result does not depend on the row's batch."""
    total = np.zeros(values.shape[1])
    for leaf_values, leaf_ids in zip(
        leaves, predict_leaf_indices(values, splits, cuts)
    ):
        total += leaf_values.take(leaf_ids)
    return total


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def node_sums(leaf_values: np.ndarray) -> np.ndarray:
    """Roll up leaf values through a full tree, returning one sum per node along the last axis, with leaves last."""
    levels = [leaf_values]
    while levels[0].shape[-1] > 1:
        levels.insert(0, levels[0][..., 0::2] + levels[0][..., 1::2])
    return np.concatenate(levels, axis=-1)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Full binary trees of equal depth, stored in arrays whose first axis is the tree index.

    At node i a row goes to node 2i + 1 if the feature at index ``splits[i]`` is below ``cuts[i]``, else to 2i + 2.
    Its margin is ``base_margin`` plus the ``leaves`` it reaches. ``covers`` is each leaf's training weight, and
    ``gains`` is each split's loss reduction.
    """

    features: tuple[str, ...]
    base_margin: float
    splits: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    covers: np.ndarray
    gains: np.ndarray

    @classmethod
    def from_record(
        cls, features: Sequence[str], base_margin: float, trees: Sequence[Mapping]
    ) -> "TreeEnsemble":
        """Deserialize an ensemble from its stored form, in which trees reference features by name."""
        index = {name: i for i, name in enumerate(features)}
        n_nodes = len(trees[0]["cuts"]) if trees else 1
        if n_nodes > 255:
            raise ValueError("trees deeper than 8 are not supported")
        return cls(
            features=tuple(features),
            base_margin=base_margin,
            splits=np.array(
                [[index[name] for name in tree["features"]] for tree in trees], int
            ).reshape(-1, n_nodes),
            cuts=np.array([tree["cuts"] for tree in trees], float).reshape(-1, n_nodes),
            leaves=np.array([tree["leaves"] for tree in trees], float).reshape(
                -1, n_nodes + 1
            ),
            covers=np.array([tree["covers"] for tree in trees], float).reshape(
                -1, n_nodes + 1
            ),
            gains=np.array(
                [tree.get("gains", [0] * n_nodes) for tree in trees], float
            ).reshape(-1, n_nodes),
        )

    def to_record(self) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict of ``from_record`` arguments."""
        fields = {
            name: getattr(self, name).tolist()
            for name in ("cuts", "leaves", "covers", "gains")
        }
        fields["features"] = np.array(self.features)[self.splits].tolist()
        trees = [dict(zip(fields, tree)) for tree in zip(*fields.values())]
        return {
            "features": list(self.features),
            "base_margin": self.base_margin,
            "trees": trees,
        }

    def probabilities(self, vectors: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each feature vector in a batch."""
        values = feature_matrix(vectors, len(self.features))
        return logistic(
            self.base_margin + sum_leaves(values, self.splits, self.cuts, self.leaves)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total gain, ranked from 1. Features with zero gain are omitted."""
        gains = np.bincount(self.splits.ravel(), self.gains.ravel(), len(self.features))
        ranked = sorted(
            (-gain / gains.sum(), name)
            for name, gain in zip(self.features, gains)
            if gain > 0
        )
        rows = [
            {"rank_no": i, "feature": name, "importance": -share}
            for i, (share, name) in enumerate(ranked, 1)
        ]
        return create_local_dataframe(
            spark, rows, "rank_no int, feature string, importance double"
        ).coalesce(1)


def predict_probability_by_model(
    ensembles: Sequence[TreeEnsemble], model_idx_expr: str = "0"
) -> Column:
    """Predict each row's probability with the ensemble at index ``model_idx_expr``, without preprocessing features."""

    @F.arrow_udf("double")
    def tree_probability(model_indices: pa.Array, vectors: pa.Array) -> pa.Array:
        indices = model_indices.to_numpy()
        result = np.empty(len(indices))
        for model_idx in np.unique(indices):
            mask = indices == model_idx
            result[mask] = ensembles[model_idx].probabilities(vectors.filter(mask))
        return pa.array(result)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on the score.
    scorer = tree_probability.asNondeterministic()
    return scorer(
        F.expr(model_idx_expr), F.expr(f"array({', '.join(ensembles[0].features)})")
    )
