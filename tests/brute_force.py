"""Brute-force reference implementations used to verify the library's results."""

import json
import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from riskloom.profiles import CARD


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def sorted_finite_values(values):
    return np.sort(
        [value for value in values if value is not None and math.isfinite(value)]
    )


def filter_usable_scores(rows):
    return [
        row
        for row in rows
        if row["y_true"] in (0, 1)
        and row["score"] is not None
        and 0 <= row["score"] <= 1
    ]


def roc_auc(rows):
    positives = np.array([row["score"] for row in rows if row["y_true"] == 1])[:, None]
    negatives = np.array([row["score"] for row in rows if row["y_true"] == 0])
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def average_precision(rows):
    scores = np.array([row["score"] for row in rows])
    labels = np.array([row["y_true"] for row in rows])
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else None


def confusion_counts(rows, threshold):
    """Return the true positive, false positive and false negative counts."""
    pairs = [(row["y_true"], row["score"] >= threshold) for row in rows]
    return pairs.count((1, True)), pairs.count((0, True)), pairs.count((1, False))


def isotonic(rows):
    """Fit an isotonic regression and return the fitted value at each distinct score, in ascending order."""
    blocks = []
    for score, tied_rows in sorted(group_rows(rows, "score").items()):
        scores, positives, size = (
            [score],
            sum(row["y_true"] for row in tied_rows),
            len(tied_rows),
        )
        while blocks and Fraction(*blocks[-1][1:]) >= Fraction(positives, size):
            prev_block = blocks.pop()
            scores, positives, size = (
                prev_block[0] + scores,
                prev_block[1] + positives,
                prev_block[2] + size,
            )
        blocks.append((scores, positives, size))
    return {
        score: positives / size
        for scores, positives, size in blocks
        for score in scores
    }


def distribution_distances(reference, current):
    """Return the Kolmogorov-Smirnov statistic and Wasserstein distance of two sorted samples."""
    points = np.union1d(reference, current)
    cdf_diffs = abs(
        reference.searchsorted(points, "right") / len(reference)
        - current.searchsorted(points, "right") / len(current)
    )
    return float(cdf_diffs.max()), float(cdf_diffs[:-1] @ np.diff(points))


def kolmogorov_tail(x):
    return (
        1.0
        if x == 0
        else 2
        * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 5000))
    )


def chi_square_tail(statistic, dof):
    if statistic == 0:
        return 1.0
    half = statistic / 2
    shapes = np.arange(dof % 2, dof - 1, 2) / 2
    terms = sum(
        math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
    )
    return terms + (math.erfc(math.sqrt(half)) if dof % 2 else 0)


def tree_expectation(tree, row, subset, node=0):
    """Return a subtree's expected output, conditioned on the features in ``subset``, and its cover."""
    if node >= len(tree["cuts"]):
        return (
            tree["leaves"][node - len(tree["cuts"])],
            tree["covers"][node - len(tree["cuts"])],
        )
    (left, left_cover), (right, right_cover) = (
        tree_expectation(tree, row, subset, 2 * node + side) for side in (1, 2)
    )
    cover = left_cover + right_cover
    feature = tree["features"][node]
    if feature in subset:
        return (left if row[feature] < tree["cuts"][node] else right), cover
    return (left * left_cover + right * right_cover) / cover, cover


def shapley_value(trees, row, features, feature):
    other_features = [name for name in features if name != feature]
    return sum(
        (
            tree_expectation(tree, row, {*subset, feature})[0]
            - tree_expectation(tree, row, subset)[0]
        )
        / (len(features) * math.comb(len(other_features), size))
        for size in range(len(features))
        for subset in combinations(other_features, size)
        for tree in trees
    )


def bundle_probability(bundle, values):
    row = dict(zip(CARD.features, values))
    row["time_s"] = (row["time_s"] - bundle["time_center"]) / bundle["time_scale"]
    row["amount"] = (row["amount"] - bundle["amount_center"]) / bundle["amount_scale"]
    return 1 / (
        1
        + math.exp(
            -bundle["base_margin"]
            - sum(tree_expectation(tree, row, row)[0] for tree in bundle["trees"])
        )
    )


def number(value):
    """Parse a JSON value or text field as a finite number, or return None."""
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        value = float(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def judge_request(request):
    """Validate a request and return its rejection reason, plus each transaction's invalid fields and parsed values."""
    if request["endpoint"] not in ("/predict", "/predict/batch"):
        return "unknown_endpoint", [], []
    try:
        body = json.loads(request["body"])
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return "malformed_body", [], []
    items = [body] if request["endpoint"] == "/predict" else body.get("transactions")
    if not isinstance(items, list) or not 1 <= len(items) <= 1000:
        return "bad_batch", [], []
    names = CARD.source_features
    values = [
        [number(item.get(name)) if isinstance(item, dict) else None for name in names]
        for item in items
    ]
    invalid_fields = [
        [
            name
            for name, value in zip(names, item)
            if value is None or (value < 0 and name in ("Time", "Amount"))
        ]
        for item in values
    ]
    return ("bad_transaction" if any(invalid_fields) else None), invalid_fields, values


def boosted_margins(values, labels, settings, n_train):
    """Fit standard second-order boosting on the first ``n_train`` rows, tree by tree, and return every row's margin."""
    rng = np.random.default_rng(settings.seed)
    margins = np.zeros(len(labels))
    levels = np.arange(1, settings.n_bins) / settings.n_bins
    bins = np.array(
        [
            np.searchsorted(np.quantile(column[:n_train], levels), column, "right")
            for column in values
        ]
    )
    weights = np.where(labels, settings.positive_weight, 1.0) * (
        np.arange(len(labels)) < n_train
    )

    def structure_score(gradient, hessian):
        return gradient**2 / (hessian + settings.l2_penalty)

    def grow_tree(rows, grad_hess, features, depth):
        total = grad_hess.sum(axis=1, keepdims=True)
        best = (1e-6, None, None)
        for feature in features if depth else ():
            left = np.cumsum(
                [np.bincount(bins[feature][rows], stat) for stat in grad_hess], axis=1
            )
            allowed = np.minimum(left, total - left)[1] >= settings.min_child_weight
            gains = (
                structure_score(*left)
                + structure_score(*(total - left))
                - structure_score(*total)
            ) * allowed
            best = max(
                best, (gains.max(), feature, gains.argmax()), key=lambda split: split[0]
            )
        if best[1] is None:
            margins[rows] -= (
                settings.learning_rate * total[0] / (total[1] + settings.l2_penalty)
            )
            return
        goes_left = bins[best[1]][rows] <= best[2]
        for child_indices in map(np.flatnonzero, (goes_left, ~goes_left)):
            grow_tree(
                rows[child_indices],
                grad_hess.take(child_indices, axis=1),
                features,
                depth - 1,
            )

    for _ in range(settings.n_trees):
        probs = 1 / (1 + np.exp(-margins))
        sample_weights = weights * (rng.random(len(labels)) < settings.row_share)
        features = rng.permutation(len(values))[
            : int(settings.feature_share * len(values))
        ]
        grow_tree(
            np.arange(len(labels)),
            sample_weights * [probs - labels, probs * (1 - probs)],
            features,
            settings.max_depth,
        )
    return margins
