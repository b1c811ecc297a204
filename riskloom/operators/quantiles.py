"""Quantiles of many features at once, over their finite values.

Spark's exact ``percentile`` holds all distinct values of a column in one task. This module counts values per range
first and sorts only the few ranges that contain a requested rank, splitting them again if they are still large.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.frames import (
    extend,
    feature_array,
    feature_matrix,
    create_local_dataframe,
    aggregate_by,
    union_all,
)
from riskloom.functions.numbers import double, is_finite
from riskloom.operators.joins import SizedTable
from riskloom.operators.ordering import (
    RANGE,
    SAMPLES_PER_RANGE,
    find_keys_at_ranks_from_counts,
    bucketize,
    range_count,
)

# Features are read in strips (column groups), each by its own tasks. A narrow strip keeps a task's hash table in the
# CPU cache, and beyond 100 columns Spark would disable whole-stage codegen and vectorized reads.
MIN_STRIP_WIDTH = 10
MAX_STRIP_WIDTH = 64
PREFERRED_STRIPS = 8
MIN_EDGES = 31
# Rank lookups shuffle only the ranges that contain a requested rank, so finer ranges reduce the shuffle size.
MIN_RANK_EDGES = 127
MAX_EDGES = 1023
MAX_BROADCAST_EDGES = 1 << 22
# Target row count and maximum feature count that a task sorts at a time.
ROWS_PER_RUN = 1 << 18
MAX_RUN_WIDTH = 32
_CUTS = "feature_no int, cuts array<double>"

# Maps (row set index, feature index, sorted values) to output columns of equal length.
Condense = Callable[[int, int, np.ndarray], Sequence[np.ndarray]]


def feature_values(frame: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot to one row per finite value, with the ``keep`` expressions, ``feature_no`` (0-based) and ``value``."""
    width = min(
        max(math.ceil(len(features) / PREFERRED_STRIPS), MIN_STRIP_WIDTH),
        MAX_STRIP_WIDTH,
    )
    strip_dfs = []
    for offset in range(0, len(features), width):
        columns_sql = ", ".join(features[offset : offset + width])
        strip_df = frame.selectExpr(
            *keep, f"posexplode(array({columns_sql})) AS (feature_no, value)"
        )
        strip_dfs.append(
            extend(
                strip_df.filter(is_finite("value")),
                feature_no=f"feature_no + {offset}",
                value="value + 0D",
            )
        )
    return union_all(strip_dfs)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: float
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def coalesce_for_sorted_runs(frame: DataFrame, n_features: int) -> DataFrame:
    """Coalesce the partitions of a large, wide table for ``from_sorted_runs``.

    Its partitions have few rows each, which produces short runs, and the strips already provide enough parallelism.
    """
    n_strips = math.ceil(n_features / MAX_RUN_WIDTH)
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    if n_strips == 1 or (n_rows := frame.count()) <= ROWS_PER_RUN:
        return frame
    return frame.coalesce(math.ceil(max(n_rows / ROWS_PER_RUN, 2 * n_cores / n_strips)))


def from_sorted_runs(
    frame: DataFrame,
    features: Sequence[str],
    condense: Condense,
    schema: str,
    row_sets: Sequence[str] = ("true",),
) -> DataFrame:
    """Apply ``condense`` to each feature's sorted finite values, once per run of rows and row set.

    ``row_sets`` are SQL predicates and may overlap. Returns ``set_no``, ``feature_no`` and the columns of ``schema``.
    """

    def process_strip(
        offset: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for run in coalesce_batches(batches, ROWS_PER_RUN):
            row_masks = [column.to_numpy() for column in run.columns[: len(row_sets)]]
            matrices = [
                feature_matrix(chunk, min(width, n_features - offset))
                for chunk in run["_cells"].chunks
            ]
            for feature_no, feature_chunks in enumerate(zip(*matrices), offset):
                raw_values = np.concatenate(feature_chunks) + 0.0
                finite_mask = np.isfinite(raw_values)
                for set_no, row_mask in enumerate(row_masks):
                    if len(values := np.sort(raw_values[finite_mask & row_mask])):
                        result_arrays = condense(set_no, feature_no, values)
                        key_arrays = [
                            np.full(len(result_arrays[0]), index, np.int32)
                            for index in (set_no, feature_no)
                        ]
                        yield pa.record_batch(
                            [*key_arrays, *result_arrays], column_names
                        )

    output_schema = StructType.fromDDL(f"set_no int, feature_no int, {schema}")
    column_names = output_schema.names
    mask_exprs = [
        f"({predicate}) IS TRUE AS _in_{i}" for i, predicate in enumerate(row_sets)
    ]
    n_features = len(features)
    width = math.ceil(n_features / math.ceil(n_features / MAX_RUN_WIDTH))
    strip_exprs = {
        offset: feature_array(features[offset : offset + width])
        for offset in range(0, n_features, width)
    }
    return union_all(
        frame.selectExpr(*mask_exprs, f"{strip_expr} AS _cells").mapInArrow(
            partial(process_strip, offset), output_schema
        )
        for offset, strip_expr in strip_exprs.items()
    )


def add_feature_names(
    stats_df: DataFrame, features: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Replace ``feature_no`` with the ``feature`` name, adding a row with zero ``counts`` for each missing feature."""
    names_df = create_local_dataframe(
        stats_df.sparkSession,
        (
            {"feature_no": feature_no, "feature": name}
            for feature_no, name in enumerate(features)
        ),
        "feature_no int, feature string",
    )
    return (
        names_df.join(F.broadcast(stats_df), "feature_no", "left")
        .drop("feature_no")
        .fillna(0, list(counts))
    )


def list_for_feature(
    feature_lists: Sequence[Sequence[float]], element_type: str = "double"
) -> Column:
    """Return an array column that looks up the list for each row's ``feature_no``."""
    return F.from_json(
        F.lit(json.dumps(feature_lists)), f"array<array<{element_type}>>"
    )[F.col("feature_no")]


def sketch_edges(
    values_df: DataFrame, n_features: int, n_edges: int
) -> list[list[float]]:
    """Return up to ``n_edges`` observed values per feature that define approximately equal-frequency bins."""
    levels = ", ".join(f"{(k + 1) / (n_edges + 1)}D" for k in range(n_edges))
    sketch_expr = (
        f"array_distinct(percentile_approx(value, array({levels}), {8 * n_edges}))"
    )
    edges_by_feature = dict(
        aggregate_by(values_df, ["feature_no"], edges=sketch_expr).collect()
    )
    return [edges_by_feature.get(feature_no, []) for feature_no in range(n_features)]


def sample_range_boundaries(
    frame: DataFrame,
    features: Sequence[str],
    max_edges: int = MAX_BROADCAST_EDGES,
    min_edges: int = MIN_EDGES,
) -> list[list[float]]:
    """Return the lower bound of every range except the first, for each feature.

    The boundaries come from a sample and affect only load balancing, never results.
    """
    spark = frame.sparkSession
    n_rows = frame.count()
    n_features = len(features)
    n_edges = min(
        max(
            min(range_count(spark, n_rows * n_features), MAX_BROADCAST_EDGES)
            // n_features,
            min_edges,
        ),
        max_edges,
    )
    sample_df = frame.selectExpr(*features).sample(
        min(SAMPLES_PER_RANGE * n_edges / max(n_rows, 1), 1.0), seed=0
    )
    return sketch_edges(feature_values(sample_df, features), n_features, n_edges)


def value_ranges(
    frame: DataFrame,
    features: Sequence[str],
    *keep: str,
    max_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Return ``feature_values`` with a per-feature ``RANGE`` ID and ``opens_range``, true at a range's lower bound.

    A value with more than about one range's worth of rows is almost certainly a lower bound.
    """
    edges = sample_range_boundaries(frame, features, max_edges)
    edges_df = create_local_dataframe(
        frame.sparkSession,
        (
            {"feature_no": i, "cuts": feature_edges}
            for i, feature_edges in enumerate(edges)
        ),
        _CUTS,
    )
    values_df = feature_values(frame, features, *keep).join(
        F.broadcast(edges_df), "feature_no"
    )
    ranged_df = bucketize(
        values_df, RANGE, F.col("cuts"), max(1, *map(len, edges)), "<= value"
    )
    return extend(ranged_df, opens_range=f"get(cuts, {RANGE} - 1) <=> value").drop(
        "cuts"
    )


def order_statistics(
    frame: DataFrame, features: Sequence[str], ranks_expr: str
) -> DataFrame:
    """Find the exact values at ``ranks_expr``, a SQL array of ranks that may use the feature's value count ``n``.

    Returns one row per non-empty feature: ``feature_no``, ``n`` and ``found``, which holds each rank's ``value``
    and ``n_through``, the number of values at or below it. Tasks count values in sorted runs, so only the distinct
    values in ranges that contain a requested rank are emitted as rows.
    """
    edges = [
        np.array(feature_edges, float)
        for feature_edges in sample_range_boundaries(
            frame, features, MAX_EDGES, MIN_RANK_EDGES
        )
    ]
    keys = ["feature_no", RANGE]

    def count_per_range(
        _: int, feature_no: int, values: np.ndarray
    ) -> list[np.ndarray]:
        sizes = np.diff(
            np.searchsorted(values, edges[feature_no]), prepend=0, append=len(values)
        )
        return [np.flatnonzero(sizes), sizes[sizes > 0]]

    def count_ties(target_ranges: SizedTable) -> DataFrame:
        is_target = np.zeros((len(edges), max(map(len, edges)) + 1), bool)
        for feature_no, range_id in target_ranges.table.select(*keys).collect():
            is_target[feature_no, range_id] = True

        def count_ties_in_run(
            set_no: int, feature_no: int, values: np.ndarray
        ) -> list[np.ndarray]:
            range_ids, sizes = count_per_range(set_no, feature_no, values)
            distinct_values, counts = np.unique(
                values[is_target[feature_no, range_ids].repeat(sizes)],
                return_counts=True,
            )
            return [
                np.searchsorted(edges[feature_no], distinct_values, side="right"),
                distinct_values,
                counts,
            ]

        run_counts_df = from_sorted_runs(
            frame,
            features,
            count_ties_in_run,
            f"{RANGE} bigint, value double, n bigint",
        )
        return aggregate_by(run_counts_df, [*keys, "value"], _ties="sum(n)")

    range_counts_df = from_sorted_runs(
        frame, features, count_per_range, f"{RANGE} bigint, n bigint"
    )
    rank_values_df = find_keys_at_ranks_from_counts(
        aggregate_by(range_counts_df, keys, _size="sum(n)"),
        count_ties,
        ["feature_no"],
        ["value"],
        ranks_expr,
    )
    return aggregate_by(
        rank_values_df,
        ["feature_no", "n"],
        found="sort_array(collect_list(struct(slot, value, n_through)))",
    )


def exact_quantiles(
    frame: DataFrame, features: Sequence[str], /, **levels: float
) -> DataFrame:
    """Compute linearly interpolated quantiles, returning ``feature``, ``n_values`` and one column per named level."""
    positions = [f"({double(level)} * (n - 1))" for level in levels.values()]
    ranks = ", ".join(
        f"floor({position}) + 1, ceil({position}) + 1" for position in positions
    )
    quantile_exprs = [
        f"found[{2 * i}].value + (found[{2 * i + 1}].value - found[{2 * i}].value) * ({position} % 1) AS {name}"
        for i, (name, position) in enumerate(zip(levels, positions))
    ]
    stats_df = order_statistics(frame, features, f"array({ranks})")
    return add_feature_names(
        stats_df.selectExpr("feature_no", "n AS n_values", *quantile_exprs),
        features,
        ["n_values"],
    )


def approximate_quantiles(
    frame: DataFrame, features: Sequence[str], rank_error: float, /, **levels: float
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single scan, with a relative rank error of at most ``rank_error``."""
    sketch_expr = f"percentile_approx(value, array({', '.join(map(double, levels.values()))}), {int(2 / rank_error)})"
    stats_df = aggregate_by(
        feature_values(frame, features),
        ["feature_no"],
        n_values="count(*)",
        found=sketch_expr,
    )
    quantile_exprs = [f"found[{i}] AS {name}" for i, name in enumerate(levels)]
    return add_feature_names(
        stats_df.selectExpr("feature_no", "n_values", *quantile_exprs),
        features,
        ["n_values"],
    )
