"""Exact value counts and cumulative counts for many features across a reference and a current table.

Map-side aggregation avoids shuffling individual values. Each task counts the values in a batch of rows and emits one
partial result per feature and range, so a frequent value is shuffled once per batch. A single task merges the partial
counts for each range, and one summary row per range provides the offsets for cumulative counts across ranges.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by, union_all
from riskloom.operators.ordering import RANGE
from riskloom.operators.quantiles import sample_range_boundaries, coalesce_batches

CELLS_PER_RUN = 1 << 21

_KEYS = ["feature_no", RANGE]
_PIECES = f"feature_no bigint, {RANGE} bigint, in_reference boolean, distinct_values binary, counts binary"
_TOTALS = f"feature_no bigint, {RANGE} bigint, r bigint, c bigint, r_sum double, largest double"
_MERGED = f"""feature_no bigint, {RANGE} bigint, value double, previous double,
    r bigint, c bigint, r_through bigint, c_through bigint"""


def cumulative_value_counts(
    reference_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per ``feature_no`` and distinct finite ``value``, with the ``previous`` value in sort order.

    For the reference and current data respectively, ``r`` and ``c`` are the value counts, ``r_through`` and
    ``c_through`` are the inclusive cumulative counts, and ``n`` and ``m`` are the feature's total counts.
    ``r_total`` is the sum of the feature's reference values.
    """
    cast_exprs = [f"double({name}) AS {name}" for name in features]
    inputs = ((reference_df, True), (current_df, False))
    combined_df = union_all(
        df.selectExpr(*cast_exprs, f"{is_reference} AS _in_reference")
        for df, is_reference in inputs
    )
    range_groups = (
        partial_value_counts(
            combined_df, sample_range_boundaries(combined_df, features)
        )
        .repartition(*_KEYS)
        .groupBy(*_KEYS)
    )
    feature_window = "OVER (PARTITION BY feature_no)"
    preceding_window = f"OVER (PARTITION BY feature_no ORDER BY {RANGE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets_df = range_groups.applyInArrow(_add_up, _TOTALS).selectExpr(
        *_KEYS,
        f"coalesce(sum(r) {preceding_window}, 0) AS _r_before",
        f"coalesce(sum(c) {preceding_window}, 0) AS _c_before",
        f"max(largest) {preceding_window} AS _last_before",
        f"sum(r) {feature_window} AS n",
        f"sum(c) {feature_window} AS m",
        f"sum(r_sum) {feature_window} AS r_total",
    )
    return extend(
        range_groups.applyInArrow(_merge, _MERGED).join(F.broadcast(offsets_df), _KEYS),
        r_through="_r_before + r_through",
        c_through="_c_before + c_through",
        previous="coalesce(previous, _last_before)",
    ).drop(RANGE, "_r_before", "_c_before", "_last_before")


def partial_value_counts(df: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
    """Count occurrences of each finite value per batch, data set (reference or current), feature and range."""
    edges = [np.array(feature_cuts, float) for feature_cuts in cuts]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, CELLS_PER_RUN / (len(edges) + 1)):
            in_reference = batch["_in_reference"].to_numpy()
            for feature_no, feature_edges in enumerate(edges):
                values = batch[feature_no].to_numpy() + 0.0
                for is_reference in (True, False):
                    if len(
                        finite_values := values[
                            np.isfinite(values) & (in_reference == is_reference)
                        ]
                    ):
                        yield _count_values_by_range(
                            feature_no, is_reference, finite_values, feature_edges
                        )

    return df.mapInArrow(count_partition, _PIECES)


def _count_values_by_range(
    feature_no: int, in_reference: bool, cells: np.ndarray, edges: np.ndarray
) -> pa.RecordBatch:
    values, counts = np.unique(cells, return_counts=True)
    bounds = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
    range_ids = np.flatnonzero(np.diff(bounds))
    split_indices = bounds[range_ids[1:]]
    return pa.record_batch(
        {
            "feature_no": np.full(len(range_ids), feature_no),
            RANGE: range_ids,
            "in_reference": np.full(len(range_ids), in_reference),
            "distinct_values": [
                chunk.tobytes() for chunk in np.split(values, split_indices)
            ],
            "counts": [
                chunk.tobytes()
                for chunk in np.split(counts.astype(np.int32), split_indices)
            ],
        }
    )


def _unpack_partial_counts(
    pieces: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize partial counts into arrays of values, reference counts and current counts."""
    value_arrays = [
        np.frombuffer(chunk, float) for chunk in pieces["distinct_values"].to_pylist()
    ]
    counts = np.frombuffer(b"".join(pieces["counts"].to_pylist()), np.int32)
    in_reference = np.repeat(
        pieces["in_reference"].to_numpy(), list(map(len, value_arrays))
    )
    return np.concatenate(value_arrays), counts * in_reference, counts * ~in_reference


def _add_up(pieces: pa.Table) -> pa.Table:
    """Aggregate the partial counts for one feature and range into a summary row."""
    values, reference_counts, current_counts = _unpack_partial_counts(pieces)
    totals = {
        "r": reference_counts.sum(),
        "c": current_counts.sum(),
        "r_sum": (reference_counts * values).sum(),
        "largest": values.max(),
    }
    return pa.Table.from_pylist(
        [{key: pieces[key][0].as_py() for key in _KEYS} | totals]
    )


def _merge(pieces: pa.Table) -> pa.Table:
    """Merge the partial counts for one feature and range, and compute cumulative counts within that range."""
    all_values, *partial_counts = _unpack_partial_counts(pieces)
    values, inverse_indices = np.unique(all_values, return_inverse=True)
    reference_counts, current_counts = (
        np.bincount(inverse_indices, counts).astype(np.int64)
        for counts in partial_counts
    )
    return pa.table(
        {
            **{key: pa.repeat(pieces[key][0], len(values)) for key in _KEYS},
            "value": values,
            "previous": pa.array(np.roll(values, 1), mask=np.arange(len(values)) == 0),
            "r": reference_counts,
            "c": current_counts,
            "r_through": reference_counts.cumsum(),
            "c_through": current_counts.cumsum(),
        }
    )
