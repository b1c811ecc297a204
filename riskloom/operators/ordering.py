"""Exact running totals, ranks and order statistics for groups that are too large for one task.

A window over a whole group runs in a single task. To avoid that, rows are first split by sort key into ranges of
similar size. Windows run within each range, and one summary row per range carries results across range boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from riskloom.functions.frames import extend, aggregate_by
from riskloom.operators.joins import SizedTable, null_safe_join, materialize_with_size
from riskloom.sources.storage import JSON_OPTIONS, materialize, materialize_and_count

RANGE = "_range"
MIN_RANGES = 7
MIN_ROWS_PER_RANGE = 20_000
MAX_ROWS_PER_RANGE = 5_000_000
# A task buffers its rows once per distinct window sort order.
ROWS_PER_WINDOW_TASK = 400_000
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 20


def range_count(
    spark: SparkSession, n_rows: int, min_rows: int = MIN_ROWS_PER_RANGE
) -> int:
    """Choose a range count that bounds range size and uses every shuffle task without creating tiny ranges."""
    parallel_ranges = min(
        n_rows // min_rows, RANGES_PER_TASK * _shuffle_parallelism(spark)
    )
    return max(MIN_RANGES, parallel_ranges, 2 * n_rows // MAX_ROWS_PER_RANGE)


def _shuffle_parallelism(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def max_unsplit_group_rows() -> int:
    """Return the largest group size that can share a window task with other groups without being split into ranges."""
    return ROWS_PER_WINDOW_TASK // RANGES_PER_TASK


def partition_small_groups(
    frame: DataFrame, by: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition up to ``n_rows`` rows for windows over small groups, scaling the task count to bound task size."""
    n_tasks = n_rows // ROWS_PER_WINDOW_TASK
    if n_tasks > 1:
        return frame.repartition(
            max(n_tasks, _shuffle_parallelism(frame.sparkSession)), *by
        )
    return frame.repartition(*by)


def array_literal(json_text: str, element_type: DataType) -> Column:
    """Build an array literal of any element type from JSON, avoiding one JVM call per element."""
    return F.from_json(F.lit(json_text), ArrayType(element_type), JSON_OPTIONS)


def bucketize(
    frame: DataFrame, name: str, edges: Column, max_edges: int, test: str
) -> DataFrame:
    """Add a bucket index: the number of sorted ``edges`` that satisfy the predicate ``test``, e.g. ``"<= amount"``.

    Uses a binary search with one projection per step, so that it stays within whole-stage codegen.
    """
    frame = frame.withColumns({"_edges": edges, name: F.lit(0)})
    for bit in reversed(range(max_edges.bit_length())):
        step = 1 << bit
        frame = extend(
            frame,
            **{
                name: f"{name} + if(get(_edges, {name} + {step - 1}) {test}, {step}, 0)"
            },
        )
    return frame.drop("_edges")


def with_ranges(
    frame: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    min_rows: int = MIN_ROWS_PER_RANGE,
) -> DataFrame:
    """Add a ``RANGE`` ID column that is non-decreasing in key order.

    Range boundaries come from a bounded sample and affect only load balancing, never results. Use a lower
    ``min_rows`` for wide rows, which benefit from smaller ranges.
    """
    return _assign_ranges(
        frame, keys, n_rows, range_count(frame.sparkSession, n_rows, min_rows)
    )


def _assign_ranges(
    frame: DataFrame, keys: Sequence[str], n_rows: int, n_ranges: int
) -> DataFrame:
    keyed_df = extend(frame, _key=f"struct({', '.join(keys)})")
    fraction = SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1)
    sample_df = keyed_df.select("_key").sample(min(fraction, 1.0), seed=0)
    edges_df = aggregate_by(
        sample_df,
        [],
        cuts=f"filter(sort_array(collect_list(_key)), (key, i) -> (i + 1) % {SAMPLES_PER_RANGE} = 0)",
    )
    edges_json, n_edges = edges_df.select(
        F.to_json("cuts", JSON_OPTIONS), F.size("cuts")
    ).first()
    edges = array_literal(edges_json, keyed_df.schema["_key"].dataType)
    return bucketize(keyed_df, RANGE, edges, max(n_edges, 1), "<= _key").drop("_key")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``expression`` over a window frame of the sorted group.

    ``span`` selects the rows up to and including the current row (``through``), the preceding rows (``before``), the
    current and following rows (``onward``), or all rows (``group``). The aggregate resets for each value of the
    ``within`` columns, which must be non-decreasing in the sort order.
    """

    expression: str
    span: Literal["through", "before", "onward", "group"] = "through"
    aggregate: Literal["sum", "max"] = "sum"
    within: tuple[str, ...] = ()

    def carry(self, range_total: str, scope: Sequence[str]) -> str:
        """Build SQL for the carry from other ranges. Group totals are computed once to avoid rounding differences."""
        order = [] if self.span == "group" else [RANGE]
        return f"{self.aggregate}({range_total}) {_window_clause(scope, order, self._side, include_row=False)}"

    def value(self, carry_expr: str, scope: Sequence[str], order: Sequence[str]) -> str:
        """Build SQL that combines the aggregate within ``scope`` with the carry from the rest of the group."""
        window = _window_clause(
            scope,
            [] if self.span == "group" else order,
            self._side,
            self.span != "before",
        )
        local_expr = f"{self.aggregate}({self.expression}) {window}"
        if self.aggregate == "max":
            return f"greatest({carry_expr}, {local_expr})"
        if self.span == "group":
            return f"coalesce({carry_expr}, {local_expr}, 0)"
        return f"coalesce({carry_expr}, 0) + coalesce({local_expr}, 0)"

    @property
    def _side(self) -> str:
        return "DESC" if self.span == "onward" else "ASC"


def running(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, in ascending ``order``. The order should have no ties within a group."""
    frame, n_rows = materialize_and_count(frame)
    return running_counted(frame, by, order, n_rows, **columns)


def running_counted(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    n_rows: int,
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``running``, for a DataFrame of at most ``n_rows`` rows that is cheap to rescan.

    The task count scales with the row count to bound task size, regardless of the shuffle partitions setting.
    """
    n_tasks = n_rows // ROWS_PER_WINDOW_TASK
    ranged_df = _assign_ranges(
        frame,
        [*by, *order],
        n_rows,
        max(range_count(frame.sparkSession, n_rows), 2 * n_tasks),
    )
    return running_in_ranges(ranged_df, by, order, n_tasks, **columns)


def running_in_ranges(
    ranged_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    min_tasks: int = 1,
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``running``, for a DataFrame that has range IDs from ``with_ranges`` and is cheap to scan twice.

    If ``min_tasks`` exceeds 1, ranges are distributed round-robin across at least that many tasks.
    """
    reset_key_sets = list(dict.fromkeys(agg.within for agg in columns.values()))
    grouping_keys = [*by, *dict.fromkeys(chain(*reset_key_sets)), RANGE]
    totals_df = aggregate_by(
        ranged_df,
        grouping_keys,
        **{
            f"_{name}": f"{agg.aggregate}({agg.expression})"
            for name, agg in columns.items()
        },
    )
    if len(reset_key_sets) > 1:
        totals_df = materialize(totals_df)
    joined_df = ranged_df
    for reset_keys in reset_key_sets:
        scope, scope_aggs = [*by, *reset_keys], {
            name: agg for name, agg in columns.items() if agg.within == reset_keys
        }
        merge_exprs = {
            f"_{name}": f"{agg.aggregate}(_{name})" for name, agg in scope_aggs.items()
        }
        carries_df = _compute_range_carries(
            (
                aggregate_by(totals_df, [*scope, RANGE], **merge_exprs)
                if len(reset_key_sets) > 1
                else totals_df
            ),
            scope,
            scope_aggs,
        )
        joined_df = null_safe_join(
            joined_df, F.broadcast(carries_df), [*scope, RANGE], "left"
        )
    if min_tasks > 1:
        joined_df = joined_df.repartitionById(
            max(min_tasks, _shuffle_parallelism(ranged_df.sparkSession)), RANGE
        )
    return joined_df.selectExpr(
        *(name for name in ranged_df.columns if name != RANGE),
        *(
            f"{agg.value(f'_{name}_carry', [*by, *agg.within, RANGE], order)} AS {name}"
            for name, agg in columns.items()
        ),
    )


def running_by_group_size(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    min_rows: int,
    /,
    **columns: RunningAggregate,
) -> list[DataFrame]:
    """Like ``running``, for wide rows that are cheap to rescan and are grouped by the same keys downstream.

    The first DataFrame contains the groups that fit in one range. It is partitioned by group, so downstream steps
    need no shuffle. Any larger groups (always fewer than the number of ranges) are returned in a second DataFrame.
    They are split into ranges on the first ``order`` column.
    """
    n_rows = frame.count()
    max_group_rows = max(
        n_rows // range_count(frame.sparkSession, n_rows, min_rows), min_rows
    )
    large_groups = materialize_with_size(
        aggregate_by(frame, by, _size="count(*)")
        .filter(f"_size > {max_group_rows}")
        .drop("_size")
    )
    window_exprs = [
        f"{agg.value('NULL', [*by, *agg.within], order)} AS {name}"
        for name, agg in columns.items()
    ]
    if not large_groups.n_rows:
        return [frame.selectExpr("*", *window_exprs)]
    small_df, large_df = (
        null_safe_join(frame, large_groups.for_join(), by, how)
        for how in ("anti", "semi")
    )
    ranged_df = with_ranges(large_df, [*by, order[0]], large_df.count(), min_rows)
    return [
        small_df.selectExpr("*", *window_exprs),
        running_in_ranges(ranged_df, by, order, **columns),
    ]


def _compute_range_carries(
    totals_df: DataFrame, scope: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the partial aggregates carried into each range from the other ranges of its group.

    Only groups that span a range boundary need a row, so there are at most two rows per boundary for any group count.
    """
    carry_exprs = [
        f"{agg.carry(f'_{name}', scope)} AS _{name}_carry"
        for name, agg in columns.items()
    ]
    carries_df = totals_df.selectExpr(
        *scope, RANGE, *carry_exprs, f"count(*) {_window_clause(scope)} AS _n_ranges"
    )
    return carries_df.filter("_n_ranges > 1").drop("_n_ranges")


def find_keys_at_ranks(
    ranged_df: DataFrame, by: Sequence[str], order: Sequence[str], ranks_expr: str
) -> DataFrame:
    """Find the sort keys at the given ranks in each group, shuffling only the ranges that contain those ranks.

    ``ranks_expr`` is a SQL array of 1-based ranks that may reference ``by`` and the group size ``n``. Each rank that
    exists yields a row with ``by``, ``n``, its array index ``slot``, the ``order`` columns and ``n_through``, the
    number of rows up to and including that key. Ranges that are too large for one task are split again.
    """
    keys = [*by, RANGE]

    def count_ties(target_ranges: SizedTable) -> DataFrame:
        candidates_df = (
            null_safe_join(ranged_df, target_ranges.for_join().select(*keys), keys)
            if target_ranges.is_small
            else ranged_df
        )
        return aggregate_by(candidates_df, [*keys, *order], _ties="count(*)")

    return find_keys_at_ranks_from_counts(
        aggregate_by(ranged_df, keys, _size="count(*)"),
        count_ties,
        by,
        order,
        ranks_expr,
    )


def find_keys_at_ranks_from_counts(
    sizes_df: DataFrame,
    count_ties: Callable[[SizedTable], DataFrame],
    by: Sequence[str],
    order: Sequence[str],
    ranks_expr: str,
) -> DataFrame:
    """Like ``find_keys_at_ranks``, using row counts supplied by the caller.

    ``sizes_df`` has the row count ``_size`` per group and range. ``count_ties`` receives the ranges that contain a
    requested rank and must return at least their distinct keys, each with its row count ``_ties``.
    """
    keys = [*by, RANGE]
    sizes_df = extend(
        sizes_df,
        n=f"sum(_size) {_window_clause(by)}",
        _before=f"sum(_size) {_window_clause(by, [RANGE])} - _size",
    )
    ranks_df = sizes_df.selectExpr("*", f"posexplode({ranks_expr}) AS (slot, _rank)")
    range_ranks_df = aggregate_by(
        ranks_df.filter("_rank > _before AND _rank <= _before + _size"),
        [*keys, "n", "_before", "_size"],
        _ranks="collect_list(struct(slot, _rank))",
    )
    observation = Observation()
    target_ranges = materialize_with_size(
        range_ranks_df.observe(observation, F.expr("max(_size) AS largest"))
    )
    target_ranges_df = target_ranges.for_join()
    key_counts_df = count_ties(target_ranges)
    if (observation.get["largest"] or 0) > MAX_ROWS_PER_RANGE:
        local_counts_df = running(
            key_counts_df.withColumnRenamed(RANGE, "_outer"),
            [*by, "_outer"],
            order,
            _through=RunningAggregate("_ties"),
        )
        local_counts_df = local_counts_df.withColumnRenamed("_outer", RANGE)
    else:
        local_counts_df = extend(
            key_counts_df, _through=f"sum(_ties) {_window_clause(keys, order)}"
        )
    cumulative_df = extend(
        null_safe_join(local_counts_df, target_ranges_df, keys),
        n_through="_before + _through",
    )
    matched_df = cumulative_df.selectExpr("*", "inline(_ranks)").filter(
        "_rank > n_through - _ties AND _rank <= n_through"
    )
    return matched_df.select(*by, "n", "slot", *order, "n_through")


def _window_clause(
    partition_cols: Sequence[str],
    order: Sequence[str] = (),
    side: str = "ASC",
    include_row: bool = True,
) -> str:
    clauses = [f"PARTITION BY {', '.join(partition_cols)}"] if partition_cols else []
    if order:
        clauses.append(f"ORDER BY {', '.join(f'{key} {side}' for key in order)}")
        clauses.append(
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if include_row else '1 PRECEDING'}"
        )
    return f"OVER ({' '.join(clauses)})"
