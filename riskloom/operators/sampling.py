"""Exact-size, reproducible random sampling that does not depend on row order or partitioning.

An exact-size sample needs no global sort. Only the sort keys at bucket boundaries are looked up, using a narrow
projection. Each row then compares its own key with those boundaries, so the wide rows are never shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.hashing import shuffle_key
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import (
    RANGE,
    array_literal,
    find_keys_at_ranks,
    with_ranges,
)
from riskloom.sources.storage import JSON_OPTIONS

# Up to this many boundaries are inlined in the query plan as literals; beyond that, they are joined to the rows.
MAX_INLINED_BOUNDARIES = 16
# Random sort keys are uniform, so this many leading bits split them into equal-sized ranges.
SAMPLE_RANGE_BITS = 10


def exact_share(share: float) -> Fraction:
    """Convert a decimal to an exact fraction (0.15 becomes 3/20) to avoid off-by-one sample sizes."""
    return Fraction(str(share))


def assign_random_buckets(
    df: DataFrame,
    by: Sequence[str],
    id_column: str,
    seed: int,
    end_ranks_expr: str,
    output_column: str,
) -> DataFrame:
    """Randomly split each group into buckets, adding the 0-based bucket index as ``output_column``.

    ``end_ranks_expr`` is a SQL array of cumulative bucket sizes, omitting the last. It may reference ``by`` and the
    group size ``n``.
    """
    keyed_df = extend(df, _draw=shuffle_key(id_column, seed))
    ranged_df = keyed_df.selectExpr(
        *by,
        "_draw",
        id_column,
        f"shiftright(_draw, {64 - SAMPLE_RANGE_BITS}) AS {RANGE}",
    )
    return _assign_buckets(
        keyed_df, ranged_df, by, ["_draw", id_column], end_ranks_expr, output_column
    ).drop("_draw")


def assign_ordered_buckets(
    df: DataFrame,
    order: Sequence[str],
    end_ranks_expr: str,
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``assign_random_buckets``, but in ascending ``order``, which must end in a unique column."""
    keys = [*by, *order]
    return _assign_buckets(
        df,
        with_ranges(df.select(*keys), keys, df.count()),
        by,
        order,
        end_ranks_expr,
        output_column,
    )


def _assign_buckets(
    df: DataFrame,
    ranged_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    end_ranks_expr: str,
    output_column: str,
) -> DataFrame:
    """Assign each row a bucket index by counting its group's boundaries at or before the row's sort key."""
    group_key = f"struct({', '.join(['0 AS _whole', *by])})"
    sort_key = f"struct({', '.join(order)})"
    start_keys_df = find_keys_at_ranks(
        ranged_df, by, order, f"transform({end_ranks_expr}, last -> last + 1)"
    )
    boundaries_df = start_keys_df.selectExpr(
        f"struct({group_key} AS of_group, {sort_key} AS key) AS start"
    )
    json_boundaries = [
        row[0]
        for row in boundaries_df.select(F.to_json("start", JSON_OPTIONS)).take(
            MAX_INLINED_BOUNDARIES + 1
        )
    ]
    if len(json_boundaries) <= MAX_INLINED_BOUNDARIES:
        df = df.withColumn(
            "_starts",
            array_literal(
                f"[{','.join(json_boundaries)}]", boundaries_df.schema["start"].dataType
            ),
        )
        bucket_expr = " + ".join(
            [
                "0",
                *(
                    f"if({_at_or_after_boundary(f'_starts[{i}]', by, order)}, 1, 0)"
                    for i in range(len(json_boundaries))
                ),
            ]
        )
    else:
        group_boundaries_df = aggregate_by(
            extend(boundaries_df, _group="start.of_group"),
            ["_group"],
            _starts="collect_list(start)",
        )
        df = lookup_join(
            extend(df, _group=group_key),
            group_boundaries_df,
            ["_group"],
            spread_by=sort_key,
            how="left",
        )
        bucket_expr = f"coalesce(array_size(filter(_starts, start -> start.key <= {sort_key})), 0)"
    return extend(df, **{output_column: bucket_expr}).drop("_starts", "_group")


def _at_or_after_boundary(
    boundary: str, by: Sequence[str], order: Sequence[str]
) -> str:
    """Build a predicate matching rows in the boundary's group that sort at or after it, with nulls first.

    Every downstream scan evaluates this predicate, so it compares individual columns instead of building structs.
    """
    predicate = "true"
    for name in reversed(order):
        bound = f"{boundary}.key.{name}"
        predicate = f"({bound} < {name} OR {bound} IS NULL AND {name} IS NOT NULL OR {bound} <=> {name} AND {predicate})"
    return " AND ".join(
        [*(f"{boundary}.of_group.{name} <=> {name}" for name in by), predicate]
    )


def mark_sample(
    df: DataFrame, by: Sequence[str], id_column: str, share: float, seed: int
) -> DataFrame:
    """Add a ``sampled`` flag that is true for exactly ``share`` of each group, rounded to the nearest row."""
    bucketed_df = assign_random_buckets(
        df, by, id_column, seed, f"array({sample_size_expr('n', share)})", "sampled"
    )
    return extend(bucketed_df, sampled="sampled = 0")


def sample_size_expr(count_expr: str, share: float) -> str:
    """Build SQL for ``count_expr`` multiplied by ``share``, rounded half up."""
    fraction = exact_share(share)
    return f"(({count_expr} * {2 * fraction.numerator} + {fraction.denominator}) div {2 * fraction.denominator})"


def assign_folds(
    df: DataFrame, by: Sequence[str], id_column: str, n_folds: int, seed: int
) -> DataFrame:
    """Add ``fold_no``; within each group the fold sizes differ by at most 1."""
    end_ranks = ", ".join(f"n * {fold} div {n_folds}" for fold in range(1, n_folds))
    return assign_random_buckets(
        df, by, id_column, seed, f"array({end_ranks})", "fold_no"
    )


def sample_rows(df: DataFrame, id_column: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, or all if there are fewer, numbered from 1 in ``draw_no``."""
    keyed_df = extend(df, _draw=shuffle_key(id_column, seed))
    # The sample is the rows with the lowest random keys. Prefilter so that each input partition does not have to
    # send `size` candidates. The probability that a sampled row lies above this cutoff is below 1e-40.
    cutoff_fraction = Fraction(2 * size + 200, max(df.count(), 1))
    if cutoff_fraction < 1:
        keyed_df = keyed_df.filter(f"_draw <= {int(cutoff_fraction * 2**64) - 2**63}L")
    sample_df = keyed_df.orderBy("_draw", id_column).limit(size)
    return extend(
        sample_df, draw_no=f"row_number() OVER (ORDER BY _draw, {id_column})"
    ).drop("_draw")
