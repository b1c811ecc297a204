"""Joins for cases where few rows of a large table have a match, implemented with built-in expressions.

When the other side is too large to broadcast, a Bloom filter of its join keys is broadcast instead, as a table of at
most ``FILTER_SLOTS`` 64-bit masks. Rows rejected by the filter are never shuffled. The false positive rate rises as
the filter fills up, which affects performance but not correctness.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by
from riskloom.operators.joins import materialize_with_size

FILTER_SLOTS = 1 << 21
BITS_PER_KEY = 3


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Return all rows whose join key is in ``lookup_df``, plus any Bloom filter false positives."""
    return (
        _flag_possible_matches(df, lookup_df, on)
        .filter("_is_possible")
        .drop("_is_possible")
    )


def sparse_left_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left join with no shuffle if ``lookup_df`` is small; otherwise shuffle only rows passing ``bloom_prefilter``."""
    sized_lookup = materialize_with_size(lookup_df)
    if sized_lookup.is_small:
        return df.join(sized_lookup.for_join(), on, "left")
    flagged = _flag_possible_matches(df, sized_lookup.table, on)
    joined = flagged.filter("_is_possible").join(sized_lookup.table, on, "left")
    return joined.unionByName(
        flagged.filter("NOT _is_possible"), allowMissingColumns=True
    ).drop("_is_possible")


def _flag_possible_matches(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    slot_expr = f"pmod(shiftright(xxhash64({on}), {6 * BITS_PER_KEY}), {FILTER_SLOTS})"
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({on}), {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    bloom_filter = aggregate_by(
        extend(lookup_df, _slot=slot_expr), ["_slot"], _mask=f"bit_or({bits_expr})"
    )
    with_masks = extend(df, _slot=slot_expr).join(
        F.broadcast(bloom_filter), "_slot", "left"
    )
    return extend(
        with_masks, _is_possible=f"_mask IS NOT NULL AND (({bits_expr}) & ~_mask) = 0"
    ).drop("_slot", "_mask")
