"""Suffix array construction over many symbol sequences by distributed prefix doubling, using built-in expressions.

After a round at depth ``d``, a suffix's rank is the first index of the suffixes that share its first ``d`` symbols.
Those indices form a longest-common-prefix (LCP) interval. The next round splits each interval by the rank of the suffix
``d`` symbols ahead, which doubles the depth. The earliest member of an interval is the first occurrence of its prefix
and the others are duplicates, so each suffix tracks the deepest interval in which it was not the earliest.

A repeat cannot span a symbol that occurs only once. Such symbols are dropped after the first round and terminate the
preceding suffixes. A run of symbols between two of them is excluded from later rounds once all its ranks are final.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by, union_all
from riskloom.llm.frames import materialize_and_count

MIN_SUFFIXES_PER_SALT = 250_000
MAX_CROWDED_BUCKETS = 10_000
_PLACE = "struct(sequence, position)"
_STRETCH = "PARTITION BY sequence, stop"


def repeated_suffixes(symbols: DataFrame, exact_depth: int = 1) -> DataFrame:
    """Rank the suffixes that start with a repeated symbol, and find their common prefixes with earlier suffixes.

    ``symbols`` has a sortable ``sequence`` key, consecutive ``position`` numbers and a binary digest ``symbol``;
    other columns pass through. The result adds ``rank``, which orders the suffixes and is equal for identical ones,
    plus ``source`` and ``match_length``, the location and length in symbols of an earlier match. The length is 0 for a
    first occurrence. Otherwise it is more than half that of the longest earlier match, and is at least
    ``exact_depth`` if and only if that match is.
    """
    symbols, n_symbols = materialize_and_count(symbols)
    n_buckets = max(64, isqrt(n_symbols) // 4)
    suffixes_per_salt = max(MIN_SUFFIXES_PER_SALT, n_symbols // MAX_CROWDED_BUCKETS + 1)
    suffixes = _rank_by_first_symbol(symbols, n_buckets, suffixes_per_salt)
    finalized = []
    depth = 1
    while True:
        step = min(depth, exact_depth - depth) if depth < exact_depth else depth
        with_next_rank = extend(
            suffixes,
            next=f"lead(rank, {step}, -1) OVER ({_STRETCH} ORDER BY position)",
            is_needed=f"max(is_open) OVER ({_STRETCH})",
        )
        materialized, n_unresolved = materialize_and_count(with_next_rank, "is_open")
        finalized.append(materialized.filter("NOT is_needed"))
        if not n_unresolved:
            return union_all(finalized).drop("next", "is_needed", "is_open", "stop")
        depth += step
        refined = _refine_intervals(
            materialized.filter("is_open"),
            depth,
            f"(next + 1) div {n_symbols // n_buckets + 1}",
            suffixes_per_salt,
        )
        suffixes = refined.unionByName(materialized.filter("is_needed AND NOT is_open"))


def _rank_by_first_symbol(
    symbols: DataFrame, n_buckets: int, suffixes_per_salt: int
) -> DataFrame:
    """Rank suffixes by their first symbol, and compute the ``stop`` of each run of repeated symbols."""
    initial_state = {
        "rank": "0L",
        "is_open": "true",
        "stop": "position + 2",
        "match_length": "0",
        "source": "NULL",
    }
    unranked = extend(symbols.withColumnRenamed("symbol", "next"), **initial_state)
    bucket_expr = f"cast(conv(hex(substring(next, 1, 4)), 16, 10) AS long) div {2**32 // n_buckets + 1}"
    repeated = (
        _refine_intervals(unranked, 1, bucket_expr, suffixes_per_salt, min_size=2)
        .drop("next")
        .repartition("sequence")
        .distinct()
    )
    runs = extend(
        repeated,
        stretch="position - row_number() OVER (PARTITION BY sequence ORDER BY position)",
    )
    return extend(
        runs, stop="max(position) OVER (PARTITION BY sequence, stretch) + 1"
    ).drop("stretch")


def _refine_intervals(
    suffixes: DataFrame,
    depth: int,
    bucket: str,
    suffixes_per_salt: int,
    min_size: int = 1,
) -> DataFrame:
    """Split each LCP interval by ``next`` into intervals at ``depth``, and reassign its suffixes to them.

    Intervals can be heavily skewed, so suffixes are counted before any shuffle and the running count is computed at
    two levels: within and across buckets. The ``bucket`` expression must be non-decreasing in ``next``. The join
    back is salted for buckets with at least ``suffixes_per_salt`` suffixes, which bounds the number of salted buckets.
    """
    intervals = aggregate_by(
        suffixes,
        ["next", "rank"],
        size="count(*)",
        earliest=f"min({_PLACE})",
        longest="max(stop - position)",
    )
    intervals = extend(
        extend(intervals.filter(f"size >= {min_size}"), bucket=bucket),
        within_bucket="sum(size) OVER (PARTITION BY rank, bucket ORDER BY next) - size",
    )
    bucketed = extend(suffixes, bucket=bucket)
    bucket_sizes = aggregate_by(
        bucketed,
        ["rank", "bucket"],
        size="count(*)",
        n_salts=f"count(*) div {suffixes_per_salt} + 1",
    )
    bucket_offsets = bucket_sizes.selectExpr(
        "rank",
        "bucket",
        "n_salts",
        "sum(size) OVER (PARTITION BY rank ORDER BY bucket) - size AS before_bucket",
    )
    salted = extend(
        bucketed.join(
            F.broadcast(bucket_sizes.filter("n_salts > 1").drop("size")),
            ["rank", "bucket"],
            "left",
        ),
        salt="if(n_salts IS NULL, 0L, pmod(xxhash64(sequence, position), n_salts))",
    )
    ranked_intervals = intervals.join(bucket_offsets, ["rank", "bucket"]).selectExpr(
        "next",
        "rank",
        "earliest",
        "rank + before_bucket + within_bucket AS first_slot",
        f"size > 1 AND longest > {depth} AS can_split",
        "explode(sequence(0L, n_salts - 1)) AS salt",
    )
    prefix_length = f"least(stop - position, {depth})"
    is_longer_match = f"{_PLACE} > earliest AND {prefix_length} > match_length"
    reranked = extend(
        salted.join(ranked_intervals, ["next", "rank", "salt"]),
        rank="first_slot",
        is_open="can_split",
        match_length=f"if({is_longer_match}, {prefix_length}, match_length)",
        source=f"if({is_longer_match}, earliest, source)",
    )
    return reranked.select(*suffixes.columns)
