"""Exact isotonic calibration for many groups at once, and reliability tables.

The pool adjacent violators algorithm (PAVA) can be applied to any sorted range of scores, in any order. Each task
therefore pools its own partition, and only the few remaining blocks are merged per group. MLlib's
``IsotonicRegression`` would need one job per group.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import log_odds_bin
from riskloom.operators.curves import HAS_VALID_LABEL_AND_SCORE
from riskloom.operators.joins import lookup_join
from riskloom.sources.storage import materialize_and_count

MAX_BLOCKS_PER_MERGE = 1_000_000
CELLS_PER_LOG_ODDS = 8
_BLOCK = ["low", "high", "n_rows", "n_positives"]


def fit_isotonic_levels(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a non-decreasing least-squares regression of the label on the score, from ``score_counts`` output.

    Returns one row per level: its ``low`` and ``high`` score, ``n_rows``, ``n_positives`` and the positive rate
    ``calibrated``.
    """
    blocks = counts.selectExpr(
        *by,
        "score AS low",
        "score AS high",
        "n_pos + n_neg AS n_rows",
        "n_pos AS n_positives",
    )

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _pool_adjacent_violators(batch, by)

    def pool_group(group: pd.DataFrame) -> pd.DataFrame:
        return _pool_adjacent_violators(group.sort_values("low"), by)

    schema, prev_n_blocks = blocks.schema, np.inf
    while True:
        sorted_blocks = blocks.repartitionByRange(*by, "low").sortWithinPartitions(
            *by, "low"
        )
        blocks, n_blocks = materialize_and_count(
            sorted_blocks.mapInPandas(pool_partition, schema)
        )
        # Once a pass no longer halves the block count, the count is close to the size of the final result.
        if n_blocks <= MAX_BLOCKS_PER_MERGE or n_blocks > prev_n_blocks / 2:
            return extend(
                blocks.groupBy(*by).applyInPandas(pool_group, schema),
                calibrated="n_positives / n_rows",
            )
        prev_n_blocks = n_blocks


def _pool_adjacent_violators(blocks: pd.DataFrame, by: Sequence[str]) -> pd.DataFrame:
    """Merge adjacent sorted blocks within each group until their positive rates are strictly increasing."""
    group_ids = (
        blocks.groupby(list(by), dropna=False, sort=False).ngroup().to_numpy()
        if by
        else np.zeros(len(blocks))
    )
    n_rows, n_positives = blocks["n_rows"].to_numpy(), blocks["n_positives"].to_numpy()
    first_idx = np.arange(len(blocks))
    while True:
        is_block_start = np.r_[
            True,
            (np.diff(n_positives / n_rows) > 0) | (np.diff(group_ids[first_idx]) != 0),
        ]
        if is_block_start.all():
            break
        starts = np.flatnonzero(is_block_start)
        first_idx, n_rows, n_positives = first_idx[starts], *(
            np.add.reduceat(n, starts) for n in (n_rows, n_positives)
        )
    high = np.maximum.reduceat(blocks["high"].to_numpy(), first_idx)
    return blocks.iloc[first_idx].assign(
        high=high, n_rows=n_rows, n_positives=n_positives
    )[[*by, *_BLOCK]]


def calibrate(
    scored: DataFrame, levels: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Add ``calibrated``: constant within a level, linear between levels and clipped outside the fitted range.

    The value is null for groups without levels. Each linear segment is exploded into the score bins it overlaps,
    which turns the range join into an equi-join.
    """
    window = f"OVER ({'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY low)"
    segments = extend(
        levels,
        start=f"if(lag(low) {window} IS NULL, 0D, low)",
        stop=f"lead(low, 1, 2D) {window}",
        next_value=f"coalesce(lead(calibrated) {window}, calibrated)",
    )
    bin_range = f"sequence({log_odds_bin('start', CELLS_PER_LOG_ODDS)}, {log_odds_bin('stop', CELLS_PER_LOG_ODDS)})"
    segments_by_bin = aggregate_by(
        extend(segments, _cell=f"explode({bin_range})"),
        [*by, "_cell"],
        _pieces="collect_list(struct(start, high, stop, calibrated AS value, next_value))",
    )
    binned = extend(scored, _cell=log_odds_bin(score, CELLS_PER_LOG_ODDS))
    increment = f"(piece.next_value - piece.value) * (greatest({score} - piece.high, 0D) / (piece.stop - piece.high))"
    in_segment = f"{score} >= piece.start AND {score} < piece.stop"
    interpolated = (
        f"if({in_segment}, least(piece.value + {increment}, piece.next_value), NULL)"
    )
    joined = lookup_join(
        binned,
        segments_by_bin,
        [*by, "_cell"],
        spread_by=", ".join(scored.columns),
        how="left",
    )
    return extend(
        joined, calibrated=f"array_max(transform(_pieces, piece -> {interpolated}))"
    ).drop("_cell", "_pieces")


def level_counts(levels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert fitted levels to the ``score_counts`` schema, using the calibrated value as the score."""
    return levels.selectExpr(
        *by,
        "calibrated AS score",
        "n_positives AS n_pos",
        "n_rows - n_positives AS n_neg",
    )


def reliability_table(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score per equal-width score bin."""
    return aggregate_by(
        extend(
            scored.where(HAS_VALID_LABEL_AND_SCORE),
            bin_no=f"int(least(floor({n_bins} * score), {n_bins - 1}))",
        ),
        [*by, "bin_no"],
        n_rows="count(*)",
        n_positives="count_if(y_true = 1)",
        mean_score="avg(score)",
        observed_rate="avg(y_true)",
        brier="avg(pow(score - y_true, 2))",
    )
