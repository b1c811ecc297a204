"""Split labelled rows into ``train``, ``val`` and ``test`` sets."""

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, create_local_dataframe, aggregate_by
from riskloom.functions.hashing import hash_to_unit_interval
from riskloom.functions.numbers import double
from riskloom.operators.sampling import (
    assign_random_buckets,
    assign_ordered_buckets,
    exact_share,
    mark_sample,
)
from riskloom.profiles import LABEL, Profile, SplitSettings

SPLITS = ("train", "val", "test")

log = logging.getLogger(__name__)


def resolve_split_strategy(profile: Profile) -> str:
    """Return the configured split strategy, falling back to stratified if the profile has no time column."""
    return profile.split.strategy if profile.time_column else "stratified"


def split_rows(
    df: DataFrame, profile: Profile, counts: tuple[int, int] | None = None
) -> DataFrame:
    """Add ``split`` using the profile's strategy, and ``in_reference`` to flag train rows in the drift baseline."""
    settings = profile.split
    if resolve_split_strategy(profile) == "stratified":
        if settings.strategy == "temporal":
            log.warning(
                "profile %s has no time column; splitting it stratified instead of by time",
                profile.name,
            )
        return stratified_split(df, profile.id_column, settings, counts)
    split_df = temporal_split(df, profile.time_column, profile.id_column, settings)
    flagged_df = mark_sample(
        split_df,
        ["split", LABEL],
        profile.id_column,
        settings.reference_share,
        settings.seed,
    )
    return extend(flagged_df, in_reference="sampled AND split = 'train'").drop(
        "sampled"
    )


def stratified_split(
    df: DataFrame,
    id_column: str,
    settings: SplitSettings,
    counts: tuple[int, int] | None = None,
) -> DataFrame:
    """Randomly assign ``split`` and ``in_reference``, stratified by label.

    The test and val sizes are rounded up, and each split's positive count is within 1 of its proportional share.
    Pass ``counts`` as ``(n_rows, n_positives)`` to avoid recomputing them.
    """
    n_rows, n_positives = (
        counts
        or aggregate_by(
            df, [], n_rows="count(*)", n_positives=f"count_if({LABEL} = 1)"
        ).first()
    )
    test_share = exact_share(settings.test_size)
    val_share = exact_share(settings.val_size)
    n_test = math.ceil(n_rows * test_share)
    n_held_out = n_test + math.ceil((n_rows - n_test) * val_share / (1 - test_share))
    test_positives = _round_half_up(Fraction(n_positives * n_test, max(n_rows, 1)))
    held_out_positives = _round_half_up(
        Fraction(n_positives * n_held_out, max(n_rows, 1))
    )

    def bucket_bounds_expr(
        test_count: int, held_out_count: int, total_count: int
    ) -> str:
        reference_count = _round_half_up(
            (total_count - held_out_count) * exact_share(settings.reference_share)
        )
        return f"array({test_count}L, {held_out_count}L, {held_out_count + reference_count}L)"

    positive_bounds = bucket_bounds_expr(
        test_positives, held_out_positives, n_positives
    )
    negative_bounds = bucket_bounds_expr(
        n_test - test_positives, n_held_out - held_out_positives, n_rows - n_positives
    )
    bounds = f"if(_positive, {positive_bounds}, {negative_bounds})"
    flagged_df = extend(df, _positive=f"{LABEL} <=> 1")
    bucketed_df = assign_random_buckets(
        flagged_df, ["_positive"], id_column, settings.seed, bounds, "_part"
    )
    split_df = extend(
        bucketed_df,
        split="array('test', 'val', 'train', 'train')[_part]",
        in_reference="_part = 2",
    )
    return split_df.drop("_positive", "_part")


def _round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


def temporal_split(
    df: DataFrame, time_column: str, id_column: str, settings: SplitSettings
) -> DataFrame:
    """Add ``split`` in (time, id) order, from train (oldest) to test (newest). Held-out sizes are rounded down."""
    n_test, n_val = (
        f"(n * {share.numerator} div {share.denominator})"
        for share in map(exact_share, (settings.test_size, settings.val_size))
    )
    bucketed_df = assign_ordered_buckets(
        df,
        [time_column, id_column],
        f"array(n - {n_test} - {n_val}, n - {n_test})",
        "split",
    )
    return extend(bucketed_df, split="array('train', 'val', 'test')[split]")


def step_split(df: DataFrame, step_column: str, last_train_step: int) -> DataFrame:
    """Add ``split``: ``train`` up to and including ``last_train_step``, and ``test`` after it."""
    return extend(df, split=f"if({step_column} <= {last_train_step}, 'train', 'test')")


def hash_split(df: DataFrame, profile: Profile) -> DataFrame:
    """Add a deterministic ``split`` based only on a hash of the feature values.

    Split sizes are approximate, but each row is assigned independently: assignments stay stable as the table
    grows, and duplicates land in the same split.
    """
    settings = profile.split
    return extend(
        extend(df, _draw=hash_to_unit_interval(profile.features, settings.seed)),
        split=f"""CASE
            WHEN _draw < {double(settings.test_size)} THEN 'test'
            WHEN _draw < {double(settings.test_size + settings.val_size)} THEN 'val'
            ELSE 'train'
        END""",
    ).drop("_draw")


def summarize_splits(df: DataFrame, /, **extra_aggs: str) -> DataFrame:
    """Return the row count, positive count, positive rate and ``extra_aggs`` per split, including empty splits."""
    base_aggs = {
        "n_rows": "count(*)",
        "n_positives": f"count_if({LABEL} = 1)",
        "positive_rate": f"avg({LABEL})",
    }
    splits_df = create_local_dataframe(
        df.sparkSession, [{"split": name} for name in SPLITS], "split string"
    )
    return splits_df.join(
        F.broadcast(aggregate_by(df, ["split"], **base_aggs, **extra_aggs)),
        "split",
        "left",
    ).fillna(0, list(base_aggs))
