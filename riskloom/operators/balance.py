"""Class imbalance statistics and class weights."""

from dataclasses import replace

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import double, rounded_ratio, ratio_or_zero
from riskloom.profiles import LABEL, BoostingSettings


def class_counts(df: DataFrame) -> DataFrame:
    """Return one row with the class counts, their ratios and the balancing ``positive_weight`` (two decimals)."""
    counts = aggregate_by(
        df,
        [],
        n_rows="count(*)",
        n_negatives=f"count_if({LABEL} = 0)",
        n_positives=f"count_if({LABEL} = 1)",
    )
    return extend(
        counts,
        positive_rate=ratio_or_zero("n_positives", "n_negatives + n_positives"),
        imbalance_ratio="try_divide(n_negatives, n_positives)",
        positive_weight=rounded_ratio("n_negatives", "greatest(n_positives, 1)"),
    )


def balancing_weight(train_df: DataFrame) -> float:
    """Return the unrounded ratio of negatives to positives."""
    counts = class_counts(train_df).first()
    return counts.n_negatives / max(counts.n_positives, 1)


def resolve_weight(settings: BoostingSettings, train_df: DataFrame) -> BoostingSettings:
    """Return the settings, replacing an ``"auto"`` positive weight with one computed from the training data."""
    if settings.positive_weight != "auto":
        return settings
    return replace(
        settings, positive_weight=class_counts(train_df).first().positive_weight
    )


def with_row_weights(split_df: DataFrame) -> DataFrame:
    """Add ``row_weight`` so both classes have equal total weight in the train split. It is null for other splits."""
    weight = double(balancing_weight(split_df.filter("split = 'train'")))
    return extend(
        split_df, row_weight=f"if(split = 'train', if({LABEL} = 1, {weight}, 1D), NULL)"
    )
