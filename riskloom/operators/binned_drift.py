"""Drift metrics over reference bins. Current rows are only counted, so these metrics also suit streaming."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import double
from riskloom.functions.text import string_array_literal
from riskloom.operators.ordering import bucketize
from riskloom.operators.quantiles import (
    feature_values,
    order_statistics,
    list_for_feature,
    sketch_edges,
)
from riskloom.sources.storage import materialize

PSI_BINS = 10
MIN_BIN_PROPORTION = 0.0001


@dataclass(frozen=True)
class DecileBaseline:
    """Distinct decile edges and bin counts of the reference data, per feature."""

    features: tuple[str, ...]
    edges: list[list[float]]
    sizes: list[list[int]]

    @classmethod
    def fit(cls, reference: DataFrame, features: Sequence[str]) -> "DecileBaseline":
        """Compute the exact deciles. A feature without reference values has no bins."""
        ranks = ", ".join(
            f"({k} * n + {PSI_BINS - 1}) div {PSI_BINS}" for k in range(1, PSI_BINS)
        )
        edges = [[] for _ in features]
        sizes = [[] for _ in features]
        for feature_no, n_values, deciles in order_statistics(
            reference, features, f"array({ranks})"
        ).collect():
            cum_counts = {decile.value: decile.n_through for decile in deciles}
            edges[feature_no] = list(cum_counts)
            sizes[feature_no] = [
                high - low
                for low, high in zip(
                    [0, *cum_counts.values()], [*cum_counts.values(), n_values]
                )
            ]
        return cls(tuple(features), edges, sizes)

    def count_bins(self, current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the bin counts (``current_sizes``) per group and feature. A value on an edge goes to the lower bin."""
        values = feature_values(current, self.features, *by)
        binned = bucketize(
            values, "bin_no", list_for_feature(self.edges), PSI_BINS - 1, "< value"
        )
        count_exprs = ", ".join(
            f"count_if(bin_no = {bin_no})" for bin_no in range(PSI_BINS)
        )
        return aggregate_by(
            binned,
            [*by, "feature_no"],
            n_current="count(*)",
            current_sizes=f"array({count_exprs})",
        )

    def stability_index(
        self, bin_counts: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the population stability index ``psi`` per ``count_bins`` row; null if either sample is empty."""
        with_reference = extend(
            bin_counts.withColumn(
                "reference_sizes", list_for_feature(self.sizes, "bigint")
            ),
            n_reference="aggregate(reference_sizes, 0L, (total, size) -> total + size)",
        )
        min_share = double(MIN_BIN_PROPORTION)
        ref_share = f"greatest(size / n_reference, {min_share})"
        cur_share = f"greatest(current_sizes[i] / n_current, {min_share})"
        terms = f"transform(reference_sizes, (size, i) -> ({cur_share} - {ref_share}) * ln({cur_share} / {ref_share}))"
        both_non_empty = "n_reference > 0 AND n_current > 0"
        return with_reference.selectExpr(
            *by,
            f"{string_array_literal(self.features)}[feature_no] AS feature",
            "n_reference",
            "coalesce(n_current, 0) AS n_current",
            f"if({both_non_empty}, size(reference_sizes), NULL) AS n_bins",
            f"if({both_non_empty}, aggregate({terms}, 0D, (total, term) -> total + term), NULL) AS psi",
        )


def compute_psi(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index of each feature, binned by the reference deciles."""
    baseline = DecileBaseline.fit(reference, features)
    feature_indices = reference.sparkSession.range(
        len(features), numPartitions=1
    ).selectExpr("int(id) AS feature_no")
    return baseline.stability_index(
        feature_indices.join(
            F.broadcast(baseline.count_bins(current)), "feature_no", "left"
        )
    )


def approximate_ks(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    period: str,
    max_error: float = 0.01,
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic against the reference per period and feature, within ``max_error``.

    Each approximate quantile edge gets its own bin, so frequent values are counted exactly, and a bin between two
    edges holds less than ``max_error`` of the reference. The CDF difference is evaluated at both boundaries of
    every bin that is non-empty in the period.
    """
    n_edges = int(1.5 / max_error)
    edges = list_for_feature(
        sketch_edges(feature_values(reference, features), len(features), n_edges)
    )

    def count_bins(df: DataFrame, *by: str) -> DataFrame:
        bucketized = bucketize(
            feature_values(df, features, *by), "below", edges, n_edges, "< value"
        )
        binned = extend(
            bucketized.withColumn("edges", edges),
            bin_no="2 * below + int(get(edges, below) <=> value)",
        )
        return aggregate_by(binned, [*by, "feature_no", "bin_no"], size="count(*)")

    all_bins = reference.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS feature_no",
        f"explode(sequence(0, {2 * n_edges})) AS bin_no",
        "0L AS size",
    )
    reference_bins = aggregate_by(
        count_bins(reference).union(all_bins), ["feature_no", "bin_no"], r="sum(size)"
    )
    baseline = aggregate_by(
        extend(
            reference_bins,
            through="sum(r) OVER (PARTITION BY feature_no ORDER BY bin_no)",
        ),
        ["feature_no"],
        n_reference="sum(r)",
        r_below="concat(array(0L), sort_array(collect_list(through)))",
    )
    baseline = F.broadcast(materialize(baseline))
    current_bins = extend(
        count_bins(current, period),
        through=f"sum(size) OVER (PARTITION BY {period}, feature_no ORDER BY bin_no)",
        n_current=f"sum(size) OVER (PARTITION BY {period}, feature_no)",
    )
    ks_statistics = aggregate_by(
        current_bins.join(baseline, "feature_no"),
        [period, "feature_no"],
        n_current="sum(size)",
        ks_statistic="""max(greatest(
            abs(try_divide(r_below[bin_no], n_reference) - (through - size) / n_current),
            abs(try_divide(r_below[bin_no + 1], n_reference) - through / n_current)
        ))""",
    )
    periods = current.select(period).distinct()
    period_features = periods.selectExpr(
        period,
        f"posexplode({string_array_literal(list(features))}) AS (feature_no, feature)",
    )
    return (
        period_features.join(ks_statistics, [period, "feature_no"], "left")
        .join(baseline, "feature_no")
        .selectExpr(
            period,
            "feature",
            "n_reference",
            "coalesce(n_current, 0) AS n_current",
            "ks_statistic",
        )
    )
