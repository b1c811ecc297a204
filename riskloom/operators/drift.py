"""Exact two-sample drift tests between reference rows and current rows, for all features in one job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.distributions import chi_square_tail, kolmogorov_tail
from riskloom.functions.frames import extend, aggregate_by
from riskloom.functions.numbers import double
from riskloom.operators.ordering import RunningAggregate, running
from riskloom.operators.quantiles import (
    feature_values,
    add_feature_names,
    list_for_feature,
    sketch_edges,
)
from riskloom.operators.value_counts import cumulative_value_counts
from riskloom.sources.storage import materialize

SIGNIFICANCE = 0.05
SMALLEST_P_VALUE = 1e-6
DISTANCE_LIMIT = 0.1
SMALLEST_STD = 0.001
LARGE_REFERENCE = 1000
FEW_VALUES = 5
DATASET_DRIFT_SHARE = 0.5

_POINT = "struct(value, r_through, r_sum)"
_BOTH_SIDES = "n_reference > 0 AND n_current > 0"
_NORMALIZED_DISTANCE = f"distance / greatest(reference_std, {double(SMALLEST_STD)})"
_KS_TAIL = kolmogorov_tail(
    "ks_statistic * sqrt(n_reference / (n_reference + n_current) * n_current)"
)
_Z_TAIL = f"if(n_distinct = 1, 1D, {chi_square_tail('z_squared', '1')})"
_CHI_SQUARE_TAIL = f"""CASE
    WHEN n_unseen > 0 THEN 0D WHEN n_distinct = 1 THEN 1D ELSE {chi_square_tail("chi_square", "n_distinct - 1")}
END"""


def compare_features(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the sample sizes and statistics for all tests, one row per feature. Spark prunes unused columns.

    Values are pre-aggregated before a single range-partitioned shuffle. Both inputs are scanned several times.
    """
    counts = cumulative_value_counts(reference, current, features)
    count_columns = ["n_reference", "n_current", "n_distinct", "n_unseen"]
    return add_feature_names(
        _aggregate_statistics(counts, ["feature_no"]), features, count_columns
    )


def _aggregate_statistics(cum_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``cumulative_value_counts`` output into one row of statistics per group."""
    shares = extend(
        cum_counts,
        gap_below="abs(try_divide(r_through - r, n) - try_divide(c_through - c, m))",
        p="try_divide(r, n)",
        q="try_divide(c, m)",
    )
    divergence = "if(p = 0, 0D, p * ln(2 * p / (p + q))) + if(q = 0, 0D, q * ln(2 * q / (p + q)))"
    pooled_variance = "min((r + c) / (n + m) * (1 - (r + c) / (n + m)) * (try_divide(1, n) + try_divide(1, m)))"
    return aggregate_by(
        shares,
        by,
        n_reference="sum(r)",
        n_current="sum(c)",
        n_distinct="count(*)",
        n_unseen="sum(if(r = 0, c, 0))",
        ks_statistic="max(gap_below)",
        distance="sum(gap_below * (value - coalesce(previous, value)))",
        reference_std="sqrt(sum(if(m > 0, p * pow(if(r = 0, 0D, value - r_total / n), 2), NULL)))",
        js_distance=f"sqrt(abs(sum({divergence})) / 2)",
        chi_square="sum(if(r > 0, m * pow(q - p, 2) / p, NULL))",
        z_squared=f"try_divide(pow(max(gap_below), 2), {pooled_variance})",
    )


def _p_value(tail_probability: str) -> str:
    return f"if({_BOTH_SIDES}, greatest({tail_probability}, {double(SMALLEST_P_VALUE)}), NULL)"


def _is_significant(p_value: str) -> str:
    return f"coalesce({p_value} < {double(SIGNIFICANCE)}, false)"


def _reaches_distance_limit(distance: str) -> str:
    return f"coalesce({distance} >= {double(DISTANCE_LIMIT)}, false)"


def _select_feature_results(statistics: DataFrame, *columns: str) -> DataFrame:
    return statistics.selectExpr("feature", "n_reference", "n_current", *columns)


def ks_test(statistics: DataFrame) -> DataFrame:
    """Return the two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value."""
    results = _select_feature_results(
        statistics, "ks_statistic", f"{_p_value(_KS_TAIL)} AS p_value"
    )
    return extend(results, drifted=_is_significant("p_value"))


def wasserstein_test(statistics: DataFrame) -> DataFrame:
    """Return the Wasserstein distance, both raw and normalized by the reference standard deviation."""
    results = _select_feature_results(
        statistics,
        "distance",
        "reference_std",
        f"{_NORMALIZED_DISTANCE} AS normalized_distance",
    )
    return extend(results, drifted=_reaches_distance_limit("normalized_distance"))


def jensen_shannon_test(statistics: DataFrame) -> DataFrame:
    """Return the Jensen-Shannon distance between the category distributions, using natural logarithms."""
    return _select_feature_results(
        statistics,
        "n_distinct AS n_categories",
        "js_distance",
        f"{_reaches_distance_limit('js_distance')} AS drifted",
    )


def chi_square_test(statistics: DataFrame) -> DataFrame:
    """Run a chi-square goodness-of-fit test against the reference proportions. An unseen category counts as drift."""
    results = _select_feature_results(
        statistics, "n_unseen", "chi_square", f"{_p_value(_CHI_SQUARE_TAIL)} AS p_value"
    )
    return extend(results, drifted=_is_significant("p_value"))


def run_auto_drift_tests(
    statistics: DataFrame, max_categories: int = FEW_VALUES
) -> DataFrame:
    """Select and run a drift test for each feature based on its cardinality and the reference size.

    With a large reference any shift is significant, so a distance is used instead of a p-value. A feature with at
    most ``max_categories`` distinct values is treated as categorical.
    """
    with_test_name = extend(
        statistics,
        test_name=f"""CASE
            WHEN NOT ({_BOTH_SIDES}) THEN NULL
            WHEN n_reference > {LARGE_REFERENCE} THEN if(n_distinct > {max_categories}, 'wasserstein', 'jensen_shannon')
            WHEN n_distinct > {max_categories} THEN 'ks'
            WHEN n_distinct > 2 THEN 'chi_square'
            ELSE 'z'
        END""",
    )
    scored = extend(
        with_test_name,
        drift_score=f"""CASE test_name
            WHEN 'wasserstein' THEN {_NORMALIZED_DISTANCE}
            WHEN 'jensen_shannon' THEN js_distance
            WHEN 'ks' THEN {_p_value(_KS_TAIL)}
            WHEN 'chi_square' THEN {_p_value(_CHI_SQUARE_TAIL)}
            WHEN 'z' THEN {_p_value(_Z_TAIL)}
        END""",
    )
    drifted = f"if(n_reference > {LARGE_REFERENCE}, {_reaches_distance_limit('drift_score')}, {_is_significant('drift_score')})"
    return _select_feature_results(
        scored, "n_distinct", "test_name", "drift_score", f"{drifted} AS drifted"
    )


def drift_by_period(
    reference: DataFrame, current: DataFrame, features: Sequence[str], period: str
) -> DataFrame:
    """Run the Wasserstein test for each ``period`` against the full reference, without replicating the reference.

    With F the reference CDF and G a period's CDF, the distance is the difference of their means plus twice the
    area where G lies above F. G stays at a constant level between consecutive values of a period, so that area
    follows from the reference's cumulative count and sum at both endpoints and where F reaches that level.
    """
    by = ["feature_no", period]
    reference_values = feature_values(reference, features)
    all_values = feature_values(
        current.filter(f"{period} IS NOT NULL"), features, period
    )
    all_values = all_values.unionByName(reference_values, allowMissingColumns=True)
    # Centre on the approximate reference median so running sums stay precise for values far from zero.
    median = F.get(
        list_for_feature(sketch_edges(reference_values, len(features), 1)), 0
    )
    centred = all_values.withColumn("value", F.col("value") - median).filter(
        "value IS NOT NULL"
    )
    counts = aggregate_by(
        centred, [*by, "value"], r=f"count_if({period} IS NULL)", c=f"count({period})"
    )
    running_sums = {
        "r_through": RunningAggregate("r"),
        "r_sum": RunningAggregate("r * value"),
    }
    totals = {
        "n": RunningAggregate("r", "group"),
        "r_total": RunningAggregate("r * value", "group"),
    }
    cum_counts = materialize(
        running(counts, ["feature_no"], ["value", period], **running_sums, **totals)
    )
    steps = running(
        cum_counts.filter("c > 0"),
        by,
        ["value"],
        c_before=RunningAggregate("c", "before"),
        m=RunningAggregate("c", "group"),
        start=RunningAggregate(_POINT, "before", "max"),
    )
    steps = materialize(extend(steps, level="c_before / m * n"))

    def build_area_expr(stop: str) -> str:
        """Return SQL for the area between the level and the cumulative reference count, from step start to ``stop``."""
        at_stop, at_start = (
            f"({point}.value * (level - {point}.r_through) + {point}.r_sum)"
            for point in (stop, "start")
        )
        return f"({at_stop} - {at_start})"

    full_step_area = f"if(r_through < level, {build_area_expr(_POINT)}, 0D)"
    tail_area = "if(c_before + c = m, r_total - r_sum - value * (n - r_through), 0D)"
    baseline = cum_counts.filter("r > 0")
    crossings = _add_reference_crossings(
        baseline, steps.filter("start.r_through < level AND level <= r_through"), period
    )
    terms = steps.selectExpr(
        *by,
        f"(value - r_total / n) * c / m + 2 * ({full_step_area} + {tail_area}) / n AS term",
    )
    terms = terms.union(
        crossings.selectExpr(*by, f"2 * {build_area_expr('reached')} / n")
    )
    std_devs = aggregate_by(
        baseline,
        ["feature_no"],
        reference_std="sqrt(sum(r / n * pow(value - r_total / n, 2)))",
    )
    distances = aggregate_by(terms, by, distance="sum(term)").join(
        F.broadcast(std_devs), "feature_no"
    )
    results = extend(distances, normalized_distance=_NORMALIZED_DISTANCE).withColumn(
        "feature", F.lit(list(features))[F.col("feature_no")]
    )
    return results.selectExpr(
        period,
        "feature",
        "normalized_distance",
        f"{_reaches_distance_limit('normalized_distance')} AS drifted",
    )


def _add_reference_crossings(
    baseline: DataFrame, steps: DataFrame, period: str
) -> DataFrame:
    """Add ``reached``, the first point where the cumulative reference count is at least the step's level."""
    queries = steps.selectExpr(
        "feature_no", period, "start", "n", "level", "false AS answers"
    )
    reference_points = baseline.selectExpr(
        "feature_no",
        "double(r_through) AS level",
        "true AS answers",
        f"{_POINT} AS point",
    )
    next_point = RunningAggregate(
        "if(answers, struct(-level, point), NULL)", "onward", "max"
    )
    combined = queries.unionByName(reference_points, allowMissingColumns=True)
    matched = running(
        combined, ["feature_no"], ["level", "answers"], nearest=next_point
    )
    return extend(matched.filter("NOT answers"), reached="nearest.point")


def drift_summary(
    report: DataFrame, n_features: int, retrain_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the drifted features and their share. ``decision`` is ``retrain`` strictly above ``retrain_share``."""
    summary = aggregate_by(
        report,
        by,
        drift_share=f"count_if(drifted) / {n_features}",
        drifted_columns="sort_array(collect_list(if(drifted, feature, NULL)))",
    )
    return extend(
        summary,
        dataset_drift=f"drift_share >= {double(DATASET_DRIFT_SHARE)}",
        decision=f"if(drift_share > {double(retrain_share)}, 'retrain', 'no_action')",
    )
