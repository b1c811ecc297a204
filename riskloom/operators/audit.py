"""Monitoring metrics for deployed models, computed from the prediction audit log.

Replicas may write a line twice, so identical records are deduplicated. A retry that differs is a separate prediction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.calendar import utc_date, utc_hour
from riskloom.functions.frames import add_non_inlined_column, extend, aggregate_by
from riskloom.functions.numbers import INFINITY, double, is_blank
from riskloom.functions.text import string
from riskloom.operators.joins import materialize_with_size

IS_PROBABILITY = "fraud_probability >= 0 AND fraud_probability <= 1"

# Additive aggregates over audit records, which can be merged across loads.
ALERT_SUMS = {
    "n_predictions": "count(*)",
    "n_alerts": "count_if(is_fraud)",
    "n_probabilities": f"count_if({IS_PROBABILITY})",
    "probability_sum": f"sum(if({IS_PROBABILITY}, fraud_probability, 0D))",
}


def hourly_sums(distinct_records: DataFrame) -> DataFrame:
    """Compute ``ALERT_SUMS`` per UTC hour and model version."""
    hourly = extend(distinct_records, hour_start=utc_hour("logged_at"))
    return aggregate_by(hourly, ["hour_start", "model_version"], **ALERT_SUMS)


def merge_hourly_sums(sums: DataFrame) -> DataFrame:
    """Merge ``hourly_sums`` computed from disjoint sets of records."""
    return aggregate_by(
        sums,
        ["hour_start", "model_version"],
        **{name: f"sum({name})" for name in ALERT_SUMS},
    )


def alert_rates(sums: DataFrame) -> DataFrame:
    """Derive the alert rate and mean probability from ``ALERT_SUMS``."""
    rates = extend(
        sums,
        alert_rate="n_alerts / n_predictions",
        mean_probability="try_divide(probability_sum, n_probabilities)",
    )
    return rates.drop("n_probabilities", "probability_sum")


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each non-blank JSON ``line`` into a ``record``. Invalid lines keep their raw text and get a ``reason``."""
    options = "map('columnNameOfCorruptRecord', 'unreadable', 'timeZone', 'UTC')"
    non_blank_df = lines.filter(f"NOT {is_blank('line')}")
    validated_df = extend(
        add_non_inlined_column(
            non_blank_df,
            "record",
            f"from_json(line, '{schema}, unreadable string', {options})",
        ),
        reason="""CASE
            WHEN record.request_id IS NOT NULL AND record.logged_at IS NULL THEN 'no_time'
            WHEN record.unreadable IS NOT NULL THEN 'malformed'
            WHEN record.request_id IS NULL THEN 'no_request'
        END""",
    )
    return extend(validated_df, line="if(reason IS NULL, NULL, line)")


def first_records(counted: DataFrame) -> DataFrame:
    """Return each request's earliest record and total ``n_records``. Can be reapplied to merge partial results."""
    earliest_df = aggregate_by(
        counted,
        ["request_id"],
        record="min(struct(logged_at, fraud_probability, model_version, input_hash, is_fraud))",
        n_records="sum(n_records)",
    )
    fields = (
        "logged_at",
        "input_hash",
        "fraud_probability",
        "is_fraud",
        "model_version",
    )
    return earliest_df.selectExpr(
        "request_id", *(f"record.{name}" for name in fields), "n_records"
    )


def count_predictions_by_stage(
    df: DataFrame, events: DataFrame, model_name: str
) -> DataFrame:
    """Count predictions by model version and its registry stage at prediction time, defaulting to ``unregistered``."""
    periods = events.filter(f"model_name = {string(model_name)}").selectExpr(
        "string(model_version) AS version",
        "stage",
        "changed_at AS since",
        "lead(changed_at) OVER (PARTITION BY model_version ORDER BY changed_at, change_id) AS until",
    )
    join_cond = F.expr(
        "model_version = version AND since <= logged_at AND (logged_at < until OR until IS NULL)"
    )
    return aggregate_by(
        df.distinct()
        .join(materialize_with_size(periods).for_join(), join_cond, "left")
        .fillna("unregistered", ["stage"]),
        ["model_version", "stage"],
        n_predictions="count(*)",
        n_alerts="count_if(is_fraud)",
        first_at="min(logged_at)",
        last_at="max(logged_at)",
    )


def evaluate_guardrails(df: DataFrame, max_alert_ratio: float = 2.0) -> DataFrame:
    """Compare each version's daily alert rate with the highest-traffic version's, and flag versions to roll back."""
    daily = aggregate_by(
        extend(df.distinct(), log_date=utc_date("logged_at")),
        ["log_date", "model_version"],
        n_predictions="count(*)",
        n_alerts="count_if(is_fraud)",
    )
    baseline_expr = "min_by(struct(model_version, n_predictions, n_alerts), struct(-n_predictions, model_version))"
    daily_with_baseline = extend(
        daily,
        n_day="sum(n_predictions) OVER (PARTITION BY log_date)",
        baseline=f"{baseline_expr} OVER (PARTITION BY log_date)",
    )
    # Cross-multiply so that rounding cannot push a ratio that equals the threshold above it.
    ratio = "try_divide(double(n_alerts) * baseline.n_predictions, double(baseline.n_alerts) * n_predictions)"
    return daily_with_baseline.selectExpr(
        "log_date",
        "model_version",
        "n_predictions",
        "n_predictions / n_day AS traffic_share",
        "n_alerts / n_predictions AS alert_rate",
        "baseline.model_version AS baseline_version",
        f"{ratio} AS alert_ratio",
        f"coalesce({ratio} > {double(max_alert_ratio)}, false) AS roll_back",
    )


def daily_latency(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate p50 and p99 latency (within ``rank_error``) and the exact maximum, per day and version."""
    valid_df = df.filter(f"latency_ms >= 0 AND latency_ms < {INFINITY}").distinct()
    percentiles = (
        f"percentile_approx(latency_ms, array(0.5D, 0.99D), {int(2 / rank_error)})"
    )
    return aggregate_by(
        extend(valid_df, log_date=utc_date("logged_at")),
        ["log_date", "model_version"],
        n_predictions="count(*)",
        p50_ms=f"{percentiles}[0]",
        p99_ms=f"{percentiles}[1]",
        max_ms="max(latency_ms)",
    )
