from datetime import UTC, datetime, timedelta

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import audit
from riskloom.plans.service_health import latency_percentiles
from riskloom.sources.tables import SCHEMAS
from tests.brute_force import sorted_finite_values, group_rows
from tests.helpers import assert_within_rank_error, query_duckdb, collect_rows

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def test_latency_percentiles_are_within_rank_error(spark, small_data):
    records = query_duckdb(
        "SELECT DISTINCT * FROM audit_log WHERE isfinite(latency_ms) AND latency_ms >= 0",
        small_data,
    )
    groups = group_rows(
        ({**row, "day": row["logged_at"].astimezone(UTC).date()} for row in records),
        "day",
        "model_version",
    )
    estimates = collect_rows(latency_percentiles(spark, small_data))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        latencies = sorted_finite_values(
            row["latency_ms"]
            for row in groups[estimate["log_date"], estimate["model_version"]]
        )
        assert (estimate["n_predictions"], estimate["max_ms"]) == (
            len(latencies),
            latencies[-1],
        )
        assert_within_rank_error(estimate["p50_ms"], latencies, 0.5, 0.001)
        assert_within_rank_error(estimate["p99_ms"], latencies, 0.99, 0.001)


def test_alert_rate_at_limit_does_not_trigger_rollback(spark):
    traffic = {"main": (30, 3), "twice": (5, 1), "more": (4, 1)}
    records = [
        {
            "request_id": str(i),
            "logged_at": NOON,
            "is_fraud": i < n_alerts,
            "model_version": version,
        }
        for version, (n_requests, n_alerts) in traffic.items()
        for i in range(n_requests)
    ]
    results = audit.evaluate_guardrails(
        create_local_dataframe(spark, records * 2, SCHEMAS["audit_log"])
    ).collect()
    assert {row.model_version: row.roll_back for row in results} == {
        "main": False,
        "twice": False,
        "more": True,
    }


def test_stage_applies_from_change_time_with_ties_broken_by_highest_change_id(spark):
    changes = [
        {
            "change_id": change_id,
            "model_name": "m",
            "model_version": 1,
            "changed_at": NOON,
            "stage": stage,
        }
        for change_id, stage in [(2, "Production"), (1, "Staging")]
    ]
    predictions = [("1", NOON), ("1", NOON - timedelta(microseconds=1)), ("01", NOON)]
    audit_df = create_local_dataframe(
        spark,
        [{"model_version": v, "logged_at": ts} for v, ts in predictions],
        SCHEMAS["audit_log"],
    )
    stage_counts_df = audit.count_predictions_by_stage(
        audit_df,
        create_local_dataframe(spark, changes, SCHEMAS["registry_events"]),
        "m",
    )
    expected = [
        ("01", "unregistered", 1),
        ("1", "Production", 1),
        ("1", "unregistered", 1),
    ]
    assert sorted(tuple(row)[:3] for row in stage_counts_df.collect()) == expected
