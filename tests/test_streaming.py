"""Test that incremental jobs match batch results despite out-of-order, late and duplicate input and a crash."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.plans import (
    monitoring,
    monitoring_sql,
    service_health,
    service_health_sql,
)
from riskloom.sources import tables
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming import (
    ingestion,
    ingestion_sql,
    live,
    payments,
    payments_sql,
    predictions,
    predictions_sql,
)
from tests.helpers import (
    add_file,
    add_rows,
    assert_same_rows,
    query_duckdb,
    delete_last_commit,
    collect_rows,
)

START = datetime(2024, 1, 29, tzinfo=UTC)


def split_into_two_batches(data_dir, table_name):
    """Randomly split a table into two batches. Log batches overlap; all drift reference rows go in the first."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    random_values = np.random.default_rng(len(table_name)).random(len(table))
    if table_name == "card_txns":
        in_first_batch = pc.less(table["txn_ts"], pa.scalar(START)).to_numpy() | (
            random_values < 0.5
        )
        return table.filter(in_first_batch), table.filter(~in_first_batch)
    return table.filter(random_values < 0.6), table.filter(random_values > 0.4)


@pytest.mark.parametrize(
    ("run", "names", "sql"),
    [
        (
            predictions.alert_rates_stream,
            ["audit_log"],
            predictions_sql.ALERT_RATES_STREAM,
        ),
        (
            predictions.label_join_stream,
            ["audit_log", "label_events"],
            predictions_sql.LABEL_JOIN_STREAM,
        ),
        (
            payments.card_velocity_stream,
            ["card_txns"],
            payments_sql.CARD_VELOCITY_STREAM,
        ),
        (payments.drift_stream, ["card_txns"], payments_sql.DRIFT_STREAM),
        (
            service_health.label_store_upsert,
            ["label_events"],
            service_health_sql.LABEL_STORE_UPSERT,
        ),
        (
            monitoring.weekly_drift_decisions,
            ["card_txns"],
            monitoring_sql.WEEKLY_DRIFT_DECISIONS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incremental_runs_match_batch_result(
    spark, tiny_data, tmp_path, run, names, sql
):
    output_dir = tmp_path / "out"
    for batch_index in (0, 1):
        for table_name in names:
            add_file(
                tmp_path,
                table_name,
                split_into_two_batches(tiny_data, table_name)[batch_index],
            )
        delete_last_commit(output_dir)
        result_df = run(spark, str(tmp_path), str(output_dir))
    assert_same_rows(result_df, query_duckdb(sql, tmp_path))


def test_late_payment_updates_only_affected_week(spark, tiny_data, tmp_path):
    add_file(tmp_path, "card_txns", pq.read_table(f"{tiny_data}/card_txns.parquet"))
    output_dir = tmp_path / "out"
    monitoring.weekly_drift_decisions(spark, str(tmp_path), str(output_dir))
    add_rows(
        tmp_path,
        "card_txns",
        [{"txn_id": -1, "txn_ts": START, "amount": 1.0}],
        SCHEMAS["card_txns"],
    )
    for _ in range(2):
        assert (
            monitoring.weekly_drift_decisions(
                spark, str(tmp_path), str(output_dir)
            ).count()
            == 4
        )
    assert [
        pq.read_table(load_dir).num_rows
        for load_dir in sorted(output_dir.glob("drift_history/[0-9]*"))
    ] == [4, 1]


def test_deduplicates_audit_lines_by_request_id(spark, tmp_path):
    # Synthetic audit lines, one deliberately truncated.
    def make_line(request_id, second, probability):
        return (
            f'{{"request_id":"{request_id}","logged_at":"2024-01-01T00:00:0{second}.000001Z","input_hash":"h",'
            f'"fraud_probability":{probability},"is_fraud":false,"latency_ms":null,"model_version":"1"}}\n'
        )

    input_dir = tmp_path / "lines"
    output_dir = tmp_path / "out"
    (input_dir / "replica-2").mkdir(parents=True)
    (input_dir / "first.json").write_text(
        make_line("a", 5, 0.1) * 2
        + make_line("a:0", 1, "NaN")
        + make_line("b", 1, 0.2)[:40]
    )
    predictions.gather_audit_lines(spark, str(input_dir), str(output_dir))
    delete_last_commit(output_dir)
    (input_dir / "replica-2" / "late.json").write_text(
        make_line("a", 2, 0.9) + make_line("a:0", 1, 0.3)
    )
    merged = collect_rows(
        predictions.gather_audit_lines(spark, str(input_dir), str(output_dir)).orderBy(
            "request_id"
        )
    )
    actual = [
        (
            row["request_id"],
            row["logged_at"].second,
            row["fraud_probability"],
            row["n_records"],
        )
        for row in merged
    ]
    assert actual == [("a", 2, 0.9, 3), ("a:0", 1, 0.3, 2)]
    assert pq.read_table(output_dir / "unreadable_lines").num_rows == 1


def test_merges_audit_batches_and_quarantines_invalid_lines(
    spark, tmp_path, monkeypatch
):
    # Synthetic audit lines, most of them deliberately invalid.
    valid_line = '{"logged_at": "2024-01-01T00:00:05Z", "request_id": "a", "fraud_probability": NaN, "extra": 1}'
    invalid_lines = [
        None,
        " ",
        valid_line[:12],
        '{"request_id": "b", "logged_at": "2024-02-31T00:00:00Z"}',
        '{"is_fraud": true}',
    ]
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    for lines in (
        [valid_line, *invalid_lines],
        [valid_line, valid_line.replace(":05Z", ":02Z")],
    ):
        rows = [
            {"line_no": line_no, "line": line} for line_no, line in enumerate(lines, 1)
        ]
        add_rows(tmp_path, "audit_json_lines", rows, SCHEMAS["audit_json_lines"])
    (record,) = collect_rows(
        predictions.gather_audit_shipments(spark, str(tmp_path), str(tmp_path / "out"))
    )
    assert (record["request_id"], record["logged_at"].second, record["n_records"]) == (
        "a",
        2,
        3,
    )
    rejected = pq.read_table(tmp_path / "out/refused_audit_lines").to_pylist()
    assert {row["line_no"]: row["reason"] for row in rejected} == {
        4: "malformed",
        5: "no_time",
        6: "no_request",
    }


def test_watermark_closes_windows_and_drops_late_rows(spark, tmp_path):
    def run_batch(*hours):
        records = [
            {
                "request_id": str(hour),
                "logged_at": START + timedelta(hours=hour),
                "is_fraud": hour == 2,
            }
            for hour in hours
        ]
        add_rows(tmp_path, "audit_log", records, SCHEMAS["audit_log"])
        closed_windows_df = live.closed_alert_windows_stream(
            spark, str(tmp_path), str(tmp_path / "out"), lateness="1 day"
        )
        return sorted(
            (row["window_start"], row["n_predictions"], row["alert_rate"])
            for row in collect_rows(closed_windows_df)
        )

    assert run_batch(1, 1, 2, 40) == [(START, 2, 0.5)]
    assert run_batch(3, 37, 40, 100) == [
        (START, 2, 0.5),
        (START + timedelta(hours=36), 2, 0),
    ]


def test_watermarked_join_matches_exact_join_for_on_time_rows(spark, tiny_data):
    expected = query_duckdb(predictions_sql.LABEL_JOIN_STREAM, tiny_data)
    assert_same_rows(live.timely_label_matches_stream(spark, tiny_data), expected)


def test_out_of_order_backlog_reports_rows_dropped_by_watermark(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    for hours in ([500], [501], [1, 2, 502]):
        records = [
            {"request_id": str(hour), "logged_at": START + timedelta(hours=hour)}
            for hour in hours
        ]
        add_rows(tmp_path, "audit_log", records, SCHEMAS["audit_log"])
    live.closed_alert_windows_stream(spark, str(tmp_path), str(tmp_path / "out"))
    reports = (
        spark.read.json(str(tmp_path / "out/alert_windows/late_rows"))
        .orderBy("batch_id")
        .collect()
    )
    assert [(report.n_rows, report.n_late) for report in reports[:3]] == [
        (1, 0),
        (1, 0),
        (3, 2),
    ]


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_files_split_across_batches_are_fully_ingested(
    spark, tiny_data, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    lines = pq.read_table(f"{tiny_data}/card_csv_lines.parquet").sort_by(
        [("line_no", order)]
    )
    for batch in (lines[: len(lines) // 2], lines[len(lines) // 2 :]):
        add_file(tmp_path, "card_csv_lines", batch)
    loaded_df = ingestion.ingest_card_files_stream(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert len(list(tmp_path.glob("out/ingest_checkpoint/commits/[0-9]"))) == 2
    assert_same_rows(
        loaded_df, query_duckdb(ingestion_sql.INGEST_CARD_FILES_STREAM, tiny_data)
    )


def test_audit_table_deduplicates_retries_across_batches(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    requests = pq.read_table(f"{tiny_data}/score_requests.parquet")
    add_file(tmp_path, "score_requests", requests)
    add_file(
        tmp_path,
        "score_requests",
        requests.set_column(0, "delivery_id", pc.add(requests["delivery_id"], 10**6)),
    )
    add_file(
        tmp_path, "model_bundles", pq.read_table(f"{tiny_data}/model_bundles.parquet")
    )
    scored_rows = collect_rows(
        ingestion.serve_requests_stream(spark, str(tmp_path), str(tmp_path / "out"))
    )
    audit_table = pq.read_table(tmp_path / "out/audit_table")
    assert sorted(audit_table["request_id"].to_pylist()) == sorted(
        {row["request_id"] for row in scored_rows}
    )
    assert len(audit_table) and pc.max(audit_table["delivery_id"]).as_py() < 10**6


def test_publishes_alert_rates_reading_only_affected_partitions(spark, tmp_path):
    def run_batch(*hours):
        records = [
            {
                "request_id": str(hour),
                "logged_at": START + timedelta(hours=hour),
                "is_fraud": hour == 0.5,
            }
            for hour in hours
        ]
        add_rows(tmp_path, "audit_log", records, SCHEMAS["audit_log"])
        predictions.alert_rates_stream(spark, str(tmp_path), str(tmp_path / "out"))

    run_batch(0, 24, 48)
    unaffected_files = list(tmp_path.glob("out/*/day=2024-01-30/batch=0/*.parquet"))
    assert len(unaffected_files) >= 2
    for path in unaffected_files:
        # Corrupt this day's state so the next batch fails if it reads the partition.
        path.write_bytes(b"not parquet")
    run_batch(0, 0.5, 48.5)
    published = (
        pq.read_table(tmp_path / "out/hourly_alerts").sort_by("hour_start").to_pylist()
    )
    assert [(row["n_predictions"], row["alert_rate"]) for row in published] == [
        (2, 0.5),
        (1, 0),
        (2, 0),
    ]
