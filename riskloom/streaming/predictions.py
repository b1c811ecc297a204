"""Tables updated incrementally from the streams of served predictions and their labels."""

import math

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import utc_date
from riskloom.functions.frames import extend
from riskloom.jobs import job
from riskloom.operators import audit
from riskloom.operators.labels import (
    HAS_LABEL,
    LABEL_KEY,
    MATCH_WINDOW_HOURS,
    PREDICTION_KEY,
    match_labels,
)
from riskloom.session import run_concurrently
from riskloom.sources.daily import DailyTable, shifted
from riskloom.sources.storage import resolve_output_dir, materialize
from riskloom.sources.tables import SCHEMAS, stream_table
from riskloom.sources.upsert import UpsertTable
from riskloom.streaming.runner import process_available_batches

_HOURLY_SUMS_SCHEMA = """hour_start timestamp, model_version string, n_predictions bigint, n_alerts bigint,
    n_probabilities bigint, probability_sum double"""
# Adding 0 normalizes -0.0 to 0.0.
_RECORD_DIGEST = """unhex(md5(to_json(struct(
    request_id, unix_micros(logged_at), input_hash, fraud_probability + 0D, is_fraud, latency_ms + 0D, model_version
))))"""
_CENTRAL_AUDIT_SCHEMA = """request_id string, logged_at timestamp, input_hash string, fraud_probability double,
    is_fraud boolean, model_version string, n_records bigint"""
_PREDICTIONS_SCHEMA = (
    "request_id string, logged_at timestamp, model_version string, is_fraud boolean"
)
_LABELS_SCHEMA = "request_id string, labelled_at timestamp, event_id bigint, y_true int"
MATCHES_SCHEMA = """event_id bigint, logged_at timestamp, model_version string, is_fraud boolean, request_id string,
    y_true int, outcome string, delay_seconds bigint"""


@job()
def alert_rates_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly prediction counts, alert rates and mean scores per model version, dropping exact duplicates.

    Each batch recomputes the rates of the affected days and overwrites their partitions in ``hourly_alerts``.
    """
    out = resolve_output_dir(spark, out_dir)
    seen_digests = DailyTable(
        out / "counted_records", "logged_at timestamp, digest binary", "logged_at"
    )
    sums = DailyTable(out / "hourly_sums", _HOURLY_SUMS_SCHEMA, "hour_start")

    def update_rates(records: DataFrame, batch_id: int) -> None:
        hashed = extend(records, digest=_RECORD_DIGEST)
        new_digests, days = seen_digests.put_new(batch_id, hashed)
        sums.put(
            batch_id,
            audit.hourly_sums(
                hashed.distinct().join(new_digests, "digest", "left_semi")
            ),
        )
        rates = audit.alert_rates(audit.merge_hourly_sums(sums.read(days)))
        (out / "hourly_alerts").write_partitions(
            extend(rates, day=utc_date("hour_start")), ["day"]
        )

    process_available_batches(
        stream_table(spark, data_dir, "audit_log"),
        out / "alerts_checkpoint",
        update_rates,
    )
    empty_rates = audit.alert_rates(sums.read([]))
    hourly_alerts = out / "hourly_alerts"
    return (
        hourly_alerts.read_table(empty_rates.schema).drop("day")
        if hourly_alerts.exists()
        else empty_rates
    )


@job()
def gather_audit_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate the JSON audit lines that replicas write under ``data_dir`` into one record per request.

    Corrupt lines, such as those truncated by a crash, are quarantined.
    """
    out = resolve_output_dir(spark, out_dir)
    audit_table = UpsertTable(
        out / "central_audit", _CENTRAL_AUDIT_SCHEMA, audit.first_records
    )
    corrupt_lines = UpsertTable(
        out / "unreadable_lines", "request_id string, unreadable string"
    )
    lines = spark.readStream.options(
        recursiveFileLookup="true", columnNameOfCorruptRecord="unreadable"
    ).json(str(data_dir), schema=f"{SCHEMAS['audit_log']}, unreadable string")

    def upsert_batch(records: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: audit_table.upsert(
                batch_id, extend(records.filter("unreadable IS NULL"), n_records="1L")
            ),
            lambda: corrupt_lines.upsert(
                batch_id, records.filter("unreadable IS NOT NULL")
            ),
        )

    process_available_batches(lines, out / "audit_checkpoint", upsert_batch)
    return audit_table.read()


@job()
def gather_audit_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate the audit lines shipped by replicas into one record per request, across all shipments.

    Blank lines are skipped. A line that is not a JSON record, or lacks a request id or a valid timestamp, is
    quarantined with its source position and the rejection reason.
    """
    out = resolve_output_dir(spark, out_dir)
    audit_table = UpsertTable(
        out / "shipped_audit", _CENTRAL_AUDIT_SCHEMA, audit.first_records
    )
    rejected_lines = UpsertTable(
        out / "refused_audit_lines", f"{SCHEMAS['audit_json_lines']}, reason string"
    )

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = materialize(audit.parse_lines(lines, SCHEMAS["audit_log"]))
        run_concurrently(
            spark,
            lambda: audit_table.upsert(
                batch_id,
                parsed.filter("reason IS NULL").selectExpr(
                    "record.*", "1L AS n_records"
                ),
            ),
            lambda: rejected_lines.upsert(
                batch_id, parsed.filter("reason IS NOT NULL")
            ),
        )

    process_available_batches(
        stream_table(spark, data_dir, "audit_json_lines"),
        out / "shipments_checkpoint",
        upsert_batch,
    )
    return audit_table.read()


@job()
def label_join_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join predictions with the labels that follow within thirty days, regardless of arrival order.

    A match is emitted in the batch where its second side arrives: new predictions are joined with all labels so
    far, and new labels with the predictions from earlier batches.
    """
    out = resolve_output_dir(spark, out_dir)
    predictions = DailyTable(out / "seen_predictions", _PREDICTIONS_SCHEMA, "logged_at")
    labels = DailyTable(out / "seen_labels", _LABELS_SCHEMA, "labelled_at")
    matches = UpsertTable(out / "matches", MATCHES_SCHEMA)
    window_days = math.ceil(MATCH_WINDOW_HOURS / 24)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        (new_predictions, prediction_days), (new_labels, label_days) = run_concurrently(
            spark,
            lambda: predictions.put_new(
                batch_id, batch.filter("logged_at IS NOT NULL")
            ),
            lambda: labels.put_new(batch_id, batch.filter(HAS_LABEL)),
        )
        all_labels = labels.read(shifted(prediction_days, range(window_days + 1)))
        prior_predictions = predictions.read(
            shifted(label_days, range(-window_days, 1)), f"batch < {batch_id}"
        )
        matches.upsert(
            batch_id,
            match_labels(new_predictions, all_labels).union(
                match_labels(prior_predictions, new_labels)
            ),
        )

    prediction_stream = stream_table(spark, data_dir, "audit_log").select(
        *PREDICTION_KEY
    )
    label_stream = stream_table(spark, data_dir, "label_events").select(*LABEL_KEY)
    process_available_batches(
        prediction_stream.unionByName(label_stream, allowMissingColumns=True),
        out / "matching_checkpoint",
        join_batch,
    )
    return matches.read()
