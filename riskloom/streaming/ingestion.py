"""Streaming file ingestion and request scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.frames import aggregate_by, union_all
from riskloom.jobs import job
from riskloom.operators import deliveries
from riskloom.operators.joins import lookup_join, materialize_with_size
from riskloom.operators.requests import (
    validate_requests,
    get_rejected_requests,
    transactions,
)
from riskloom.plans.serving import load_champion
from riskloom.profiles import CARD, CARD_DELIVERY, LABEL, Profile
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_lines, stream_paths
from riskloom.sources.storage import Location, resolve_output_dir, materialize
from riskloom.sources.tables import SCHEMAS, stream_table, ensure_parallelism
from riskloom.sources.upsert import UpsertTable, latest_by
from riskloom.streaming.runner import process_available_batches

_REJECTED_FILES_SCHEMA = (
    "file_name string, reason string, missing_columns array<string>"
)
_REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, line string, reasons array<string>"
)
_DEAD_LETTER_SCHEMA = "delivery_id bigint, request_id string, reason string, n_bad_items int, bad_fields array<string>"
_RESPONSES_SCHEMA = """request_id string, delivery_id bigint, model_version string, predictions array<struct<
    item_no: int, input_hash: string, fraud_probability: double, is_fraud: boolean, latency_ms: double>>"""


@job()
def ingest_card_files_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD_DELIVERY,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest card files into one typed table as they arrive, quarantining invalid files and lines with their reasons.

    Input is either complete files in ``csv_dir`` or chunks of the lines table, split at any line and in any
    order. Lines that arrive before their file's header are buffered in ``early_lines`` and ingested with the header.
    """
    out = resolve_output_dir(spark, out_dir)
    features_ddl = "".join(f"{name} double, " for name in profile.features)
    payments = UpsertTable(
        out / "payments", f"file_name string, line_no bigint, {features_ddl}{LABEL} int"
    )
    rejected_files = UpsertTable(
        out / "refused_files", _REJECTED_FILES_SCHEMA, DataFrame.distinct
    )
    rejected_lines = UpsertTable(out / "refused_lines", _REJECTED_LINES_SCHEMA)

    def ingest_lines(lines: DataFrame, batch_id: int) -> None:
        headers = materialize(deliveries.parse_file_headers(lines, profile))
        validated = materialize(
            deliveries.validate_lines(
                deliveries.extract_declared_fields(
                    ensure_parallelism(lines), headers, profile
                ),
                profile,
            )
        )
        invalid_headers = headers.filter("size(missing_columns) > 0").selectExpr(
            "*", "'missing_column' AS reason"
        )
        run_concurrently(
            spark,
            lambda: payments.upsert(
                batch_id, deliveries.select_valid_rows(validated, profile)
            ),
            lambda: rejected_lines.upsert(
                batch_id, validated.filter("size(reasons) > 0")
            ),
            lambda: rejected_files.upsert(batch_id, invalid_headers),
        )

    def ingest_files(new_files: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in new_files.collect()]:
            ingest_lines(read_lines(spark, paths), batch_id)

    def ingest_chunks(lines: DataFrame, batch_id: int) -> None:
        ingest_lines(_lines_with_headers(lines, batch_id, out), batch_id)

    if csv_dir:
        process_available_batches(
            stream_paths(spark, csv_dir), out / "ingest_checkpoint", ingest_files
        )
    else:
        process_available_batches(
            stream_table(spark, data_dir, "card_csv_lines"),
            out / "ingest_checkpoint",
            ingest_chunks,
        )
    return payments.read()


def _lines_with_headers(lines: DataFrame, batch_id: int, out: Location) -> DataFrame:
    """Return the data lines that become parseable in this batch, with their files' headers, and buffer the rest."""
    headers, buffered = (
        UpsertTable(out / name, SCHEMAS["card_csv_lines"])
        for name in ("headers", "early_lines")
    )
    new_headers = headers.upsert(batch_id, lines.filter("line_no = 1"))
    known_headers = materialize(headers.read(keys=lines.select("file_name").distinct()))
    header_flags = known_headers.selectExpr(
        "file_name", "true AS has_header"
    ).distinct()
    flagged = lookup_join(
        lines.filter("line_no != 1"),
        header_flags,
        ["file_name"],
        spread_by="line_no",
        how="left",
    )
    buffered.upsert(batch_id, flagged.filter("has_header IS NULL"))
    released = lookup_join(
        buffered.read(),
        new_headers.select("file_name").distinct(),
        ["file_name"],
        spread_by="line_no",
    )
    return union_all(
        [known_headers, flagged.filter("has_header").drop("has_header"), released]
    )


def read_audit_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the predictions logged by ``serve_requests_stream`` for each request's lowest accepted delivery id."""
    responses = UpsertTable(
        Location(spark, out_dir) / "audit_table", _RESPONSES_SCHEMA
    ).read()
    predictions = latest_by("~delivery_id", "request_id")(responses).selectExpr(
        "*", "inline(predictions)"
    )
    return predictions.select(
        "request_id",
        "item_no",
        "delivery_id",
        "fraud_probability",
        "is_fraud",
        "model_version",
    )


@job()
def serve_requests_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score requests as they arrive. A retry of an already served request is neither scored nor logged again.

    A delivery's predictions, at most 1,000, are stored as one row. A request gets a second row only when a
    delivery arrives after one with a higher id; ``read_audit_table`` deduplicates these.
    """
    out = resolve_output_dir(spark, out_dir)
    champion = load_champion(spark, data_dir, registry_dir)
    responses = UpsertTable(out / "audit_table", _RESPONSES_SCHEMA)
    dead_letters = UpsertTable(out / "dead_letters", _DEAD_LETTER_SCHEMA)

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        validated = materialize(validate_requests(ensure_parallelism(requests), CARD))
        first_deliveries = aggregate_by(
            validated.filter("reason IS NULL"),
            ["request_id"],
            delivery_id="min(delivery_id)",
        )
        logged = responses.read(
            before=batch_id,
            keys=materialize_with_size(
                first_deliveries.select("request_id")
            ).for_join(),
        )
        logged_keys = logged.selectExpr(
            "request_id AS logged_request", "delivery_id AS logged_delivery"
        )
        is_retry = F.expr(
            "request_id = logged_request AND logged_delivery <= delivery_id"
        )
        to_score = first_deliveries.join(logged_keys, is_retry, "left_anti")
        scored = aggregate_by(
            champion.predict(
                transactions(validated.join(to_score, "delivery_id", "left_semi"), CARD)
            ),
            ["request_id", "delivery_id", "model_version"],
            predictions="collect_list(struct(item_no, input_hash, fraud_probability, is_fraud, latency_ms))",
        )
        run_concurrently(
            spark,
            lambda: responses.upsert(batch_id, scored),
            lambda: dead_letters.upsert(batch_id, get_rejected_requests(validated)),
        )

    process_available_batches(
        stream_table(spark, data_dir, "score_requests"),
        out / "serving_checkpoint",
        score_batch,
    )
    return read_audit_table(spark, out.path)
