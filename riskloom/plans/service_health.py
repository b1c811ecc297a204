"""Monitor deployed models using the audit log and delayed labels."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import utc_date, utc_midnight
from riskloom.functions.frames import extend, aggregate_by
from riskloom.jobs import job
from riskloom.operators import audit, labels
from riskloom.profiles import CARD
from riskloom.sources.storage import Location, resolve_output_dir
from riskloom.sources.tables import read_table
from riskloom.sources.upsert import UpsertTable

_LABEL_STORE_SCHEMA = """request_id string, event_id bigint, labelled_at timestamp, y_true int, channel string,
    first_labelled_at timestamp, corrected boolean"""


@job()
def served_version_audit(
    spark: SparkSession, data_dir: str, model_name: str = CARD.model_name
) -> DataFrame:
    """Look up each version's registry stage at prediction time to detect stale or unreleased models."""
    audit_log, registry_events = (
        read_table(spark, data_dir, name) for name in ("audit_log", "registry_events")
    )
    return audit.count_predictions_by_stage(audit_log, registry_events, model_name)


@job(fails_when="roll_back")
def canary_guardrails(
    spark: SparkSession, data_dir: str, max_alert_ratio: float = 2.0
) -> DataFrame:
    """Compare each day's canary versions with the primary version, and signal a rollback if their alert rate spikes."""
    return audit.evaluate_guardrails(
        read_table(spark, data_dir, "audit_log"), max_alert_ratio
    )


@job()
def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and 99th-percentile scoring latency of each model version."""
    return audit.daily_latency(read_table(spark, data_dir, "audit_log"))


def label_store(out: Location) -> UpsertTable:
    """Return the upsert table of the latest label per request. Batches may overlap or arrive out of order."""
    return UpsertTable(out / "label_store", _LABEL_STORE_SCHEMA, labels.current_labels)


@job()
def label_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delayed labels and their corrections into the label store, one batch per calendar month.

    Each load ID includes a content fingerprint, so a rerun skips completed months and reloads those with new events.
    """
    store = label_store(resolve_output_dir(spark, out_dir))
    events = labels.to_label_store_rows(read_table(spark, data_dir, "label_events"))
    months = aggregate_by(
        extend(events, month=f"trunc({utc_date('labelled_at')}, 'month')"),
        ["month"],
        following="add_months(month, 1)",
        content="concat(count(*), '-', hex(bit_xor(xxhash64(event_id))))",
    )
    for month, next_month, fingerprint in sorted(months.collect()):
        month_filter = f"labelled_at >= {utc_midnight(str(month))} AND labelled_at < {utc_midnight(str(next_month))}"
        store.upsert(f"{month}-{fingerprint}", events.filter(month_filter))
    return store.read()


@job(fails_when="recall_alert")
def delayed_label_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_recall: float = CARD.benchmarks["recall_fraud"],
) -> DataFrame:
    """Compute weekly precision and recall of served predictions from delayed labels, and flag concept drift."""
    current_labels = labels.current_labels(
        labels.to_label_store_rows(read_table(spark, data_dir, "label_events"))
    )
    weekly_metrics = labels.weekly_outcomes(
        read_table(spark, data_dir, "audit_log"), current_labels, min_recall
    )
    return (resolve_output_dir(spark, out_dir) / "weekly_metrics").write_table(
        weekly_metrics
    )
