"""Watermarked views of the prediction stream, for dashboards and paging.

State lives in Spark's state store and is bounded by the watermark. The trade-off is that rows more than
``lateness`` behind the latest event time are dropped. The dropped count is written per batch to ``late_rows``; the
jobs in ``predictions`` drop no late rows and are the source of truth.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.frames import aggregate_by
from riskloom.jobs import job
from riskloom.operators import audit
from riskloom.operators.labels import HAS_LABEL, LABEL_KEY, PREDICTION_KEY, match_labels
from riskloom.sources.storage import Location, resolve_output_dir
from riskloom.sources.tables import stream_table

WATERMARK_DELAY = "4 days"
REPORT_SECONDS = 2


@job()
def closed_alert_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: str = "6 hours",
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Emit each model version's alert rate once per time window, as soon as the watermark has closed it."""
    records = (
        stream_table(spark, data_dir, "audit_log")
        .withWatermark("logged_at", lateness)
        .dropDuplicates()
    )
    sums = aggregate_by(
        records, [F.window("logged_at", window), "model_version"], **audit.ALERT_SUMS
    )
    rates = audit.alert_rates(
        sums.selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return _append_to(resolve_output_dir(spark, out_dir) / "alert_windows", rates)


@job()
def timely_label_matches_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join the prediction and label streams, evicting a prediction from state once no on-time label can match it."""
    predictions = stream_table(spark, data_dir, "audit_log").select(*PREDICTION_KEY)
    labels = (
        stream_table(spark, data_dir, "label_events")
        .filter(HAS_LABEL)
        .select(*LABEL_KEY)
    )
    matches = match_labels(
        predictions.withWatermark("logged_at", lateness).dropDuplicates(),
        labels.withWatermark("labelled_at", lateness).dropDuplicates(),
    )
    return _append_to(resolve_output_dir(spark, out_dir) / "timely_matches", matches)


def _append_to(out: Location, stream: DataFrame) -> DataFrame:
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", (out / "checkpoint").path
    )
    query = writer.trigger(availableNow=True).start((out / "rows").path)
    finished, last_reported_id = False, -1
    while not finished:
        # Spark retains progress only for recent batches, so poll while the query runs.
        finished = query.awaitTermination(REPORT_SECONDS)
        for progress in (
            progress
            for progress in query.recentProgress
            if progress.batchId > last_reported_id
        ):
            n_late = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            counts = {
                "batch_id": progress.batchId,
                "n_rows": progress.numInputRows,
                "n_late": n_late,
            }
            (out / "late_rows" / f"{progress.batchId}.json").write_document(counts)
            last_reported_id = progress.batchId
    return (out / "rows").read_table(stream.schema)
