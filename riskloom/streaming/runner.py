"""Run a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.sources.storage import Location


def process_available_batches(
    stream: DataFrame,
    checkpoint: Location,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``handler`` with each unprocessed micro-batch and its batch id, resuming from the checkpoint."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint.path)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
