"""Helpers for configuring the Spark session, broadcasting objects and running independent actions concurrently."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, which enable data skipping for time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single training job exceeds the default of 100 entries, and evicted code must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

ROWS_PER_SHUFFLE_PARTITION = 100_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def shuffles_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily increase the shuffle partition count as needed to keep task size bounded for ``n_rows``.

    Adaptive query execution coalesces small partitions, but cannot split uniformly oversized ones.
    """
    n_partitions = n_rows // ROWS_PER_SHUFFLE_PARTITION
    original_settings = {
        key: value
        for key in _PARTITION_SETTINGS
        if (value := spark.conf.get(key)) and int(value) < n_partitions
    }
    for key in original_settings:
        spark.conf.set(key, n_partitions)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def share(sc: SparkContext, value: Any) -> Broadcast:
    """Broadcast one of this package's objects along with its code, so executors do not need the package installed."""
    return sc.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
