"""The input tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.profiles import CARD
from riskloom.sources.storage import Location

FILES_PER_BATCH = 1000
# Skew threshold: a shuffle is worth its cost once a partition exceeds this multiple of the average rows per core.
MAX_SHARES_PER_TASK = 2
RUNS_PER_TASK = 100
SCHEMAS = {
    "card_txns": (
        "txn_id bigint, txn_ts timestamp, card_id bigint, merchant_id bigint, place struct<lat: double, lon: double>, "
        + "".join(f"{name} double, " for name in CARD.features)
        + "y_true int"
    ),
    "card_csv_lines": "file_name string, line_no bigint, line string",
    "score_requests": "delivery_id bigint, request_id string, received_at timestamp, endpoint string, body string",
    "audit_log": (
        "request_id string, logged_at timestamp, input_hash string, fraud_probability double, is_fraud boolean, "
        "latency_ms double, model_version string"
    ),
    "audit_json_lines": "file_name string, line_no bigint, line string, shipment_no int",
    "label_events": "event_id bigint, request_id string, labelled_at timestamp, y_true int, channel string",
    "registry_events": (
        "change_id bigint, model_name string, model_version int, run_id bigint, changed_at timestamp, stage string"
    ),
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of an input table."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return table_location(spark, data_dir, name).read_table()


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    location = table_location(spark, data_dir, name)
    # A file stream requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    path = (
        f"{location.path.removesuffix('t')}[t]" if location.is_file() else location.path
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(path)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work, but only if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def repartition_if_skewed(df: DataFrame, group_col: str, position: str) -> DataFrame:
    """Apply ``ensure_parallelism``, and also repartition a scan that has enough partitions but is skewed.

    Spark plans partitions by bytes, but a Parquet row group or a gzip file is not splittable. Rows are therefore
    counted per partition, which reads no Parquet columns, and shuffled only if a partition is oversized. The shuffle
    uses chunks of consecutive positions, which splits a large group without scattering small ones across all tasks.
    """
    if (repartitioned := ensure_parallelism(df)) is not df:
        return repartitioned
    # The ids in each partition start at a multiple of 2**33.
    row_numbers = df.selectExpr(
        f"monotonically_increasing_id() % {2**33} + 1 AS row_no"
    )
    max_partition_rows, total_rows = row_numbers.selectExpr(
        "coalesce(max(row_no), 0)", "count(*)"
    ).first()
    if (
        max_partition_rows
        <= MAX_SHARES_PER_TASK
        * total_rows
        / df.sparkSession.sparkContext.defaultParallelism
    ):
        return df
    n_partitions = df.rdd.getNumPartitions()
    chunk_size = max(1, total_rows // (n_partitions * RUNS_PER_TASK))
    return df.repartition(
        n_partitions, group_col, F.expr(f"{position} div {chunk_size}")
    )
