"""Streaming state in a Parquet table partitioned by event day and batch, so a batch reads only the days it needs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.functions.calendar import utc_date
from riskloom.functions.frames import extend, create_local_dataframe
from riskloom.sources.storage import Location


def get_distinct_days(df: DataFrame, time_column: str) -> set[date]:
    """Return the distinct non-null UTC dates in ``time_column``."""
    return {
        row[0] for row in df.selectExpr(utc_date(time_column)).distinct().collect()
    } - {None}


def shifted(days: Iterable[date], offsets: Iterable[int]) -> set[date]:
    """Return every date shifted by every offset, in days."""
    return {day + timedelta(offset) for offset in offsets for day in days}


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned as ``day=<UTC event date>/batch=<id>``. A replayed batch overwrites its own partitions."""

    folder: Location
    schema: str
    time: str

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows to their day and batch partitions."""
        batch_df = extend(
            df.to(StructType.fromDDL(self.schema)),
            day=utc_date(self.time),
            batch=f"{batch_id}L",
        )
        self.folder.write_partitions(
            batch_df.hint("rebalance", "day"), ["day", "batch"]
        )

    def read(self, days: Iterable[date], batch_filter: str = "true") -> DataFrame:
        """Read the given day partitions, filtered by a SQL predicate such as ``batch < 7``."""
        spark = self.folder.spark
        paths = [
            day_dir.path
            for day in sorted(days)
            if (day_dir := self.folder / f"day={day}").exists()
        ]
        if not paths:
            return create_local_dataframe(spark, [], self.schema)
        reader = spark.read.schema(f"{self.schema}, day date, batch bigint").option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).filter(batch_filter).drop("day", "batch")

    def put_new(self, batch_id: int, df: DataFrame) -> tuple[DataFrame, set[date]]:
        """Deduplicate rows within the batch and against earlier batches, then write them.

        Return the new rows and the days present in the input batch.
        """
        days = get_distinct_days(df, self.time)
        distinct_df = df.to(StructType.fromDDL(self.schema)).distinct()
        self.put(batch_id, distinct_df.subtract(self.read(days, f"batch < {batch_id}")))
        return self.read(days, f"batch = {batch_id}"), days
