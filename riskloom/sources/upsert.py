"""A Parquet table that supports idempotent upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.functions.frames import create_local_dataframe, aggregate_by
from riskloom.sources.storage import Location

_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each load has its own directory, and readers combine rows by key with ``merge``.

    A load writes only its own rows, regardless of table size. It becomes visible atomically when Spark commits
    it, and an already committed load id is not written again. ``merge`` must give the same result however the
    rows are grouped into loads; without it the table is append-only. Once enough loads have accumulated since the
    last snapshot, they are compacted into a new one. Nothing is ever deleted. Only a single writer is supported.
    """

    folder: Location
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    loads_per_snapshot: int = 32

    def upsert(self, load_id: object, df: DataFrame) -> DataFrame:
        """Write a load unless its id is already committed, and return the load's stored rows."""
        entries = self.folder.finished_tables()
        if existing := [
            entry for entry in entries if _parse_load_id(entry) == str(load_id)
        ]:
            return self._scan(existing)
        entries.append(f"{len(entries):010d}-load-{load_id}")
        merged = self.merge(df) if self.merge else df
        written = (self.folder / entries[-1]).write_table(
            merged.to(StructType.fromDDL(self.schema))
        )
        # Compacting less often as the table grows keeps the total cost of snapshots proportional to the data size.
        if self.merge and len(_get_active_entries(entries)) >= max(
            self.loads_per_snapshot, len(entries) // 4
        ):
            (self.folder / f"{len(entries):010d}-{_SNAPSHOT}").write_table(self.read())
        return written

    def load_ids(self) -> list[str]:
        """Return the ids of the committed loads, oldest first."""
        return [
            load_id
            for load_id in map(_parse_load_id, self.folder.finished_tables())
            if load_id
        ]

    def read(self, before: object = None, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, or the state just ``before`` a load, which is what a replay of that load must see.

        If ``keys`` is given, only rows matching those keys are merged and returned.
        """
        entries = self.folder.finished_tables()
        ids = [_parse_load_id(entry) for entry in entries]
        active = _get_active_entries(
            entries[: ids.index(str(before))]
            if before is not None and str(before) in ids
            else entries
        )
        df = (
            self._scan(active)
            if keys is None
            else self._scan(active).join(keys, keys.columns, "left_semi")
        )
        return self.merge(df) if self.merge and len(active) > 1 else df

    def _scan(self, entries: list[str]) -> DataFrame:
        if not entries:
            return create_local_dataframe(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            *((self.folder / entry).path for entry in entries)
        )


def latest_by(version_expr: str, *key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that keeps the row with the highest ``version_expr`` for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            key_cols,
            _row=f"max_by(struct({', '.join(df.columns)}), {version_expr})",
        ).select("_row.*")

    return keep_latest


def _parse_load_id(entry: str) -> str:
    return entry.partition("-load-")[2]


def _get_active_entries(entries: list[str]) -> list[str]:
    """Return the latest snapshot and the loads after it."""
    return entries[
        max(
            (i for i, entry in enumerate(entries) if not _parse_load_id(entry)),
            default=0,
        ) :
    ]
