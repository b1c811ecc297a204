"""Helpers for comparing results and creating small test tables."""

import math
import os
import time
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN = float("nan")
INF = float("inf")

Rows = list[dict[str, Any]]


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: Path | str, table_name: str) -> Rows:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def add_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping[str, Any]], schema: str
) -> None:
    """Append rows to a table as a new Parquet file."""
    add_file(
        data_dir,
        table_name,
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
    )


def add_file(data_dir: Path, table_name: str, arrow_table: pa.Table) -> None:
    """Append an Arrow table as a new Parquet file, setting its mtime so that streams read files in write order."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(arrow_table, path := table_dir / f"part-{file_index:03d}.parquet")
    os.utime(path, (time.time() + file_index,) * 2)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written, forcing a replay."""
    for commit in sorted(output_dir.glob("*checkpoint/commits/[0-9]*"))[-1:]:
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def query_duckdb(sql: str, data_dir: Path | str) -> Rows:
    """Run a DuckDB query against the Parquet tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Rows, expected: Rows, tolerance: float = 1e-9
) -> None:
    """Assert that rows and column order match, ignoring row order and comparing floats within a tolerance."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(expected)
    for row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(expected_row)
        assert _is_close(
            list(row.values()), list(expected_row.values()), tolerance
        ), f"{row} != {expected_row}"


def assert_within_rank_error(
    estimate: float, values: Sequence[float], quantile: float, rank_error: float
) -> None:
    """Assert that a quantile estimate is within the allowed rank error. `values` must be sorted."""
    n = len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n) + 1
    assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]


def _sort_key(row: dict[str, Any]) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else str(value)
        for value in row.values()
    ]


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
