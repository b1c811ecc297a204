"""Helpers for applying named SQL expressions to a DataFrame."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def add_non_inlined_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining its expression into downstream filters."""
    return df.withColumn(name, F.expr(f"explode(array({sql}))"))


def aggregate_by(df: DataFrame, by: Sequence[str], /, **aggregations: str) -> DataFrame:
    """Aggregate to one row per group, or to exactly one row if ``by`` is empty."""
    return df.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Spark tasks. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def feature_array(features: Sequence[str]) -> str:
    """Pack features into one array of doubles, which transfers to Python much faster than separate columns."""
    return f"array({', '.join(f'double({name})' for name in features)})"


def feature_matrix(vectors: pa.Array, n_features: int) -> np.ndarray:
    """Convert an Arrow column of feature arrays to a matrix of shape ``(n_features, n_rows)``."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T
    )
