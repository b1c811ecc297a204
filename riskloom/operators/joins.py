"""Joins that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskloom.functions.frames import extend
from riskloom.sources.storage import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 << 20
SALTS = 1024


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its row count and estimated size in bytes."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_rows <= MAX_BROADCAST_ROWS and self.n_bytes <= MAX_BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small enough."""
        return F.broadcast(self.table) if self.is_small else self.table


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize a DataFrame, collecting its row count and estimated size in bytes in the same pass."""
    observation = Observation()
    row_bytes = " + ".join(
        _estimate_bytes(f"`{field.name}`", field.dataType) for field in df.schema
    )
    materialized = materialize(
        df.observe(
            observation,
            F.expr("count(*) AS n_rows"),
            F.expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
        )
    )
    return SizedTable(materialized, **observation.get)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other, as in a ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row of ``df`` to the ``lookup`` row with the same join key.

    The lookup table is measured and broadcast if it is small enough. Otherwise the join key is salted using the
    ``spread_by`` expression, and each lookup row is replicated only for the salts that occur with its key.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedTable) else materialize_with_size(lookup)
    )
    if sized_lookup.is_small:
        return null_safe_join(df, sized_lookup.for_join(), on, how)
    salted = extend(df, _salt=f"pmod(xxhash64({spread_by}), {SALTS})")
    salted_lookup = null_safe_join(
        salted.select(*on, "_salt").distinct(), sized_lookup.table, on
    )
    return null_safe_join(salted, salted_lookup, [*on, "_salt"], how).drop("_salt")


def _estimate_bytes(value: str, kind: DataType) -> str:
    """Return SQL that estimates a value's in-row size in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _estimate_bytes(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 8L, (_sum, _item) -> _sum + {_estimate_bytes('_item', kind.elementType)}), 8L)"
    return "8L"
