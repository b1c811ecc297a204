"""DataFrame helpers shared by the corpus operators. They use only built-in Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import RANGE
from riskloom.sources.storage import materialize_as_parquet

ROW_COL = "_row"
OVERLAP_COL = "_guest"


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that sorts by id and is shared only by rows with the same id and text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def wrap_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest each input row in the ``ROW_COL`` struct and add ``columns`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias(ROW_COL),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Restore the rows in ``ROW_COL``. ``columns`` replace those of the same name in place, or are appended."""
    selected = {
        name.lower(): F.col(ROW_COL)[name].alias(name)
        for name in df.schema[ROW_COL].dataType.names
    }
    selected |= {name.lower(): value.alias(name) for name, value in columns.items()}
    return df.select(*selected.values())


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    With a regular column, Spark might inline the value into a lambda and recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Write a DataFrame to shared storage and count the rows matching ``condition`` in the same pass.

    Loops use this instead of a checkpoint, whose size estimate would be multiplied by the joins in every iteration.
    """
    observation = Observation()
    materialized_df = materialize_as_parquet(
        df.observe(observation, F.expr(f"count_if({condition}) AS n_rows"))
    )
    return materialized_df, observation.get["n_rows"]


def add_range_overlap(
    ranged_df: DataFrame, keys: Sequence[str], before: int = 0, after: int = 0
) -> DataFrame:
    """Copy the rows just ``before`` and ``after`` each range into it, so windows can see across range boundaries.

    ``ranged_df`` is the output of ``with_ranges``. Copied rows are flagged in ``OVERLAP_COL``. Finding them reads only
    the key columns and broadcasts one row per range.
    """
    sort_key = F.struct(*keys)
    offsets = [F.lit(0)]
    df = ranged_df
    for offset, n_overlap in ((1, before), (-1, after)):
        if n_overlap:
            window = Window.partitionBy(RANGE).orderBy(
                *(F.desc(key) if offset > 0 else F.asc(key) for key in keys)
            )
            ranked_df = ranged_df.select(
                RANGE, *keys, F.row_number().over(window).alias("_place")
            )
            boundary_col = f"_border_{len(offsets)}"
            boundary = (F.min(sort_key) if offset > 0 else F.max(sort_key)).alias(
                boundary_col
            )
            boundaries_df = (
                ranked_df.filter(f"_place <= {n_overlap}").groupBy(RANGE).agg(boundary)
            )
            df = df.join(F.broadcast(boundaries_df), RANGE, "left")
            offsets.append(
                F.when(
                    (
                        sort_key >= F.col(boundary_col)
                        if offset > 0
                        else sort_key <= F.col(boundary_col)
                    ),
                    offset,
                )
            )
    exploded_df = df.select(
        *ranged_df.columns, F.explode(F.array(*offsets)).alias("_step")
    ).filter("_step IS NOT NULL")
    return exploded_df.withColumns(
        {RANGE: F.expr(f"{RANGE} + _step"), OVERLAP_COL: F.expr("_step <> 0")}
    ).drop("_step")
