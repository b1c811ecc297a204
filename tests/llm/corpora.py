"""Small synthetic corpora and helpers for the brute-force reference implementations."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key _row node sequence rank words variant runs found start window_no _range digest hash lines".split()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, adding columns whose names collide with the operators' internal columns."""
    columns = StructType.fromDDL(schema).names
    df = create_local_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples in a deterministic order."""
    return in_order(map(tuple, df.select(*columns).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows using a null-safe key."""
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
