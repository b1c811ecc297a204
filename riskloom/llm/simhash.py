"""Near-duplicate document detection with SimHash and deletion-variant signatures.

When split into ``k // 2 + 1`` segments, two fingerprints within Hamming distance ``k`` have a segment that differs in
at most one bit. Each segment is therefore indexed unchanged and once per bit with that bit as a wildcard. An equi-join
on these variants finds every candidate pair, and the full distance is then verified. There are no false negatives.

Fingerprints are deduplicated first, and those that share a segment are grouped into blocks of bounded size. The join
therefore pairs blocks rather than documents, and each task emits only enough edges to keep the components connected.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by
from riskloom.llm.arrays import Ragged
from riskloom.llm.components import (
    EDGES,
    EdgeArrays,
    label_nodes,
    find_spanning_edges,
    reduce_to_star_batches,
)
from riskloom.llm.frames import document_key, unwrap_rows, wrap_rows
from riskloom.operators.joins import lookup_join
from riskloom.sources.storage import materialize_as_parquet

SEED = 42
FINGERPRINTS_PER_BLOCK = 32_768
_HASHES_AT_ONCE = 65_535
_ROWS_AT_ONCE = 64


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _HASHES_AT_ONCE):
        chunk = np.fromiter(hashes, "<u8", min(_HASHES_AT_ONCE, n_shingles - start))
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, hex ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null text is treated as empty, and its fingerprint 0 is matched like any
    other. Rows with a null id are grouped but never supply the component id. Duplicate rows each produce an output
    row, empty input produces empty output, and other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance, id_col, text_col).select(
        F.col("key.id").alias(id_col),
        F.expr("lower(lpad(hex(node), 16, '0')) AS fingerprint"),
        F.col("keeper.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` component, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    canonical_keys = grouped.filter("key = keeper").select("key").distinct()
    # The window can reuse the join's shuffle of the texts only with an inner join on identically typed keys.
    join_key = document_key(id_col, text_col).cast(
        canonical_keys.schema["key"].dataType
    )
    canonical_docs = wrap_rows(docs, key=join_key).join(canonical_keys, "key")
    ranked = canonical_docs.withColumn(
        "copy_no", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return unwrap_rows(ranked.filter("copy_no = 1"))


def near_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges over distinct ``node`` fingerprints with the same components as all pairs within the distance."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    blocks = _segment_blocks(fingerprints, max_distance // 2 + 1)
    # A negative bit denotes the segment with no wildcard, which is needed only if several fingerprints share it.
    wildcard_bits = (
        "concat(sequence(low, high - 1), if(is_shared, array(-1 - low), array()))"
    )
    variants = extend(
        blocks.selectExpr(
            "block", "segment", "in_all", "in_any", f"explode({wildcard_bits}) AS bit"
        ),
        variant="if(bit < 0, segment, segment & ~shiftleft(1L, bit))",
    )
    unset_bit_variants = variants.filter("variant = segment").drop("segment").alias("a")
    set_bit_variants = (
        variants.filter("variant <> segment OR bit < 0").drop("segment").alias("b")
    )
    distance_lower_bound = "bit_count(a.in_all & ~b.in_any | b.in_all & ~a.in_any)"
    join_condition = (
        "a.variant = b.variant AND a.bit = b.bit AND (a.bit >= 0 OR a.block <= b.block)"
    )
    pairs = unset_bit_variants.join(
        set_bit_variants,
        F.expr(f"{join_condition} AND {distance_lower_bound} <= {max_distance}"),
    )
    pairs = pairs.selectExpr("a.block AS left_block", "b.block AS right_block")
    for side in ("left", "right"):
        pairs = pairs.join(
            blocks.selectExpr(f"block AS {side}_block", f"members AS {side}_members"),
            f"{side}_block",
        )
    candidates = pairs.select("left_members", "right_members")
    return candidates.mapInArrow(
        lambda batches: reduce_to_star_batches(
            _verify_candidate_pairs(batches, max_distance)
        ),
        EDGES,
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``), group's canonical key (``keeper``) and ``component_size``."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    node_col = compute_fingerprints(F.col(text_col).cast("binary")).alias("node")
    doc_fingerprints = materialize_as_parquet(
        docs.select(document_key(id_col, text_col).alias("key"), node_col)
    )
    nodes = aggregate_by(
        doc_fingerprints,
        ["node"],
        first="min(struct(key.id IS NULL AS is_nameless, key))",
        n_rows="count(*)",
    )
    nodes = materialize_as_parquet(nodes)
    labelled = label_nodes(nodes, near_fingerprint_edges(nodes, max_distance)).filter(
        "component_rows > 1"
    )
    groups = labelled.selectExpr(
        "node", "component_first.key AS keeper", "component_rows AS component_size"
    )
    grouped = lookup_join(doc_fingerprints, groups, ["node"], "key", "left")
    return extend(
        grouped,
        keeper="coalesce(keeper, key)",
        component_size="coalesce(component_size, 1)",
    )


def _segment_blocks(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Group fingerprints that match on bits ``low .. high - 1`` into blocks, with each block's bitwise AND and OR."""
    boundaries = [64 * index // n_segments for index in range(n_segments + 1)]
    segments = ", ".join(
        f"struct({low} AS low, {high} AS high, "
        f"node & shiftleft(shiftrightunsigned(-1L, {64 - high + low}), {low}) AS segment)"
        for low, high in pairwise(boundaries)
    )
    members = fingerprints.selectExpr("node", f"inline(array({segments}))")
    block_counts = aggregate_by(
        members,
        ["segment", "low"],
        n_parts=f"ceil(count(*) / {FINGERPRINTS_PER_BLOCK})",
    )
    members_with_counts = lookup_join(
        members, block_counts.filter("n_parts > 1"), ["segment", "low"], "node", "left"
    )
    blocks = aggregate_by(
        extend(members_with_counts, part="pmod(xxhash64(node), coalesce(n_parts, 1))"),
        ["segment", "low", "high", "part"],
        members="collect_list(node)",
        in_all="bit_and(node)",
        in_any="bit_or(node)",
        is_shared="count(*) + count(n_parts) > 1",
    )
    return materialize_as_parquet(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[EdgeArrays]:
    for batch in batches:
        for left, right in zip(
            Ragged.from_lists(batch["left_members"]),
            Ragged.from_lists(batch["right_members"]),
        ):
            for start in range(0, len(left), _ROWS_AT_ONCE):
                left_chunk = left[start : start + _ROWS_AT_ONCE]
                distances = np.bitwise_count(
                    (left_chunk[:, None] ^ right).view(np.uint64)
                )
                yield find_spanning_edges(distances <= max_distance, left_chunk, right)
