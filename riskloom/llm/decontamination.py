"""Detect short benchmark items inside long documents using size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles found in the document.
Their Jaccard similarity tends to zero as the document grows, so comparing two signatures would miss exactly the cases
that matter. Containment MinHash sketches only the small set: an item's ``k`` smallest shingle hashes are looked up
among all hashes of a document.

Items are bucketed by size, and a bucket's ``k`` exceeds the number of missing shingles allowed for its largest item.
A contained item therefore always matches, so there are no false negatives. Candidates are verified on the actual
shingles, which are generated once per document regardless of how many items it contains. Only built-in expressions are
used. Tables too large to broadcast are replaced by a Bloom filter, so only texts and hashes that may match are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by, union_all
from riskloom.llm.frames import document_key, unwrap_rows, wrap_rows
from riskloom.llm.sparse_joins import sparse_left_join, bloom_prefilter
from riskloom.operators.joins import SizedTable, lookup_join, materialize_with_size
from riskloom.sources.storage import materialize

SPARE_HASHES = 2
# Shingles in more items than this (e.g. a shared instruction) rank last in a sketch, as each hit fans out to all of them.
COMMON_SHINGLE_ITEMS = 16
MAX_BROADCAST_HASHES = 2_000_000
_WORDS = r"filter(split(lower(text), r'[^\p{L}\p{M}\p{N}]+'), word -> word <> '')"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and the ``item_id`` and ``containment`` of the best match.

    ``benchmark`` has ``item_id`` and ``text``. Text is tokenized into lowercase runs of letters and digits, so matching
    ignores whitespace, punctuation and case. An item shorter than a shingle is treated as one shingle and matches
    wherever its words appear consecutively. Null texts, texts without words and an empty benchmark yield no matches.
    Containment ties are broken by the smallest item id, and duplicate items count once. Every document row is kept,
    regardless of its id. Other columns pass through, and existing columns with these four names are overwritten.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key.alias("key"), F.col(text_col).alias("text"))
    tokenized_df = (
        benchmark.selectExpr("item_id", f"{_WORDS} AS words")
        .filter("size(words) > 0")
        .distinct()
    )
    items = materialize_with_size(extend(tokenized_df, wording="xxhash64(words)"))
    lengths = _shingle_lengths(items.table, shingle_words)
    candidates_df = _find_candidate_pairs(
        texts, _build_sketches(items.table, shingle_words, min_containment), lengths
    )
    matches_df = aggregate_by(
        _compute_containment(
            texts, items, candidates_df, shingle_words, lengths
        ).filter(F.col("containment") >= min_containment),
        ["key"],
        n_items="count(*)",
        best="min(struct(-containment AS negated, item_id))",
    )
    return unwrap_rows(
        sparse_left_join(wrap_rows(docs, key=doc_key), matches_df, "key"),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("best.item_id"),
        containment=F.coalesce(-F.col("best.negated"), F.lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, leaving the original columns unchanged."""
    wrapped_df = wrap_rows(docs, doc_id=F.col(id_col), text=F.col(text_col))
    return unwrap_rows(
        flag_contamination(
            wrapped_df, benchmark, shingle_words, min_containment
        ).filter("NOT contaminated")
    )


def _shingle_lengths(items: DataFrame, shingle_words: int) -> list[int]:
    """Collect the items' distinct shingle lengths in words. There are at most ``shingle_words`` of them."""
    lengths = (
        items.selectExpr(f"least(size(words), {shingle_words})").distinct().collect()
    )
    return sorted(length for (length,) in lengths) or [shingle_words]


def _document_shingles(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the shingles of every given length for each document ``key``."""
    return union_all(
        _explode_shingles(extend(texts, words=_WORDS), length, "key")
        for length in lengths
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the (document ``key``, item ``wording``) pairs that share at least ``min_hits`` sketch hashes."""
    sketch_index = materialize_with_size(sketches)
    doc_hashes_df = _document_shingles(texts, lengths).drop("shingle")
    if sketch_index.n_rows <= MAX_BROADCAST_HASHES:
        hits_df = doc_hashes_df.join(F.broadcast(sketch_index.table), "hash")
    else:
        hits_df = lookup_join(
            materialize(
                bloom_prefilter(doc_hashes_df, sketch_index.table, "hash").distinct()
            ),
            sketch_index,
            ["hash"],
            "key",
        )
    hit_counts_df = aggregate_by(
        hits_df, ["key", "wording", "min_hits"], n_hits="size(collect_set(hash))"
    )
    return materialize(
        hit_counts_df.filter("n_hits >= min_hits").select("key", "wording")
    )


def _compute_containment(
    texts: DataFrame,
    items: SizedTable,
    candidates_df: DataFrame,
    shingle_words: int,
    lengths: list[int],
) -> DataFrame:
    """Compute the exact ``containment`` of each candidate (``key``, ``item_id``). Hashes are only used to prefilter."""
    pair_cols = ["key", "item_id", "wording"]
    item_shingles_df = _explode_shingles(
        lookup_join(candidates_df, items, ["wording"], "key"), shingle_words, *pair_cols
    ).drop("hash")
    doc_shingles_df = _document_shingles(
        bloom_prefilter(texts, candidates_df, "key"), lengths
    )
    doc_shingles_df = bloom_prefilter(
        doc_shingles_df, _explode_shingles(items.table, shingle_words), "hash"
    )
    present_df = (
        doc_shingles_df.selectExpr("key", "shingle")
        .distinct()
        .withColumn("is_present", F.lit(True))
    )
    joined_df = (
        item_shingles_df.repartition("key", "shingle")
        .distinct()
        .join(present_df, ["key", "shingle"], "left")
    )
    return aggregate_by(
        joined_df, pair_cols, containment="count(is_present) / count(*)"
    )


def _build_sketches(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Build a bottom-k sketch per ``wording``, with the ``min_hits`` that any document containing it must reach."""
    item_hashes_df = (
        _explode_shingles(items, shingle_words, "wording").drop("shingle").distinct()
    )
    common_hashes_df = aggregate_by(
        item_hashes_df, ["hash"], is_common=f"count(*) > {COMMON_SHINGLE_ITEMS}"
    ).filter("is_common")
    ranked_df = extend(
        item_hashes_df.join(common_hashes_df, "hash", "left"),
        place="row_number() OVER (PARTITION BY wording ORDER BY is_common NULLS FIRST, hash)",
        n_shingles="count(*) OVER (PARTITION BY wording)",
    )

    def build_max_missing_expr(size_col: str) -> str:
        return f"floor({size_col} * {1 - min_containment}D + 1e-6)"

    bucketed_df = extend(
        ranked_df, size_limit="shiftleft(1L, cast(ceil(log2(n_shingles)) AS int))"
    )
    sketch_sizes_df = extend(
        bucketed_df,
        sketch_size=f"least({build_max_missing_expr('size_limit')} + {SPARE_HASHES}, n_shingles)",
    )
    return sketch_sizes_df.filter("place <= sketch_size").selectExpr(
        "hash",
        "wording",
        f"sketch_size - {build_max_missing_expr('n_shingles')} AS min_hits",
    )


def _explode_shingles(
    tokenized_df: DataFrame, shingle_words: int, *keep: str
) -> DataFrame:
    """Return one row per ``shingle``, with its ``hash``. Unlike a higher-order function, this form supports codegen."""
    positions_df = tokenized_df.selectExpr(
        *keep,
        "words",
        f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS i",
    )
    word_exprs = ", ".join(
        f"get(words, i + {offset})" for offset in range(shingle_words)
    )
    return positions_df.selectExpr(
        *keep,
        f"xxhash64({word_exprs}) AS hash",
        f"concat_ws(' ', {word_exprs}) AS shingle",
    )
