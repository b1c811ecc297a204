"""Extract the main text of web pages by diffing each page against a reference page with the nearest URL.

Each host's pages are sorted by URL path. A page's lines are aligned with those of its nearest neighbour by longest
common subsequence, and the shared lines, which form the site template, are removed. A run of adjacent duplicates
counts as one position in that order, regardless of its length. Pages are range-partitioned, so a host of any size is
spread over many tasks. The search uses only line hashes; each page is parsed again after the join to its shared lines.

Two corrections are then applied. Articles may quote each other, so shared prose inside the article's own element is
kept. Diffing cannot detect boilerplate that varies between pages, such as comments, or handle a host with a single
page, so lines that the template or the markup places outside the article are also removed.
"""

from itertools import compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.functions.frames import extend, aggregate_by, union_all
from riskloom.llm.alignment import longest_common_subsequence
from riskloom.llm.arrays import Ragged
from riskloom.llm.frames import OVERLAP_COL, materialize_and_count, add_range_overlap
from riskloom.llm.html_lines import (
    IN_ARTICLE,
    IN_FURNITURE,
    IN_MAIN,
    IS_LINKS,
    IS_PROSE,
    IS_TITLE,
    extract_text_lines,
)
from riskloom.operators.joins import materialize_with_size
from riskloom.operators.ordering import (
    RANGE,
    RunningAggregate,
    running_in_ranges,
    with_ranges,
)
from riskloom.sources.storage import materialize_as_parquet

MIN_PAGES_PER_RANGE = 200
_URL_PATTERN = (
    r"r'^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)'"
)
_SORT_KEYS = ["host", "path", "key"]
_OUTLINE_TYPE = pa.struct({"text": pa.string(), "content_lines": pa.list_(pa.int32())})
_MATCH_TYPE = pa.struct({"n_common": pa.int32(), "shared": pa.binary()})
_EXTRACT_TYPE = pa.struct(
    {"text": pa.string(), "n_shared_lines": pa.int32(), "n_marked_lines": pa.int32()}
)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per page with its id, URL, main ``text`` (one block per line) and ``n_chars``.

    ``n_shared_lines`` counts the lines removed by diffing, and ``n_marked_lines`` those removed afterwards based on
    their location. The reference page is the neighbour with the longest common path prefix, or the earlier one on a
    tie. Duplicates, which contain all of the page's content, are skipped no matter how many there are. Without a
    reference page, as with a null URL, only the markup is used. Null or empty HTML yields empty text. Duplicate rows
    and rows with null ids each get a result, and other columns are ignored.
    """

    @F.arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def build_outline(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_Page(html.as_py()).outline() for html in html_batch], _OUTLINE_TYPE
        )

    @F.arrow_udf(from_arrow_type(_EXTRACT_TYPE))
    def extract(html_batch: pa.Array, shared_bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            [
                _Page(html.as_py()).main_text(bitmap.as_py())
                for html, bitmap in zip(html_batch, shared_bitmaps)
            ],
            _EXTRACT_TYPE,
        )

    html = F.col(html_col).cast("string").alias("html")
    keyed_df = extend(
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html),
        host=f"nullif(lower(regexp_extract(url, {_URL_PATTERN}, 1)), '')",
        path=f"regexp_extract(url, {_URL_PATTERN}, 2)",
        key="struct(page_id, xxhash64(url, html) AS digest)",
    )
    outlines_df = keyed_df.where("host IS NOT NULL").withColumn(
        "outline", build_outline("html")
    )
    outlines_df = outlines_df.selectExpr(
        *_SORT_KEYS,
        r"transform(split(outline.text, '\n'), line -> xxhash64(line)) AS hashes",
        "outline.content_lines",
    )
    shared_lines = materialize_with_size(
        _find_shared_lines(_assign_run_numbers(outlines_df))
    )
    extracted_df = keyed_df.join(shared_lines.for_join(), "key", "left").withColumn(
        "extract", extract("html", "shared")
    )
    return extracted_df.select(
        F.col("page_id").alias(id_col),
        F.col("url").alias(url_col),
        "extract.text",
        F.length("extract.text").cast("long").alias("n_chars"),
        "extract.n_shared_lines",
        "extract.n_marked_lines",
    )


def _assign_run_numbers(outlines_df: DataFrame) -> DataFrame:
    """Add ``run_no``, a per-host sequence number in URL order that adjacent pages with identical content share."""
    materialized_df, n_pages = materialize_and_count(
        extend(
            outlines_df, content="xxhash64(transform(content_lines, i -> hashes[i]))"
        )
    )
    ranged_df = add_range_overlap(
        with_ranges(materialized_df, _SORT_KEYS, n_pages, MIN_PAGES_PER_RANGE),
        _SORT_KEYS,
        before=1,
    )
    previous_page = f"lag(struct(host, content)) OVER (PARTITION BY {RANGE} ORDER BY {', '.join(_SORT_KEYS)})"
    flagged_df = extend(
        ranged_df, is_copy=f"struct(host, content) <=> {previous_page}"
    ).where(f"NOT {OVERLAP_COL}")
    numbered_df = running_in_ranges(
        flagged_df,
        ["host"],
        ["path", "key", "is_copy"],
        run_no=RunningAggregate("int(NOT is_copy)"),
    )
    return materialize_as_parquet(numbered_df.drop(OVERLAP_COL, "content", "is_copy"))


def _find_shared_lines(numbered_df: DataFrame) -> DataFrame:
    """Return a ``shared`` bitmap per page ``key``, flagging the lines that the page shares with its reference page.

    Each page is compared with the nearest page of the runs on either side. If a run contains all of a page's content
    and a better reference page may lie beyond it, the search radius doubles until one is found or the host is exhausted.
    """

    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def align(pairs: pa.Array) -> pa.Array:
        return _align_pairs(pairs)

    by_url = "struct(path, hashes), struct(path, key)"
    runs_df = materialize_as_parquet(
        aggregate_by(
            numbered_df,
            ["host", "run_no"],
            first=f"min_by({by_url})",
            last=f"max_by({by_url})",
        )
    )
    pending_df = numbered_df.where("size(content_lines) > 0")
    results, min_offset, max_offset = [], 1, 1
    while True:
        offsets_df = pending_df.selectExpr(
            "*",
            f"explode(sequence({min_offset}, {max_offset}) || sequence(-{max_offset}, -{min_offset})) AS step",
        )
        pairs_df = extend(offsets_df, run_no="run_no + step").join(
            runs_df, ["host", "run_no"]
        )
        pair_expr = (
            "struct(path, hashes, content_lines, if(step > 0, first, last) AS other)"
        )
        matches_df = pairs_df.withColumn("match", align(F.expr(pair_expr))).select(
            "key", "step", "match.*"
        )
        candidate_expr = (
            "struct(-n_common AS negated, abs(step) AS distance, step, shared)"
        )
        best_matches_df = aggregate_by(
            matches_df,
            ["key"],
            partner=f"min({candidate_expr}) FILTER (WHERE shared IS NOT NULL)",
            n_beyond=f"max(n_common) FILTER (WHERE abs(step) = {max_offset})",
        )
        is_pending = "n_beyond > coalesce(-partner.negated, -1)"
        best_matches_df, n_pending = materialize_and_count(best_matches_df, is_pending)
        results.append(best_matches_df)
        if not n_pending:
            return aggregate_by(
                union_all(results), ["key"], shared="min(partner).shared"
            )
        pending_df = pending_df.join(best_matches_df.where(is_pending), "key", "semi")
        min_offset = max_offset + 1
        max_offset = 2 * max_offset + 1


def _align_pairs(pairs: pa.Array) -> pa.Array:
    """Return each pair's common path prefix length and shared-line bitmap (null if all content lines are shared)."""
    paths, hashes, content_lines, other_pages = pairs.flatten()
    other_paths, other_hashes = other_pages.flatten()
    prefixes = map(commonprefix, zip(paths.to_pylist(), other_paths.to_pylist()))
    results = []
    for prefix, page_lines, other_lines, content_idx in zip(
        prefixes, *map(Ragged.from_lists, (hashes, other_hashes, content_lines))
    ):
        is_shared = np.zeros(len(page_lines), bool)
        is_shared[
            longest_common_subsequence(page_lines.tolist(), other_lines.tolist())
        ] = True
        results.append(
            (
                len(prefix),
                (
                    None
                    if is_shared[content_idx].all()
                    else np.packbits(is_shared).tobytes()
                ),
            )
        )
    return pa.array(results, _MATCH_TYPE)


class _Page:
    """The parsed lines of one page. The helper methods return boolean masks with one entry per line."""

    def __init__(self, html: str | None) -> None:
        self._lines, *columns = list(zip(*extract_text_lines(html or ""))) or [
            (),
            (),
            (),
            (),
        ]
        self._marks, self._containers, self._layouts = np.array(columns, np.int64)
        self._weights = np.fromiter(map(len, self._lines), np.int64) * ~self._marked(
            IS_LINKS
        )

    def outline(self) -> tuple[str, list[int]]:
        """Return the text of all lines, and the indices of the lines that may belong to the article."""
        return "\n".join(self._lines), np.flatnonzero(self._content_region()).tolist()

    def main_text(self, shared_bitmap: bytes | None) -> tuple[str, int, int]:
        """Return the main text, the number of lines removed as shared, and the number removed by location."""
        is_eligible = self._content_region()
        if not is_eligible.any():
            return "", 0, len(self._lines)
        is_shared = np.zeros(len(self._lines), bool)
        if shared_bitmap:
            is_shared[:] = np.unpackbits(
                np.frombuffer(shared_bitmap, np.uint8), count=len(is_shared)
            )
        is_body, in_span = self._article(is_eligible, is_shared)
        is_template = is_shared & ~is_body
        is_retained = ~is_template & in_span & (is_body | ~self._marked(IS_LINKS))
        n_shared = np.count_nonzero(is_template)
        return (
            "\n".join(compress(self._lines, is_retained)),
            n_shared,
            np.count_nonzero(~is_retained) - n_shared,
        )

    def _marked(self, flag: int) -> np.ndarray:
        return self._marks & flag > 0

    def _content_region(self) -> np.ndarray:
        """Return a mask of the non-boilerplate lines.

        It is narrowed to the main or article elements if they contain the title or over a third of the eligible text.
        """
        is_eligible = ~self._marked(IN_FURNITURE)
        for region in (IN_MAIN, IN_ARTICLE):
            in_region = is_eligible & self._marked(region)
            if (
                in_region & self._marked(IS_TITLE)
            ).any() or 3 * self._weights @ in_region > self._weights @ is_eligible:
                is_eligible = in_region
        return is_eligible

    def _article(
        self, is_eligible: np.ndarray, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the article's body prose and its full span.

        Without an article element, the body comes from the container with the most text unique to the page. The span
        then runs from the title to the first template line after the body, which likely introduces comments or teasers.
        """
        is_unique = is_eligible & ~is_shared
        is_prose = is_eligible & self._marked(IS_PROSE)
        if self._marked(IN_ARTICLE)[is_eligible].all():
            return is_prose, is_eligible
        container = np.bincount(self._containers, self._weights * is_unique).argmax()
        in_container = self._containers == container
        if not container:
            # Text directly under the page root has no container, so bound it by its first and last unique lines.
            in_container &= _cumulative_any(
                in_container & is_unique
            ) & _reverse_cumulative_any(in_container & is_unique)
        is_body = in_container & is_prose
        up_to_end = _reverse_cumulative_any(
            is_body | is_unique & np.isin(self._layouts, self._layouts[in_container])
        )
        is_title = is_unique & up_to_end & self._marked(IS_TITLE)
        return is_body, is_eligible & (
            is_body | _cumulative_any(is_title) | ~is_title.any()
        ) & ~_cumulative_any(is_shared & ~up_to_end)


def _cumulative_any(mask: np.ndarray) -> np.ndarray:
    return np.logical_or.accumulate(mask)


def _reverse_cumulative_any(mask: np.ndarray) -> np.ndarray:
    return _cumulative_any(mask[::-1])[::-1]
