"""Substring deduplication: remove word sequences that occur in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so shards are partitioned by content instead. The
*anchor* (minimizer) of a window of words is the smallest hash among its short n-grams. Identical windows have the same
anchor and are routed to the same shard, and consecutive windows with one anchor are shuffled together as a *passage*.

1. Shuffle only the anchors to find those that occur in multiple documents. Only these can indicate a duplicate.
2. Shuffle the passages of those anchors and split them into shards of bounded size.
3. Build an FM-index of each shard's distinct passages and query it with all the shard's passages. Emit an interval
   wherever the matching statistics against earlier documents reach the threshold.
4. Join the intervals back to their documents and remove them from the text.

Hashes are used only for routing; the index compares the actual words, so the result is exact. To handle skew, hot
anchors are detected by sampling and their windows are routed individually, after each task has deduplicated its own
windows down to the earliest occurrence.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.frames import extend, aggregate_by
from riskloom.llm.arrays import (
    Ragged,
    chunk_bounds,
    lengths_to_offsets,
    positions_in_run,
    concat_ranges,
    split_words,
)
from riskloom.llm.fm_index import FMIndex

ANCHOR_WORDS = 5
WINDOWS_PER_PASSAGE = 12
SHARD_BYTES = 2 << 20
CROWDED_SAMPLE = 0.02
CROWDED_DOCUMENTS = 1000
MAX_CROWDED_ANCHORS = 1 << 20
_PASSAGES_AT_ONCE = 50_000
_MIXER = 0x9E3779B97F4A7C15

# ``variant`` distinguishes different texts with the same id; ``start`` and ``stop`` are word offsets.
_INTERVAL = {
    "doc_id": pa.int64(),
    "variant": pa.int32(),
    "start": pa.int32(),
    "stop": pa.int32(),
}
_INTERVALS = pa.schema(_INTERVAL)
_PASSAGES = pa.schema({"route": pa.int64(), **_INTERVAL, "words": pa.string()})
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


def drop_repeated_substrings(
    docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and repeats within one document are kept. Removing a word also removes its trailing whitespace. For every
    input row, the result has the integer id, the remaining text, ``n_words``, ``n_removed`` and the ``removed``
    intervals as word offsets.

    Null text stays null and has no words. Rows with a null id are excluded from matching, and rows with the same
    id, whether identical or not, are not matched against each other. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    text = F.col(text_col).cast("string")
    keyed_docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.hash(text).alias("variant"),
        text.alias("text"),
    )
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(keyed_docs, min_words)
    )

    anchors = keyed_docs.mapInArrow(
        lambda batches: _extract_anchors(batches, min_words, hot_anchors.value),
        "anchor long, doc_id long",
    )
    is_shared = "min(doc_id) OVER (PARTITION BY anchor) < max(doc_id) OVER (PARTITION BY anchor)"
    flagged_anchors = extend(anchors, is_shared=is_shared)
    shared_anchors = aggregate_by(
        flagged_anchors.where("is_shared"), ["doc_id"], anchors="collect_list(anchor)"
    )

    # Both joins with ``keyed_docs`` are left joins on the same key, so Spark shuffles the texts only once.
    passages = keyed_docs.join(shared_anchors, "doc_id", "left").mapInArrow(
        lambda batches: _extract_passages(batches, min_words, hot_anchors.value),
        from_arrow_schema(_PASSAGES),
    )
    partitioned = passages.repartition("route").sortWithinPartitions("route", "doc_id")
    intervals = partitioned.mapInArrow(
        lambda batches: _search_shards(batches, min_words),
        from_arrow_schema(_INTERVALS),
    )
    intervals_by_doc = aggregate_by(
        intervals, ["doc_id"], intervals="collect_list(struct(variant, start, stop))"
    )
    result = keyed_docs.join(intervals_by_doc, "doc_id", "left").mapInArrow(
        _remove_intervals, from_arrow_schema(_RESULT)
    )
    return result.toDF(id_col, text_col, *_RESULT.names[2:])


class _Windows:
    """Sliding windows over a chunk of documents, grouped into runs by anchor. Positions are chunk-wide word offsets."""

    def __init__(self, chunk: pa.RecordBatch, width: int) -> None:
        self.chunk, self.width = chunk, width
        self.words, self.offsets = split_words(chunk["text"].cast(pa.string()))
        self.word_hashes = _hash_words(self.words)
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        hashes = self.word_hashes
        for offset in range(1, min(ANCHOR_WORDS, width)):
            hashes = hashes[:-1] * np.uint64(_MIXER) + self.word_hashes[offset:]
        for _ in range(width - ANCHOR_WORDS):
            hashes = np.minimum(hashes[:-1], hashes[1:])
        anchors = hashes.view(np.int64).take(starts)
        is_doc_start = np.zeros(len(self.words) + 1, bool)
        is_doc_start[self.offsets] = True
        run_positions = positions_in_run(
            is_doc_start.take(starts) | (anchors != np.roll(anchors, 1))
        )
        run_starts = np.flatnonzero(run_positions % WINDOWS_PER_PASSAGE == 0)
        self.anchors = anchors[run_starts]
        self.starts = starts[run_starts]
        self.counts = np.diff(run_starts, append=len(starts))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def passages(
        self,
        routing_keys: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        max_words: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the given word ranges as passages, with the text truncated to ``max_words``.

        A longer range must be covered by copies of the window included as text. A passage with null text marks a
        known duplicate.
        """
        for batch_start in range(0, len(starts), _PASSAGES_AT_ONCE):
            route, start, stop = (
                column[batch_start : batch_start + _PASSAGES_AT_ONCE]
                for column in (routing_keys, starts, stops)
            )
            rows = self.rows_at(start)
            interval_columns = [
                self.chunk["doc_id"].take(rows),
                self.chunk["variant"].take(rows),
            ]
            interval_columns += [start - self.offsets[rows], stop - self.offsets[rows]]
            words = (
                self._spell(start, np.minimum(stop - start, max_words))
                if max_words
                else pa.nulls(len(start))
            )
            yield pa.record_batch([route, *interval_columns, words], schema=_PASSAGES)

    def _spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        words = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32),
            self.words.take(concat_ranges(starts, lengths)),
        )
        return pc.binary_join(words, " ")


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute each word's polynomial hash as a weighted sum over the byte buffer, rescaled to the word's start."""
    if not len(words):
        return np.empty(0, np.uint64)
    word_bytes = Ragged.from_strings(words)
    starts = word_bytes.offsets[:-1]
    terms = np.full(len(word_bytes.values), _MIXER, np.uint64)
    np.multiply(np.cumprod(terms, out=terms), word_bytes.values, out=terms)
    inverse_powers = np.cumprod(
        np.full(word_bytes.lengths.max(), pow(_MIXER, -1, 1 << 64), np.uint64)
    )
    hashes = np.add.reduceat(terms, starts)
    hashes[1:] *= np.cumprod(inverse_powers.take(word_bytes.lengths[:-1] - 1))
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_MIXER)


def _iter_windows(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[_Windows]:
    for batch in batches:
        docs_with_id = (
            batch.filter(batch["doc_id"].is_valid())
            if batch["doc_id"].null_count
            else batch
        )
        yield from (
            _Windows(docs_with_id[rows], width)
            for rows in chunk_bounds(docs_with_id["text"])
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], width: int, hot_anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct anchors, excluding hot anchors."""
    for windows in _iter_windows(batches, width):
        rows = windows.rows_at(windows.starts)
        keep_mask = ~_isin_sorted(windows.anchors, hot_anchors)
        order = np.argsort(windows.anchors, kind="stable")
        keep_mask[order[1:]] &= (np.diff(windows.anchors[order]) != 0) | (
            np.diff(rows[order]) != 0
        )
        yield pa.record_batch(
            {
                "anchor": windows.anchors[keep_mask],
                "doc_id": windows.chunk["doc_id"].take(rows[keep_mask]),
            }
        )


def _find_hot_anchors(docs: DataFrame, width: int) -> np.ndarray:
    """Return the most frequent anchors in a sample, sorted by value. They affect partitioning, never the result."""
    sample = docs.sample(CROWDED_SAMPLE, seed=0)
    anchors = sample.mapInArrow(
        lambda batches: _extract_anchors(batches, width, np.empty(0)),
        "anchor long, doc_id long",
    )
    counts = (
        anchors.groupBy("anchor")
        .count()
        .where(f"count >= {CROWDED_DOCUMENTS * CROWDED_SAMPLE}")
    )
    return np.sort(
        counts.orderBy(F.desc("count"))
        .limit(MAX_CROWDED_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], width: int, hot_anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for windows in _iter_windows(batches, width):
        is_shared = pc.is_in(
            windows.anchors, value_set=windows.chunk["anchors"].flatten()
        ).to_numpy(zero_copy_only=False)
        starts = windows.starts[is_shared]
        stops = (windows.starts + windows.counts + width - 1)[is_shared]
        yield from windows.passages(
            windows.anchors[is_shared], starts, stops, WINDOWS_PER_PASSAGE + width
        )
        is_hot = _isin_sorted(windows.anchors, hot_anchors)
        if is_hot.any():
            yield from _route_single_windows(
                windows, concat_ranges(windows.starts[is_hot], windows.counts[is_hot])
            )


def _route_single_windows(
    windows: _Windows, starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route windows by a hash of all their words, resolving duplicates of the chunk's earlier documents locally."""
    routing_keys = np.zeros(len(starts), np.uint64)
    for offset in range(windows.width):
        routing_keys = routing_keys * np.uint64(_MIXER) + windows.word_hashes.take(
            starts + offset
        )
    routing_keys = routing_keys.view(np.int64)
    doc_ids = windows.chunk["doc_id"].to_numpy()[windows.rows_at(starts)]
    doc_order = np.argsort(doc_ids, kind="stable")
    distinct_keys, first_indices = np.unique(routing_keys[doc_order], return_index=True)
    earliest = doc_order[first_indices][np.searchsorted(distinct_keys, routing_keys)]
    matches_earliest = np.ones(len(starts), bool)
    for offset in range(windows.width):
        words_equal = pc.equal(
            windows.words.take(starts + offset),
            windows.words.take(starts[earliest] + offset),
        )
        matches_earliest &= words_equal.to_numpy(zero_copy_only=False)
    is_duplicate = matches_earliest & (doc_ids > doc_ids[earliest])
    is_group_start, stops = _merge_intervals(
        starts[is_duplicate], starts[is_duplicate] + windows.width
    )
    yield from windows.passages(
        doc_ids[is_duplicate][is_group_start],
        starts[is_duplicate][is_group_start],
        stops,
        max_words=0,
    )

    # Overlapping identical windows (e.g. one repeated word) have the same match result, so merge them into one passage.
    packed_starts = np.sort(
        (np.where(matches_earliest, earliest, np.arange(len(starts))) << 32 | starts)[
            ~is_duplicate
        ]
    )
    is_group_start, stops = _merge_intervals(
        packed_starts, packed_starts + windows.width
    )
    group_starts = packed_starts[is_group_start]
    position_mask = np.int64(0xFFFFFFFF)
    yield from windows.passages(
        routing_keys[group_starts >> 32],
        group_starts & position_mask,
        stops & position_mask,
        windows.width,
    )


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals, which must be sorted by start. Return a group-start mask and each group's stop."""
    running_max_stop = np.maximum.accumulate(stops)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= running_max_stop[:-1]
    return is_group_start, running_max_stop[np.roll(is_group_start, -1)]


def _search_shards(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Search sorted passages shard by shard. If a routing key spans shards, carry its first occurrences forward."""
    buffered: list[pa.RecordBatch] = []
    n_bytes = 0
    for batch in batches:
        yield batch.filter(batch["words"].is_null()).select(_INTERVALS.names)
        buffered.append(batch.filter(batch["words"].is_valid()))
        n_bytes += buffered[-1]["words"].nbytes
        if n_bytes >= SHARD_BYTES:
            intervals, carryover = _search_shard(pa.concat_batches(buffered), width)
            yield intervals
            buffered, n_bytes = [carryover], 0
    if any(map(len, buffered)):
        yield _search_shard(pa.concat_batches(buffered), width)[0]


def _search_shard(
    shard: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return a shard's duplicate intervals and the first occurrence of each passage under its last routing key."""
    doc_ids = shard["doc_id"].to_numpy()
    routing_keys = shard["route"].to_numpy()
    encoded_passages = shard["words"].dictionary_encode()
    passage_ids = encoded_passages.indices.to_numpy()
    words, offsets = split_words(encoded_passages.dictionary)
    encoded_words = words.dictionary_encode()
    distinct_passages = Ragged(encoded_words.indices.to_numpy(), offsets)
    min_doc_ids = np.full(len(distinct_passages), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)

    queries = distinct_passages.take(passage_ids)
    match_lengths = FMIndex(
        distinct_passages, min_doc_ids, len(encoded_words.dictionary)
    ).matching_statistics(queries, doc_ids)
    starts = np.flatnonzero(match_lengths >= width)
    is_group_start, stops = _merge_intervals(starts, starts + match_lengths[starts])
    rows = np.searchsorted(queries.offsets, starts[is_group_start], side="right") - 1
    shift = shard["start"].to_numpy()[rows] - queries.offsets[rows]
    stops = np.where(
        stops == queries.offsets[rows + 1],
        shard["stop"].to_numpy()[rows],
        stops + shift,
    )
    columns = [
        doc_ids[rows],
        shard["variant"].take(rows),
        starts[is_group_start] + shift,
        stops,
    ]

    last_key_rows = np.flatnonzero(routing_keys == routing_keys[-1])
    carryover_rows = last_key_rows[
        np.unique(passage_ids[last_key_rows], return_index=True)[1]
    ]
    return pa.record_batch(columns, schema=_INTERVALS), shard.take(carryover_rows)


def _remove_intervals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for chunk in (batch[rows] for rows in chunk_bounds(batch["text"])):
            yield _remove_chunk_intervals(chunk)


def _remove_chunk_intervals(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = Ragged.from_strings(chunk["text"].fill_null(""))
    is_space = (texts.values == 32) | ((texts.values >= 9) & (texts.values <= 13))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[texts.offsets] = True
    word_byte_offsets = np.flatnonzero(follows_boundary & np.append(~is_space, True))
    first_word = np.searchsorted(word_byte_offsets, texts.offsets)

    variants, starts, stops = (
        field.to_numpy() for field in chunk["intervals"].flatten().flatten()
    )
    rows = np.repeat(
        np.arange(len(chunk)),
        pc.list_value_length(chunk["intervals"]).fill_null(0).to_numpy(),
    )
    matched = np.flatnonzero(variants == chunk["variant"].to_numpy()[rows])
    matched = matched[np.lexsort((starts[matched], rows[matched]))]
    # Pack the row index into the high bits so that adjacent intervals merge within a row but never across rows.
    is_group_start, merged_stops = _merge_intervals(
        (rows[matched] << 32) + starts[matched],
        (rows[matched] << 32) + stops[matched] + 1,
    )
    rows = rows[matched][is_group_start]
    starts = starts[matched][is_group_start]
    stops = (merged_stops - 1).astype(np.int32)

    byte_starts = word_byte_offsets[first_word[rows] + starts]
    byte_stops = np.minimum(
        word_byte_offsets[first_word[rows] + stops], texts.offsets[rows + 1]
    )
    span_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(),
        prepend=0,
        append=len(texts.values),
    )
    remaining_bytes = texts.values[
        np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    ]
    interval_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
    offsets = (
        texts.offsets - lengths_to_offsets(byte_stops - byte_starts)[interval_offsets]
    ).astype(np.int32)
    remaining_texts = pa.StringArray.from_buffers(
        len(chunk), pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)
    )
    columns = [
        chunk["doc_id"],
        pc.if_else(chunk["text"].is_valid(), remaining_texts, None),
        np.diff(first_word),
        np.diff(lengths_to_offsets(stops - starts)[interval_offsets]),
        pa.ListArray.from_arrays(
            interval_offsets,
            pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
        ),
    ]
    return pa.record_batch(columns, schema=_RESULT)
