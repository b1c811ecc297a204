"""NumPy and Arrow helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(offsets[-1])
    positions += np.repeat(starts - offsets[:-1], lengths)
    return positions


def positions_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    positions = np.arange(len(is_run_start))
    return positions - np.maximum.accumulate(positions * is_run_start)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of numeric sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]], dtype: type = np.int32) -> "Ragged":
        """Build a ragged array from Python sequences."""
        return cls(
            np.fromiter(chain.from_iterable(sequences), dtype),
            lengths_to_offsets(list(map(len, sequences))),
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "Ragged":
        """Return a zero-copy view of the UTF-8 bytes of an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __add__(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the sequences at the given indices."""
        starts = self.offsets.take(indices)
        lengths = self.offsets[1:].take(indices) - starts
        return Ragged(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate sequences ``group_offsets[i] .. group_offsets[i + 1] - 1`` into sequence ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class WordCache:
    """Per-worker LFU cache of token IDs that avoids re-encoding short, frequent words."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = Ragged.of([])
        self._uses = np.empty(0, np.int32)

    def ids_of(self, words: pa.Array, encode: Callable[[list[str]], Ragged]) -> Ragged:
        """Return the token IDs of each word, calling ``encode`` only on distinct cache misses."""
        dict_array = words.cast(pa.large_string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hit_slots = np.flatnonzero(dict_indices >= 0)
        slots = np.full(len(dict_array.dictionary), -1)
        slots[dict_indices.take(hit_slots)] = hit_slots
        uncached_words = dict_array.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids += encode(uncached_words.to_numpy(zero_copy_only=False).tolist())
        self._uses = np.append(
            self._uses + (dict_indices >= 0), np.ones(len(uncached_words), np.int32)
        )
        ids = self._ids.take(slots).take(dict_array.indices.to_numpy())
        if (
            max(len(self._words), self._words.nbytes / MAX_CACHED_WORD_BYTES)
            > 1.5 * MAX_CACHED_WORDS
        ):
            self._evict()
        return ids

    def _evict(self) -> None:
        eligible = np.flatnonzero(
            pc.binary_length(self._words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        retained = np.sort(
            eligible[
                np.argsort(-self._uses[eligible], kind="stable")[:MAX_CACHED_WORDS]
            ]
        )
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )


def chunk_bounds(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` to bound kernel memory usage. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the offset of each text's first word."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def split_batch_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Yield the key values and batch slice for each run of consecutive rows with equal integer ``keys``."""
    key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
    boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    for start, end in pairwise(
        [0, *boundaries.tolist(), len(batch)] if len(batch) else []
    ):
        yield tuple(key_values[start].tolist()), batch[start:end]
