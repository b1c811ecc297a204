"""A compressed FM-index over the symbol sequences of one shard, with vectorized batch search.

The Burrows-Wheeler transform is stored in a frequency-balanced wavelet tree, so its size in bits is close to its
entropy, and the suffix array is discarded after construction. Matching statistics follow Ohlebusch, Gog and Kügel
(2010): extend a match to the left by backward search, and on failure, shorten it to the enclosing LCP interval.
"""

import numpy as np

from riskloom.llm.arrays import Ragged, lengths_to_offsets


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))
        self._below = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def __len__(self) -> int:
        return 64 * len(self._words)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & self._below.take(positions & 63)
        )


class WaveletTree:
    """A wavelet tree over an alphabet of at least two symbols.

    Each node splits its symbols into two ranges of roughly equal total frequency. A node's id is the first symbol of
    its right half, and 0 denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray, n_symbols: int) -> None:
        self.smaller = lengths_to_offsets(np.bincount(sequence, minlength=n_symbols))
        self._start = np.zeros(n_symbols, np.int64)
        self._children = np.zeros(2 * n_symbols, np.int64)
        low = np.array([0])
        high = np.array([n_symbols])
        child_idx = np.array([0])
        levels: list[np.ndarray] = []
        while len(low):
            middle = np.searchsorted(
                self.smaller, (self.smaller[low] + self.smaller[high]) // 2
            )
            node = np.clip(middle, low + 1, high - 1)
            sizes = self.smaller[high] - self.smaller[low]
            self._children[child_idx] = node
            self._start[node] = sum(map(len, levels)) + lengths_to_offsets(sizes)[:-1]
            levels.append(sequence >= np.repeat(node, sizes))
            sequence = np.concatenate(
                [sequence.compress(~levels[-1]), sequence.compress(levels[-1])]
            )
            low = np.append(low, node)
            high = np.append(node, high)
            child_idx = np.append(2 * node, 2 * node + 1)
            is_internal = high - low > 1
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            child_idx = child_idx[is_internal]
        self.bits = BitVector(np.concatenate(levels))
        self._ones_before = self.bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in column ``i`` of ``positions``."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        node = np.full(len(symbols), self._children[0])
        while len(query_idx):
            is_right = symbols >= node
            ones = self.bits.rank(
                self._start.take(node) + positions
            ) - self._ones_before.take(node)
            zeros = positions - ones
            positions = zeros + is_right * (ones - zeros)
            node = self._children.take(2 * node + is_right)
            if not node.all():
                finished = np.flatnonzero(node == 0)
                active = np.flatnonzero(node != 0)
                ranks[:, query_idx.take(finished)] = positions.take(finished, axis=1)
                query_idx = query_idx.take(active)
                node = node.take(active)
                symbols = symbols.take(active)
                positions = positions.take(active, axis=1)
        return ranks


class RangeMinimumTree:
    """A range-minimum structure that stores the minima of all aligned blocks of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``low .. high - 1`` contains a value below its threshold."""
        found = np.zeros(len(low), bool)
        query_idx = np.flatnonzero(low < high)
        low = low.take(query_idx)
        high = high.take(query_idx)
        for level in self._levels:
            if not len(query_idx):
                break
            is_below = np.minimum(
                level.take(low), level.take(high - 1)
            ) < thresholds.take(query_idx)
            found[query_idx] = is_below
            low, high = (low + 1) >> 1, high >> 1
            active = np.flatnonzero(~is_below & (low < high))
            query_idx = query_idx.take(active)
            low = low.take(active)
            high = high.take(active)
        return found


class FMIndex:
    """An FM-index of sequences over the symbols ``0 .. n_symbols - 1``, each tagged with an integer owner id."""

    def __init__(
        self, sequences: Ragged, owner_ids: np.ndarray, n_symbols: int
    ) -> None:
        # Shift symbols up by one to reserve 0 as the sequence terminator.
        text = np.insert(
            sequences.values.astype(np.int32) + 1, sequences.offsets[1:], 0
        )
        suffix_array, self._lcp = _sort_suffixes(text)
        self.transform = WaveletTree(text[suffix_array - 1], n_symbols + 1)
        self._owners = RangeMinimumTree(
            np.repeat(owner_ids, sequences.lengths + 1)[suffix_array]
        )
        self._enclosing = np.stack(
            [
                _previous_smaller(self._lcp),
                len(text) - _previous_smaller(self._lcp[::-1])[::-1],
            ]
        )

    def matching_statistics(self, queries: Ragged, owner_ids: np.ndarray) -> np.ndarray:
        """Return the longest match length starting at each query position, among sequences with a smaller owner id."""
        statistics = np.zeros(len(queries.values), np.int64)
        query_idx = np.flatnonzero(queries.lengths)
        starts, positions, owner_ids = (
            queries.offsets[query_idx],
            queries.offsets[query_idx + 1] - 1,
            owner_ids[query_idx],
        )
        match_length = np.zeros(len(query_idx), np.int64)
        interval = np.stack([match_length, match_length + len(self._lcp) - 1])
        while len(positions):
            symbols = queries.values.take(positions).astype(np.int64) + 1
            extended = self.transform.smaller.take(symbols) + self.transform.rank(
                symbols, interval
            )
            found = self._owners.any_below(*extended, owner_ids)
            should_advance = found | (match_length == 0)
            boundary_lcp = self._lcp.take(interval)
            boundary = np.where(boundary_lcp[0] >= boundary_lcp[1], *interval)
            interval = np.where(found, extended, self._enclosing.take(boundary, axis=1))
            statistics[positions] = match_length = np.where(
                found, match_length + 1, np.maximum(*boundary_lcp)
            )
            positions = positions - should_advance
            if (positions < starts).any():
                active = np.flatnonzero(positions >= starts)
                starts, positions, owner_ids, match_length = (
                    arr.take(active)
                    for arr in (starts, positions, owner_ids, match_length)
                )
                interval = interval.take(active, axis=1)
        return statistics


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array of adjacent suffixes, zero-padded at both ends.

    Each terminator is treated as a distinct symbol, so no common prefix extends past the end of a sequence.
    """
    n_terminators = np.cumsum(text == 0)
    levels = [np.where(text == 0, n_terminators - 1, n_terminators[-1] + text)]
    while True:
        rank, step = levels[-1], 1 << (len(levels) - 1)
        keys = rank << 32
        keys[:-step] |= rank[step:]
        suffix_array = np.argsort(keys)
        sorted_ranks = lengths_to_offsets(np.diff(keys.take(suffix_array)) != 0)
        if sorted_ranks[-1] == len(text) - 1:
            break
        levels.append(np.empty_like(rank))
        levels[-1][suffix_array] = sorted_ranks
    lcp = np.zeros(len(text) - 1, np.int64)
    for power, rank in reversed(list(enumerate(levels))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) * (1 << power)
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller(lcp: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each LCP entry, or 0 if there is none."""
    previous = np.where(lcp > 0, np.arange(len(lcp)) - 1, 0)
    pending = np.flatnonzero(lcp)
    while len(
        pending := pending.compress(
            lcp.take(previous.take(pending)) >= lcp.take(pending)
        )
    ):
        previous[pending] = previous.take(previous.take(pending))
    return previous.astype(np.int32)
