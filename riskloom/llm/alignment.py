"""Exact longest common subsequence (LCS) of two pages' line hashes, designed to scale to very long pages."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets

MAX_SPARSE_MATCHES_PER_LINE = 8
MASK_CACHE_SIZE = 256


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    common = set(left).intersection(right)
    positions = [index for index, line in enumerate(left) if line in common]
    left, right = [left[index] for index in positions], [
        line for line in right if line in common
    ]
    return [positions[index] for index in _hirschberg_lcs(left, right)]


def _hirschberg_lcs(left: list[int], right: list[int]) -> list[int]:
    """Find an LCS in linear space with Hirschberg's algorithm, switching to Hunt-Szymanski once matches are sparse."""
    if left == right:
        return list(range(len(left)))
    line_positions = _index_line_positions(right)
    if sum(
        len(line_positions[line]) for line in left
    ) <= MAX_SPARSE_MATCHES_PER_LINE * (len(left) + len(right)):
        return _hunt_szymanski_lcs([line_positions[line] for line in left])
    mid = len(left) // 2
    split = np.argmax(
        _lcs_prefix_lengths(left[:mid], right)
        + _lcs_prefix_lengths(left[: mid - 1 : -1], right[::-1])[::-1]
    )
    return _hirschberg_lcs(left[:mid], right[:split]) + [
        mid + index for index in _hirschberg_lcs(left[mid:], right[split:])
    ]


def _index_line_positions(lines: list[int]) -> dict[int, list[int]]:
    line_positions = defaultdict(list)
    for pos, line in enumerate(lines):
        line_positions[line].append(pos)
    return line_positions


def _hunt_szymanski_lcs(matches: list[list[int]]) -> list[int]:
    """Return the line indices of an LCS using Hunt-Szymanski, given each line's matching positions."""
    thresholds: list[int] = []
    links: list[tuple] = [()]
    for index, positions in enumerate(matches):
        for pos in reversed(positions):
            length = bisect_left(thresholds, pos)
            if length == len(thresholds) or pos < thresholds[length]:
                thresholds[length : length + 1] = [pos]
                links[length + 1 : length + 2] = [(index, links[length])]
    indices, link = [], links[-1]
    while link:
        index, link = link
        indices.append(index)
    return indices[::-1]


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``, using bit-parallel dynamic programming.

    Each DP row is stored as one integer, with a bit set for each line of ``right`` that does not extend the LCS.
    """
    line_positions = _index_line_positions(right)
    right_lines = np.array(right)

    @lru_cache(MASK_CACHE_SIZE)
    def get_match_mask(line: int) -> int:
        return int.from_bytes(
            np.packbits(right_lines == line, bitorder="little"), "little"
        )

    dp_row = full_mask = (1 << len(right)) - 1
    for line in left:
        is_rare = len(line_positions[line]) <= MAX_SPARSE_MATCHES_PER_LINE
        matched = dp_row & (
            sum(1 << pos for pos in line_positions[line])
            if is_rare
            else get_match_mask(line)
        )
        dp_row = ((dp_row + matched) | (dp_row - matched)) & full_mask
    packed_deltas = np.frombuffer(
        (dp_row ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(packed_deltas, count=len(right), bitorder="little")
    )
