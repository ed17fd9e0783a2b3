"""Suffix sorting by merge sort on prefix hashes, and extraction of long matches from the sorted order.

Two suffixes are compared by binary searching for their longest common prefix (LCP), testing two substring hashes
per step. The final order is verified byte by byte, so a hash collision can cost time but cannot affect the result.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gondola.llm.arrays import lengths_to_offsets, positions_within_groups

# Must be odd to be invertible modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15

_BYTES_PER_CHECK = 2**22


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return base^1 through base^count, modulo 2^64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return polynomial prefix hashes: entry i is the sum of data[j] * powers[j] over j < i, modulo 2^64."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return sums


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, and each suffix's LCP length with the next (-1 at group boundaries)."""

    order: np.ndarray
    common: np.ndarray


class Suffixes:
    """The suffixes data[start : start + length], arranged in contiguous groups that are sorted independently."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        group_sizes: np.ndarray,
        base: int = HASH_BASE,
    ):
        self._longest = int(lengths.max())
        self._data = np.pad(data, (0, self._longest + 1))
        self._starts = starts
        self._lengths = lengths
        self._group_sizes = group_sizes
        self._powers = modular_powers(base, len(data) + 1)
        self._sums = prefix_hashes(data, self._powers)

    def _common_by_hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros(len(left), np.int64)
        # Each substring hash is scaled by a power of its start position, so cross-multiply before comparing.
        left_scale = self._powers[right_starts]
        right_scale = self._powers[left_starts]
        initial_diff = (
            self._sums[left_starts] * left_scale
            - self._sums[right_starts] * right_scale
        )
        for bit in reversed(range(self._longest.bit_length())):
            trial_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            is_equal = (
                self._sums[left_starts + trial_lcp] * left_scale
                - self._sums[right_starts + trial_lcp] * right_scale
                == initial_diff
            )
            lcp = np.where(is_equal, trial_lcp, lcp)
        return lcp

    def _common_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self._data, self._longest + 1)
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        for chunk in np.array_split(
            np.arange(len(left)), len(left) * self._longest // _BYTES_PER_CHECK + 1
        ):
            is_mismatch = (
                windows[self._starts[left[chunk]]]
                != windows[self._starts[right[chunk]]]
            )
            is_mismatch[:, -1] = True
            lcp[chunk] = np.minimum(lcp[chunk], is_mismatch.argmax(axis=1))
        return lcp

    def _byte_at(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        values = self._data[self._starts[suffixes] + positions].astype(np.int16)
        return np.where(positions < self._lengths[suffixes], values, -1)

    def _mergesort(self, compute_lcp) -> np.ndarray:
        """Merge runs of 1, 2, 4, ... suffixes bottom-up, ranking each suffix in its sibling run by binary search."""
        positions = positions_within_groups(self._group_sizes)
        sizes = np.repeat(self._group_sizes, self._group_sizes)
        order = np.arange(len(positions))
        group_starts, width = order - positions, 1
        while width < sizes.max():
            run_ids = positions // width
            sibling_starts = (run_ids ^ 1) * width
            low = np.zeros(len(order), np.int64)
            high = np.clip(sizes - sibling_starts, 0, width)
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                current = order[active]
                probe = order[group_starts[active] + sibling_starts[active] + middle]
                lcp = compute_lcp(current, probe)
                # Break ties in favor of the left run to keep the sort stable.
                sorts_after = self._byte_at(current, lcp) + (
                    run_ids[active] & 1
                ) > self._byte_at(probe, lcp)
                low[active[sorts_after]], high[active[~sorts_after]] = (
                    middle[sorts_after] + 1,
                    middle[~sorts_after],
                )
            order = order[
                np.argsort(
                    group_starts + (run_ids & ~1) * width + positions % width + low,
                    kind="stable",
                )
            ]
            width *= 2
        return order

    def sort(self) -> SuffixArray:
        """Sort by hash and verify adjacent suffixes byte by byte. Fall back to a bytewise sort after a collision."""
        is_group_end = positions_within_groups(self._group_sizes)[1:] == 0
        for compute_lcp in (self._common_by_hash, self._common_by_bytes):
            order = self._mergesort(compute_lcp)
            lcp = self._common_by_bytes(order[:-1], order[1:])
            if (
                is_group_end
                | (self._byte_at(order[:-1], lcp) <= self._byte_at(order[1:], lcp))
            ).all():
                break
        return SuffixArray(order, np.where(is_group_end, -1, lcp))


def _build_range_min_query(values: np.ndarray):
    """Build a sparse table and return a function that computes min(values[start:end]) for arrays of non-empty ranges."""
    table = np.tile(values, (max(1, len(values).bit_length()), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )

    def query_range_min(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])

    return query_range_min


def compute_match_extents(
    data: np.ndarray,
    offsets: np.ndarray,
    pivots: np.ndarray,
    group_sizes: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least ``min_length`` bytes extend before and after each segment's pivot.

    A match aligns the pivots of two segments in the same group. The suffixes after the pivots form a trie, which
    is traversed level by level. A node's members share as many bytes after the pivot as the node's depth. When
    they are sorted by the reversed text before the pivot, adjacent members share the most bytes before it.
    """
    starts = offsets[:-1] + pivots
    forward = Suffixes(data, starts, offsets[1:] - starts, group_sizes).sort()
    backward = Suffixes(data[::-1], len(data) - starts, pivots, group_sizes).sort()
    forward_ranks = np.argsort(forward.order)[backward.order]
    query_backward_lcp = _build_range_min_query(backward.common)

    before, after = np.zeros((2, len(starts)), np.int32)
    members = np.arange(len(starts))
    is_same_node = forward.common >= 0
    while is_same_node.any():
        node_by_rank = lengths_to_offsets(~is_same_node)
        depths = np.full(node_by_rank[-1] + 1, len(data) + 1)
        np.minimum.at(
            depths, node_by_rank[1:][is_same_node], forward.common[is_same_node]
        )

        members = members[depths[node_by_rank[forward_ranks[members]]] <= len(data)]
        members = members[
            np.argsort(node_by_rank[forward_ranks[members]], kind="stable")
        ]
        nodes = node_by_rank[forward_ranks[members]]
        pairs = np.flatnonzero(nodes[:-1] == nodes[1:])
        backward_lcp = query_backward_lcp(members[pairs], members[pairs + 1])
        forward_lcp = depths[nodes[pairs]]
        meets_min_length = backward_lcp + forward_lcp >= min_length
        for side in (pairs[meets_min_length], pairs[meets_min_length] + 1):
            segments = backward.order[members[side]]
            before[segments] = np.maximum(
                before[segments], backward_lcp[meets_min_length]
            )
            after[segments] = np.maximum(after[segments], forward_lcp[meets_min_length])
        is_same_node &= forward.common > depths[node_by_rank[1:]]
    return before, after
