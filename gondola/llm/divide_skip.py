"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008).

A set that shares T tokens with a query occurs in T of the query's posting lists. After excluding the L longest
lists, it must still occur in T - L of the short ones. The short lists are merged with a heap, skipping sets that
cannot reach this count, and each remaining candidate is looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from gondola.llm.arrays import lengths_to_offsets, run_lengths
from gondola.llm.set_sketches import SetSketches

# Coefficient from the paper: the cost of probing a long list relative to merging a short one.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self._count = len(sizes)
        self._lengths = run_lengths(tokens[order])
        self._offsets = lengths_to_offsets(self._lengths)
        self._tokens = tokens[order[self._offsets[:-1]]]
        self._members = np.repeat(np.arange(self._count), sizes)[order]
        self._postings = (
            np.repeat(np.arange(len(self._tokens)), self._lengths) * self._count
            + self._members
        )

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count how many of the given posting lists contain ``set_id``."""
        keys = list_ids * self._count + set_id
        return np.count_nonzero(
            self._postings.take(np.searchsorted(self._postings, keys), mode="clip")
            == keys
        )

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, count) for each candidate that occurs in at least ``threshold`` of the posting lists."""
        set_ids = memoryview(self._members)
        starts = self._offsets[list_ids]
        ends = self._offsets[list_ids + 1]
        heap = sorted(
            zip(
                self._members[starts].tolist(),
                starts.tolist(),
                ends.tolist(),
                strict=True,
            )
        )
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                if is_candidate[min_id]:
                    yield min_id, len(popped)
                target = min_id + 1
            else:
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target = heap[0][0]
            if not is_candidate[target:].any():
                return
            target += int(is_candidate[target:].argmax())
            for _, position, end in popped:
                if (position := bisect_left(set_ids, target, position, end)) < end:
                    heapq.heappush(heap, (set_ids[position], position, end))

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap), in ID order, for candidates whose overlap with the query meets ``min_overlaps``.

        The caller may clear entries of ``is_candidate`` between results, and the merge then skips those sets.
        """
        positions = np.searchsorted(self._tokens, query)
        list_ids = positions[self._tokens.take(positions, mode="clip") == query]
        threshold = int(min_overlaps.min(where=is_candidate, initial=len(query) + 1))
        if len(list_ids) < threshold:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        num_long_lists = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        for set_id, count in self._merge_skip(
            list_ids[num_long_lists:], threshold - num_long_lists, is_candidate
        ):
            if (
                overlap := count + self._probe(list_ids[:num_long_lists], set_id)
            ) >= min_overlaps[set_id]:
                yield set_id, overlap


class Tile:
    """Non-empty sets stored contiguously in ``tokens``.

    The first ``num_probes`` sets are used only as queries; the rest are the tile's indexed members.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        sketches: SetSketches,
        labels: np.ndarray,
        num_probes: int,
    ):
        self._tokens = tokens
        self._sketches = sketches
        self._labels = labels
        self._visitors = num_probes
        self._sizes = sketches.sizes
        self._offsets = lengths_to_offsets(sketches.sizes)
        self._index = InvertedIndex(
            tokens[self._offsets[num_probes] :], self._sizes[num_probes:]
        )

    def _may_link(self, num_queries: int) -> np.ndarray:
        """Return a (query, member) mask of the pairs that pass the sketch filter, for the first ``num_queries`` sets."""
        members = np.arange(self._visitors, len(self._sizes))
        may_link = np.zeros((num_queries, len(members)), bool)
        for query_ids, member_ids in self._sketches.close_pairs(
            np.arange(num_queries), members
        ):
            may_link[query_ids, member_ids - self._visitors] = True
        return may_link

    def _partners(
        self, query: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (member, overlap) for candidates whose Jaccard similarity with the query set meets the threshold."""
        if is_candidate.any():
            min_overlaps = self._sketches.required_overlap(
                self._sizes[query] + self._sizes[self._visitors :]
            )
            yield from self._index.search(
                self._tokens[slice(*self._offsets[query : query + 2])],
                min_overlaps,
                is_candidate,
            )

    def spanning_links(self, num_queries: int) -> Iterator[tuple[int, int, int]]:
        """Yield a spanning forest of links (label, other label, overlap) for the first ``num_queries`` sets.

        Each query is matched against the members after it. Sets with the same label are already connected and are
        not compared, so a group of n near-duplicates takes n verifications rather than n squared.
        """
        labels = self._labels.copy()
        member_labels = labels[self._visitors :]
        for query, may_link in enumerate(self._may_link(num_queries)):
            is_candidate = may_link & (member_labels != labels[query])
            is_candidate[: max(0, query - self._visitors)] = False
            for member, overlap in self._partners(query, is_candidate):
                yield labels[query], member_labels[member], overlap
                in_component = labels == member_labels[member]
                labels[in_component], is_candidate[in_component[self._visitors :]] = (
                    labels[query],
                    False,
                )

    def all_links(self, num_queries: int) -> Iterator[tuple[int, int, int]]:
        """Yield every link from one of the first ``num_queries`` sets to a member with a smaller (size, label)."""
        member_sizes = self._sizes[self._visitors :]
        member_labels = self._labels[self._visitors :]
        for query, may_link in enumerate(self._may_link(num_queries)):
            size = self._sizes[query]
            label = self._labels[query]
            is_smaller = (member_sizes < size) | (
                (member_sizes == size) & (member_labels < label)
            )
            for member, overlap in self._partners(query, may_link & is_smaller):
                yield label, member_labels[member], overlap
