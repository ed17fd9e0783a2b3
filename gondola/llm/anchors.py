"""Minimizer-based sampling of the suffixes that must be sorted to find every repeated window.

A window's anchor (its minimizer) is the n-gram with the smallest hash, with ties going to the leftmost. It depends
only on the window's bytes, so identical windows have the same anchor at the same offset. Consecutive windows
usually share an anchor and are grouped into one segment.
"""

from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from gondola.llm.arrays import lengths_to_offsets, positions_within_groups, run_lengths
from gondola.llm.suffix_sort import HASH_BASE, modular_powers, prefix_hashes

# In periodic text nearly every window starts a new segment, so repeats are dropped per chunk of this many windows.
WINDOWS_PER_STRETCH = 2**18

_POSITION_BITS = np.uint64(2**32 - 1)
# Hashing uses about 40 bytes per window, so a pass of this size still fits in the CPU cache.
_WINDOWS_PER_PASS = 2**15


class Segments(NamedTuple):
    """Columnar batch of segments: each spans data[start:end] in text ``text`` and has its anchor at data[pivot].

    In periodic text a segment repeats once per period. Only the first two occurrences are kept, which is enough
    to detect the repeat. The ``tail`` of the second is the number of extra bytes covered by the dropped ones.
    """

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    pivot: np.ndarray
    end: np.ndarray
    tail: np.ndarray

    def select(self, rows: np.ndarray) -> "Segments":
        return Segments(*[column[rows] for column in self])


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _drop_repeated_segments(segments: Segments, data: np.ndarray) -> Segments:
    match_keys = [
        segments.text,
        segments.anchor,
        segments.pivot - segments.start,
        segments.end - segments.start,
    ]
    matches_next = (np.diff(match_keys) == 0).all(axis=0)
    run_offsets = lengths_to_offsets(run_lengths(matches_next))
    is_repeat_run = matches_next[run_offsets[:-1]] & (np.diff(run_offsets) > 1)
    keep_mask = np.ones(len(segments.start), bool)
    for first, last in zip(
        run_offsets[:-1][is_repeat_run], run_offsets[1:][is_repeat_run], strict=True
    ):
        run_bytes = data[segments.start[first] : segments.end[last]]
        period = segments.start[first + 1] - segments.start[first]
        if np.array_equal(run_bytes[period:], run_bytes[:-period]):
            segments.tail[first + 1] = segments.end[last] - segments.end[first + 1]
            keep_mask[first + 2 : last + 1] = False
    return segments.select(keep_mask)


class Segmenter(NamedTuple):
    """Splits texts of at least ``window`` bytes into segments, with ``choices`` candidate n-grams per window."""

    window: int
    choices: int

    def _anchor_changes(self, data: np.ndarray) -> np.ndarray:
        """Find the windows where the anchor changes. Returns three rows: window start, anchor position and hash."""
        pass_bytes = _WINDOWS_PER_PASS + self.window - 1
        ngram_size = self.window - self.choices + 1
        parts = []
        powers = modular_powers(HASH_BASE, pass_bytes)
        inverse_powers = modular_powers(
            pow(HASH_BASE, -1, 2**64), pass_bytes
        ) * np.uint64(HASH_BASE)
        for offset in range(0, len(data) - self.window + 1, _WINDOWS_PER_PASS):
            prefix_sums = prefix_hashes(data[offset : offset + pass_bytes], powers)
            hashes = (
                prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
            ) * inverse_powers[: len(prefix_sums) - ngram_size]
            minimizers = _sliding_window_min(
                hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64),
                self.choices,
            )
            starts = lengths_to_offsets(run_lengths(minimizers))[:-1]
            pivots = (minimizers[starts] & _POSITION_BITS).astype(np.int64)
            parts.append(
                [offset + starts, offset + pivots, hashes[pivots].view(np.int64)]
            )
        changes = np.hstack(parts)
        return changes[:, np.diff(changes[1], prepend=-1) != 0]

    def _of_stretches(
        self,
        data: np.ndarray,
        text_ids: np.ndarray,
        chunk_starts: np.ndarray,
        chunk_ends: np.ndarray,
    ) -> Segments:
        """Segment adjacent chunks. Each chunk holds the windows of one text that begin in [chunk start, chunk end)."""
        changes = self._anchor_changes(
            data[chunk_starts[0] : chunk_ends[-1] + self.window - 1]
        )
        changes[:2] += chunk_starts[0]
        bounds = np.unique(np.concatenate([changes[0], chunk_starts, chunk_ends]))
        starts = bounds[:-1]
        chunk_ids = np.searchsorted(chunk_starts, bounds[:-1], side="right") - 1
        _, pivots, anchors = changes[
            :, np.searchsorted(changes[0], starts, side="right") - 1
        ]
        candidates = Segments(
            chunk_ids,
            anchors,
            starts,
            pivots,
            bounds[1:] + self.window - 1,
            np.zeros_like(starts),
        )
        deduplicated = _drop_repeated_segments(
            candidates.select(starts < chunk_ends[chunk_ids]), data
        )
        return deduplicated._replace(text=text_ids[deduplicated.text])

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Return the segments, in order, of the texts concatenated in ``data``.

        Chunk boundaries are relative to the start of each text, so its segments do not depend on adjacent texts.
        """
        window_limits = offsets[1:] - self.window + 1
        chunk_counts = -((offsets[:-1] - window_limits) // WINDOWS_PER_STRETCH)
        text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_starts = (
            offsets[text_ids]
            + positions_within_groups(chunk_counts) * WINDOWS_PER_STRETCH
        )
        chunk_ends = np.minimum(
            chunk_starts + WINDOWS_PER_STRETCH, window_limits[text_ids]
        )
        batches = starmap(
            slice,
            pairwise(
                lengths_to_offsets(run_lengths(chunk_starts // WINDOWS_PER_STRETCH))
            ),
        )
        parts = [
            self._of_stretches(
                data, text_ids[batch], chunk_starts[batch], chunk_ends[batch]
            )
            for batch in batches
        ]
        return Segments(*map(np.concatenate, zip(*parts, strict=True)))
