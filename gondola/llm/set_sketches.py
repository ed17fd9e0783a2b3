"""A compact bitmap filter for set similarity joins, with no false negatives (after Sandes, Teodoro and Melo, 2020).

Each token that a set shares with any other set flips one bit of its bitmap. The symmetric difference of two sets is at
least the Hamming distance of their bitmaps plus the number of tokens unique to either set. XOR-folding a bitmap in half
preserves this bound, so bitmaps of different widths can be compared, and a narrow fold already prunes most pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gondola.llm.arrays import to_list_array, lengths_to_offsets, row_slices

# Bits per allowed token difference between similar sets: for the full bitmap, and for the narrow fold checked first.
BITS_PER_DIFFERENCE = 32
_NARROW_BITS_PER_DIFFERENCE = 4
_WORDS_PER_PASS = 2**21


def _bitmap_word_count(bits: np.ndarray) -> np.ndarray:
    """Return the number of 64-bit words needed to hold ``bits`` bits, rounded up to a power of two."""
    return 2 ** np.ceil(np.log2(np.maximum(bits / 64, 1))).astype(np.int64)


def parity_bitmaps(shared_tokens: pa.Array, allowed_diffs: np.ndarray) -> pa.ListArray:
    """Build a bitmap for each token list, sized for roughly ``allowed_diffs`` token differences from a similar set."""
    tokens = shared_tokens.flatten().to_numpy()
    set_indices = pc.list_parent_indices(shared_tokens).to_numpy()
    widths = _bitmap_word_count(allowed_diffs * BITS_PER_DIFFERENCE)
    offsets = lengths_to_offsets(widths)
    words = np.zeros(widths.sum(), np.int64)
    np.bitwise_xor.at(
        words,
        offsets[set_indices] + (tokens >> 6 & widths[set_indices] - 1),
        1 << (tokens & 63),
    )
    return to_list_array(words, offsets)


def _xor_fold(bitmaps: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


class SetSketches:
    """Sketches of sets: their sizes, their counts of tokens found in no other set (``own``), and ``parity_bitmaps``."""

    def __init__(
        self, sizes: np.ndarray, own: np.ndarray, bitmaps: pa.Array, threshold: Fraction
    ):
        self.sizes = sizes
        self._own = own
        self._share = threshold / (1 + threshold)
        self._words = bitmaps.flatten().to_numpy().view(np.uint64)
        self._widths = bitmaps.value_lengths().to_numpy()
        self._offsets = lengths_to_offsets(self._widths)

    def required_overlap(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the minimum overlap two sets need to reach the Jaccard threshold, given the sum of their sizes."""
        return -(-size_sums * self._share.numerator // self._share.denominator)

    def _by_width(self, sets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for width in np.unique(self._widths[sets]):
            set_indices = sets[self._widths[sets] == width]
            yield set_indices, self._words[
                self._offsets[set_indices, None] + np.arange(width)
            ]

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of set indices, one from ``left`` and one from ``right``, in bounded-size batches."""
        # A pair's Hamming distance may be up to about the sum of its two budgets, each of which is rounded up.
        diff_budgets = (
            self.sizes - np.floor(2 * float(self._share) * self.sizes) - self._own
        ).astype(np.int32)
        for (rows, row_bitmaps), (columns, column_bitmaps) in product(
            self._by_width(left), self._by_width(right)
        ):
            width = min(row_bitmaps.shape[1], column_bitmaps.shape[1])
            mean_budget = diff_budgets[rows].mean() + diff_budgets[columns].mean()
            narrow_width = min(
                width, _bitmap_word_count(mean_budget * _NARROW_BITS_PER_DIFFERENCE)
            )
            row_bitmaps = _xor_fold(row_bitmaps, width)
            column_bitmaps = _xor_fold(column_bitmaps, width)
            row_words = _xor_fold(row_bitmaps, narrow_width).T
            column_words = _xor_fold(column_bitmaps, narrow_width).T.copy()
            for chunk in row_slices(len(rows), len(columns) * width, _WORDS_PER_PASS):
                remaining_budget = (
                    diff_budgets[rows[chunk], None] + diff_budgets[columns]
                )
                for row_word, column_word in zip(row_words, column_words, strict=True):
                    remaining_budget -= np.bitwise_count(
                        row_word[chunk, None] ^ column_word
                    )
                row_idx, column_idx = np.divmod(
                    np.flatnonzero(remaining_budget >= 0) + chunk.start * len(columns),
                    len(columns),
                )
                left_sets = rows[row_idx]
                right_sets = columns[column_idx]
                hamming_distances = np.bitwise_count(
                    row_bitmaps[row_idx] ^ column_bitmaps[column_idx]
                ).sum(axis=1, dtype=np.int64)
                size_sums = self.sizes[left_sets] + self.sizes[right_sets]
                size_diffs = np.abs(self.sizes[left_sets] - self.sizes[right_sets])
                min_diffs = np.maximum(
                    hamming_distances + self._own[left_sets] + self._own[right_sets],
                    size_diffs,
                )
                is_candidate = min_diffs <= size_sums - 2 * self.required_overlap(
                    size_sums
                )
                yield left_sets[is_candidate], right_sets[is_candidate]
