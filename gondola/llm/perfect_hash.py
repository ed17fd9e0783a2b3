"""A minimal perfect hash over 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are rehashed into a
smaller array at the next level. A key's slot is the rank of its bit (the number of set bits before it), so n keys
map to slots 0 to n - 1 using about three bits per key.
"""

import numpy as np

from gondola.llm.arrays import lengths_to_offsets

_BITS_PER_KEY = 2
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix64(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ values >> 30) * multiplier
    return values ^ values >> 31


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    halves = keys.view(np.uint64)
    return (
        _mix64(_mix64(halves[:, 0] + np.uint64(level)) ^ halves[:, 1])
        % np.uint64(num_bits)
    ).astype(np.int64)


class PerfectHash:
    """Per-level bit arrays concatenated into 64-bit ``words``, with each level's word count in ``level_words``."""

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words, self.level_words = words, level_words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys, each given as a row of two 64-bit integers."""
        if len(np.unique(keys.view("V16"))) < len(keys):
            raise ValueError("The keys of a perfect hash must differ.")
        levels = []
        while len(keys):
            num_bits = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), num_bits)
            has_one_key = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
            keys = keys[~has_one_key[positions]]
        return cls(
            np.concatenate([np.zeros(0, np.uint64), *levels]),
            np.array([len(level) for level in levels], np.int64),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, length) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words, strict=False)
        ):
            word_idx, bit_idx = np.divmod(
                _bit_positions(keys[pending], level, 64 * length) + 64 * start, 64
            )
            prefix_bits = self.words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots
