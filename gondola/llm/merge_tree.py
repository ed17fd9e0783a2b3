"""Apply BPE merges using a segment tree over the ranks of a word's adjacent symbol pairs.

Leaf i stores rank * 2^32 + i for the pair starting at symbol i, and each inner node stores the minimum of its
children. The root therefore identifies the leftmost merge with the lowest rank. Each merge updates three leaves,
so a word of n bytes takes O(n log n) steps, even when it is very long.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from gondola.llm.arrays import lengths_to_offsets

NO_SYMBOL = -1

_HALF_BITS = 32
_LOW_HALF_MASK = 2**_HALF_BITS - 1
_NO_RANK = 2**31 - 1
_NO_MERGE = _NO_RANK << _HALF_BITS
# Below this many words of the same padded width, vectorisation is slower than a plain loop.
_MIN_VECTORIZED_WORDS = 24


class MergeTable:
    """BPE merge rules, given in rank order as {(left id, right id): merged id}."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        self._pairs = pd.Index(
            [left << _HALF_BITS | right for left, right in merges], dtype="int64"
        )
        self._results = np.array(list(merges.values()), np.int64)

    def merge_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the concatenated words in ``symbols`` and return the tokens and their word offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            word_idx = np.flatnonzero(widths == width)
            is_symbol = np.arange(width) < lengths[word_idx, None]
            positions = (offsets[word_idx, None] + np.arange(width))[is_symbol]
            rows = np.full(is_symbol.shape, NO_SYMBOL)
            rows[is_symbol] = symbols[positions]
            if len(word_idx) < _MIN_VECTORIZED_WORDS:
                for row in rows:
                    self._merge_one(row)
            else:
                self._merge_in_step(rows)
            symbols[positions] = rows[is_symbol]
        is_token = symbols != NO_SYMBOL
        return symbols[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << _HALF_BITS | right).ravel()).reshape(
            left.shape
        )
        return (ranks & _NO_RANK) << _HALF_BITS | positions

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build one segment tree per row, rooted at index 1.

        Rows end in padding, which wraps around to also act as a sentinel before the first symbol.
        """
        width = rows.shape[1]
        trees = np.empty((len(rows), 2 * width), np.int64)
        trees[:, width:] = self._leaves(
            rows, np.roll(rows, -1, axis=1), np.arange(width)
        )
        while width > 1:
            children = trees[:, width : 2 * width]
            width //= 2
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_one(self, row: np.ndarray) -> None:
        """Merge one word in place, storing each token at the position of its first symbol.

        Uses memoryviews because lists would need five times as much memory for a very long word.
        """
        width = len(row)
        symbols = memoryview(row)
        tree = memoryview(self._trees(row[None])[0])
        next_pos, prev_pos = [
            memoryview(np.roll(np.arange(width, dtype=np.int32), shift))
            for shift in (-1, 1)
        ]

        def update_leaf(pos: int) -> None:
            pair = symbols[pos] << _HALF_BITS | symbols[next_pos[pos]]
            min_key = (
                self._pairs.get_loc(pair) << _HALF_BITS | pos
                if pair in self._pairs
                else _NO_MERGE
            )
            node = width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1

        while tree[1] < _NO_MERGE:
            rank, pos = divmod(tree[1], 2**_HALF_BITS)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self._results[rank]), NO_SYMBOL
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (right_pos, pos, prev_pos[pos]):
                update_leaf(changed_pos)

    def _merge_in_step(self, rows: np.ndarray) -> None:
        """Vectorised version of ``_merge_one``: each iteration applies the next merge to every unfinished word."""
        num_words, width = rows.shape
        symbols = rows.ravel()
        trees = self._trees(rows).ravel()
        next_pos, prev_pos = [
            np.tile(np.roll(np.arange(width), shift), num_words) for shift in (-1, 1)
        ]

        def update_leaves(
            starts: np.ndarray, positions: np.ndarray, min_keys: np.ndarray
        ) -> None:
            tree_starts, nodes = 2 * starts, width + positions
            for _ in range(width.bit_length() - 1):
                flat_idx = tree_starts + nodes
                trees[flat_idx] = min_keys
                min_keys = np.minimum(min_keys, trees[flat_idx ^ 1])
                nodes = nodes >> 1
            trees[tree_starts + 1] = min_keys

        starts = np.arange(num_words) * width
        while len(starts := starts[trees[2 * starts + 1] < _NO_MERGE]):
            roots = trees[2 * starts + 1]
            positions, merged_ids = (
                roots & _LOW_HALF_MASK,
                self._results[roots >> _HALF_BITS],
            )
            previous = prev_pos[starts + positions]
            right_pos = next_pos[starts + positions]
            following = next_pos[starts + right_pos]
            symbols[starts + positions], symbols[starts + right_pos] = (
                merged_ids,
                NO_SYMBOL,
            )
            next_pos[starts + positions], prev_pos[starts + following] = (
                following,
                positions,
            )
            update_leaves(starts, right_pos, np.full(len(starts), _NO_MERGE))
            update_leaves(
                starts,
                positions,
                self._leaves(merged_ids, symbols[starts + following], positions),
            )
            update_leaves(
                starts,
                previous,
                self._leaves(symbols[starts + previous], merged_ids, previous),
            )
