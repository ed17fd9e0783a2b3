"""Shingle (word n-gram) sets, represented as sorted 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gondola.llm.arrays import (
    to_list_array,
    iter_byte_slices,
    lengths_to_offsets,
    positions_within_groups,
    split_words,
)

_WORD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of the texts, which must be non-null, and their offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``n`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    vocabulary, word_ids, row_indices = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_counts = np.bincount(row_indices, minlength=len(texts))

    # Zero-pad after every text, which also completes the shingle of a text with fewer than n words.
    padded = np.zeros(len(word_ids) + n * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_ids)) + n * row_indices] = pd.util.hash_array(
        vocabulary_bytes, categorize=False
    )[word_ids]
    hashes = np.zeros(len(padded) - n, np.uint64)
    for shift in range(n):
        hashes = hashes * _WORD_MULTIPLIER + padded[shift : shift + len(hashes)]

    shingle_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    starts = lengths_to_offsets(word_counts + n)[:-1]
    offsets = lengths_to_offsets(shingle_counts)
    shingles = hashes[
        np.repeat(starts, shingle_counts) + positions_within_groups(shingle_counts)
    ].view(np.int64)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def shingle_set(text: Column, n: int) -> Column:
    """Apply ``shingle_sets`` to a non-null text column."""

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(*shingle_sets(texts[rows], n))
                for rows in iter_byte_slices(texts)
            ]
        )

    return shingles(text)
