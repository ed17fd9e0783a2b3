"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21
SLICE_VALUES = 2**18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its contiguous group."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.diff(np.flatnonzero(is_run_start), append=len(values))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting the byte buffer ``data`` at ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` each, to bound a task's memory usage.

    Unused memory is released after the last slice. Python workers are reused across tasks, so the Arrow and NumPy
    allocators would otherwise each hold on to their peak allocation from earlier tasks.
    """
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    yield from (
        slice(start, end)
        for start, end in pairwise(
            lengths_to_offsets(run_lengths(starts // target_bytes))
        )
    )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def row_slices(
    num_rows: int, width: int, values_per_slice: int = SLICE_VALUES
) -> list[slice]:
    """Split rows into slices of about ``values_per_slice`` values. Returns at least one slice, possibly empty."""
    step = max(1, values_per_slice // max(1, width))
    return [slice(start, start + step) for start in range(0, max(1, num_rows), step)]


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert non-null lists of at most ``width`` numbers to the rows of a zero-padded 64-bit matrix."""
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), f"{values.dtype.kind}8")
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def pack_cells(cells: np.ndarray, bits: int) -> pa.BinaryArray:
    """Bit-pack each row of a byte matrix into one binary value, using ``bits`` bits per cell."""
    bit_planes = np.hstack(
        [np.packbits(cells >> bit & 1, axis=1) for bit in range(bits)]
    )
    return to_binary_array(
        bit_planes.ravel(), np.arange(len(cells) + 1) * bit_planes.shape[1]
    )


def unpack_cells(codes: pa.Array, width: int, bits: int) -> np.ndarray:
    """Unpack the output of ``pack_cells`` into a matrix with ``width`` columns."""
    bit_planes = to_byte_buffer(codes)[0].reshape(len(codes), bits, -(-width // 8))
    return sum(
        np.unpackbits(bit_planes[:, bit], axis=1, count=width) << bit
        for bit in range(bits)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Returns the distinct words, and the word index and text index of each occurrence."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_word = word_indices != pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, word_indices[is_word], text_indices[is_word]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch record batches sorted by ``key`` so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = len(combined) - run_lengths(combined[key].to_numpy())[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
