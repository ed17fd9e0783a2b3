"""Pre-tokenization for byte-level BPE: split text into the words within which merges are applied.

A word is an English contraction suffix; a run of letters, digits or other non-whitespace characters with an optional
leading space; or the remainder of a whitespace run. The rules are vectorised over whole arrays.
"""

import sys
from collections.abc import Sequence

import numpy as np

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", WHITE_SPACE: r"\s+"}
_SURROGATES = slice(0xD800, 0xE000)
_CHARACTERS_PER_CALL = 4_096


def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Unicode adds letters every year, so the classes come from ``tokenizers``, which defines the tokenizer file format.
    """
    from tokenizers import Regex, pre_tokenizers

    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for offset in range(0, len(code_points), _CHARACTERS_PER_CALL):
            for _, (start, end) in splitter.pre_tokenize_str(
                all_chars[offset : offset + _CHARACTERS_PER_CALL]
            ):
                classes[offset + start : offset + end] = char_class
    return classes


def word_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    reserved_spans: Sequence[tuple[int, int]],
    classes: np.ndarray,
) -> np.ndarray:
    """Return the byte offset of each word in concatenated UTF-8 texts, followed by the end offset.

    Each reserved span is treated as a single word.
    """
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = classes[code_points]
    char_spans = np.searchsorted(byte_offsets, reserved_spans).reshape(-1, 2)

    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[
        char_spans
    ] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_last_whitespace = (
        (char_classes[:-1] == WHITE_SPACE)
        & (char_classes[1:] != WHITE_SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    for start, end in char_spans:
        is_start[start + 1 : end] = False
    return byte_offsets[is_start]
