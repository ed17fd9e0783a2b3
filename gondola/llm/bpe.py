"""Byte-level BPE encoding and decoding of a corpus, with token ids that match the ``tokenizers`` library.

Both are map-only operations with no shuffle. Each task pre-tokenizes a few megabytes of text at a time, applies
the merges once per distinct word, and reassembles the tokens in text order.
"""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from gondola.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_byte_slices,
    lengths_to_offsets,
    to_byte_buffer,
)
from gondola.llm.frames import text_or_empty
from gondola.llm.merge_tree import NO_SYMBOL, MergeTable
from gondola.llm.pretokenize import character_classes, word_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100, U+0101, ... in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _byte_to_unicode() -> list[str]:
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_bpe = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_bpe or any(unsupported_options):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer that is loaded from a file on the driver and serialized to the executors.

    ``path`` defaults to ``DEFAULT_FILE`` in the directory set by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _check_supported(config)
        vocab = config["model"]["vocab"]
        byte_chars = _byte_to_unicode()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._classes = character_classes()
        self._byte_ids = np.array([vocab[char] for char in byte_chars])
        self._merges = MergeTable(
            {(vocab[left], vocab[right]): vocab[left + right] for left, right in merges}
        )
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        unicode_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        pieces = {
            token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        pieces |= {token_id: content for content, token_id in self._added.items()}
        # Append an empty sentinel piece so that unknown ids decode to nothing.
        self._pieces = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)]
        )

    def _added_token_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._added:
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(data, start, end)
        ]

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffer(texts)
        offsets = word_offsets(
            data,
            text_offsets,
            self._added_token_spans(data, text_offsets),
            self._classes,
        )
        words = to_binary_array(data, offsets).dictionary_encode()

        word_bytes, bounds = to_byte_buffer(words.dictionary)
        symbols = self._byte_ids[word_bytes]
        for content, token_id in self._added.items():
            if (word_index := pc.index(words.dictionary, content).as_py()) >= 0:
                symbols[bounds[word_index] : bounds[word_index + 1]] = [token_id] + [
                    NO_SYMBOL
                ] * (len(content) - 1)

        word_tokens = to_list_array(*self._merges.merge_words(symbols, bounds)).take(
            words.indices
        )
        return to_list_array(
            word_tokens.values,
            word_tokens.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts to token ids. Each occurrence of an added token is encoded as that token's id."""
        chunks = [self._encode_slice(texts[rows]) for rows in iter_byte_slices(texts)]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        pieces = self._pieces.take(np.minimum(flat_ids, len(self._pieces) - 1))
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        _, piece_offsets, data = pieces.buffers()
        bounds, data = np.frombuffer(piece_offsets, np.int32)[
            lengths_to_offsets(lengths)
        ].tolist(), memoryview(data or b"")
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(bounds)
            ],
            pa.string(),
        )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def encode_texts(docs_df: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without adding special tokens, truncating or padding.

    Null or empty text gives an empty array, and there is no limit on text or word length. Merges of equal rank
    are applied leftmost first. Rows are encoded independently, so duplicates are preserved and empty input gives
    empty output. Other columns are preserved; an existing ``token_ids`` column is overwritten.
    """
    encode_udf = arrow_udf(lambda texts: tokenizer.encode(texts), "array<int>")
    return docs_df.withColumn("token_ids", encode_udf(_valid_utf8_text()))


def decode_tokens(df: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``text``, including special tokens. A null array decodes to an empty string."""
    decode_udf = arrow_udf(lambda token_ids: tokenizer.decode(token_ids), "string")
    return df.withColumn("text", decode_udf(col("token_ids").cast("array<int>")))


def encode_and_pack_tokens(
    docs_df: DataFrame, tokenizer: ByteBpeTokenizer
) -> DataFrame:
    """Encode like ``encode_texts`` and decode in the same pass, so that a job can validate the round trip.

    Adds ``packed_ids`` (the ids as little-endian unsigned 32-bit integers) and ``decoded`` (the decoded text),
    overwriting existing columns with those names. Other columns are preserved.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        packed = to_binary_array(
            token_ids.values.to_numpy().astype("<u4"), 4 * token_ids.offsets.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [packed, tokenizer.decode(token_ids)], ["packed_ids", "decoded"]
        )

    @arrow_udf("struct<packed_ids: binary, decoded: string>")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [round_trip(texts[rows]) for rows in iter_byte_slices(texts)]
        )

    result = round_trip_udf(_valid_utf8_text())
    return docs_df.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )
