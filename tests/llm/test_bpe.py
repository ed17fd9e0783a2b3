import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gondola.llm.bpe import (
    DEFAULT_FILE,
    ByteBpeTokenizer,
    decode_tokens,
    encode_texts,
    encode_and_pack_tokens,
)
from gondola.llm.queries import token_round_trip
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\x1c\x85'stmdlrve1²!é😀\u0301\u088f\0",
    "  ",
    "'ll",
    "the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def ours() -> ByteBpeTokenizer:
    return ByteBpeTokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=5,
    )
)
def test_encoding_matches_library_and_round_trips(ours, library, texts):
    encoded = ours.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_token_ids(library, text) for text in texts]
    assert ours.decode(encoded).to_pylist() == texts


def test_tied_ranks_merge_leftmost_first_across_many_words(ours, library):
    rng = random.Random(5)
    text = " ".join(
        "".join(rng.choices("aaab", k=rng.randint(1, 70))) for _ in range(2_000)
    )
    assert ours.encode(pa.array([text])).to_pylist() == [
        encode_token_ids(library, text)
    ]


def test_edge_case_documents_round_trip(spark, ours, library):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 100_001,
        random_text(rng, 30_000).replace(" ", ""),
        random_text(rng, 400_000),
    ]
    encoded = encode_texts(with_clashing_columns(table(spark, enumerate(texts))), ours)
    rows = sorted(
        collect_rows(decode_tokens(encoded.drop("text"), ours)),
        key=lambda row: row["doc_id"],
    )
    assert_keeps_clashing_columns(rows)
    assert [(row["token_ids"], row["text"]) for row in rows] == [
        (encode_token_ids(library, text), text or "") for text in texts
    ]


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(spark, ours, library):
    truncated_utf8_ids = encode_token_ids(library, "a😀")[:-1] + encode_token_ids(
        library, "b"
    )
    rows = [(1, truncated_utf8_ids), (2, [64, 99_999, None, -5, 50_256]), (3, None)]
    decoded = decode_tokens(
        table(spark, rows, "doc_id bigint, token_ids array<int>"), ours
    )
    expected = [(1, library.decode(truncated_utf8_ids)), (2, "a<|endoftext|>"), (3, "")]
    assert collect_sorted_tuples(decoded, "doc_id", "text") == expected


def test_sample_digests_match_library(spark, sample_dir, library):
    def build_expected_row(doc: dict) -> dict:
        ids = encode_token_ids(library, doc["text"])
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }

    docs = read_table_rows(sample_dir, "documents")
    assert_same_rows(
        collect_rows(token_round_trip(spark, sample_dir)),
        [build_expected_row(doc) for doc in docs],
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_packing_handles_empty_and_null_input(spark, ours, rows):
    assert collect_sorted_tuples(
        encode_and_pack_tokens(table(spark, rows), ours), "packed_ids", "decoded"
    ) == [(b"", "")] * len(rows)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
