import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from gondola.llm import anchors, repeats
from gondola.llm.queries import repeated_passages
from gondola.llm.repeats import find_repeated_words, find_repeats, remove_repeats
from gondola.llm.suffix_sort import HASH_BASE, Suffixes
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support.rows import assert_same_rows, collect_rows, read_table_rows


def reference_repeat_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's repeated byte ranges and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [
            hash(data[offset : offset + window])
            for offset in range(len(data) - window + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    results = []
    for data, hashes in zip(encoded, hashes_by_doc, strict=True):
        mask = bytearray(len(data))
        for offset in (
            offset
            for offset, window_hash in enumerate(hashes)
            if counts[window_hash] > 1
        ):
            mask[offset : offset + window] = b"x" * window
        kept_bytes = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        results.append(([run.span() for run in re.finditer(b"x+", mask)], kept_bytes))
    return results


def assert_finds_all_repeats(
    spark, texts: list[str | None], window: int, **options
) -> None:
    rows = collect_rows(find_repeats(table(spark, enumerate(texts)), window, **options))
    actual = {
        row["text_key"]: ([tuple(run.values()) for run in row["runs"]], row["kept"])
        for row in rows
    }
    reference_results = zip(texts, reference_repeat_dedup(texts, window), strict=True)
    assert len(actual) == len(rows)
    assert actual == {
        hashlib.sha256(text.encode()).digest(): result
        for text, result in reference_results
        if result[0]
    }


@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["good hash", "colliding hash"])
def test_suffixes_are_sorted_within_groups(base):
    rng = np.random.default_rng(7)
    data = rng.integers(0, 2, 500, np.uint8)
    starts = rng.integers(0, 470, 300)
    lengths = rng.integers(0, 30, 300)
    strings = [
        data[start : start + length].tobytes()
        for start, length in zip(starts, lengths, strict=True)
    ]
    order = Suffixes(data, starts, lengths, np.array([1, 99, 200]), base).sort().order
    assert [strings[i] for i in order] == strings[:1] + sorted(strings[1:100]) + sorted(
        strings[100:]
    )


def test_repeats_match_reference_on_boundary_cases(spark):
    rng = random.Random(8)
    at_threshold, below_threshold, intra_doc_repeat, split_text = [
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399, 450, 500)
    ]
    texts = [
        None,
        "",
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{below_threshold}5",
        f"6{below_threshold}7",
        below_threshold,
        below_threshold,
        f"{intra_doc_repeat}-{intra_doc_repeat}",
    ]
    texts += [
        split_text[:250],
        split_text[250:],
        split_text,
        "z" * 400,
        "y" * 401,
        "<" + "xo" * 100_000 + ">",
        "é" * 300 + "ê",
    ]
    long_text = random_text(rng, 60_000)
    assert_finds_all_repeats(
        spark,
        [
            *texts,
            long_text,
            apply_random_edits(rng, long_text, 700),
            *[random_text(rng, 200)] * 2,
        ],
        400,
    )


@pytest.mark.parametrize(
    ("window", "suffixes_per_anchor"), [(1, 99), (12, 9_999), (24, 3)]
)
def test_dense_repeats_match_reference_even_with_skewed_anchors(
    spark, window, suffixes_per_anchor
):
    rng = random.Random(window)
    passage = random_text(rng, 9)
    texts = [
        "".join(
            rng.choices(["a", "b", "c", "abab" * 9, passage], [30, 30, 5, 1, 1], k=60)
        )
        for _ in range(150)
    ]
    assert_finds_all_repeats(
        spark, texts, window, suffixes_per_anchor=suffixes_per_anchor
    )


def test_chunk_boundaries_cause_no_missed_or_spurious_repeats(spark, monkeypatch):
    monkeypatch.setattr(anchors, "WINDOWS_PER_STRETCH", 17)
    rng = random.Random(13)
    passage = random_text(rng, 12)
    texts = [
        f"{random_text(rng, 15)}{passage[rng.randrange(70) :]}{random_text(rng, 15)}"
        for _ in range(40)
    ]
    assert_finds_all_repeats(
        spark,
        [*texts, "<" + "abc" * 90 + ">", "z" * 30, "y" * 47, random_text(rng, 300)],
        30,
    )


def test_long_periodic_text_is_segmented_in_bounded_memory():
    data = np.zeros(4_000_000, np.uint8)
    tracemalloc.start()
    try:
        anchors.Segmenter(400, 266).segments(data, np.array([0, len(data)]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * 2**20


def test_remove_repeats_preserves_all_rows_and_columns(spark):
    rows = [
        (1, "xé12345y"),
        (None, "©12345"),
        (3, None),
        (4, "twice!"),
        (4, "twice!"),
        (5, ""),
    ]
    cleaned = collect_rows(remove_repeats(with_clashing_columns(table(spark, rows)), 5))
    assert_keeps_clashing_columns(cleaned)
    expected = [(1, "x\ufffdy"), (None, "\ufffd"), (3, None), (4, ""), (4, ""), (5, "")]
    assert Counter((row["doc_id"], row["text"]) for row in cleaned) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeats(table(spark, [])).isEmpty()
        and find_repeated_words(table(spark, [])).isEmpty()
    )


def test_word_encoding_and_anchoring_share_one_python_operator(
    spark, monkeypatch, capsys
):
    def explain_and_stop(df):
        df.explain()
        raise InterruptedError

    monkeypatch.setattr(repeats, "stage", explain_and_stop)
    with pytest.raises(InterruptedError):
        find_repeated_words(table(spark, [(1, "some words")]))
    assert len(re.findall("MapInArrow|ArrowEvalPython", capsys.readouterr().out)) == 1


def repeated_word_counts(texts: list[str | None], window: int) -> list[int]:
    words_by_doc = [tuple(split_words(text)) for text in texts]
    hashes_by_doc = [
        [
            hash(words[offset : offset + window])
            for offset in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    starts_by_doc = [
        [offset for offset, window_hash in enumerate(hashes) if counts[window_hash] > 1]
        for hashes in hashes_by_doc
    ]
    return [
        len({start + i for start in starts for i in range(window)})
        for starts in starts_by_doc
    ]


def verify_report(spark, data_dir: str) -> dict[int, dict]:
    docs = read_table_rows(data_dir, "documents")
    texts = [doc["text"] for doc in docs]
    reference_results = zip(
        docs,
        reference_repeat_dedup(texts, 400),
        repeated_word_counts(texts, 51),
        strict=True,
    )
    expected = {
        doc["doc_id"]: {
            "doc_id": doc["doc_id"],
            "n_bytes": len((doc["text"] or "").encode()),
            "n_removed": sum(end - start for start, end in runs),
            "n_spans": len(runs),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
            "n_repeated_words": n_repeated_words,
            "has_repeated_passage": n_repeated_words > 0,
        }
        for doc, (runs, kept_bytes), n_repeated_words in reference_results
    }
    assert_same_rows(
        collect_rows(repeated_passages(spark, data_dir)), list(expected.values())
    )
    return expected


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    verify_report(spark, sample_dir)


def test_report_applies_400_byte_and_50_word_thresholds(spark, tmp_path):
    rng = random.Random(18)

    def make_passage(n_words: int, word_length: int) -> str:
        return " ".join(
            "".join(rng.choices("abcdef", k=word_length)) for _ in range(n_words)
        )

    passages = [
        make_passage(50, 4),
        make_passage(51, 4),
        make_passage(50, 9),
        make_passage(51, 9),
    ]
    texts = [
        f"{random_text(rng, 70)}{separator}{passage}{separator}{random_text(rng, 70)}"
        for separator in "\n\t"
        for passage in passages
    ]
    rewrapped_passage = make_passage(80, 9)
    texts += [
        rewrapped_passage,
        rewrapped_passage.replace(" ", "\r\n"),
        None,
        "",
        " " * 399,
    ]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = verify_report(spark, str(tmp_path))
    actual = [
        (report[doc_id]["n_removed"], report[doc_id]["n_repeated_words"])
        for doc_id in (0, 1, 2, 3, 8)
    ]
    assert actual == [(0, 0), (0, 51), (499, 0), (509, 51), (0, 80)]
