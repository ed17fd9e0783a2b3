"""Exact substring deduplication of a corpus using a sparse suffix array.

Suffixes are sampled at anchors, which identical windows share, and only for anchors that occur more than once. They
are shuffled by anchor and sorted within each task by comparing prefix hashes. Hot anchors, which are too frequent for
one task, are handled recursively: their segments are deduplicated and re-segmented with longer, rarer anchors.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from gondola.llm.anchors import Segmenter
from gondola.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_byte_slices,
    lengths_to_offsets,
    to_byte_buffer,
    run_lengths,
    split_words,
    align_batches_to_groups,
)
from gondola.llm.frames import (
    digest,
    group_size_limit,
    merge_spans,
    pack_row,
    slices_outside_spans,
    text_or_empty,
    unpack_row,
)
from gondola.llm.suffix_sort import compute_match_extents
from gondola.operators.batches import look_up, union_batches
from gondola.workspace import broadcast_if_small, stage

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
SUFFIXES_PER_ANCHOR = 4_096

_WORD_CODE = np.dtype("<u4")
_SEGMENTS = "piece bigint, anchor bigint, origin bigint, pivot bigint, tail bigint, content binary"

_BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _compute_anchors(
    df: DataFrame, segmenter: Segmenter, to_pieces: _BatchTransform = iter
) -> DataFrame:
    """Return (key, anchors) for each piece (key, content) that ``to_pieces`` produces from ``df``.

    The two steps are fused because running them separately would need two Python workers per task, and those
    stay in executor memory afterwards.
    """

    def process_slice(pieces: pa.RecordBatch) -> pa.RecordBatch:
        segments = segmenter.segments(*to_byte_buffer(pieces["content"]))
        anchors = to_list_array(
            segments.anchor, np.searchsorted(segments.text, np.arange(len(pieces) + 1))
        )
        return pa.record_batch({"key": pieces["key"], "anchors": anchors})

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            process_slice(batch[rows])
            for batch in to_pieces(batches)
            for rows in iter_byte_slices(batch["content"])
        )

    return df.mapInArrow(process_batches, "key binary, anchors array<bigint>")


def _extract_segments(
    pieces: DataFrame, wanted: str, segmenter: Segmenter
) -> DataFrame:
    """Extract the segments of each piece whose indices are listed in the column named by ``wanted``."""

    def process_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = to_byte_buffer(batch["content"])
        segments, row_indices = (
            segmenter.segments(data, offsets),
            pc.list_parent_indices(batch[wanted]).to_numpy(),
        )
        segments = segments.select(
            np.searchsorted(segments.text, row_indices)
            + batch[wanted].flatten().to_numpy()
        )
        contents = [
            data[start:end].tobytes()
            for start, end in zip(segments.start, segments.end, strict=True)
        ]
        position_cols = {
            "origin": segments.start - offsets[row_indices],
            "pivot": segments.pivot - segments.start,
            "tail": segments.tail,
        }
        id_cols = {"piece": batch["piece"].take(row_indices), "anchor": segments.anchor}
        return pa.record_batch({**id_cols, **position_cols, "content": contents})

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            process_slice(batch[rows])
            for batch in batches
            for rows in iter_byte_slices(batch["content"])
        )

    return (
        pieces.where(size(wanted) > 0)
        .select("piece", wanted, "content")
        .mapInArrow(process_batches, _SEGMENTS)
    )


def _match_by_suffix_sort(segments: DataFrame, window: int) -> DataFrame:
    """Return the span (piece, start, end) of each segment that matches other segments with the same anchor."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "anchor"):
            anchors, origins, pivots, tails = [
                batch[name].to_numpy() for name in ("anchor", "origin", "pivot", "tail")
            ]
            before, after = compute_match_extents(
                *to_byte_buffer(batch["content"]), pivots, run_lengths(anchors), window
            )
            span = {
                "start": origins + pivots - before,
                "end": origins + pivots + after + tails,
            }
            yield pa.record_batch({"piece": batch["piece"], **span}).filter(after > 0)

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(find_matches, "piece bigint, start bigint, end bigint")


def _find_candidate_pieces(
    pieces: DataFrame,
    piece_anchors: DataFrame,
    segmenter: Segmenter,
    get_suffix_limit: Callable[[DataFrame], int],
) -> DataFrame:
    """Return the distinct pieces that have duplicates or share an anchor, with the indices of their shared segments.

    An anchor is hot if its suffix count exceeds ``get_suffix_limit``, which is called with all anchors. Segments
    with a hot anchor are listed in ``crowded`` and the rest in ``sortable``.
    """
    distinct_pieces = stage(
        piece_anchors.groupBy("key")
        .agg(first("anchors").alias("anchors"), (count("*") > 1).alias("has_copies"))
        .withColumn("piece", monotonically_increasing_id())
    )
    anchors = distinct_pieces.select(
        "piece", posexplode("anchors").alias("number", "anchor")
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("suffixes"))
        .where("suffixes > 1")
    )
    # With a single choice the anchor spans the whole window, and identical windows are already deduplicated.
    is_hot = (col("suffixes") > get_suffix_limit(anchors)) & lit(segmenter.choices > 1)
    shared_segments = look_up(anchors, shared_anchors, ["anchor"]).groupBy("piece")
    shared_segments = shared_segments.agg(
        collect_list(when(~is_hot, col("number"))).alias("sortable"),
        collect_list(when(is_hot, col("number"))).alias("crowded"),
    )
    candidates = (
        distinct_pieces.drop("anchors")
        .join(shared_segments, "piece", "left")
        .where("has_copies OR sortable IS NOT NULL")
    )
    return stage(pieces.dropDuplicates(["key"]).join(candidates, "key"))


def _find_repeated_spans(
    pieces: DataFrame,
    window: int,
    choices: int,
    suffixes_per_anchor: int,
    piece_anchors: DataFrame | None = None,
) -> DataFrame:
    """Return (key, content, runs) for each distinct piece (key, content) that contains a repeated window.

    If the pieces are produced in Python, pass their ``_compute_anchors`` output as ``piece_anchors``.
    """

    def get_suffix_limit(anchors: DataFrame) -> int:
        """Return the hot-anchor threshold. It is fixed in recursive calls, where another level costs more than skew."""
        if choices < _initial_gram_count(window):
            return suffixes_per_anchor
        return group_size_limit(
            pieces.sparkSession, anchors.count(), suffixes_per_anchor
        )

    segmenter = Segmenter(window, choices)
    candidates = _find_candidate_pieces(
        pieces,
        _compute_anchors(pieces, segmenter) if piece_anchors is None else piece_anchors,
        segmenter,
        get_suffix_limit,
    )
    span_dfs = [
        candidates.where("has_copies").select(
            "piece", lit(0).alias("start"), length("content").alias("end")
        ),
        _match_by_suffix_sort(
            _extract_segments(candidates, "sortable", segmenter), window
        ),
    ]
    if not candidates.where(size("crowded") > 0).isEmpty():
        hot_segments = stage(
            _extract_segments(candidates, "crowded", segmenter).withColumn(
                "key", digest(col("content"))
            )
        )
        segment_repeats = _find_repeated_spans(
            hot_segments.select("key", "content"),
            window,
            max(1, choices // 4),
            suffixes_per_anchor,
        )
        hot_spans = hot_segments.join(
            broadcast_if_small(segment_repeats.drop("content")), "key"
        ).select("*", inline("runs"))
        span_dfs.append(
            hot_spans.selectExpr(
                "piece", "origin + start AS start", "origin + end + tail AS end"
            )
        )
    span = struct(*[col(bound).cast("int").alias(bound) for bound in ("start", "end")])
    spans_by_piece = (
        union_batches(*span_dfs).groupBy("piece").agg(collect_list(span).alias("spans"))
    )
    return candidates.join(spans_by_piece, "piece").select(
        "key", "content", merge_spans(col("spans")).alias("runs")
    )


def _initial_gram_count(window: int) -> int:
    """Return the number of candidate n-grams per window at the top level of the recursion.

    This makes an anchor a third of a window: long enough to be rare, and short enough to keep the segment count low.
    """
    return max(1, 2 * window // 3)


def text_key() -> Column:
    """Return the SHA-256 of ``text``, treating null as empty. This is the join key for ``find_repeats`` output."""
    return digest(text_or_empty())


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    suffixes_per_anchor: int = SUFFIXES_PER_ANCHOR,
) -> DataFrame:
    """Return one row (text_key, runs, kept) for each distinct ``text`` that contains a repeated substring.

    A UTF-8 byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in the
    corpus. Occurrences may overlap but never span two documents. ``runs`` lists the maximal (start, end) ranges
    of repeated bytes, and ``kept`` contains the remaining bytes. Every occurrence is reported, so two duplicate
    rows both lose their entire text. Null texts and texts shorter than ``min_bytes`` have no repeats, and long
    texts are not truncated. IDs and other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    eligible_docs = docs.where(octet_length("text") >= min_bytes)
    pieces = eligible_docs.select(
        text_key().alias("key"), col("text").cast("binary").alias("content")
    )
    repeats = _find_repeated_spans(
        pieces, min_bytes, _initial_gram_count(min_bytes), suffixes_per_anchor
    )
    remaining_bytes = array_join(
        slices_outside_spans(col("content"), col("runs")).cast("array<string>"), ""
    ).cast("binary")
    return repeats.select(
        col("key").alias("text_key"), "runs", remaining_bytes.alias("kept")
    )


def find_repeated_words(
    docs: DataFrame, min_words: int = MIN_REPEAT_WORDS
) -> DataFrame:
    """Return one row (text_key, runs) for each distinct text that contains a repeated sequence of words.

    This word-level variant of ``find_repeats`` catches passages of ``min_words`` that fall below a byte threshold or
    differ in spacing or line wrapping. Words are split on ASCII whitespace, and ``runs`` holds zero-based word
    positions. Each word is encoded as a 32-bit hash for the suffix sort, so a collision extends a repeat to an
    adjacent word with probability 2^-32. Edge cases are handled as in ``find_repeats``.
    """
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long.")
    bytes_per_word = _WORD_CODE.itemsize

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, word_ids, row_indices = split_words(batch["text"])
        hashes = pd.util.hash_array(
            vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            categorize=False,
        )
        word_counts = np.bincount(row_indices, minlength=len(batch))
        content = to_binary_array(
            hashes.astype(_WORD_CODE)[word_ids].view(np.uint8),
            lengths_to_offsets(word_counts) * bytes_per_word,
        )
        return pa.record_batch({"key": batch["key"], "content": content}).filter(
            word_counts >= min_words
        )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            encode_slice(batch[rows])
            for batch in batches
            for rows in iter_byte_slices(batch["text"])
        )

    texts = docs.where(isnotnull("text")).select(text_key().alias("key"), "text")
    pieces = texts.mapInArrow(encode_words, "key binary, content binary")
    window = min_words * bytes_per_word
    piece_anchors = _compute_anchors(
        texts, Segmenter(window, _initial_gram_count(window)), encode_words
    )
    repeats = _find_repeated_spans(
        pieces, window, _initial_gram_count(window), SUFFIXES_PER_ANCHOR, piece_anchors
    )
    word_span_expr = f"named_struct('start', (run.start + {bytes_per_word - 1}) div {bytes_per_word}, 'end', run.end div {bytes_per_word})"
    return repeats.selectExpr(
        "key AS text_key", f"transform(runs, run -> {word_span_expr}) AS runs"
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the bytes reported by ``find_repeats`` from each text, preserving all rows and columns.

    Partially removed UTF-8 characters become U+FFFD. Texts without repeats, including nulls, are unchanged.
    """
    joined = look_up(
        pack_row(docs, text_key=text_key()),
        find_repeats(docs, min_bytes),
        ["text_key"],
        "left",
    )
    text = coalesce(make_valid_utf8(col("kept").cast("string")), "row.text")
    return unpack_row(joined.select(col("row").withField("text", text).alias("row")))
