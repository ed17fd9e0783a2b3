"""Shared top-k vector search: bound scores using quantized codes, then score only the remaining candidates exactly.

1. The vectors are partitioned into blocks of bounded size, which are encoded once and staged.
2. Each query block is paired with the codes of each vector block in a task. The blocks are scanned in rounds of
   growing size, and each round starts from a per-query threshold (``floor``): the k-th highest lower bound from
   earlier rounds. A task emits only the queries for which its block may reach the threshold.
3. Each query is sent to the blocks that may reach its final threshold. These read their exact vectors and return the
   pairs that do, leaving about k rows per query to merge, regardless of the number of blocks.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from gondola.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    lengths_to_offsets,
    positions_within_groups,
    row_slices,
    run_lengths,
)
from gondola.operators.batches import union_batches
from gondola.operators.ranking import top_n_per_group
from gondola.workspace import broadcast_if_small, run_concurrently, stage

ROWS_PER_BLOCK = 16_384
# High-dimensional vectors get fewer rows per block, so that task memory does not grow with the dimension.
COMPONENTS_PER_BLOCK = 2**22
# Each round multiplies the total number of scanned blocks by this factor.
ROUND_GROWTH = 4

# Relative tolerance added to score bounds; comfortably larger than double-precision rounding error.
ROUNDING_SLACK = 1e-11
# Integer scores saturate at plus or minus this value.
SCORE_LIMIT = 2**63 - 1

_QUERIES_PER_PASS = 64


@dataclass(frozen=True)
class Block:
    """Vectors as the rows of a matrix, with their ids."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.Table, width: int | None = None) -> "Block":
        """Build a block from (vec_id, embedding) rows, zero-padded to the longest vector and truncated to ``width``."""
        vectors = rows["embedding"].combine_chunks()
        max_length = max(1, pc.max(vectors.value_lengths()).as_py())
        return cls(
            rows["vec_id"].to_numpy(), to_padded_matrix(vectors, max_length)[:, :width]
        )


class ScoredPairs(NamedTuple):
    """Pairs of row indices into a query block and a vector block, with their scores or score bounds."""

    query_rows: np.ndarray
    vector_rows: np.ndarray
    scores: np.ndarray


class EncodedBlock(ABC):
    """The quantized codes of one vector block, loaded for searching."""

    @abstractmethod
    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated score and maximum error of every pair. Queries may be shorter than the vectors."""

    @abstractmethod
    def refine(
        self, queries: Block, vectors: Block, candidates: ScoredPairs, k: int
    ) -> ScoredPairs:
        """Return exact scores for a subset of ``candidates`` that includes each query's top ``k``."""

    def contenders(
        self, queries: Block, ids: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[ScoredPairs, np.ndarray]:
        """Return the top-k candidate pairs with their upper bounds, and each query's ``k`` highest lower bounds."""
        estimate, error = self.bounds(queries.matrix)
        is_not_self = queries.ids[:, None] != ids
        kth_index = max(len(ids) - k, 0)
        lower_bounds = np.where(is_not_self, estimate - error, -np.inf)
        lower_bounds.partition(kth_index, axis=1)
        upper_bounds = estimate + error
        pairs = np.nonzero(
            is_not_self
            & (
                upper_bounds
                >= np.maximum(lower_bounds[:, kth_index], thresholds)[:, None]
            )
        )
        return ScoredPairs(*pairs, upper_bounds[pairs]), lower_bounds[:, kth_index:]


class Quantizer(Protocol):
    """Interface for vector quantization schemes."""

    def encode(self, matrix: np.ndarray) -> tuple[pa.BinaryArray, bytes]:
        """Encode a block, returning one code per vector and their shared codebook."""

    def open(self, codes: pa.BinaryArray, codebook: bytes, width: int) -> EncodedBlock:
        """Load the output of ``encode`` for vectors of ``width`` components. The codes may be in any order."""


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and contains only finite numbers."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < math.inf), lit(False)
    )


def inner_products(
    queries: Block, vectors: Block, query_rows: np.ndarray, vector_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair, summing in component order so results are identical across tasks."""
    width, scores = queries.matrix.shape[1], []
    for batch in row_slices(len(query_rows), width):
        left = queries.matrix[query_rows[batch]]
        right = vectors.matrix[vector_rows[batch], :width]
        scores.append(np.cumsum(left * right, axis=1)[:, -1] + 0)
        if left.dtype.kind == "i":
            may_overflow = (
                np.abs(left * right.astype(float)).sum(axis=1) > SCORE_LIMIT / 2
            )
            exact = (left[may_overflow].astype(object) * right[may_overflow]).sum(
                axis=1
            )
            scores[-1][may_overflow] = np.clip(exact, -SCORE_LIMIT, SCORE_LIMIT)
    return np.concatenate(scores)


def block_count(num_rows: int, width: int, rows_per_block: int) -> int:
    """Return the number of blocks needed to stay within the per-block row and component limits."""
    return max(
        1,
        math.ceil(
            num_rows / max(1, min(rows_per_block, COMPONENTS_PER_BLOCK // width))
        ),
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    valid_df = vectors.filter(isnotnull("vec_id") & is_finite_vector("embedding"))
    return valid_df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{element_type}>")
    )


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that can never rank: whichever id a query excludes, ``k`` copies win the tie-break."""
    fingerprinted = vectors.withColumn("fingerprint", xxhash64("embedding"))
    capped_per_id = top_n_per_group(
        fingerprinted, ["fingerprint", "embedding", "vec_id"], ["vec_id"], k
    )
    return top_n_per_group(
        capped_per_id, ["fingerprint", "embedding"], ["vec_id"], 2 * k
    ).select(*vectors.columns)


def assign_blocks(vectors: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    """Return the rows with a unique ``serial`` and a zero-based ``block``, and the number of blocks.

    Vectors are bucketed by dimension in powers of two, so a long vector does not shrink the blocks of short ones.
    """
    scale = ceil(log2(greatest(size("embedding"), lit(1)))).cast("int")
    numbered = stage(
        vectors.withColumns({"serial": monotonically_increasing_id(), "scale": scale})
    )
    row_counts = dict(numbered.groupBy("scale").count().collect())
    block_counts = [
        block_count(row_counts[n], 2**n, rows_per_block) if n in row_counts else 0
        for n in range(max(row_counts, default=0) + 1)
    ]
    offset, num_blocks = [
        lit(values)[col("scale")]
        for values in (list(accumulate(block_counts, initial=0)), block_counts)
    ]
    return numbered.withColumn(
        "block", offset + pmod(F.hash("serial"), num_blocks)
    ), sum(block_counts)


def _encode_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Encode the vectors and stage each with its ``code``. One row per block also stores the ``codebook``."""

    def encode_block(rows: pa.Table) -> pa.Table:
        matrix = Block.of_rows(rows).matrix
        codes, codebook = quantizer.encode(matrix)
        codebook_column = pa.array([codebook] + [None] * (len(rows) - 1))
        with_width = rows.append_column(
            "width", pa.array(np.full(len(rows), matrix.shape[1], np.int32))
        )
        return with_width.append_column("code", codes).append_column(
            "codebook", codebook_column
        )

    projected = vectors.select("block", "vec_id", "embedding")
    schema = f"{projected.schema.toDDL()}, width int, code binary, codebook binary"
    return stage(projected.groupBy("block").applyInArrow(encode_block, schema))


def _iter_query_batches(
    queries: pa.Table, encoded: pa.Table, quantizer: Quantizer
) -> Iterator[tuple[EncodedBlock, pa.Table, Block]]:
    """Yield the queries in small batches to limit the size of the bounds matrices against the encoded block."""
    if queries and encoded:
        width = encoded["width"][0].as_py()
        codebook = encoded["codebook"].drop_null()[0].as_py()
        encoded_block = quantizer.open(
            encoded["code"].combine_chunks(), codebook, width
        )
        for offset in range(0, len(queries), _QUERIES_PER_PASS):
            batch = queries.slice(offset, _QUERIES_PER_PASS)
            yield encoded_block, batch, Block.of_rows(batch, width)


def _find_candidate_blocks(
    queries: DataFrame,
    num_query_blocks: int,
    encoded: DataFrame,
    block_ids: range,
    quantizer: Quantizer,
    k: int,
) -> DataFrame:
    """Return (serial, target, ceiling, guarantees) for each block in ``block_ids`` that may reach a query's threshold.

    ``ceiling`` is the block's highest upper bound, and ``guarantees`` are its top lower bounds above the threshold.
    """

    def scan_tile(query_rows: pa.Table, codes: pa.Table) -> pa.Table:
        results = []
        for encoded_block, batch, query_block in _iter_query_batches(
            query_rows, codes, quantizer
        ):
            thresholds = batch["floor"].to_numpy()
            upper_bounds = np.full(len(batch), -np.inf)
            candidates, lower_bounds = encoded_block.contenders(
                query_block, codes["vec_id"].to_numpy(), thresholds, k
            )
            np.maximum.at(upper_bounds, candidates.query_rows, candidates.scores)
            exceeds_threshold = lower_bounds > thresholds[:, None]
            improved_bounds = to_list_array(
                lower_bounds[exceeds_threshold],
                lengths_to_offsets(exceeds_threshold.sum(axis=1)),
            )
            columns = {
                "serial": batch["serial"],
                "target": batch["target"],
                "ceiling": upper_bounds,
                "guarantees": improved_bounds,
            }
            results.append(pa.table(columns).filter(upper_bounds > -np.inf))
        return pa.concat_tables(results or [pa.table({})])

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    target_vectors = encoded.filter(
        col("block").between(block_ids[0], block_ids[-1])
    ).withColumnRenamed("block", "target")
    codes = target_vectors.drop("embedding").withColumn(
        "block", explode_range(range(num_query_blocks))
    )
    tile_keys = ["block", "target"]
    tiles = (
        queries.withColumn("target", explode_range(block_ids))
        .groupBy(*tile_keys)
        .cogroup(codes.groupBy(*tile_keys))
    )
    return stage(
        tiles.applyInArrow(
            scan_tile,
            "serial bigint, target int, ceiling double, guarantees array<double>",
        )
    )


def _with_score_thresholds(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    top_bounds = top_n_per_group(
        candidates.select("serial", explode("guarantees").alias("floor")),
        ["serial"],
        [desc("floor")],
        k,
    )
    return queries.join(
        top_bounds.filter(f"row_no = {k - 1}").drop("row_no"), "serial", "left"
    ).fillna(-math.inf, ["floor"])


def _score_candidate_blocks(
    probes: DataFrame,
    encoded: DataFrame,
    quantizer: Quantizer,
    k: int,
    rows_per_block: int,
) -> DataFrame:
    """Score queries against their ``target`` blocks. To limit skew, hot blocks are replicated and salted by ``lane``."""

    def score_block(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        results, vectors = [], Block.of_rows(vector_rows)
        for encoded_block, batch, query_block in _iter_query_batches(
            query_rows, vector_rows, quantizer
        ):
            thresholds = batch["floor"].to_numpy()
            scored = encoded_block.refine(
                query_block,
                vectors,
                encoded_block.contenders(query_block, vectors.ids, thresholds, k)[0],
                k,
            )
            order = np.lexsort(
                (vectors.ids[scored.vector_rows], -scored.scores, scored.query_rows)
            )
            top_k = order[
                positions_within_groups(run_lengths(scored.query_rows[order])) < k
            ]
            query_indices, vector_indices, scores = [column[top_k] for column in scored]
            columns = [
                batch["serial"].take(query_indices),
                query_block.ids[query_indices],
                vectors.ids[vector_indices],
                scores,
            ]
            keep_mask = (scores >= thresholds[query_indices]) | (scores == SCORE_LIMIT)
            results.append(
                pa.table(columns, ["query", "query_id", "vec_id", "score"]).filter(
                    keep_mask
                )
            )
        return pa.concat_tables(results or [pa.table({})])

    load = count("*") * greatest(
        lit(1 / rows_per_block), F.pow(lit(2), "scale") / COMPONENTS_PER_BLOCK
    )
    salt_counts = broadcast_if_small(
        probes.groupBy("target", "scale").agg(ceil(load).alias("lanes"))
    )
    salted = (
        probes.join(salt_counts, ["target", "scale"])
        .withColumn("lane", pmod(F.hash("serial"), "lanes"))
        .drop("lanes")
    )
    salts = salt_counts.selectExpr(
        "target AS block",
        "scale AS query_scale",
        "explode(sequence(0L, lanes - 1)) AS lane",
    )
    replicated = encoded.join(salts, "block").groupBy(*salts.columns)
    cogrouped = salted.groupBy("target", "scale", "lane").cogroup(replicated)
    score_type = encoded.schema["embedding"].dataType.elementType.simpleString()
    return cogrouped.applyInArrow(
        score_block, f"query bigint, query_id bigint, vec_id bigint, score {score_type}"
    )


def search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    quantizer: Quantizer,
    element_type: str,
    rows_per_block: int,
) -> DataFrame:
    """Return (query, query_id, vec_id, score) with exact scores for a superset of each query row's top ``k``.

    ``query`` is a surrogate key that distinguishes query rows with the same id.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    (blocked_queries, num_query_blocks), (blocked_vectors, num_blocks) = (
        run_concurrently(
            queries.sparkSession,
            lambda: assign_blocks(
                _filter_valid_vectors(queries, element_type), rows_per_block
            ),
            lambda: assign_blocks(
                _prune_duplicate_vectors(
                    _filter_valid_vectors(vectors, element_type), k
                ),
                rows_per_block,
            ),
        )
    )
    encoded = _encode_vectors(blocked_vectors, quantizer)
    with_thresholds = blocked_queries.withColumn("floor", lit(-math.inf))
    round_results = []
    block_ids = range(0)
    while block_ids := range(
        block_ids.stop, min(max(num_blocks, 1), max(block_ids.stop, 1) * ROUND_GROWTH)
    ):
        round_results.append(
            _find_candidate_blocks(
                with_thresholds,
                max(num_query_blocks, 1),
                encoded,
                block_ids,
                quantizer,
                k,
            )
        )
        with_thresholds = _with_score_thresholds(
            blocked_queries, union_batches(*round_results), k
        )
    probes = (
        with_thresholds.drop("block")
        .join(union_batches(*round_results).drop("guarantees"), "serial")
        .filter("ceiling >= floor")
    )
    return _score_candidate_blocks(stage(probes), encoded, quantizer, k, rows_per_block)
