"""Exact top-k search using vector-approximation files (Weber, Schek and Blott, 1998).

Each block of vectors is quantized to a few bits per component, which identify the cell containing that component.
Scanning the cells gives bounds on every distance, here the negated inner product. Exact vectors are then read in
order of their lower bounds, until no remaining candidate can displace the k-th result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, raise_error, when
from pyspark.sql.types import IntegralType

from gondola.llm.arrays import (
    pack_cells,
    positions_within_groups,
    run_lengths,
    unpack_cells,
)
from gondola.llm.vector_tiles import (
    ROUNDING_SLACK,
    ROWS_PER_BLOCK,
    SCORE_LIMIT,
    Block,
    EncodedBlock,
    ScoredPairs,
    inner_products,
    search_tiles,
)
from gondola.operators.ranking import top_n_per_group

CELL_BITS = 6

_SCORE_OVERFLOW_MESSAGE = (
    "A score among the best does not fit 64 bits; search these vectors as doubles."
)


class ApproximationFile(EncodedBlock):
    """VA-file for one block, built from its cell codes and the min and max value per cell and dimension."""

    def __init__(self, cells: np.ndarray, lows: np.ndarray, highs: np.ndarray):
        radii = (highs - lows) / 2 + ROUNDING_SLACK * np.maximum(-lows, highs)
        self._centres, self._radii = [
            np.take_along_axis(table, cells, axis=0)
            for table in ((lows + highs) / 2, radii)
        ]

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = queries.astype(float)
        dim = queries.shape[1]
        return (
            weights @ self._centres[:, :dim].T,
            np.abs(weights) @ self._radii[:, :dim].T,
        )

    def refine(
        self, queries: Block, vectors: Block, candidates: ScoredPairs, k: int
    ) -> ScoredPairs:
        """Score candidates by descending upper bound until each query's top ``k`` is final; return the scored pairs."""
        order = np.lexsort((-candidates.scores, candidates.query_rows))
        query_rows, vector_rows, upper_bounds = [column[order] for column in candidates]
        ranks = positions_within_groups(run_lengths(query_rows))

        top_scores = np.full((len(queries.ids), k), -np.inf)
        scored = []
        scores = np.zeros(len(ranks), queries.matrix.dtype)
        pending, rank_limit = np.arange(len(ranks)), k
        while len(pending):
            in_batch = ranks[pending] < rank_limit
            batch = pending[in_batch]
            pending = pending[~in_batch]
            scores[batch] = inner_products(
                queries, vectors, query_rows[batch], vector_rows[batch]
            )
            batch_scores = np.full((len(top_scores), rank_limit), -np.inf)
            batch_scores[query_rows[batch], ranks[batch]] = scores[batch]
            top_scores = np.partition(
                np.hstack([top_scores, batch_scores]), -k, axis=1
            )[:, -k:]
            pending = pending[
                upper_bounds[pending] >= top_scores[query_rows[pending], 0]
            ]
            scored.extend(batch)
            rank_limit *= 2
        return ScoredPairs(query_rows[scored], vector_rows[scored], scores[scored])


class CellQuantizer(NamedTuple):
    """Scalar quantizer that splits each dimension of a block into equal-frequency cells, using ``bits`` per code."""

    bits: int = CELL_BITS

    def encode(self, matrix: np.ndarray) -> tuple[pa.BinaryArray, bytes]:
        order = np.argsort(matrix, axis=0)
        sorted_values = np.take_along_axis(matrix, order, axis=0).astype("<f8")
        boundaries = (
            np.linspace(0, len(matrix), min(len(matrix), 2**self.bits) + 1)
            .round()
            .astype(int)
        )
        cells = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            cells,
            order,
            np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))[:, None],
            axis=0,
        )
        return (
            pack_cells(cells, self.bits),
            sorted_values[[boundaries[:-1], boundaries[1:] - 1]].tobytes(),
        )

    def open(
        self, codes: pa.BinaryArray, codebook: bytes, dim: int
    ) -> ApproximationFile:
        lows, highs = np.frombuffer(codebook, "<f8").reshape(2, -1, dim)
        return ApproximationFile(unpack_cells(codes, dim, self.bits), lows, highs)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    cell_bits: int = CELL_BITS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each query's exact top ``k`` inner products (all, if fewer) as (query_id, rank, vec_id, score).

    Both inputs need vec_id and embedding columns; other columns are ignored. Scores are bigint if both embeddings
    are integral, and double otherwise. Ranks start at 1, ties go to the smaller vec_id, and a query is never matched
    to a vector with the same ID. Rows with a null ID, a null vector, or a null or non-finite component are skipped.
    Shorter vectors are zero-padded. Inputs are not deduplicated: each occurrence of a vector is ranked, and each
    occurrence of a query gets its own results. If either input is empty, the result is empty.

    Integer scores are exact for any component values. The search fails only if a score in the result reaches the
    64-bit limits.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("A cell takes 1 to 8 bits.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    candidates = search_tiles(
        queries, vectors, k, CellQuantizer(cell_bits), score_type, rows_per_block
    )
    top_k = top_n_per_group(candidates, ["query"], [desc("score"), "vec_id"], k)
    score = col("score")
    if score_type == "bigint":
        score = when(F.abs(score) < SCORE_LIMIT, score).otherwise(
            raise_error(_SCORE_OVERFLOW_MESSAGE)
        )
    return top_k.select(
        "query_id", (col("row_no") + 1).alias("rank"), "vec_id", score.alias("score")
    )
