"""Nearest neighbour search using a block matrix join over int8-quantised vectors.

Multiplying two int8 tiles estimates every inner product, and the quantisation errors bound the error of each
estimate. Only pairs that could still be in the top k are rescored in double precision, and one heap per query
merges the results across tiles. The bounds are guaranteed to hold, so quantisation does not reduce recall.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from gondola.llm.arrays import to_binary_array, to_byte_buffer
from gondola.llm.vector_tiles import (
    ROUNDING_SLACK,
    ROWS_PER_BLOCK,
    Block,
    EncodedBlock,
    ScoredPairs,
    inner_products,
    search_tiles,
)

_MAX_INT8_CODE = 127
_ROWS_PER_BATCH = 10_000
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def _code_dtype(dim: int) -> np.dtype:
    return np.dtype(
        [
            ("scale", "<f8"),
            ("length", "<f8"),
            ("error", "<f8"),
            ("levels", "i1", (dim,)),
        ]
    )


def _quantise(matrix: np.ndarray) -> np.ndarray:
    """Quantise each vector to a scale and int8 levels, recording the norms of the approximation and the residual."""
    codes = np.empty(len(matrix), _code_dtype(matrix.shape[1]))
    codes["scale"] = scales = np.maximum(
        np.abs(matrix).max(axis=1) / _MAX_INT8_CODE, np.finfo(float).tiny
    )
    scaled = matrix / scales[:, None]
    codes["levels"] = levels = np.rint(scaled)
    codes["length"] = scales * np.linalg.norm(levels, axis=1)
    codes["error"] = (
        scales * np.linalg.norm(scaled - levels, axis=1)
        + ROUNDING_SLACK * codes["length"]
    )
    return codes


class QuantisedBlock(EncodedBlock):
    """A block of int8-quantised vectors."""

    def __init__(self, codes: np.ndarray):
        self._scales = codes["scale"].copy()
        self._spread = np.vstack([codes["error"], codes["length"] + codes["error"]])
        # BLAS has no integer matrix multiplication, but float sums are exact as long as they fit in the mantissa.
        fits_float32 = codes["levels"].shape[1] * _MAX_INT8_CODE**2 < 2**24
        self._tile = codes["levels"].astype(np.float32 if fits_float32 else np.float64)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_codes = _quantise(queries)
        products = (
            query_codes["levels"].astype(self._tile.dtype)
            @ self._tile[:, : queries.shape[1]].T
        )
        error_bounds = (
            np.column_stack([query_codes["length"], query_codes["error"]])
            @ self._spread
        )
        return products * query_codes["scale"][:, None] * self._scales, error_bounds

    def refine(
        self, queries: Block, vectors: Block, candidates: ScoredPairs, k: int
    ) -> ScoredPairs:
        """Rescore in double precision all candidate pairs that were not pruned by the bounds."""
        return candidates._replace(
            scores=inner_products(queries, vectors, *candidates[:2])
        )


class Int8Quantizer:
    """Scalar quantiser that stores one byte per component and three floats per vector, with no codebook."""

    def encode(self, matrix: np.ndarray) -> tuple[pa.BinaryArray, bytes]:
        codes = _quantise(matrix)
        return (
            to_binary_array(
                codes.view(np.uint8), np.arange(len(codes) + 1) * codes.itemsize
            ),
            b"",
        )

    def open(self, codes: pa.BinaryArray, codebook: bytes, dim: int) -> QuantisedBlock:
        return QuantisedBlock(to_byte_buffer(codes)[0].view(_code_dtype(dim)))


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rank (query, query_id, vec_id, score) rows, pre-sorted by query, keeping a heap of the top ``k`` per query."""

    def iter_ranked_rows() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *[column.to_numpy().tolist() for column in batch], strict=True
            )
        )
        for (_, query_id), candidates in groupby(rows, itemgetter(0, 1)):
            top_k = heapq.nsmallest(
                k, ((-score, vec_id) for _, _, vec_id, score in candidates)
            )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            )

    results = iter_ranked_rows()
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_RESULT_SCHEMA)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` vectors with the largest inner product per query.

    Both inputs need vec_id and embedding columns; other columns are ignored. Scores are computed in double precision
    from the original vectors. Ranks start at 1, ties are broken by the smaller vec_id, and vectors with the query's
    own id are excluded. A row is skipped if its id or vector is null, its vector is zero or empty, or any component
    is null or non-finite. Shorter vectors are zero-padded. Duplicate vector rows are ranked separately, and duplicate
    query rows each get their own results. If either input is empty, the result is empty.
    """
    queries, vectors = [
        df.filter(exists("embedding", lambda value: value != 0))
        for df in (queries, vectors)
    ]
    candidates_df = search_tiles(
        queries, vectors, k, Int8Quantizer(), "double", rows_per_block
    )
    sorted_df = candidates_df.repartition("query").sortWithinPartitions("query")
    return sorted_df.mapInArrow(
        partial(_merge_top_k, k=k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )
