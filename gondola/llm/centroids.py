"""Exact k-means over integer vectors, using a vector-approximation file (VA-file) for cluster assignment.

Cell codes are computed once and stored with their vectors, so fetching a vector needs no shuffle. Each iteration
first prunes centroids using only the codes and the lookup tables. A full vector is fetched only if several
candidates remain, and exact distances are computed only for those candidates. Centroid updates use map-side
partial aggregation before the shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    forall,
    lit,
    percentile_approx,
    posexplode,
    sha2,
    size,
    when,
)
from pyspark.sql.types import IntegralType

from gondola.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    lengths_to_offsets,
    pack_cells,
    row_slices,
    unpack_cells,
)
from gondola.llm.cell_grid import CellGrid, candidate_centroid_mask, squared_distances
from gondola.llm.frames import pack_row, unpack_row
from gondola.workspace import stage

CELL_BITS = 6
# Every task holds the lookup tables in memory. Their size depends only on the parameters, not on the data.
MAX_TABLE_ENTRIES = 2**25

_CENTROID_SCHEMA = "cluster int, centroid array<bigint>"


class ClusteringResult(NamedTuple):
    """K-means output: ``centroids`` (cluster, centroid) and ``members`` (valid rows with cluster and distance)."""

    centroids: DataFrame
    members: DataFrame


def _fit_cell_grid(packed_df: DataFrame, cell_bits: int) -> tuple[CellGrid, int]:
    """Fit approximately equal-frequency cells for each dimension. Returns the grid and the number of vectors."""
    probabilities = lit(np.linspace(0, 1, 2**cell_bits + 1).tolist())
    agg_exprs = [
        percentile_approx("value", probabilities, 2**cell_bits * 8),
        F.min("value"),
        F.max("value"),
        F.count("*"),
    ]
    components_df = packed_df.select(
        posexplode("row.embedding").alias("dimension", "value")
    )
    dimension_stats = sorted(
        components_df.groupBy("dimension").agg(*agg_exprs).collect()
    )
    _, edges, min_values, max_values, counts = map(
        np.array, zip(*dimension_stats, strict=True)
    )
    # Quantiles are computed as doubles, so rounding can push them outside the true min/max range.
    edges = np.column_stack(
        [
            min_values,
            np.clip(edges[:, 1:-1], min_values[:, None], max_values[:, None]),
            max_values,
        ]
    )
    return CellGrid.from_marks(edges), int(counts[0])


def _build_approximation_file(
    packed_df: DataFrame, grid: CellGrid, cell_bits: int
) -> DataFrame:
    @arrow_udf("binary")
    def quantize_udf(vectors: pa.Array) -> pa.Array:
        return pack_cells(
            grid.cells_of(to_padded_matrix(vectors, len(grid.lows))), cell_bits
        )

    return stage(packed_df.withColumn("cells", quantize_udf("row.embedding")))


def _assign_clusters(
    quantized_df: DataFrame,
    grid: CellGrid,
    cell_bits: int,
    centroids: np.ndarray,
    measure_all: bool,
) -> DataFrame:
    """Assign each row a ``cluster``. ``distance`` is null for rows with a single candidate unless ``measure_all``."""
    dimensions = centroids.shape[1]

    @arrow_udf("array<int>")
    def find_candidates_udf(codes: pa.Array) -> pa.Array:
        tables = grid.distance_tables(centroids)
        chunks = []
        for rows in row_slices(len(codes), 2 * len(centroids)):
            is_candidate = candidate_centroid_mask(
                unpack_cells(codes[rows], dimensions, cell_bits), tables
            )
            chunks.append(
                to_list_array(
                    np.nonzero(is_candidate)[1].astype(np.int32),
                    lengths_to_offsets(is_candidate.sum(axis=1)),
                )
            )
        return pa.concat_arrays(chunks)

    @arrow_udf("struct<cluster: int, distance: bigint>")
    def find_nearest_udf(candidates: pa.Array, vectors: pa.Array) -> pa.Array:
        has_vector = vectors.is_valid()
        candidates = candidates.filter(has_vector)
        matrix = to_padded_matrix(vectors.drop_null(), dimensions)
        row_indices = pc.list_parent_indices(candidates).to_numpy()
        clusters = candidates.flatten().to_numpy()
        batches = row_slices(len(row_indices), dimensions)
        distances = np.concatenate(
            [
                squared_distances(
                    matrix[row_indices[batch]], centroids[clusters[batch]]
                )
                for batch in batches
            ]
        )
        sort_order = np.argsort(distances, kind="stable")
        nearest = sort_order[np.unique(row_indices[sort_order], return_index=True)[1]]
        min_distances = pa.array(
            [
                distance if distance < 2**63 else None
                for distance in distances[nearest].tolist()
            ],
            pa.int64(),
        )
        result_indices = pc.if_else(
            has_vector,
            pc.subtract(pc.cumulative_sum(has_vector.cast(pa.int64())), 1),
            None,
        )
        return pa.StructArray.from_arrays(
            [clusters[nearest], min_distances], ["cluster", "distance"]
        ).take(result_indices)

    embedding_if_needed = when(
        lit(measure_all) | (size("rivals") > 1), col("row.embedding")
    )
    nearest_df = quantized_df.withColumn(
        "rivals", find_candidates_udf("cells")
    ).withColumn("nearest", find_nearest_udf("rivals", embedding_if_needed))
    return nearest_df.selectExpr(
        "row", "coalesce(nearest.cluster, rivals[0]) AS cluster", "nearest.distance"
    )


def _update_centroids(
    centroids: np.ndarray, assigned_df: DataFrame, sum_type: str
) -> np.ndarray:
    """Recompute each centroid as the mean of its vectors, rounded down. Empty clusters keep their centroid."""
    components_df = assigned_df.select(
        "cluster", posexplode("row.embedding").alias("dimension", "value")
    )
    sums_df = components_df.groupBy("cluster", "dimension").agg(
        F.sum(col("value").cast(sum_type)), F.count("*")
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, count in sums_df.collect():
        new_centroids[cluster, dimension] = int(total) // count
    return new_centroids


def _is_complete_vector(vector_col: str, dimensions: int) -> Column:
    return (size(vector_col) == dimensions) & forall(
        vector_col, lambda value: value.isNotNull()
    )


def _prepare_vectors(
    vectors_df: DataFrame, k: int, dimensions: int, cell_bits: int
) -> DataFrame:
    """Validate the inputs and pack the rows with complete vectors. Also ensures ``k`` centroids are safe to collect."""
    if not isinstance(
        vectors_df.schema["embedding"].dataType.elementType, IntegralType
    ):
        raise TypeError("Embeddings must hold integers; scale and round them first.")
    if (
        min(k, dimensions) < 1
        or not 1 <= cell_bits <= 8
        or 2 * k * dimensions * 2**cell_bits > MAX_TABLE_ENTRIES
    ):
        raise ValueError(
            "It takes a centroid, a dimension and 1 to 8 bits, and tables within MAX_TABLE_ENTRIES."
        )
    return pack_row(vectors_df.filter(_is_complete_vector("embedding", dimensions)))


def _run_kmeans(
    packed_df: DataFrame, centroids: np.ndarray, rounds: int, cell_bits: int
) -> ClusteringResult:
    """Run up to ``rounds`` iterations. Stops early once the centroids converge, as they cannot change after that."""
    members_df = packed_df.selectExpr(
        "row", "int(NULL) AS cluster", "bigint(NULL) AS distance"
    )
    if not packed_df.isEmpty():
        grid, num_vectors = _fit_cell_grid(packed_df, cell_bits)
        quantized_df = _build_approximation_file(packed_df, grid, cell_bits)
        sum_type = (
            "bigint"
            if num_vectors * max(-int(grid.lows.min()), int(grid.highs.max())) < 2**63
            else "decimal(38, 0)"
        )
        for _ in range(rounds):
            new_centroids = _update_centroids(
                centroids,
                _assign_clusters(
                    quantized_df, grid, cell_bits, centroids, measure_all=False
                ),
                sum_type,
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        members_df = _assign_clusters(
            quantized_df, grid, cell_bits, centroids, measure_all=True
        )
    centroids_df = packed_df.sparkSession.createDataFrame(
        list(enumerate(centroids.tolist())), _CENTROID_SCHEMA
    )
    return ClusteringResult(centroids_df, unpack_row(members_df, "cluster", "distance"))


def cluster_vectors(
    vectors_df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 10,
    seed: int = 1,
    cell_bits: int = CELL_BITS,
) -> ClusteringResult:
    """Run k-means on (vec_id, integer embedding) rows using squared Euclidean distance.

    Centroids 0, 1, ... are initialized from the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, so
    fewer than ``k`` vectors give fewer centroids. Each of the ``rounds`` iterations assigns every vector to its
    nearest centroid (ties go to the lowest cluster id) and updates each centroid to the mean of its vectors, rounded
    down. Empty clusters keep their centroid. A final assignment produces the members. All arithmetic is exact, and
    a distance that overflows 64 bits is returned as null.

    Rows are dropped unless their vector has exactly ``dimensions`` components, all non-null. Duplicate rows are
    counted separately, and rows with a null id are chosen last for initialization. Other columns are preserved;
    existing ``cluster`` and ``distance`` columns are overwritten. Empty input gives no centroids and no members.
    """
    packed_df = _prepare_vectors(vectors_df, k, dimensions, cell_bits)
    sample_key = sha2(concat(lit(f"{seed}:"), col("row.vec_id").cast("string")), 256)
    initial_rows = (
        packed_df.orderBy(sample_key.asc_nulls_last(), "row.embedding")
        .limit(k)
        .select("row.embedding")
        .collect()
    )
    return _run_kmeans(
        packed_df,
        np.array([row.embedding for row in initial_rows], np.int64),
        rounds,
        cell_bits,
    )


def resume_clustering(
    vectors_df: DataFrame,
    centroids_df: DataFrame,
    rounds: int = 0,
    cell_bits: int = CELL_BITS,
) -> ClusteringResult:
    """Resume k-means from saved centroids. With ``rounds=0``, vectors are only assigned to the existing centroids.

    Use this to assign new vectors or to checkpoint a long run between iterations: resuming gives the same result as
    an uninterrupted run. Input rows are handled as in ``cluster_vectors``, and empty input leaves the centroids
    unchanged. Raises ValueError unless the centroids are numbered 0, 1, ..., have equal length and contain no nulls.
    """
    k, dimensions = centroids_df.agg(F.count("*"), F.max(size("centroid"))).first()
    packed_df = _prepare_vectors(vectors_df, k, dimensions or 0, cell_bits)
    centroid_rows = (
        centroids_df.filter(_is_complete_vector("centroid", dimensions))
        .select("cluster", "centroid")
        .sort("cluster")
        .collect()
    )
    if [row.cluster for row in centroid_rows] != list(range(k)):
        raise ValueError(
            "Centroids must be numbered 0, 1, ..., equally long and free of nulls."
        )
    return _run_kmeans(
        packed_df,
        np.array([row.centroid for row in centroid_rows], np.int64),
        rounds,
        cell_bits,
    )
