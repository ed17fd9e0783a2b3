import hashlib
import math

import numpy as np
import pytest

from gondola.llm import sql
from gondola.llm.arrays import pack_cells, unpack_cells
from gondola.llm.cell_grid import CellGrid, candidate_centroid_mask
from gondola.llm.centroids import cluster_vectors, resume_clustering
from gondola.llm.queries import embedding_clusters
from gondola.llm.tables import SCHEMAS
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)

SCHEMA = "vec_id bigint, embedding array<bigint>"
CENTROID_SCHEMA = "cluster int, centroid array<bigint>"


def reference_k_means(
    rows: list[tuple], k: int, rounds: int
) -> tuple[list[list[int]], list[dict]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True))
            for centroid in centroids
        ]
        return min(distances), distances.index(min(distances))

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:k]]
    for _ in range(rounds):
        labels = [find_nearest(vector)[1] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(rows, labels, strict=True)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members, strict=True)
            ]
    assignments = [(vec_id, *find_nearest(vector)) for vec_id, vector in rows]
    return centroids, [
        {"vec_id": i, "cluster": c, "distance": d if d < 2**63 else None}
        for i, d, c in assignments
    ]


def assert_matches_reference_k_means(
    spark, valid_rows: list[tuple], invalid_rows: list[tuple], k: int, **options
) -> None:
    vectors = with_clashing_columns(table(spark, valid_rows + invalid_rows, SCHEMA))
    clustering = cluster_vectors(
        vectors.selectExpr("*", "'old' AS cluster", "1 AS cells"),
        k,
        3,
        rounds=2,
        **options,
    )
    centroids, expected = reference_k_means(valid_rows, k, rounds=2)
    members = collect_rows(clustering.members)
    assert_keeps_clashing_columns(members)
    assert collect_sorted_tuples(clustering.centroids) == list(enumerate(centroids))
    assert_same_rows(
        [
            {name: row[name] for name in ("vec_id", "cluster", "distance")}
            for row in members
        ],
        expected,
    )


def build_quantile_grid(vectors: np.ndarray, bits: int) -> CellGrid:
    return CellGrid.from_marks(
        np.quantile(vectors, np.linspace(0, 1, 2**bits + 1), axis=0, method="nearest").T
    )


@pytest.mark.parametrize("bits", [1, 5, 8])
def test_cells_are_bit_packed_and_round_trip(bits):
    cells = np.random.default_rng(1).integers(0, 2**bits, (9, 21)).astype(np.uint8)
    codes = pack_cells(cells, bits)
    assert (
        len(codes[0].as_py()) == 3 * bits
        and (unpack_cells(codes[2:], 21, bits) == cells[2:]).all()
    )


@pytest.mark.parametrize(
    ("spread", "bits", "most_fetched"),
    [(8, 6, 0.3), (1_000, 8, 0.6), (1_000, 1, 1), (0.4, 3, 0)],
)
def test_distance_bounds_keep_nearest_centroid_and_reduce_fetches(
    spread, bits, most_fetched
):
    vectors = np.floor(np.random.default_rng(2).normal(0, spread, (3_000, 32))).astype(
        np.int64
    )
    grid = build_quantile_grid(vectors, bits)
    centroids = vectors[:12]
    is_candidate = candidate_centroid_mask(
        grid.cells_of(vectors), grid.distance_tables(centroids)
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    is_nearest = distances == distances.min(axis=1, keepdims=True)
    assert is_candidate[is_nearest].all()
    assert (is_candidate.sum(axis=1) > is_nearest.sum(axis=1)).mean() <= most_fetched


@pytest.mark.parametrize("cell_bits", [2, 6])
def test_handles_ties_duplicates_and_invalid_rows(spark, cell_bits):
    valid_rows = list(
        enumerate(np.random.default_rng(3).integers(-9, 6, (300, 3)).tolist())
    )
    valid_rows += [(vec_id, [2, -7, 0]) for vec_id in range(300, 500)] + [
        valid_rows[5],
        (None, [40, 40, -40]),
    ]
    invalid_rows = [
        (600, None),
        (601, []),
        (602, [1, None, 1]),
        (603, [1, 2]),
        (604, [1, 2, 3, 4]),
    ]
    assert_matches_reference_k_means(
        spark, valid_rows, invalid_rows, 9, cell_bits=cell_bits
    )


def test_compares_components_exactly_at_int64_limits(spark):
    boundary_vectors = [
        [2**63 - 1, 0, 1],
        [2**63 - 2, 0, 0],
        [-(2**63), 1, 1],
        [2**40, 0, 0],
        [2**40, 0, 1],
        [0, 0, 0],
    ]
    assert_matches_reference_k_means(
        spark, list(enumerate(boundary_vectors * 2)), [], 3
    )


@pytest.mark.parametrize(
    "usable",
    [[], [(None, [1, 1, 1]), (1, [1, 1, 1]), (2, [0, 5, 0])]],
    ids=["none", "few"],
)
def test_fewer_vectors_than_centroids(spark, usable):
    assert_matches_reference_k_means(spark, usable, [], 5)


def test_resumed_clustering_matches_uninterrupted_run_and_stops_on_convergence(spark):
    rows = list(enumerate(np.random.default_rng(5).integers(-20, 20, (24, 3)).tolist()))
    saved, _ = reference_k_means(rows, 3, rounds=1)
    converged, expected = reference_k_means(rows, 3, rounds=50)
    clustering = resume_clustering(
        table(spark, rows, SCHEMA),
        table(spark, enumerate(saved), CENTROID_SCHEMA),
        rounds=10**6,
    )
    assert saved != converged and collect_sorted_tuples(clustering.centroids) == list(
        enumerate(converged)
    )
    assert_same_rows(collect_rows(clustering.members.drop("embedding")), expected)


def test_assigns_new_vectors_to_centroids_outside_their_range(spark):
    stored = [(0, [100, 0, 0]), (1, [-100, 0, 0]), (2, [0, 10**6, 0])]
    centroids = table(spark, reversed(stored), CENTROID_SCHEMA)
    new_vectors = table(
        spark,
        [(1, [0, 0, 0]), (2, [-1, 2, 0]), (2, [-1, 2, 0]), (3, None), (4, [1, 1])],
        SCHEMA,
    )
    members = collect_rows(
        resume_clustering(with_clashing_columns(new_vectors), centroids).members
    )
    assert_keeps_clashing_columns(members)
    assert sorted((row["cluster"], row["distance"]) for row in members) == [
        (0, 10_000),
        (1, 9_805),
        (1, 9_805),
    ]
    empty_clustering = resume_clustering(new_vectors.limit(0), centroids, rounds=2)
    assert (
        collect_sorted_tuples(empty_clustering.centroids) == stored
        and empty_clustering.members.isEmpty()
    )


@pytest.mark.parametrize(
    "stored", [[], [(1, [1])], [(0, [1]), (1, [1, 2])], [(0, [None])]]
)
def test_rejects_invalid_centroids(spark, stored):
    with pytest.raises(ValueError, match="(?i)centroid"):
        resume_clustering(
            table(spark, [], SCHEMA), table(spark, stored, CENTROID_SCHEMA)
        )


def test_rejects_non_integer_vectors(spark):
    with pytest.raises(TypeError, match="integers"):
        cluster_vectors(table(spark, [], SCHEMAS["embeddings"]), 2, 3)


def test_sample_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_rows(embedding_clusters(spark, sample_dir)),
        run_sql(sample_dir, sql.EMBEDDING_CLUSTERS_SQL),
    )


@pytest.mark.parametrize("usable", [0, 40])
def test_report_excludes_invalid_vectors(spark, tmp_path, usable):
    vectors = np.random.default_rng(4).normal(size=(usable, 64)).tolist()
    vectors += [
        None,
        [0.5] * 63,
        [0.5] * 65,
        *[
            [0.5] * 63 + [invalid_value]
            for invalid_value in (None, math.nan, -math.inf)
        ],
    ]
    table(spark, enumerate(vectors), SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report = collect_rows(embedding_clusters(spark, str(tmp_path)))
    assert len(report) == usable
    assert_same_rows(report, run_sql(str(tmp_path), sql.EMBEDDING_CLUSTERS_SQL))
