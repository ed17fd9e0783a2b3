import math

import numpy as np
import pytest

from gondola.llm import sql, vector_tiles
from gondola.llm.exact_search import CellQuantizer, top_inner_products
from gondola.llm.neighbours import Int8Quantizer, nearest_neighbours
from gondola.llm.queries import embedding_neighbours, exact_top_k
from gondola.llm.vector_tiles import (
    COMPONENTS_PER_BLOCK,
    ROWS_PER_BLOCK,
    Block,
    block_count,
    assign_blocks,
    search_tiles,
)
from tests.llm.corpora import table, with_clashing_columns
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = list(
        enumerate(
            (rng.normal(size=(200, 6)) * rng.choice([0.01, 1, 300], (200, 1))).tolist()
        )
    )
    rows += [(200 + i, [900.0] * 6) for i in range(60)] + [
        rows[10],
        rows[11],
        (None, [9e9] * 6),
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan] * 6,
        [-math.inf] * 6,
        [5_000.0],
        [1.0] * 9,
    ]
    return rows + [(300 + 10 * i, vector) for i, vector in enumerate(edge_cases)]


def brute_force_knn(rows: list[tuple], k: int) -> list[dict]:
    neighbours = []
    for query_id, query in (row for row in rows if row[0] % 10 == 0):
        candidates = [row for row in rows if row[0] != query_id]
        scores = [
            (-sum(map(float.__mul__, query, vector), 0.0), vec_id)
            for vec_id, vector in candidates
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            neighbours.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            )
    return neighbours


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (exact_top_k, sql.EXACT_TOP_K_SQL),
        (embedding_neighbours, sql.EMBEDDING_NEIGHBOURS_SQL),
    ],
    ids=["exact", "quantised"],
)
def test_sample_searches_have_full_recall(spark, sample_dir, query, statement):
    assert_same_rows(
        collect_rows(query(spark, sample_dir)), run_sql(sample_dir, statement)
    )


@pytest.mark.parametrize(
    ("search", "takes_zero"), [(top_inner_products, True), (nearest_neighbours, False)]
)
def test_edge_case_vectors_across_many_tiles_match_brute_force(
    spark, search, takes_zero
):
    rows = edge_case_vectors()
    vectors_df = with_clashing_columns(table(spark, rows, SCHEMA))
    finite_rows = [
        (i, v)
        for i, v in rows
        if None not in (i, v) and None not in v and all(map(math.isfinite, v))
    ]
    expected = brute_force_knn(
        [
            (vec_id, vector)
            for vec_id, vector in finite_rows
            if takes_zero or any(vector)
        ],
        7,
    )
    assert_same_rows(
        collect_rows(
            search(
                vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, rows_per_block=20
            )
        ),
        expected,
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_handles_fewer_than_k_candidates_and_empty_inputs(spark, search):
    vectors_df = table(spark, [(1, [2.0]), (2, [-3.0])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert collect_sorted_tuples(
        search(vectors_df, vectors_df, 5, rows_per_block=1)
    ) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert (
        collect_rows(search(vectors_df, empty_df, 5))
        == collect_rows(search(empty_df, vectors_df, 5))
        == []
    )


@pytest.mark.parametrize("width", [1, 64, 4_096, 10**8])
def test_block_size_respects_row_and_component_limits(width):
    rows_per_block = 10**7 / block_count(10**7, width, ROWS_PER_BLOCK)
    assert 1 <= rows_per_block <= ROWS_PER_BLOCK
    assert rows_per_block * width <= max(COMPONENTS_PER_BLOCK, width)


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_high_dimensional_vectors_in_small_blocks_match_brute_force(
    spark, monkeypatch, search
):
    monkeypatch.setattr(vector_tiles, "COMPONENTS_PER_BLOCK", 2_000)
    rows = list(enumerate(np.random.default_rng(5).normal(size=(60, 500)).tolist()))
    vectors_df = table(spark, rows, SCHEMA)
    assert_same_rows(
        collect_rows(search(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7)),
        brute_force_knn(rows, 7),
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])]
    vectors_df = table(spark, rows, "vec_id bigint, embedding array<bigint>")
    assert collect_sorted_tuples(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 1)
    ) == [(0, 1, 2, 2**60 + 2)]


def test_int64_overflow_raises_only_for_top_k_scores(spark):
    large = 64 * 10**8
    rows = [
        (0, [large, large]),
        (1, [150, 3]),
        (2, [large, 1 - large]),
        (3, [-large, -large]),
    ]
    vectors_df = table(spark, rows, "vec_id bigint, embedding array<bigint>")
    query_df = vectors_df.filter("vec_id = 0")
    assert collect_sorted_tuples(
        top_inner_products(query_df, vectors_df, 2), "vec_id", "score"
    ) == [(1, 153 * large), (2, large)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_inner_products(query_df, vectors_df, 3).collect()


@pytest.mark.parametrize("coding", [CellQuantizer(), Int8Quantizer()])
def test_quantisation_compresses_vectors_and_prunes_most_exact_products(coding):
    matrix = np.random.default_rng(4).normal(size=(5_000, 32))
    queries = Block(np.arange(50), matrix[:50])
    vectors = Block(np.arange(5_000), matrix)
    codes, codebook = coding.encode(matrix)
    quantised = coding.open(codes, codebook, 32)
    refined = quantised.refine(
        queries,
        vectors,
        quantised.contenders(queries, vectors.ids, np.full(50, -np.inf), 10)[0],
        10,
    )
    assert 50 * 10 <= len(refined.scores) < 0.02 * 50 * 5_000
    assert codes.nbytes + len(codebook) < matrix.nbytes / 4


@pytest.mark.parametrize(
    ("coding", "blocks"),
    [(CellQuantizer(), 60), (Int8Quantizer(), 60), (Int8Quantizer(), 2)],
)
def test_candidate_count_does_not_grow_with_blocks_or_duplicates(spark, coding, blocks):
    distinct_vectors = np.random.default_rng(6).normal(size=(3_000, 16)).tolist()
    vectors_df = table(
        spark, enumerate(distinct_vectors + distinct_vectors[:1] * 1_500), SCHEMA
    )
    candidates_df = search_tiles(
        vectors_df.filter("vec_id % 100 = 0"),
        vectors_df,
        10,
        coding,
        "double",
        3_000 // blocks,
    )
    assert 45 * 10 <= candidates_df.count() < 45 * 17


def test_oversized_vector_is_assigned_its_own_block(spark):
    rows = [
        (0, [0.5] * 500_000),
        *enumerate(np.random.default_rng(7).normal(size=(400, 8)).tolist(), 1),
    ]
    vectors_df = table(spark, rows, SCHEMA)
    assert assign_blocks(vectors_df, ROWS_PER_BLOCK)[1] == 2
    assert_same_rows(
        collect_rows(
            nearest_neighbours(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 3)
        ),
        brute_force_knn(rows, 3),
    )
