"""Test the distributed algorithms against brute force, with limits low enough to split the work across tasks."""

import json
import math
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, parse_json, struct, to_json, when

from gondola.operators.fixed_effects import estimate_seller_effects
from gondola.operators.graphs import connected_components, page_rank
from gondola.operators.nearest import find_nearest_texts
from gondola.operators.ranking import (
    number_rows,
    quantile,
    with_running_totals,
    wide_quantile,
)
from gondola.operators.records import count_fields, infer_table
from gondola.operators.similarity import find_similar_sets
from tests.support import brute_force
from tests.support.rows import collect_rows, collect_sorted_tuples
from tests.support.tables import create_df


def test_row_numbers_are_consecutive_in_skewed_group_with_duplicates(spark):
    values = {"hot": [5] * 900 + list(range(300)), "cold": [2, 1]}
    df = create_df(
        spark,
        "shop string, value int",
        [(shop, value) for shop in values for value in values[shop]],
    )
    numbered_df = number_rows(df.repartition(8), ["shop"], ["value"], "place")
    expected = [
        (shop, index, value)
        for shop in sorted(values)
        for index, value in enumerate(sorted(values[shop]))
    ]
    assert collect_sorted_tuples(numbered_df, "shop", "place", "value") == expected


@pytest.mark.parametrize(("combine", "plain"), [(F.sum, int.__add__), (F.max, max)])
def test_running_totals_accumulate_across_range_partitions(spark, combine, plain):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers_df = session.range(500).withColumn(
        "group", when(col("id") % 5 == 0, "fives")
    )
    totals_df = with_running_totals(
        numbers_df, ["group"], ["id"], combine, total=expr("id % 170")
    )
    totals = dict(collect_sorted_tuples(totals_df, "id", "total"))
    for group in (range(0, 500, 5), [number for number in range(500) if number % 5]):
        assert [totals[number] for number in group] == list(
            accumulate((number % 170 for number in group), plain)
        )


@pytest.mark.parametrize("operator", [quantile, wide_quantile])
@pytest.mark.parametrize("percent", [50, 95])
def test_quantiles_are_exact(spark, operator, percent):
    rng = Random(1)
    keys = [None, *range(15)]
    groups = {
        key: [rng.randint(-(10**n), 10**n) for _ in range(n * n)]
        for n, key in enumerate(keys, 1)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = operator(
        create_df(spark, "key int, value long", rows),
        ["key"],
        "value",
        percent,
        "found",
    )
    expected = {
        key: sorted(values)[math.ceil(len(values) * percent / 100) - 1]
        for key, values in groups.items()
    }
    assert dict(collect_sorted_tuples(result_df)) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_similar_sets_finds_all_pairs_across_set_sizes(spark, threshold):
    rng, sets = Random(2), set()
    for size in [*range(1, 13), 22, 26, 30, 58, 66, 245, 280]:
        base = rng.sample(range(size + 30), size)
        for _ in range(24):
            subset = rng.sample(base, size - rng.randint(0, size // 4))
            sets.add(
                frozenset(
                    [*subset, *rng.sample(range(900), rng.randint(0, 1 + size // 8))]
                )
            )
    indexed_sets = list(enumerate(sets))
    owners = [rng.choice([None, None, "a", "b", "c"]) for _ in sets]
    rows = [
        (set_id, owners[set_id], list(map(str, tokens)))
        for set_id, tokens in indexed_sets
    ]
    sets_df = create_df(spark, "set_id int, owner string, tokens array<string>", rows)
    expected = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(indexed_sets, 2)
        if len(left & right) >= threshold * len(left | right)
        and (owners[a] is None or owners[a] != owners[b])
    ]
    actual = sorted(
        (min(a, b), max(a, b), score)
        for a, b, score in collect_sorted_tuples(find_similar_sets(sets_df, threshold))
    )
    assert len(expected) > 200
    assert actual == expected


def count_near_best_matches(spark, queries: list[str], names: list[str]) -> int:
    """Count the queries matched within 0.05 of their best possible similarity, asserting that every query has a match."""

    def trigrams(text: str) -> set[str]:
        return {text[start : start + 3] for start in range(len(text) - 2)}

    dfs = [
        create_df(spark, "form string", [(text,) for text in texts])
        for texts in ([*queries, "ab"], names)
    ]
    actual = dict(
        collect_sorted_tuples(find_nearest_texts(*dfs, 0.7), "form", "similarity")
    )
    candidates = list(map(trigrams, names))
    best_scores = [
        max(
            len(query & name) / len(query | name) for name in candidates if query & name
        )
        for query in map(trigrams, queries)
    ]
    assert actual.keys() == set(queries)
    return sum(
        actual[query] >= score - 0.05
        for query, score in zip(queries, best_scores, strict=True)
    )


def test_nearest_texts_finds_best_match_among_near_duplicates(spark):
    texts = [
        f"yerbamatesuaveconmenta500g{number}"
        for number in Random(6).sample(range(10**5), 1500)
    ]
    assert count_near_best_matches(spark, texts[:100], texts[100:]) >= 95


def test_nearest_texts_does_not_stop_early_on_suboptimal_matches(spark):
    rng = Random(7)
    titles = ["".join(rng.choices(ascii_lowercase, k=52)) for _ in range(100)]
    # Distractors have a five-character prefix (similarity 0.91) and sort first; a one-character prefix scores 0.98.
    distractors = {
        "0" + "".join(rng.choices(ascii_lowercase, k=4)) + title
        for title in titles
        for _ in range(40)
    }
    assert (
        count_near_best_matches(
            spark, titles, [*distractors, *(f"z{title}" for title in titles)]
        )
        == 100
    )


@pytest.mark.parametrize("edges_per_task", [3, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, edges_per_task
):
    chain = Random(3).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(500, 600)],
        (2000, 2000),
        (301, 300),
        (300, 301),
    ]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), edges_per_task
    )
    expected = {
        **dict.fromkeys(range(1, 150), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
        301: 300,
    }
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


def test_page_rank_converges_with_dangling_nodes_and_cycles(spark):
    rng = Random(4)
    graphs = {
        "split": {
            (a, b) for a in range(12) for b in rng.sample(range(40), 4) if a != b
        },
        "whole": {(0, 1), (1, 0), (2, 0)},
    }
    node_ids = {"split": list(range(40)), "whole": list(range(4))}
    nodes_df = create_df(
        spark,
        "graph string, node int",
        [(graph, node) for graph in graphs for node in node_ids[graph]],
    )
    links_df = create_df(
        spark,
        "graph string, node int, target int",
        [(g, *link) for g in graphs for link in graphs[g]],
    )
    ranks = collect_rows(page_rank(nodes_df, links_df))
    expected = {
        (graph, node): score
        for graph in graphs
        for node, score in brute_force.page_rank(node_ids[graph], graphs[graph]).items()
    }
    assert {
        (row["graph"], row["node"]): row["score"] for row in ranks
    } == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("rows_per_task", [6, 1_000])
def test_page_rank_uses_iterative_joins_only_for_graphs_over_task_limit(
    spark, monkeypatch, rows_per_task
):
    if rows_per_task == 1_000:
        monkeypatch.delattr("gondola.operators.graphs._scores_by_joins")
    rng = Random(4)
    graphs = {
        "open": (
            range(40),
            {(a, b) for a in range(12) for b in rng.sample(range(40), 4) if a != b},
        ),
        "cycle": (range(4), {(0, 1), (1, 0), (2, 0)}),
        "chain": (range(3), {(0, 1), (1, 2)}),
        None: (range(2), set()),
    }
    nodes_df = create_df(
        spark,
        "graph string, node int",
        [(g, node) for g in graphs for node in graphs[g][0]],
    )
    links_df = create_df(
        spark,
        "graph string, node int, target int",
        [(g, *link) for g in graphs for link in graphs[g][1]],
    )
    ranks = collect_rows(page_rank(nodes_df, links_df, rows_per_task=rows_per_task))
    expected = {
        (graph, node): score
        for graph, (node_ids, edges) in graphs.items()
        for node, score in brute_force.page_rank(list(node_ids), edges).items()
    }
    assert len(ranks) == len(expected)
    assert {
        (row["graph"], row["node"]): row["score"] for row in ranks
    } == pytest.approx(expected, rel=1e-8)


def test_seller_effects_have_zero_mean_per_connected_component(spark):
    rng = Random(5)
    offers = {
        1: ["ab", "abc", "cd", "xy", "xy", "z"],
        2: ["ax"],
        3: list(pairwise(map(str, range(600)))),
    }
    observations = {
        period: [
            (seller, item, rng.random())
            for item, sellers in enumerate(items)
            for seller in sellers
        ]
        for period, items in offers.items()
    }
    rows = [
        (period, *observation)
        for period in observations
        for observation in observations[period]
    ]
    effects_df = estimate_seller_effects(
        create_df(spark, "period int, seller string, item int, value double", rows)
    )
    assert collect_sorted_tuples(effects_df) == [
        (period, seller, item_count, pytest.approx(effect, abs=1e-9))
        for period in observations
        for seller, (item_count, effect) in brute_force.seller_effects(
            observations[period]
        ).items()
    ]


def test_infer_table_preserves_all_keys(spark):
    records = [
        '{"price": 1.5, "Price": "a", "pos": [1]}',
        '{"price": 2, "Price": 3, "pos": null, "rare": true}',
        "7",
    ]
    items_df = create_df(
        spark, "pos int, json string", list(enumerate(records))
    ).withColumn("item", parse_json("json"))
    inferred_df = infer_table(items_df, count_fields(items_df, []), ["pos"])
    assert dict(inferred_df.dtypes)["price_"] == "double"
    assert collect_sorted_tuples(inferred_df.select(to_json(struct("*")))) == [
        ('{"pos":0,"Price":"a","pos_":[1],"price_":1.5}',),
        ('{"pos":1,"Price":3,"price_":2.0,"rare":true}',),
    ]


def test_infer_table_preserves_wide_record_keys_and_integer_precision(spark):
    large_int = 2**53 + 1
    wide_record = {
        **{f"key{number}": "x" for number in range(1002)},
        "id": large_int,
        "mixed": large_int,
        "huge": 2**70 + 1,
    }
    records = [
        (json.dumps(record),)
        for record in (wide_record, {"id": -(2**63), "mixed": 0.5})
    ]
    items_df = create_df(spark, "json string", records).withColumn(
        "item", parse_json("json")
    )
    inferred_df = infer_table(items_df, count_fields(items_df, []), [])
    assert (
        len(inferred_df.columns) == 1005 and dict(inferred_df.dtypes)["id"] == "bigint"
    )
    numbers_df = inferred_df.selectExpr("id", "to_json(mixed)", "to_json(huge)")
    assert collect_sorted_tuples(numbers_df) == [
        (-(2**63), "0.5", None),
        (large_int, str(large_int), str(2**70 + 1)),
    ]
