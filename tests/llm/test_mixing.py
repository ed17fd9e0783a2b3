import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from gondola.llm.frames import hash_fraction
from gondola.llm.mixing import mix_sources, named_weights, plan_mix
from gondola.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support.rows import collect_rows, read_table_rows, collect_sorted_tuples

SCHEMA = "doc_id bigint, source string, text string"
EDGE_CASE_ROWS = [
    *[(doc_id, "hot", "w " * (doc_id % 7 + 1)) for doc_id in range(300)],
    *[(300, "é", "the same row")] * 5,
    (301, None, "no\u00a0source\x0bat all"),
    (302, "B", None),
    (303, "B", ""),
    (304, "😀", "long " * 100_000),
    (305, "\uffff", "a b"),
    (None, "", "no id"),
]


def reference_source_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_plan_matches_targets(plan: list[dict], docs: list[tuple]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row["source"]].append(row)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, _, text in docs
    )
    for source, target in reference_source_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            abs(row["copies"] - target / max(sizes[source], 1)) < 1 for row in rows
        )
        assert abs(sum(row["size"] * row["copies"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def test_sample_corpus_mix_meets_source_targets(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["source"], doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    ]
    plan = collect_rows(source_mix(spark, sample_dir))
    assert_plan_matches_targets(plan, docs)
    assert all(row["taken"] == row["size"] * row["copies"] for row in plan)


def test_mix_matches_plan_on_edge_cases_regardless_of_partitioning(spark):
    plan = collect_rows(plan_mix(table(spark, EDGE_CASE_ROWS, SCHEMA), **MIX_CONFIG))
    assert_plan_matches_targets(plan, EDGE_CASE_ROWS)
    repartitioned_df = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS[::-1], SCHEMA).repartition(3)
    )
    mixed = collect_rows(mix_sources(repartitioned_df, **MIX_CONFIG))
    assert_keeps_clashing_columns(mixed)
    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in mixed) == planned_counts


@pytest.mark.parametrize("seed", [0, 7])
def test_copy_counts_match_reference_systematic_sampler(spark, seed):
    docs = EDGE_CASE_ROWS + [
        (400 + i, "abc"[i % 3], "w " * (i * 37 % 900)) for i in range(300)
    ]
    plan_df = plan_mix(table(spark, docs, SCHEMA), **MIX_CONFIG, seed=seed)
    # The reference sampler reuses only the random values from Spark: each row's hash and each source's offset.
    rows = collect_rows(
        plan_df.withColumn("offset", hash_fraction(lit(seed), "source"))
    )
    sizes = Counter()
    running_totals = {}
    expected = []
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    targets = reference_source_targets(sizes)
    for row in sorted(rows, key=lambda row: (row["size"], row["row_key"]["hash"])):
        source = row["source"]
        start = running_totals.get(source, Fraction(row["offset"]))
        running_totals[source] = start + Fraction(targets[source]) / max(
            sizes[source], 1
        )
        expected.append(
            (row["doc_id"], math.floor(running_totals[source]) - math.floor(start))
        )
    assert Counter((row["doc_id"], row["copies"]) for row in rows) == Counter(expected)
    assert len({(row["source"], row["copies"]) for row in rows}) > len(sizes)


def test_duplicate_rows_are_upsampled_at_fractional_rate(spark):
    docs_df = table(spark, [(1, "a", "the same row")] * 10, SCHEMA)
    assert (
        collect_sorted_tuples(mix_sources(docs_df, **MIX_CONFIG))
        == [(1, "a", "the same row")] * 15
    )


def test_sources_without_weight_are_excluded_and_others_capped_at_max_epochs(spark):
    docs_df = table(
        spark, [(1, "a", "x"), (2, "b", "x y z w v"), (3, None, "x y z")], SCHEMA
    )
    plan_df = plan_mix(docs_df, named_weights({"a": 1}), max_epochs=3)
    assert collect_sorted_tuples(plan_df, "doc_id", "target", "copies") == [
        (1, 3, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_mix_sources_handles_empty_input(spark):
    assert mix_sources(table(spark, [], SCHEMA), **MIX_CONFIG).isEmpty()
