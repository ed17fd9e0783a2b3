import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gondola.llm import jaccard_join, visits
from gondola.llm.divide_skip import InvertedIndex, Tile
from gondola.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from gondola.llm.queries import near_duplicate_groups
from gondola.llm.set_sketches import SetSketches, parity_bitmaps
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    brute_force_components,
    apply_random_edits,
    random_text,
    word_shingles,
    table,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows, collect_rows, read_table_rows


def expected_groups(rows: list[tuple], n: int, similarity: str) -> list[dict]:
    groups = brute_force_components([text for _, text in rows], n, similarity)
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(word_shingles(text, n)),
            "component_id": component_id,
        }
        for (doc_id, text), component_id in zip(rows, component_ids, strict=True)
    ]


def build_sketches(sets: list[set[int]], threshold: Fraction) -> SetSketches:
    token_counts = Counter(token for tokens in sets for token in tokens)
    sizes = np.array([len(tokens) for tokens in sets])
    shared_tokens = pa.array(
        [[token for token in tokens if token_counts[token] > 1] for tokens in sets]
    )
    bitmaps = parity_bitmaps(shared_tokens, sizes * float(1 - threshold))
    return SetSketches(
        sizes, sizes - shared_tokens.value_lengths().to_numpy(), bitmaps, threshold
    )


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap():
    rng = np.random.default_rng(9)
    sets = [np.unique(rng.zipf(1.3, 40) % 60) for _ in range(300)]
    index = InvertedIndex(
        np.concatenate(sets), np.array([len(tokens) for tokens in sets])
    )
    for query in sets[:40]:
        min_overlaps, is_candidate = (
            rng.integers(1, 18) + rng.integers(0, 3, 300),
            rng.random(300) < 0.8,
        )
        overlaps = np.array([len(np.intersect1d(query, tokens)) for tokens in sets])
        expected = [
            (set_id, overlaps[set_id])
            for set_id in np.flatnonzero(is_candidate & (overlaps >= min_overlaps))
        ]
        assert list(index.search(query, min_overlaps, is_candidate)) == expected


def test_near_duplicate_group_yields_only_spanning_tree_links():
    tokens = np.concatenate([np.append(np.arange(50), 50 + i) for i in range(500)])
    sketches = build_sketches(
        [set(row) for row in tokens.reshape(500, 51).tolist()], Fraction(9, 10)
    )
    assert (
        len(list(Tile(tokens, sketches, np.arange(500), 0).spanning_links(500))) == 499
    )


@pytest.mark.parametrize("similarity", ["0.3", "0.8", "1"])
def test_mixed_width_sketches_have_no_false_negatives_and_few_false_positives(
    similarity,
):
    rng = random.Random(19)
    threshold = Fraction(similarity)
    tokens = [rng.getrandbits(64) - 2**63 for _ in range(600)]
    sizes = [rng.randint(4, 200) for _ in range(300)]
    sets = [
        set(
            rng.sample(tokens[:size], size - size // 9)
            + rng.sample(tokens[200:], size % 3)
        )
        for size in sizes
    ]
    sets += sets[:20]
    batches = build_sketches(sets, threshold).close_pairs(
        np.arange(200), np.arange(200, 320)
    )
    candidates = {
        pair
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    }
    pairs = [
        (left, right, len(sets[left] & sets[right]))
        for left in range(200)
        for right in range(200, 320)
    ]
    links = {
        (left, right)
        for left, right, overlap in pairs
        if overlap >= threshold * len(sets[left] | sets[right])
    }
    assert links and links <= candidates and len(candidates - links) < 0.05 * len(pairs)


@pytest.mark.parametrize("vocabulary", [10**9, 3], ids=["own words", "common words"])
def test_documents_just_below_threshold_cause_little_shuffle_replication(
    spark, monkeypatch, vocabulary
):
    def spy_plan_visits(*args):
        visit_plans.append(visits.plan_visits(*args))
        return visit_plans[0]

    def make_variant() -> str:
        replacements = {
            i: f"other{rng.randrange(vocabulary)}"
            for i in rng.sample(range(len(template)), 8)
        }
        return " ".join(replacements.get(i, word) for i, word in enumerate(template))

    monkeypatch.setattr(visits, "WORDS_PER_LANE", 10_000)
    monkeypatch.setattr(jaccard_join, "plan_visits", spy_plan_visits)
    rng = random.Random(20)
    template = [f"word{i}" for i in range(300)]
    visit_plans = []
    rows = [(doc_id, make_variant()) for doc_id in range(700)]
    groups_df = find_similarity_groups(
        table(spark, rows), 3, 0.8, shingles_per_block=10_000
    )
    assert_same_rows(collect_rows(groups_df), expected_groups(rows, 3, "0.8"))
    assert 0 < visit_plans[0].count() < 2 * len(rows)


def test_groups_match_brute_force_on_edge_cases_and_threshold_boundary(spark):
    rng = random.Random(10)
    at_threshold = random_text(rng, 12)
    below_threshold = random_text(rng, 11)
    long_text = random_text(rng, 80_000)
    texts = [None, "", " \n", " \n", "one two", "ONE\t two ", "two one", "É", "é"]
    texts += ["a a a a", "a a a", "a a", "a\u00a0a"]
    texts += [
        at_threshold,
        at_threshold.rsplit(" ", 1)[0],
        below_threshold,
        below_threshold.rsplit(" ", 1)[0],
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    rows = [
        *enumerate(texts),
        (4, "one two"),
        (4, "another text"),
        (None, at_threshold),
        (None, "alone"),
        (-7, long_text),
    ]
    groups_df = find_similarity_groups(
        with_clashing_columns(table(spark, rows)), 3, 0.9
    )
    assert_same_rows(collect_rows(groups_df), expected_groups(rows, 3, "0.9"))


@pytest.mark.parametrize(("n", "similarity"), [(1, "0.6"), (5, "0.8")])
def test_transitive_chains_and_dense_clusters_match_brute_force_across_blocks(
    spark, n, similarity
):
    rng = random.Random(n)
    passage = random_text(rng, 60)
    texts = [random_text(rng, 90) for _ in range(5)]
    for _ in range(300):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[-12:]), rng.randint(1, 3 if n > 1 else 26)
            )
        )
    texts += [f"{passage} {random_text(rng, rng.randint(1, 50))}" for _ in range(150)]
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwx", k=rng.randint(1, 9)))
        for _ in range(200)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_similarity_groups(
        table(spark, rows), n, float(similarity), shingles_per_block=3_000
    )
    assert_same_rows(collect_rows(groups_df), expected_groups(rows, n, similarity))


def test_pairs_and_link_counts_match_brute_force_across_blocks(spark):
    rng = random.Random(12)
    template = random_text(rng, 70)
    at_threshold = random_text(rng, 7)
    long_text = random_text(rng, 20_000)
    texts = [
        None,
        "",
        " ",
        at_threshold,
        at_threshold.rsplit(" ", 1)[0],
        long_text,
        apply_random_edits(rng, long_text, 50),
        template,
        f" {template}",
    ]
    texts += [
        f"{apply_random_edits(rng, template, rng.randint(1, 2))} {random_text(rng, rng.randint(0, 3))}"
        for _ in range(90)
    ]
    rows = [
        *enumerate(texts),
        (7, template),
        (None, at_threshold),
        (None, "alone"),
        (3, "another text"),
    ]
    sets = [frozenset(word_shingles(text, 3)) for _, text in rows]
    doc_ids_by_set = {
        shingles: {
            row[0] for row, other in zip(rows, sets, strict=True) if other == shingles
        }
        for shingles in sets
        if shingles
    }
    class_ids = {
        shingles: min(doc_ids - {None}, default=None)
        for shingles, doc_ids in doc_ids_by_set.items()
    }

    def are_similar(left: frozenset, right: frozenset) -> bool:
        return bool(left) and 5 * len(left & right) >= 4 * (
            len(left) + len(right) - len(left & right)
        )

    def build_pair_row(left: frozenset, right: frozenset) -> dict:
        first, second = sorted((class_ids[left], class_ids[right]))
        return {
            "class_id": first,
            "other_class_id": second,
            "similarity": len(left & right) / len(left | right),
        }

    def build_member_row(row: tuple, shingles: frozenset) -> dict:
        n_links = sum(are_similar(shingles, other) for other in sets) - bool(shingles)
        return {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "class_id": class_ids.get(shingles),
            "n_links": n_links,
        }

    result = find_similar_pairs(
        with_clashing_columns(table(spark, rows)), 3, 0.8, shingles_per_block=3_000
    )
    assert_same_rows(
        collect_rows(result.pairs),
        [
            build_pair_row(*pair)
            for pair in combinations(class_ids, 2)
            if are_similar(*pair)
        ],
    )
    assert_same_rows(
        collect_rows(result.members), list(map(build_member_row, rows, sets))
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(11)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    expected = [
        (1, text),
        (1, other_text),
        (3, None),
        (3, None),
        (4, ""),
        (None, "alone"),
    ]
    rows = [
        *expected,
        (1, text),
        (2, apply_random_edits(rng, text, 1)),
        (None, other_text),
        (None, "alone"),
    ]
    deduplicated = collect_rows(
        drop_near_duplicates(with_clashing_columns(table(spark, rows)))
    )
    assert_keeps_clashing_columns(deduplicated)
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        expected
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_find_similar_pairs_handles_empty_input(spark):
    assert all(df.isEmpty() for df in find_similar_pairs(table(spark, [])))


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        collect_rows(near_duplicate_groups(spark, sample_dir)),
        expected_groups(rows, 3, "0.9"),
    )
