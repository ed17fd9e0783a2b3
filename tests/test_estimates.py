"""Compare approximate jobs against exact results."""

import re
import unicodedata

import pytest

from gondola.plans.prices import approx_assortment_overlap, approx_distinct_products
from tests.support.rows import run_sql, collect_sorted_tuples
from tests.support.tables import append_rows, listing

parametrize_all_datasets = pytest.mark.parametrize(
    "dataset", ["sample", "awkward", "empty"]
)

LOCAL_TIME_SQL = "timezone('America/Asuncion', ingestion_time)"


@parametrize_all_datasets
@pytest.mark.parametrize("job", ["approx_distinct_products"])
def test_distinct_counts_are_within_tolerance_for_every_grouping_set(data_dir, result):
    exact = run_sql(
        data_dir,
        f"""SELECT supermarket, month_start, count(*) AS row_count, count(DISTINCT code) AS codes
        FROM (SELECT *, date_trunc('month', {LOCAL_TIME_SQL})::DATE AS month_start FROM price_listings)
        WHERE code IS NOT NULL GROUP BY CUBE (supermarket, month_start) HAVING count(*) > 0""",
    )
    estimates = {(row["supermarket"], row["month_start"]): row for row in result}
    assert len(result) == len(exact)
    for expected in exact:
        estimate = estimates[expected["supermarket"], expected["month_start"]]
        assert estimate["row_count"] == expected["row_count"]
        assert estimate["distinct_codes"] == pytest.approx(expected["codes"], rel=0.05)


@parametrize_all_datasets
@pytest.mark.parametrize("job", ["approx_price_quantiles"])
def test_quantiles_are_observed_prices_within_rank_tolerance(data_dir, result):
    groups = run_sql(
        data_dir,
        f"""SELECT category, date_trunc('week', {LOCAL_TIME_SQL})::DATE AS week, list(price ORDER BY price) AS prices
        FROM price_listings WHERE price > 0 GROUP BY ALL""",
    )
    estimates = {(row["category"], row["week_start"]): row for row in result}
    assert len(result) == len(groups)
    for group in groups:
        estimate, size = estimates[group["category"], group["week"]], len(
            group["prices"]
        )
        assert estimate["row_count"] == size
        for percentile in (10, 50, 90, 99):
            ranks = [
                rank
                for rank, price in enumerate(group["prices"], 1)
                if price == estimate[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - size * percentile / 100) for rank in ranks)
                <= 0.01 * size + 1
            )


@parametrize_all_datasets
@pytest.mark.parametrize("job", ["approx_assortment_overlap"])
def test_overlap_is_within_tolerance_for_every_supermarket_pair(data_dir, result):
    assortments = run_sql(
        data_dir,
        r"""SELECT supermarket, list(DISTINCT code) AS codes FROM price_listings
        WHERE regexp_full_match(code, '\d{13}') GROUP BY ALL""",
    )
    codes = {row["supermarket"]: set(row["codes"]) for row in assortments}
    exact = {
        (a, b): len(codes[a] & codes[b]) / len(codes[a] | codes[b])
        for a in codes
        for b in codes
        if a < b
    }
    assert len(result) == len(exact)
    estimates = {
        (row["supermarket_a"], row["supermarket_b"]): row["overlap"] for row in result
    }
    assert estimates == pytest.approx(exact, abs=0.05)


def test_sketches_stay_accurate_beyond_their_capacity(spark, tmp_path):
    code_ranges = {
        "a": range(30_000),
        "b": range(20_000, 50_000),
        "c": range(60_000, 60_010),
    }
    rows = [
        listing(f"{code:013}", 1, supermarket=store)
        for store, codes in code_ranges.items()
        for code in codes
    ]
    data_dir = append_rows(tmp_path, price_listings=rows)
    assert collect_sorted_tuples(approx_assortment_overlap(spark, data_dir)) == [
        ("a", "b", pytest.approx(0.2, abs=0.03)),
        ("a", "c", 0),
        ("b", "c", 0),
    ]
    grand_total_df = approx_distinct_products(spark, data_dir).filter(
        "supermarket IS NULL AND month_start IS NULL"
    )
    assert grand_total_df.first().distinct_codes == pytest.approx(50_010, rel=0.03)


def trigrams(text: str) -> set[str]:
    normalized = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", text).lower())
    return {normalized[start : start + 3] for start in range(len(normalized) - 2)}


@parametrize_all_datasets
@pytest.mark.parametrize("job", ["approx_card_matches"])
def test_card_matching_has_high_recall(data_dir, result):
    def load_trigrams(query: str) -> dict[str, set[str]]:
        return {row["text"]: trigrams(row["text"]) for row in run_sql(data_dir, query)}

    def jaccard_similarity(title: str, name: str) -> float:
        return len(titles[title] & names[name]) / (
            len(titles[title] | names[name]) or 1
        )

    titles = load_trigrams("SELECT DISTINCT titulo AS text FROM product_cards")
    names = load_trigrams(
        "SELECT DISTINCT name AS text FROM price_listings WHERE code || name IS NOT NULL"
    )
    scores = {row["titulo"]: row["similarity"] for row in result}
    assert len(scores) == len(result)
    for row in result:
        assert (
            row["similarity"]
            == jaccard_similarity(row["titulo"], row["matched_name"])
            >= 0.7
        )
    best_scores = {
        title: max(jaccard_similarity(title, name) for name in names)
        for title in titles
    }
    matchable = [title for title in titles if best_scores[title] >= 0.7]
    assert sum(
        scores.get(title, 0) >= best_scores[title] - 0.05 for title in matchable
    ) >= 0.95 * len(matchable)
