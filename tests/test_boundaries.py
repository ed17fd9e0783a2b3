"""Boundary tests with hand-computed results for rows exactly at, and just past, each analysis's thresholds."""

from datetime import timedelta

import pytest

from gondola.plans import catalog, prices, quality
from tests.support.rows import collect_sorted_tuples
from tests.support.tables import START_TIME, append_rows, listing

BARCODE = "7840000000001"


def test_sale_requires_10_percent_discount_and_full_recovery_within_21_days(
    spark, tmp_path
):
    cases = {
        "on the limits": (90, 21, 100),
        "late": (90, 22, 100),
        "shallow": (91, 1, 100),
        "partial": (50, 1, 99),
    }
    rows = [
        listing(code, price, day)
        for code, (sale_price, days, recovered_price) in cases.items()
        for day, price in ((-1, 100), (0, sale_price), (days, recovered_price))
    ]
    sales_df = prices.temporary_sales(spark, append_rows(tmp_path, price_listings=rows))
    assert collect_sorted_tuples(sales_df, "code", "sale_price", "discount") == [
        ("on the limits", 90, pytest.approx(0.1))
    ]


def test_competitor_price_uses_latest_within_14_day_lookback(spark, tmp_path):
    observations = [
        ("own", 0, 100),
        ("b", -14, 80),
        ("stale", -15, 10),
        ("future", 1, 10),
        ("a", -9, 5),
        ("a", 0, 80),
    ]
    rows = [
        listing(BARCODE, price, day, shop)
        for shop, day, price in [*observations, ("equal", -1, 100)]
    ]
    own_df = prices.competitor_price_asof(
        spark, append_rows(tmp_path, price_listings=rows)
    ).filter("supermarket = 'own'")
    assert collect_sorted_tuples(
        own_df, "rivals", "best_rival", "best_rival_price", "price_rank"
    ) == [(3, "a", 80, 3)]


def test_competitor_price_handles_duplicates_and_null_supermarkets_and_timestamps(
    spark, tmp_path
):
    observations = [
        (None, 0, 50),
        ("a", 0, 70),
        ("a", 3, 90),
        ("b", 3, 60),
        ("b", 18, 80),
        ("free", 3, 0),
    ]
    rows = [listing(BARCODE, price, day, shop) for shop, day, price in observations * 2]
    rows += [listing(BARCODE, 1, 0, "a", ingestion_time=None), listing(None, 1)]
    result_df = prices.competitor_price_asof(
        spark, append_rows(tmp_path, price_listings=rows)
    )
    assert collect_sorted_tuples(
        result_df,
        "price",
        "supermarket",
        "rivals",
        "best_rival",
        "best_rival_price",
        "price_rank",
    ) == [
        (50, None, 1, None, 50, 1),
        (60, "b", 2, None, 50, 2),
        (70, "a", 1, None, 50, 2),
        (80, "b", 0, None, None, 1),
        (90, "a", 2, None, 50, 3),
    ]


def test_price_index_includes_ratios_from_one_quarter_to_four(spark, tmp_path):
    new_prices = {
        "quarter": 100,
        "below": 99,
        "fourfold": 1600,
        "fourfold too": 1600,
        "above": 1601,
        "same": 400,
    }
    rows = [
        row
        for code, price in new_prices.items()
        for row in (listing(code, 400), listing(code, price, 14))
    ]
    index_df = prices.chained_price_index(
        spark, append_rows(tmp_path, price_listings=rows)
    )
    assert collect_sorted_tuples(index_df, "matched", "price_index") == [
        (0, 100),
        (4, pytest.approx(100 * 2**0.5)),
    ]


def test_discount_claim_audit_uses_60_day_lookback(spark, tmp_path):
    lookback = timedelta(days=60)
    epsilon = timedelta(microseconds=1)
    cases = {
        "in time": (lookback, 120),
        "old": (lookback + epsilon, 120),
        "short": (epsilon, 119),
        "twin": (timedelta(0), 120),
    }
    claims = [
        {"sku": sku, "captured_at": START_TIME, "price": 100, "previous_price": 120}
        for sku in cases
    ]
    history = [
        {"sku": sku, "captured_at": START_TIME - age, "price": price}
        for sku, (age, price) in cases.items()
    ]
    records = [
        {"record_id": record_id, "retailer": "shop", **row}
        for record_id, row in enumerate(claims + history)
    ]
    audit_df = catalog.discount_claim_audit(
        spark, append_rows(tmp_path, catalog_products=records)
    )
    expected = {
        "in time": "supported",
        "old": "no_history",
        "short": "inflated",
        "twin": "no_history",
    }
    assert dict(collect_sorted_tuples(audit_df, "sku", "verdict")) == expected


def test_price_at_exactly_factor_five_from_median_is_not_an_outlier(spark, tmp_path):
    rows = [
        listing("a", price, day)
        for day, price in enumerate([0, 19, 20, 100, 110, 500, 501])
    ]
    outliers_df = quality.price_outliers(
        spark, append_rows(tmp_path, price_listings=rows + rows[-1:] * 5)
    )
    expected = [(0, 100, "not_positive"), (19, 100, "too_low"), (501, 100, "too_high")]
    assert (
        collect_sorted_tuples(outliers_df, "price", "median_price", "reason")
        == expected
    )


def test_equal_basket_costs_share_rank_and_item_selection_breaks_ties_by_code(
    spark, tmp_path
):
    # All four shops carry 99 codes; two more codes tie at two sellers each, and only the lower code fits in the basket.
    shop_prices = {"a": 10, "b": 10, "c": 10, "d": 9}
    rows = [
        listing(f"{code:013}", price, 0, shop)
        for shop, price in shop_prices.items()
        for code in range(2, 101)
    ]
    tied_offers = [(0, "a", 30), (0, "b", 50), (1, "c", 7_000), (1, "d", 7_000)]
    rows += [
        listing(f"{code:013}", price, 0, shop) for code, shop, price in tied_offers
    ]
    ranking_df = prices.basket_cost_ranking(
        spark, append_rows(tmp_path, price_listings=rows)
    )
    assert collect_sorted_tuples(
        ranking_df, "supermarket", "imputed", "basket_cost", "cost_rank"
    ) == [
        ("a", 0, 1020, 2),
        ("b", 0, 1040, 4),
        ("c", 1, 1020, 2),
        ("d", 1, 921, 1),
    ]
