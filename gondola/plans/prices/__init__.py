"""Price analytics over time and across supermarkets."""

from gondola.plans.prices.estimates import (
    approx_assortment_overlap,
    approx_distinct_products,
    approx_price_quantiles,
)
from gondola.plans.prices.market import (
    barcode_price_spread,
    basket_cost_ranking,
    category_price_rollup,
    competitor_price_asof,
    retailer_price_levels,
)
from gondola.plans.prices.movements import (
    assortment_churn,
    chained_price_index,
    price_calendar_fill,
    price_changes,
    price_rigidity,
    temporary_sales,
    top_price_movers,
)

__all__ = [
    "approx_assortment_overlap",
    "approx_distinct_products",
    "approx_price_quantiles",
    "assortment_churn",
    "barcode_price_spread",
    "basket_cost_ranking",
    "category_price_rollup",
    "chained_price_index",
    "competitor_price_asof",
    "price_calendar_fill",
    "price_changes",
    "price_rigidity",
    "retailer_price_levels",
    "temporary_sales",
    "top_price_movers",
]
