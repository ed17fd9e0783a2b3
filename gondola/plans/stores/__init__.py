"""Persistent tables for downstream systems, either merged incrementally or published in full."""

from gondola.plans.stores.change_feed import product_change_feed
from gondola.plans.stores.history import price_history_merge
from gondola.plans.stores.mart import price_mart_build
from gondola.plans.stores.merges import (
    category_dimension_merge,
    current_prices_upsert,
    response_store_compaction,
)

__all__ = [
    "category_dimension_merge",
    "current_prices_upsert",
    "price_history_merge",
    "price_mart_build",
    "product_change_feed",
    "response_store_compaction",
]
