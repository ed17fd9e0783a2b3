"""Product analytics: typed catalogue tables, assortment metrics, promotions and product matching."""

from gondola.plans.catalog.graphql_tables import (
    graphql_category_tree,
    graphql_product_table,
)
from gondola.plans.catalog.links import (
    approx_card_matches,
    category_crosswalk,
    product_identity_clusters,
    product_name_matches,
    related_product_rank,
)
from gondola.plans.catalog.promotions import (
    discount_claim_audit,
    promotion_best_prices,
    promotion_periods,
)
from gondola.plans.catalog.shelves import (
    brand_shelf_share,
    product_attributes,
    shrinking_packs,
    stockout_spells,
    unit_prices,
)

__all__ = [
    "approx_card_matches",
    "brand_shelf_share",
    "category_crosswalk",
    "discount_claim_audit",
    "graphql_category_tree",
    "graphql_product_table",
    "product_attributes",
    "product_identity_clusters",
    "product_name_matches",
    "promotion_best_prices",
    "promotion_periods",
    "related_product_rank",
    "shrinking_packs",
    "stockout_spells",
    "unit_prices",
]
