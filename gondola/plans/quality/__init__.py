"""Crawl health and data quality reports."""

from gondola.plans.quality.archives import (
    batch_volume_drops,
    card_batch_preview,
    card_column_profile,
    duplicate_listings,
    price_outliers,
    tax_reconciliation,
)
from gondola.plans.quality.crawl_health import crawl_health_daily
from gondola.plans.quality.html_pages import (
    card_completeness,
    menu_changes,
    menu_distinct_counts,
    page_link_elements,
    pager_undercount_audit,
)
from gondola.plans.quality.json_pages import (
    category_rejects,
    graphql_scan_completeness,
    json_page_states,
    product_page_counts,
    product_rejects,
    record_schema_inference,
    repeated_pages,
    schema_drift,
)

__all__ = [
    "batch_volume_drops",
    "card_batch_preview",
    "card_column_profile",
    "card_completeness",
    "category_rejects",
    "crawl_health_daily",
    "duplicate_listings",
    "graphql_scan_completeness",
    "json_page_states",
    "menu_changes",
    "menu_distinct_counts",
    "page_link_elements",
    "pager_undercount_audit",
    "price_outliers",
    "product_page_counts",
    "product_rejects",
    "record_schema_inference",
    "repeated_pages",
    "schema_drift",
    "tax_reconciliation",
]
