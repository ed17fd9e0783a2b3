"""Jobs that ingest logged storefront responses into raw snapshots and validated category and product tables."""

from gondola.plans.ingest.all_retailers import ingest_all_retailers
from gondola.plans.ingest.graphql import (
    graphql_categories_ingest,
    graphql_products_ingest,
    graphql_products_quarantine,
)
from gondola.plans.ingest.html import (
    html_menu_ingest,
    html_products_ingest,
    html_sample_crawl,
)
from gondola.plans.ingest.rest import (
    rest_categories_ingest,
    rest_products_ingest,
    rest_products_quarantine,
)
from gondola.plans.ingest.restart import ingest_restart

__all__ = [
    "graphql_categories_ingest",
    "graphql_products_ingest",
    "graphql_products_quarantine",
    "html_menu_ingest",
    "html_products_ingest",
    "html_sample_crawl",
    "ingest_all_retailers",
    "ingest_restart",
    "rest_categories_ingest",
    "rest_products_ingest",
    "rest_products_quarantine",
]
