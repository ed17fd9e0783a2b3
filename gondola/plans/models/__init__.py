"""Models that are trained and applied in one job."""

from gondola.plans.models.pricing import price_change_forecast, pricing_pattern_clusters
from gondola.plans.models.products import (
    card_category_classifier,
    price_imputation_model,
    product_match_model,
)

__all__ = [
    "card_category_classifier",
    "price_change_forecast",
    "price_imputation_model",
    "pricing_pattern_clusters",
    "product_match_model",
]
