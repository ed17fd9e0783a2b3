"""Price change forecasting and pricing pattern clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lead,
    lit,
    ln,
    log1p,
    when,
)

from gondola.functions.retail import widen_price
from gondola.operators.clustering import k_means
from gondola.operators.learning import fit_logistic_regression
from gondola.operators.series import PRODUCT_KEY, get_daily_prices_with_previous
from gondola.sources.tables import read_table
from gondola.workspace import materialize, stage

_FORECAST_START_DATE = date(2024, 8, 1)


def _build_price_history_features(listings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one row per daily price with its features and ``changed`` label, plus the feature column names.

    Features use only current and past prices, which avoids label leakage.
    """
    history_window = Window.partitionBy(*PRODUCT_KEY).orderBy("price_date")
    recent_window = history_window.rowsBetween(-4, 0)
    price_changed = expr("price != previous_price")
    log_price_ratio = coalesce(ln(expr("price / previous_price")), lit(0.0))
    last_change_date = F.max(
        when(coalesce(price_changed, lit(True)), col("price_date"))
    ).over(history_window)
    features = {
        "own_rate": (count_if(price_changed).over(history_window) + 1)
        / (count("previous_price").over(history_window) + 5),
        "just_cut": log_price_ratio < 0,
        "just_rose": log_price_ratio > 0,
        "just_jumped": F.abs(log_price_ratio) > 1,
        "on_sale": col("price") / F.max("price").over(recent_window) <= 0.92,
        "above_recent": col("price") / F.min("price").over(recent_window) > 3,
        "days_unchanged": log1p(datediff("price_date", last_change_date)),
    }
    daily_features = get_daily_prices_with_previous(listings).select(
        *PRODUCT_KEY,
        "price_date",
        lead("price_date").over(history_window).alias("next_date"),
        (lead("price").over(history_window) != col("price")).alias("changed"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    return daily_features, list(features)


def price_change_forecast(
    spark: SparkSession, data_dir: str, forecast_from: date = _FORECAST_START_DATE
) -> DataFrame:
    """Predict which prices will change by the next crawl, so that those products can be crawled first.

    The model is trained only on labels known before ``forecast_from`` and scores the rows from that date onward.
    """
    daily_features, feature_columns = _build_price_history_features(
        read_table(spark, data_dir, "price_listings")
    )
    daily_features = materialize(daily_features)
    is_training_row = col("next_date") < forecast_from
    smoothed_log_odds = expr(
        "ln((count_if(changed) + 5) / (count_if(NOT changed) + 5)) AS shop_odds"
    )
    retailer_log_odds = stage(
        daily_features.filter(is_training_row)
        .groupBy("supermarket")
        .agg(smoothed_log_odds)
    )
    mean_log_odds = retailer_log_odds.selectExpr("coalesce(avg(shop_odds), 0)").first()[
        0
    ]
    daily_features = daily_features.join(
        retailer_log_odds, "supermarket", "left"
    ).fillna(mean_log_odds, ["shop_odds"])
    probability = fit_logistic_regression(
        daily_features.filter(is_training_row),
        [*feature_columns, "shop_odds"],
        "changed",
    )
    return daily_features.filter(col("price_date") >= forecast_from).select(
        *PRODUCT_KEY, "price_date", "changed", probability.alias("change_probability")
    )


def pricing_pattern_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster products with k-means by how often their price rises, drops by under 10%, or drops by 10% or more."""
    is_deep_cut = widen_price("price") * 10 <= widen_price("previous_price") * 9
    change_conditions = {
        "rise_share": expr("price > previous_price"),
        "small_cut_share": expr("price < previous_price") & ~is_deep_cut,
        "deep_cut_share": is_deep_cut,
    }
    product_features = (
        get_daily_prices_with_previous(read_table(spark, data_dir, "price_listings"))
        .filter("previous_price IS NOT NULL")
        .groupBy(*PRODUCT_KEY)
        .agg(
            *[
                (count_if(condition) / count("*")).alias(name)
                for name, condition in change_conditions.items()
            ]
        )
    )
    return k_means(materialize(product_features), list(change_conditions), num_clusters)
