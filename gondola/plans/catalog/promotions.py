"""Analyse promotions and advertised discounts in the catalogue archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    inline,
    isnotnull,
    struct,
    transform,
    unix_micros,
    when,
)

from gondola.functions.retail import finite_or_null
from gondola.operators.series import SKU_KEY, merge_intervals
from gondola.sources.tables import read_table


def promotion_best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest per-item price of each promotion that was active at capture time."""
    is_active = """promotion.is_active
        AND coalesce(captured_at >= promotion.start_date_time, true)
        AND coalesce(captured_at < promotion.end_date_time, true)"""
    offers = transform(
        "promotion.conditions",
        lambda condition: when(
            (finite_or_null(condition["price"]) > 0)
            & (finite_or_null(condition["quantity"]) > 0),
            struct(
                condition["price"].alias("promo_price"),
                condition["quantity"].alias("min_quantity"),
            ),
        ),
    )
    return (
        read_table(spark, data_dir, "catalog_products")
        .filter(finite_or_null("price") > 0)
        .filter(is_active)
        .select("record_id", *SKU_KEY, "price", inline(array(array_min(offers))))
        .filter("promo_price IS NOT NULL")
        .withColumn("price_ratio", expr("promo_price / price"))
    )


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge promotion intervals from all captures into continuous promotion periods per product."""
    intervals = (
        read_table(spark, data_dir, "catalog_products")
        .filter("sku IS NOT NULL AND promotion.is_active")
        .selectExpr(
            *SKU_KEY,
            "promotion.start_date_time AS period_start",
            "promotion.end_date_time AS period_end"
        )
        .filter("period_start < period_end")
    )
    return merge_intervals(intervals, SKU_KEY, "period_start", "period_end")


def discount_claim_audit(
    spark: SparkSession, data_dir: str, look_back_days: int = 60
) -> DataFrame:
    """Compare each advertised previous price with the highest actual price in the preceding ``look_back_days``."""
    capture_key = [*SKU_KEY, "captured_at"]
    priced_products = read_table(spark, data_dir, "catalog_products").filter(
        isnotnull("sku") & (finite_or_null("price") > 0)
    )
    look_back_micros = timedelta(days=look_back_days) // timedelta(microseconds=1)
    look_back_window = (
        Window.partitionBy(*SKU_KEY)
        .orderBy(unix_micros("captured_at"))
        .rangeBetween(-look_back_micros, -1)
    )
    prior_max_prices = (
        priced_products.groupBy(*capture_key)
        .agg(F.max("price").alias("highest"))
        .select(
            *capture_key,
            F.max("highest").over(look_back_window).alias("highest_before")
        )
    )
    verdict_expr = """CASE
        WHEN highest_before IS NULL THEN 'no_history'
        WHEN highest_before >= previous_price THEN 'supported'
        ELSE 'inflated' END AS verdict"""
    claims = priced_products.filter(
        finite_or_null("previous_price") > col("price")
    ).join(prior_max_prices, capture_key)
    return claims.selectExpr(
        "record_id", *SKU_KEY, "price", "previous_price", "highest_before", verdict_expr
    )
