"""Price comparisons across supermarkets.

Rows are first aggregated to one per seller, so the size of a window partition over the sellers of one
product, or of one month, is bounded by the number of retailers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lead,
    lit,
    nth_value,
    rank,
    struct,
    unix_date,
    when,
)

from gondola.functions.local_time import local_month
from gondola.functions.retail import (
    finite_or_null,
    is_usable_barcode,
    looks_like_barcode,
)
from gondola.operators.batches import with_column_once, look_up, union_batches
from gondola.operators.fixed_effects import estimate_seller_effects
from gondola.operators.ranking import top_n_per_group, quantile, wide_quantile
from gondola.operators.series import (
    PRODUCT_KEY,
    get_daily_prices,
    get_month_end_prices,
    filter_valid_prices,
)
from gondola.session import get_shuffle_partitions
from gondola.sources.tables import read_table
from gondola.workspace import materialize


def read_barcoded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings whose code has a barcode format and is therefore comparable across supermarkets."""
    return read_table(spark, data_dir, "price_listings").filter(
        looks_like_barcode(col("code"))
    )


def _with_subtotal_rows(df: DataFrame, column: str) -> DataFrame:
    """Add a copy of each row with ``column`` set to null, so that grouping also yields a subtotal over it."""
    return df.withColumn(column, explode(array(column, lit(None))))


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly price levels by supermarket and category, with all subtotals and exact medians."""
    group_cols = ["month_start", "supermarket", "category"]
    offers = materialize(
        filter_valid_prices(read_table(spark, data_dir, "price_listings"))
        .withColumn("month_start", local_month("ingestion_time"))
        .groupBy(*group_cols, "code", "price")
        .agg(count_distinct("ingestion_time").alias("times"))
    )
    expanded_offers = _with_subtotal_rows(offers, "category")
    # A product belongs to one supermarket, so distinct product counts are additive across supermarkets.
    supermarket_totals = expanded_offers.groupBy(*group_cols).agg(
        F.sum("times").alias("observations"),
        count_distinct("code").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        expr("sum(CAST(price AS double) * times) AS amount"),
    )
    totals = (
        _with_subtotal_rows(supermarket_totals, "supermarket")
        .groupBy(*group_cols)
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("products").alias("products"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            (F.sum("amount") / F.sum("observations")).alias("mean_price"),
        )
    )
    medians = wide_quantile(
        _with_subtotal_rows(expanded_offers, "supermarket"),
        group_cols,
        "price",
        50,
        "median_price",
        "times",
    )
    return look_up(totals, medians, group_cols).select(
        *group_cols,
        "observations",
        "products",
        "min_price",
        "median_price",
        "max_price",
        "mean_price",
    )


def barcode_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each barcode's month-end price across REST and GraphQL retailers."""
    listing_prices = read_table(spark, data_dir, "price_listings").select(
        *PRODUCT_KEY, "ingestion_time", "price"
    )
    catalog_prices = read_table(spark, data_dir, "catalog_products").select(
        col("retailer").alias("supermarket"),
        explode("ean").alias("code"),
        col("captured_at").alias("ingestion_time"),
        finite_or_null("price").alias("price"),
    )
    spreads = (
        get_month_end_prices(
            union_batches(listing_prices, catalog_prices).filter(
                looks_like_barcode(col("code"))
            )
        )
        .groupBy(col("code").alias("barcode"), "month_start")
        .agg(
            count("*").alias("sellers"),
            F.min("price").alias("min_price"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price) AS median_price"),
            F.max("price").alias("max_price"),
            expr("min(struct(price, supermarket)).supermarket AS cheapest_retailer"),
        )
        .filter("sellers > 1")
    )
    # Validate check digits once per result row; a plain filter would be pushed down and run on every offer.
    return (
        with_column_once(spreads, "is_usable", is_usable_barcode(col("barcode")))
        .filter("is_usable")
        .drop("is_usable")
    )


def competitor_price_asof(
    spark: SparkSession, data_dir: str, max_age_days: int = 14
) -> DataFrame:
    """Compare each daily price with competitors' latest prices for the same barcode as of that day.

    Avoids a self-join on sellers. Each price is forward-filled, until superseded or stale, to the days on which any
    seller priced the barcode, so a single ranking per barcode and day gives the result for all of that day's sellers.
    All windows share one shuffle by barcode, and a barcode has at most one daily price or offer per seller and day.
    """
    next_day = lead("own_day").over(Window.partitionBy(*PRODUCT_KEY).orderBy("own_day"))
    validity_window = (
        Window.partitionBy("code")
        .orderBy("own_day")
        .rangeBetween(Window.currentRow, max_age_days)
    )
    offers = (
        get_daily_prices(read_barcoded_listings(spark, data_dir))
        # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
        .repartition(get_shuffle_partitions(spark), "code")
        .withColumn("own_day", unix_date("price_date"))
        .withColumn("next_day", next_day)
        .withColumn("priced_days", collect_set("own_day").over(validity_window))
        .select(
            *PRODUCT_KEY,
            "price_date",
            "price",
            "next_day",
            explode("priced_days").alias("day"),
        )
        .filter("next_day IS NULL OR day < next_day")
    )
    rank_window = Window.partitionBy("code", "day").orderBy("price")
    market_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cheapest, second_cheapest = (
        nth_value(struct("supermarket", "price"), n).over(
            market_window.orderBy("price", "supermarket")
        )
        for n in (1, 2)
    )
    is_observed = expr("day = unix_date(price_date)")
    return (
        offers.withColumns(
            {
                "rivals": count("*").over(market_window) - 1,
                "price_rank": rank().over(rank_window),
            }
        )
        # After ranking, keep a forward-filled offer only if it could be another seller's cheapest competitor.
        .filter(is_observed | (col("price_rank") <= 2))
        .withColumn(
            "best",
            when(
                cheapest["supermarket"] == col("supermarket"), second_cheapest
            ).otherwise(cheapest),
        )
        .filter(is_observed)
        .selectExpr(
            *PRODUCT_KEY,
            "price_date",
            "price",
            "rivals",
            "best.supermarket AS best_rival",
            "best.price AS best_rival_price",
            "price_rank",
        )
    )


def basket_cost_ranking(
    spark: SparkSession, data_dir: str, basket_size: int = 100
) -> DataFrame:
    """Rank supermarkets each month by the cost of a basket of the most widely carried products.

    Products that a supermarket does not carry are imputed at the month's median price to keep baskets comparable.
    """
    item_key = ["month_start", "code"]
    prices = get_month_end_prices(read_barcoded_listings(spark, data_dir))
    basket_items = top_n_per_group(
        prices.groupBy(*item_key).count(),
        ["month_start"],
        [desc("count"), "code"],
        basket_size,
    )
    offers = materialize(prices.join(basket_items, item_key, "left_semi"))
    medians = quantile(offers, item_key, "price", 50, "median")
    basket_totals = medians.groupBy("month_start").agg(
        count("*").alias("size"), F.sum("median").alias("median_cost")
    )
    return (
        offers.join(medians, item_key)
        .groupBy("month_start", "supermarket")
        .agg(
            count("*").cast("int").alias("carried"),
            expr("sum(price - median) AS extra_cost"),
        )
        .join(basket_totals, "month_start")
        .selectExpr(
            "month_start",
            "supermarket",
            "carried",
            "CAST(size - carried AS int) AS imputed",
            "median_cost + extra_cost AS basket_cost",
        )
        .withColumn(
            "cost_rank",
            rank().over(Window.partitionBy("month_start").orderBy("basket_cost")),
        )
    )


def retailer_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supermarket's monthly price level (average = 100), controlling for its assortment.

    Log prices are decomposed into supermarket and product fixed effects by least squares.
    """
    log_prices = get_month_end_prices(
        read_barcoded_listings(spark, data_dir)
    ).selectExpr(
        "month_start AS period",
        "supermarket AS seller",
        "code AS item",
        "ln(price) AS value",
    )
    return estimate_seller_effects(log_prices).selectExpr(
        "period AS month_start",
        "seller AS supermarket",
        "items AS products",
        "100 * exp(effect) AS price_level",
    )
