"""Data quality checks on the product archives, for rows that passed validation but may still be wrong."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    percentile,
    when,
)

from gondola.functions.retail import widen_price, finite_or_null
from gondola.operators.batches import look_up
from gondola.operators.profiling import profile_columns
from gondola.operators.ranking import top_n_per_group, quantile
from gondola.operators.series import PRODUCT_KEY
from gondola.sources.tables import read_table


def card_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the card archive per retailer: data type, completeness and exact distinct count."""
    return profile_columns(
        read_table(spark, data_dir, "product_cards"), ["supermercado"]
    )


def card_batch_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return the first ``num_rows`` cards of every batch in arrival order, as a preview of each crawl."""
    batch_key = ["supermercado", "ingestion_time"]
    first_cards = top_n_per_group(
        read_table(spark, data_dir, "product_cards"), batch_key, ["card_id"], num_rows
    )
    return first_cards.select(
        *batch_key,
        "row_no",
        "card_id",
        "titulo",
        "marca",
        "precio",
        "categoria_nivel_3"
    )


def batch_volume_drops(
    spark: SparkSession, data_dir: str, lookback_batches: int = 5
) -> DataFrame:
    """Flag likely incomplete crawls: batches below half the supermarket's trailing median row count."""
    trailing_window = (
        Window.partitionBy("supermarket")
        .orderBy("ingestion_time")
        .rowsBetween(-lookback_batches, -1)
    )
    return (
        read_table(spark, data_dir, "price_listings")
        .groupBy("supermarket", "ingestion_time")
        .agg(count("*").alias("row_count"))
        .withColumn("usual_rows", percentile("row_count", 0.5).over(trailing_window))
        .withColumn("is_drop", expr("coalesce(row_count < usual_rows / 2, false)"))
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate products in each batch and classify them as price conflicts, cross-listings or repeats."""
    duplicate_type = """CASE
        WHEN min_price < max_price THEN 'price_conflict'
        WHEN categories > 1 THEN 'cross_listed'
        ELSE 'repeat' END"""
    return (
        read_table(spark, data_dir, "price_listings")
        .filter("code IS NOT NULL")
        .groupBy("supermarket", "ingestion_time", "code")
        .agg(
            count("*").alias("copies"),
            count_distinct("category").alias("categories"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter("copies > 1")
        .withColumn("kind", expr(duplicate_type))
    )


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Find prices that are not positive, or more than ``factor`` times higher or lower than the product's median."""
    listings = read_table(spark, data_dir, "price_listings").filter("code IS NOT NULL")
    observations = listings.select(*PRODUCT_KEY, "ingestion_time", "price").distinct()
    medians = quantile(
        observations.filter("price > 0"), PRODUCT_KEY, "price", 50, "median_price"
    )
    reason = (
        when(col("price") <= 0, "not_positive")
        .when(widen_price("price") > widen_price("median_price") * factor, "too_high")
        .when(widen_price("price") * factor < widen_price("median_price"), "too_low")
    )
    return (
        look_up(observations, medians, PRODUCT_KEY, "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def tax_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Count the catalogue records per batch whose price, net price, tax total and tax lines do not reconcile."""
    price = finite_or_null("price")
    net_price = finite_or_null("price_before_taxes")
    tax = finite_or_null("tax_total")
    zero = lit(0.0)
    tax_lines_sum = aggregate(
        "taxes.tax_sub_total",
        zero,
        lambda acc, x: acc + coalesce(finite_or_null(x), zero),
    )
    has_amounts = price.isNotNull() & net_price.isNotNull() & tax.isNotNull()
    return (
        read_table(spark, data_dir, "catalog_products")
        .groupBy("retailer", "captured_at")
        .agg(
            count("*").alias("records"),
            count_if(~has_amounts).alias("unchecked"),
            count_if(F.abs(price - (net_price + tax)) > tolerance).alias(
                "price_mismatches"
            ),
            count_if(
                has_amounts & (F.abs(tax - coalesce(tax_lines_sum, zero)) > tolerance)
            ).alias("line_mismatches"),
        )
    )
