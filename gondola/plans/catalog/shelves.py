"""Assortment analytics: unit prices, pack sizes, stockouts, brand share and product attributes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lower,
    trim,
    try_divide,
    when,
)

from gondola.functions.local_time import local_month
from gondola.functions.retail import (
    finite_or_null,
    extract_pack_size,
    parse_pack_size,
    parse_price,
)
from gondola.operators.series import (
    SKU_KEY,
    get_latest_records,
    deduplicate_captures,
    group_consecutive_values,
    with_previous_values,
)
from gondola.sources.tables import read_table


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per kilogram, litre or piece from each card's price label and pack size.

    Products sold by the kilogram default to 1 kg when the card has no pack size.
    """
    pack_size = coalesce(
        extract_pack_size("titulo"), when(col("unidad_medida") == "kg", "1 kg")
    )
    quantity, base_unit = parse_pack_size("size")
    return (
        read_table(spark, data_dir, "product_cards")
        .select(
            "card_id", parse_price("precio").alias("price"), pack_size.alias("size")
        )
        .select(
            "card_id", "price", quantity.alias("quantity"), base_unit.alias("base_unit")
        )
        .withColumn("unit_price", try_divide("price", "quantity"))
    )


def shrinking_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shrinkflation: products whose pack size decreased while their unit price increased."""
    valid_captures = deduplicate_captures(
        read_table(spark, data_dir, "catalog_products")
    ).filter(
        (finite_or_null("price") > 0)
        & (finite_or_null("sub_qty") > 0)
        & isnotnull("sub_unit")
    )
    lag_columns = {
        "previous_unit": "sub_unit",
        "previous_qty": "sub_qty",
        "earlier_price": "price",
    }
    return (
        with_previous_values(valid_captures, SKU_KEY, "captured_at", **lag_columns)
        .filter("sub_unit = previous_unit AND sub_qty < previous_qty")
        .filter("price * previous_qty > earlier_price * sub_qty")
        .select(
            *SKU_KEY,
            "captured_at",
            "sub_unit",
            "sub_qty",
            "previous_qty",
            "price",
            "earlier_price"
        )
        .withColumn(
            "unit_price_ratio",
            expr("try_divide(price / sub_qty, earlier_price / previous_qty)"),
        )
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods and when it was next seen in stock."""
    captures = (
        deduplicate_captures(read_table(spark, data_dir, "catalog_products"))
        .withColumn("stock", finite_or_null("stock"))
        .filter("is_available IS NOT NULL OR stock IS NOT NULL")
        .withColumn("is_out", expr("coalesce(NOT is_available OR stock <= 0, false)"))
    )
    stockouts = group_consecutive_values(
        captures, SKU_KEY, "captured_at", "is_out"
    ).filter("is_out")
    return stockouts.selectExpr(
        *SKU_KEY,
        "first_time AS first_out",
        "last_time AS last_out",
        "length AS captures",
        "next_time AS back_at"
    )


def brand_shelf_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of listed products per retailer, root category and month.

    Shares and ranks are computed per distinct SKU count, since each partition has far fewer of those than brands.
    """
    shelf_key = ["retailer", "month_start", "category_reference"]
    brands = (
        read_table(spark, data_dir, "catalog_products")
        .withColumns(
            {
                "month_start": local_month("captured_at"),
                "brand_key": lower(trim("brand")),
            }
        )
        .withColumn(
            "category_reference",
            expr("explode(filter(categories, c -> c.level = 1).reference)"),
        )
        .filter(
            "sku IS NOT NULL AND brand_key != '' AND category_reference IS NOT NULL"
        )
        .groupBy(*shelf_key, "brand_key")
        .agg(count_distinct("sku").alias("skus"))
    )
    shelf_window = Window.partitionBy(*shelf_key)
    larger_brand_count = F.sum("count").over(shelf_window.orderBy(desc("skus"))) - col(
        "count"
    )
    metrics = {
        "shelf_share": col("skus") / expr("sum(skus * count)").over(shelf_window),
        "brand_rank": (larger_brand_count + 1).cast("int"),
    }
    metrics_by_sku_count = (
        brands.groupBy(*shelf_key, "skus").count().withColumns(metrics)
    )
    return brands.join(metrics_by_sku_count, [*shelf_key, "skus"]).select(
        *shelf_key, "brand_key", "skus", *metrics
    )


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the specifications of each product's latest record, keeping the first occurrence of each attribute."""
    return (
        get_latest_records(read_table(spark, data_dir, "catalog_products"))
        .selectExpr(*SKU_KEY, "posexplode(specifications) AS (group_no, specification)")
        .selectExpr(
            "*",
            "specification.title",
            "posexplode(specification.entries) AS (entry_no, entry)",
        )
        .selectExpr(
            "*",
            "lower(trim(entry.label)) AS attribute",
            "trim(entry.value) AS attribute_value",
        )
        .filter("attribute != '' AND attribute_value != ''")
        .groupBy(*SKU_KEY, "attribute")
        .agg(
            expr(
                "min_by(struct(attribute_value, title), struct(group_no, entry_no)) AS mention"
            )
        )
        .select(*SKU_KEY, "attribute", "mention.*")
    )
