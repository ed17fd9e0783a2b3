"""A small star schema of products and their daily prices, so analysts need not query the raw archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)

from gondola.functions.local_time import local_date
from gondola.functions.retail import finite_or_null
from gondola.plans.archive.exports import read_all_listings
from gondola.sources.sinks import write_table
from gondola.workspace import run_concurrently, resolve_output_folder, stage

_PRODUCT_NATURAL_KEY = ["source", "supermarket", "product_ref"]
_ATTRIBUTE_COLUMNS = ["name", "brand", "category"]


def _latest_non_null(label: str) -> Column:
    """Return the latest non-null value (the smallest on ties) in a struct that can be re-aggregated with ``min``."""
    sort_key = struct(
        (-unix_micros("ingestion_time")).alias("age"), col(label).alias("value")
    )
    return F.min(when(isnotnull(label), sort_key)).alias(label)


def check_referential_integrity(facts: DataFrame, products: DataFrame) -> None:
    """Raise ValueError unless every fact's ``product_key`` names exactly one product."""
    unique_keys = products.groupBy("product_key").count().filter("count = 1")
    if (
        orphan := facts.select("product_key")
        .distinct()
        .join(unique_keys, "product_key", "left_anti")
        .first()
    ):
        raise ValueError(
            f"The product key {orphan.product_key} does not name exactly one product."
        )


def price_mart_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a product dimension and a fact table of lowest daily prices from the three product archives.

    HTML product cards have no code and are identified by title and brand. Rows without a valid price or
    identifier are quarantined. Writes ``products``, ``daily_prices``, ``quarantine`` and a row count ``report``
    under ``mart``.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/mart"
    is_card = col("source") == "html"
    quarantine_reason = when(
        coalesce(finite_or_null("price"), lit(0)) <= 0, "unusable_price"
    ).when(
        coalesce(when(is_card, col("name")).otherwise(col("code")), lit("")) == "",
        "no_identity",
    )
    listings = read_all_listings(spark, data_dir).withColumn(
        "reason", quarantine_reason
    )
    product_ref = when(is_card, concat_ws(" | ", "name", "brand")).otherwise(
        col("code")
    )
    daily_prices = (
        listings.filter("reason IS NULL")
        .withColumns(
            {"product_ref": product_ref, "price_date": local_date("ingestion_time")}
        )
        .groupBy(*_PRODUCT_NATURAL_KEY, "price_date")
        .agg(
            F.min("price").alias("price"),
            count("*").alias("sightings"),
            *map(_latest_non_null, _ATTRIBUTE_COLUMNS),
        )
    )
    report = listings.groupBy("source").agg(
        count("*").alias("input_rows"),
        count("reason").alias("quarantined_rows"),
        count_if(isnull("reason")).alias("kept_rows"),
    )
    staged_prices, *_ = run_concurrently(
        spark,
        lambda: stage(daily_prices),
        lambda: write_table(
            listings.filter("reason IS NOT NULL"), f"{output_path}/quarantine"
        ),
        lambda: write_table(report, f"{output_path}/report"),
    )

    product_attributes = staged_prices.groupBy(*_PRODUCT_NATURAL_KEY).agg(
        *[F.min(name)["value"].alias(name) for name in _ATTRIBUTE_COLUMNS]
    )
    products = write_table(
        product_attributes.withColumn("product_key", monotonically_increasing_id()),
        f"{output_path}/products",
    )
    fact_columns = ["price_date", "product_key", "price", "sightings"]
    facts = write_table(
        staged_prices.join(products, _PRODUCT_NATURAL_KEY).select(*fact_columns),
        f"{output_path}/daily_prices",
    )
    check_referential_integrity(facts, products)
    return facts.join(products, "product_key").select(
        *_PRODUCT_NATURAL_KEY, *fact_columns, *_ATTRIBUTE_COLUMNS
    )
