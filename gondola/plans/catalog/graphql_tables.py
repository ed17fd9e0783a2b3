"""Build typed tables from the nested records of GraphQL storefronts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform
from pyspark.sql.types import StructType

from gondola.operators.records import flatten_category_tree, records_to_table
from gondola.operators.responses import GRAPHQL, PRODUCT_PAGE_KEY
from gondola.operators.scans import scan_categories, scan_products
from gondola.sources.sinks import write_table
from gondola.sources.tables import read_table
from gondola.workspace import resolve_output_folder

# Schema for the 45 GraphQL product fields. Fields whose type differs between storefronts are kept as variants.
_TAXES_TYPE = "array<struct<taxId string, taxName string, taxType string, taxValue double, taxSubTotal double>>"
_CATEGORIES_TYPE = """array<struct<
    reference string, name string, shortName string, slug string, path string, categoryNamesPath string,
    photoUrl string, imageUrl string, level bigint, boost double, active boolean, hasChildren boolean,
    isAvailableInHome boolean, isFeatured boolean, isAssociatedToCatalog boolean>>"""
PRODUCT_SCHEMA = f"""
    sku string, name string, slug string, brand string, description string, unit string, subUnit string,
    price double, previousPrice double, priceBeforeTaxes double, taxTotal double, pricePerSubUnit double,
    previousPricePerSubUnit double, subQty double, minQty double, maxQty double, clickMultiplier double,
    stock double, securityStock double, boost double, score double,
    isActive boolean, isAvailable boolean, isVariant boolean, isDominant boolean, hasAgeRestriction boolean,
    ean array<string>, photosUrl variant, location variant, nutritionalDetails variant,
    relatedProducts variant, ingredients variant, stockWarning variant, productVariants variant, seals variant,
    taxes {_TAXES_TYPE},
    promotion struct<
        type string, description string, isActive boolean, startDateTime string, endDateTime string,
        conditions array<struct<
            quantity double, price double, priceBeforeTaxes double, taxTotal double, taxes {_TAXES_TYPE}>>>,
    promotions array<struct<
        type string, description string, promotionReference string, isActive boolean,
        startDateTime string, endDateTime string,
        conditions array<struct<field string, operator string, value variant, values variant>>,
        benefit struct<type string, label string, value variant, values variant, imagesURL variant>>>,
    categories {_CATEGORIES_TYPE},
    categoriesData {_CATEGORIES_TYPE},
    formats array<struct<
        format string, unitEquivalence string, equivalence double, clickMultiplier double,
        minQty double, maxQty double>>,
    tags array<struct<
        name string, description string, tagReference string, textColor string, backgroundColor string,
        enabled boolean, filter variant>>,
    specifications array<struct<title string, values array<struct<label string, value string>>>>,
    promoted struct<
        isPromoted boolean, onLoadBeacon string, onViewBeacon string, onClickBeacon string,
        onWishlistBeacon string, onBasketChangeBeacon string>,
    nutritionalDetailsInformation struct<
        servingName string, servingSize string, servingUnit string, servingsPerPortion string,
        bottomInfo string,
        nutritionalTable array<struct<
            nutrientName string, quantity string, unit string, quantityPerPortion string, dailyValue string>>>
"""

_PRICING_FIELDS = """
    sku name slug brand description unit subUnit price previousPrice priceBeforeTaxes taxTotal
    pricePerSubUnit subQty minQty maxQty stock isActive isAvailable hasAgeRestriction ean taxes""".split()


def graphql_product_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all fields of the raw GraphQL products as a typed table, and return the pricing columns.

    Taxes and promotions stay nested. A value of the wrong type becomes null without affecting other fields.
    """
    record_key = [*PRODUCT_PAGE_KEY, "pos"]
    items = scan_products(read_table(spark, data_dir, GRAPHQL.table), GRAPHQL)
    table = write_table(
        records_to_table(items, StructType.fromDDL(PRODUCT_SCHEMA), record_key),
        f"{resolve_output_folder(spark, output_dir)}/graphql/product_table",
    )
    conditions = transform(
        "promotion.conditions",
        lambda condition: condition.dropFields("priceBeforeTaxes", "taxTotal", "taxes"),
    )
    promotion = col("promotion").withField("conditions", conditions)
    return table.select(*record_key, *_PRICING_FIELDS, promotion.alias("promotion"))


def graphql_category_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 4
) -> DataFrame:
    """Flatten each run's GraphQL category tree into nodes with parent, name path and subtree size."""
    roots = scan_categories(read_table(spark, data_dir, GRAPHQL.table), GRAPHQL)
    return flatten_category_tree(roots, ["run_id"], max_depth)
