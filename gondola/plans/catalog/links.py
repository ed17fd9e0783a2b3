"""Link products by name similarity, shared barcodes and retailers' related-product links."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    md5,
    when,
)

from gondola.functions.retail import is_usable_barcode
from gondola.functions.text import keep_alphanumeric, normalize_text, extract_tokens
from gondola.operators.batches import with_column_once, look_up, union_batches
from gondola.operators.graphs import connected_components, page_rank
from gondola.operators.nearest import find_nearest_texts
from gondola.operators.ranking import first_per_key
from gondola.operators.series import PRODUCT_KEY, SKU_KEY, get_latest_records
from gondola.operators.similarity import find_similar_sets
from gondola.sources.tables import read_table
from gondola.workspace import materialize, stage

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)
TITLE_SIMILARITY_THRESHOLD = 0.7


def _read_named_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_listings").filter(
        "code IS NOT NULL AND name IS NOT NULL"
    )


def product_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cross-supermarket product pairs whose latest names have a token similarity of at least 0.8.

    Token sets are deduplicated before comparison. Matches are joined to supermarkets first and to product
    codes second, so products with the same name in one supermarket are never paired with each other.
    """
    products = materialize(
        _read_named_listings(spark, data_dir)
        .groupBy(*PRODUCT_KEY, "name")
        .agg(F.max("ingestion_time").alias("last_seen"))
        .groupBy(*PRODUCT_KEY)
        .agg(expr("min_by(name, struct(-unix_micros(last_seen), name)) AS name"))
        .select(*PRODUCT_KEY, extract_tokens(normalize_text("name")).alias("tokens"))
        .filter("size(tokens) > 0")
        .withColumn("set_id", md5(array_join("tokens", " ")))
    )
    exclusive_supermarket = expr(
        "if(min(supermarket) = max(supermarket), min(supermarket), NULL) AS owner"
    )
    token_sets = products.groupBy("set_id", "tokens").agg(exclusive_supermarket)
    similar_pairs = union_batches(
        token_sets.selectExpr("set_id AS set_a", "set_id AS set_b", "1D AS similarity"),
        find_similar_sets(token_sets, NAME_SIMILARITY_THRESHOLD).selectExpr(
            "stack(2, set_a, set_b, set_b, set_a) AS (set_a, set_b)", "similarity"
        ),
    )
    left, right = (
        products.select("set_id", *PRODUCT_KEY).toDF(
            f"set_{side}", f"supermarket_{side}", f"code_{side}"
        )
        for side in "ab"
    )
    return (
        similar_pairs.join(left.drop("code_a").distinct(), "set_a")
        .join(right.drop("code_b").distinct(), "set_b")
        .filter("supermarket_a < supermarket_b")
        .join(left, ["set_a", "supermarket_a"])
        .join(right, ["set_b", "supermarket_b"])
        .select("supermarket_a", "code_a", "supermarket_b", "code_b", "similarity")
    )


def approx_card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match card titles, which lack a product code, to the most similar name among listings that have one."""

    def normalize_distinct_texts(df: DataFrame, text_column: str) -> DataFrame:
        return (
            df.select(text_column)
            .distinct()
            .withColumn("form", keep_alphanumeric(normalize_text(text_column)))
        )

    titles = materialize(
        normalize_distinct_texts(read_table(spark, data_dir, "product_cards"), "titulo")
    )
    names = normalize_distinct_texts(_read_named_listings(spark, data_dir), "name")
    names = materialize(names.groupBy("form").agg(F.min("name").alias("matched_name")))
    return (
        find_nearest_texts(
            titles.select("form").distinct(), names, TITLE_SIMILARITY_THRESHOLD
        )
        .join(names.withColumnRenamed("form", "match"), "match")
        .join(titles, "form")
        .select("titulo", "matched_name", "similarity")
    )


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products across retailers and barcode changes, using connected components over shared barcodes.

    Nodes are barcodes and edges connect barcodes of the same product, so a barcode shared by many
    products adds no extra edges.
    """
    barcodes = materialize(
        read_table(spark, data_dir, "catalog_products")
        .filter("sku IS NOT NULL")
        .select(*SKU_KEY, explode_outer("ean").alias("ean"))
        .distinct()
        .select(
            *SKU_KEY,
            when(is_usable_barcode(col("ean")), col("ean").try_cast("bigint")).alias(
                "barcode"
            ),
        )
    )
    products = barcodes.groupBy(*SKU_KEY).agg(F.min("barcode").alias("node"))
    edges = (
        look_up(barcodes, products, SKU_KEY)
        .filter("barcode != node")
        .select("barcode", "node")
    )
    members = materialize(
        products.join(connected_components(edges), "node", "left").selectExpr(
            *SKU_KEY,
            "lpad(CAST(coalesce(component, node) AS string), 13, '0') AS cluster_barcode",
        )
    )
    clustered_products = members.filter("cluster_barcode IS NOT NULL")
    cluster_sizes = clustered_products.groupBy("cluster_barcode").agg(
        count("*").alias("cluster_products"),
        count_distinct("retailer").alias("cluster_retailers"),
    )
    clusters = look_up(members, cluster_sizes, ["cluster_barcode"], "left")
    return clusters.fillna(1, ["cluster_products", "cluster_retailers"])


def _read_category_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (retailer, category, barcode) rows from the listings and the catalogue's top-level categories."""
    catalog_barcodes = (
        read_table(spark, data_dir, "catalog_products")
        .selectExpr(
            "retailer",
            "explode(filter(categories, entry -> entry.level = 1).reference) AS category",
            "ean",
        )
        .selectExpr("retailer", "category", "explode(ean) AS barcode")
    )
    listing_barcodes = read_table(spark, data_dir, "price_listings").select(
        "supermarket", "category", "code"
    )
    barcodes = with_column_once(
        catalog_barcodes.union(listing_barcodes).dropna().distinct(),
        "usable",
        is_usable_barcode(col("barcode")),
    )
    return stage(barcodes.filter("usable").drop("usable"))


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its best match at every other retailer, by Jaccard similarity of their barcodes.

    Barcodes are deduplicated per category, so self-join fan-out is bounded by the number of categories, not listings.
    """
    category_key = ["retailer", "category"]
    other_key = ["other_retailer", "other_category"]
    barcodes = _read_category_barcodes(spark, data_dir)
    category_sizes = barcodes.groupBy(*category_key).count()
    overlaps = (
        barcodes.join(barcodes.toDF(*other_key, "barcode"), "barcode")
        .filter("retailer != other_retailer")
        .groupBy(*category_key, *other_key)
        .agg(count("*").alias("shared"))
        .join(category_sizes.toDF(*category_key, "size"), category_key)
        .join(category_sizes.toDF(*other_key, "other_size"), other_key)
        .selectExpr(
            *category_key,
            *other_key,
            "shared",
            "shared / (size + other_size - shared) AS similarity",
        )
    )
    match_order = [desc("similarity"), desc("shared"), "other_category"]
    best_matches = stage(
        first_per_key(overlaps, [*category_key, "other_retailer"], match_order)
    )
    reverse_matches = best_matches.select(*other_key, *category_key, lit(True)).toDF(
        *category_key, *other_key, "is_mutual"
    )
    return best_matches.join(
        reverse_matches, [*category_key, *other_key], "left"
    ).fillna({"is_mutual": False})


def related_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how prominently each retailer features its products, by PageRank over related-product links."""
    latest_records = get_latest_records(read_table(spark, data_dir, "catalog_products"))
    products = materialize(
        latest_records.selectExpr(
            "retailer AS graph", "sku AS node", "related_products"
        )
    )
    edges = (
        products.select(
            "graph", "node", explode(array_distinct("related_products")).alias("target")
        )
        .filter("target != node")
        .join(
            products.selectExpr("graph", "node AS target"),
            ["graph", "target"],
            "left_semi",
        )
    )
    ranks = page_rank(products.select("graph", "node"), materialize(edges))
    return ranks.withColumnsRenamed({"graph": "retailer", "node": "sku"})
