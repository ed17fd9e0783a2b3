"""Approximate aggregations using mergeable sketches, where an exact result would shuffle every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from gondola.functions.local_time import local_month, local_week
from gondola.plans.prices.market import read_barcoded_listings
from gondola.sources.sinks import write_table
from gondola.sources.tables import read_table
from gondola.workspace import materialize, resolve_output_folder

# Sketch sizes: about 0.8% distinct count error, 0.1% quantile rank error and 0.008 Jaccard overlap error.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 1000
_THETA_BITS = 12

_TILES_PER_SIDE = 8
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct codes per supermarket and month, merging the stored HLL sketches for all subtotals."""
    sketches = (
        read_table(spark, data_dir, "price_listings")
        .filter("code IS NOT NULL")
        .groupBy("supermarket", local_month("ingestion_time").alias("month_start"))
        # Hash the code first, because the HLL sketch ignores empty strings.
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("code"), _HLL_BITS).alias("codes"),
        )
    )
    stored_sketches = write_table(
        sketches, f"{resolve_output_folder(spark, output_dir)}/code_sketches"
    )
    return stored_sketches.cube("supermarket", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("codes")).alias("distinct_codes"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly price quantiles of each category across all supermarkets."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "price_listings")
        .filter("price > 0")
        .groupBy("category", local_week("ingestion_time").alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def approx_assortment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard overlap of barcode assortments for every pair of supermarkets.

    Each assortment is reduced to one theta sketch, so the cost of the self-join is proportional to its output.
    The join is partitioned over a grid of tiles, with each pair of supermarkets assigned to exactly one tile.
    """
    assortments = read_barcoded_listings(spark, data_dir).groupBy("supermarket")
    sketches = materialize(
        assortments.agg(theta_sketch_agg("code", _THETA_BITS).alias("codes"))
    )
    hash_bucket = f"pmod(hash(supermarket), {_TILES_PER_SIDE})"
    all_buckets = f"explode(sequence(0, {_TILES_PER_SIDE - 1}))"
    left, right = (
        sketches.selectExpr(
            f"supermarket AS supermarket_{side}",
            f"codes AS codes_{side}",
            f"{tile_x} AS across",
            f"{tile_y} AS down",
        )
        for side, tile_x, tile_y in (
            ("a", hash_bucket, all_buckets),
            ("b", all_buckets, hash_bucket),
        )
    )
    union = theta_union("codes_a", "codes_b", _THETA_BITS)
    # Intersect with the union so that both estimates use the same sample and the ratio is at most 1.
    intersection = theta_intersection(theta_intersection("codes_a", "codes_b"), union)
    overlap = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    pairs = left.join(right, ["across", "down"]).filter("supermarket_a < supermarket_b")
    return pairs.select("supermarket_a", "supermarket_b", overlap.alias("overlap"))
