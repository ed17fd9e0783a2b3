"""Tables maintained by incremental upserts.

Every merge is idempotent and independent of load order, so an interrupted job can safely be rerun
with the same ``output_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from gondola.operators.responses import (
    JSON_SOURCES,
    PAGE_KEY,
    REST,
    get_latest_responses,
)
from gondola.operators.series import PRODUCT_KEY
from gondola.operators.validation import filter_valid_batches
from gondola.plans.ingest.json_runs import (
    stage_validated_products,
    read_log_and_runs,
    read_valid_categories,
)
from gondola.sources.sinks import folder_name
from gondola.sources.tables import SOURCES, read_responses, read_table
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import resolve_output_folder, stage

_STORED_PAGE_KEY = [*PAGE_KEY, "source"]
_CATEGORY_KEY = ["supermarket", "id"]


def merge_responses(spark: SparkSession, path: str, responses: DataFrame) -> DataFrame:
    """Upsert responses with a ``source`` column into the table of latest attempts at ``path``, and return it."""
    store = VersionedTable(spark, path, partition_by=["source", "retailer_folder"])
    updates = responses.withColumn("retailer_folder", folder_name(col("retailer")))
    store.upsert(
        updates,
        _STORED_PAGE_KEY,
        lambda rows: get_latest_responses(rows, _STORED_PAGE_KEY),
    )
    return store.read()


def response_store_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the three response logs, one load each, into a table of each page's latest attempt."""
    path = f"{resolve_output_folder(spark, output_dir)}/response_store"
    for source in SOURCES:
        latest_responses = merge_responses(
            spark, path, read_responses(spark, data_dir, [source])
        )
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return latest_responses.select(
        "source",
        *PAGE_KEY,
        "response_id",
        "retailer",
        "status",
        "error",
        "fetched_at",
        body_bytes,
    )


def _aggregate_current_prices(rows: DataFrame) -> DataFrame:
    sort_key = "struct(-unix_micros(ingestion_time), price, category, name IS NULL, name, ingestion_time)"
    products = rows.groupBy(*PRODUCT_KEY).agg(
        expr(f"min({sort_key}) AS winner"),
        F.min("first_seen").alias("first_seen"),
        expr("if(min(origin) = max(origin), min(origin), 'both') AS origin"),
    )
    latest_columns = [
        f"winner.{name}" for name in ("name", "price", "category", "ingestion_time")
    ]
    return products.select(*PRODUCT_KEY, *latest_columns, "first_seen", "origin")


def merge_current_prices(
    table: VersionedTable, products: DataFrame, origin: str
) -> None:
    """Upsert Product rows from ``origin``, keeping the latest row per product and breaking ties by lowest price."""
    updates = products.filter("code IS NOT NULL").withColumns(
        {"first_seen": col("ingestion_time"), "origin": lit(origin)}
    )
    table.upsert(updates, PRODUCT_KEY, _aggregate_current_prices)


def current_prices_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each product's current price by loading the archive, then upserting the valid REST runs."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_prices"
    )
    merge_current_prices(
        table, read_table(spark, data_dir, "price_listings"), "archive"
    )
    validated = stage_validated_products(
        *read_log_and_runs(spark, data_dir, REST), REST
    )
    merge_current_prices(table, filter_valid_batches(validated, ["run_id"]), "crawl")
    return table.read()


def _aggregate_observations(
    sightings: DataFrame, key: Sequence[str] = tuple(_CATEGORY_KEY)
) -> DataFrame:
    return sightings.groupBy(*key).agg(
        F.max("newest").alias("newest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("runs").alias("runs"),
    )


def merge_categories(
    spark: SparkSession, path: str, categories: DataFrame, source: str
) -> DataFrame:
    """Upsert validated categories with their run's ``started_at`` into the table at ``path``, and return it.

    Each load is appended to a write-ahead log and then applied to the table. A run counts toward a category
    only if that (run, category) pair is not already logged. Only log entries for the load's own runs are read.
    """
    dimension = VersionedTable(spark, path)
    log = VersionedTable(spark, f"{path}/log")

    def apply_last_logged_load() -> None:
        dimension.upsert(
            log.read_newest_write(),
            _CATEGORY_KEY,
            _aggregate_observations,
            log.last_load,
        )

    key = ["run_id", *_CATEGORY_KEY]
    newest_expr = f"struct(started_at, run_id, -pos AS place, {source == REST.name} AS is_rest, name, slug) AS newest"
    updates = categories.selectExpr(
        *key,
        newest_expr,
        "started_at AS first_seen",
        "started_at AS last_seen",
        "0L AS runs",
    )
    observations = stage(_aggregate_observations(updates, key)).withColumn(
        "runs", lit(1)
    )
    if log.exists:
        apply_last_logged_load()
        already_counted = (
            log.read_keys(observations.select(*key))
            .filter("runs = 1")
            .selectExpr(*key, "0 AS runs")
        )
        observations = (
            observations.drop("runs")
            .join(already_counted, key, "left")
            .fillna(1, ["runs"])
        )
    log.append(observations, (log.last_load or 0) + 1)
    apply_last_logged_load()
    return dimension.read().select(
        *_CATEGORY_KEY, "newest.name", "newest.slug", "first_seen", "last_seen", "runs"
    )


def category_dimension_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a category dimension across REST and GraphQL runs, with the latest name and first/last seen times."""
    path = f"{resolve_output_folder(spark, output_dir)}/category_dimension"
    for source in JSON_SOURCES:
        dimension = merge_categories(
            spark, path, read_valid_categories(spark, data_dir, source), source.name
        )
    return dimension
