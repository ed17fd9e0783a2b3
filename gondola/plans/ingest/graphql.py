"""Ingestion of GraphQL storefronts: a category tree, then numbered pages of nested products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, try_variant_get

from gondola.functions.json_values import as_string
from gondola.operators.responses import GRAPHQL, explode_items
from gondola.operators.scans import stage_products
from gondola.plans.ingest.json_runs import (
    CATEGORY_COLUMNS,
    accept_or_quarantine,
    stage_validated_products,
    export_categories,
    read_log_and_runs,
    save_raw,
    save_raw_during_export,
    stage_category_lists,
    get_valid_categories,
    with_snapshot_name,
    build_work_list,
)
from gondola.workspace import resolve_output_folder

_PRODUCT_ORDER = ["category_key", "page_no", "pos"]


def ingest_categories(
    responses: DataFrame, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Save each run's full category response, then validate, export and return its root categories."""
    folder = f"{output_dir}/graphql/categories"
    documents = stage_category_lists(responses, runs)
    # Line breaks in valid JSON are only whitespace, so they can be stripped to fit the response on one line.
    parsed_documents = documents.filter("document IS NOT NULL")
    json_line = regexp_replace("body", r"[\r\n]+", "")
    root_categories = explode_items(
        documents.drop("body"), GRAPHQL.category_path, GRAPHQL.bare_list
    )
    return save_raw_during_export(
        parsed_documents,
        folder,
        json_line,
        [],
        lambda: export_categories(root_categories, folder),
    )


def ingest_products(
    responses: DataFrame,
    categories: DataFrame,
    output_dir: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Save the raw products of the validated ``categories`` and return them with ``item`` as a JSON string.

    Response columns listed in ``keep`` are passed through to the result.
    """
    work_list = with_snapshot_name(
        build_work_list(categories, GRAPHQL, "retailer", "started_at"), "products"
    )
    item_fields = [
        as_string(try_variant_get("item", f"$.{key}", "variant")).alias(key)
        for key in ("sku", "name")
    ]
    columns = [
        "run_id",
        *_PRODUCT_ORDER,
        "retailer",
        *item_fields,
        col("item_json").alias("item"),
        "snapshot",
        *keep,
    ]
    products = stage_products(
        responses, GRAPHQL, work_list, lambda items: items.select(*columns)
    )
    save_raw(products, f"{output_dir}/graphql/products", col("item"), _PRODUCT_ORDER)
    return products.drop("snapshot")


def graphql_categories_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each GraphQL run's batched response into a raw snapshot and a validated CSV of root categories."""
    responses, runs = read_log_and_runs(spark, data_dir, GRAPHQL)
    return ingest_categories(
        responses, runs, resolve_output_folder(spark, output_dir)
    ).select(*CATEGORY_COLUMNS)


def graphql_products_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Paginate through each GraphQL run's root categories and save all products, unvalidated, as a snapshot."""
    responses, runs = read_log_and_runs(spark, data_dir, GRAPHQL)
    return ingest_products(
        responses,
        get_valid_categories(responses, runs, GRAPHQL),
        resolve_output_folder(spark, output_dir),
    )


def graphql_products_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate GraphQL products into the same schema as REST products, quarantining invalid records."""
    validated = stage_validated_products(
        *read_log_and_runs(spark, data_dir, GRAPHQL), GRAPHQL
    )
    return accept_or_quarantine(
        validated, f"{resolve_output_folder(spark, output_dir)}/graphql/products"
    )
