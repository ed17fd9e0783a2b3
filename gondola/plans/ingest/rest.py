"""Ingestion of REST storefronts: a category list, then offset-paginated products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from gondola.functions.json_values import merge_json_fields
from gondola.functions.local_time import iso_timestamp
from gondola.operators.responses import REST, explode_items
from gondola.operators.scans import stage_products
from gondola.operators.validation import (
    PRODUCT_FIELDS,
    validate_records,
    filter_valid_batches,
)
from gondola.plans.ingest.json_runs import (
    CATEGORY_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_ORDER,
    accept_or_quarantine,
    stage_validated_products,
    export_categories,
    export_valid_runs,
    read_log_and_runs,
    save_raw_during_export,
    stage_category_lists,
    tag_products,
    get_valid_categories,
    with_snapshot_name,
    build_work_list,
)
from gondola.workspace import resolve_output_folder


def ingest_categories(
    responses: DataFrame, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Save, validate and export the category lists of ``runs``; return the categories of valid runs."""
    folder = f"{output_dir}/rest/categories"
    items = explode_items(
        stage_category_lists(responses, runs).drop("body"),
        REST.category_path,
        REST.bare_list,
    )
    return save_raw_during_export(
        items,
        folder,
        to_json("item"),
        ["pos"],
        lambda: export_categories(items, folder),
    )


def ingest_products(
    responses: DataFrame,
    categories: DataFrame,
    output_dir: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Save, validate and export the products of the validated ``categories``; return the products of valid runs.

    Response columns listed in ``keep`` are passed through to the result.
    """
    folder = f"{output_dir}/rest/products"
    columns = [*PRODUCT_COLUMNS, *keep]
    work_list = with_snapshot_name(
        build_work_list(categories, REST, "retailer", "started_at"), "products"
    )
    work_list = work_list.withColumn("iso_time", iso_timestamp("started_at"))
    raw_json = merge_json_fields(
        col("item"),
        col("item_json"),
        category=col("category"),
        ingestion_time=col("iso_time"),
    )

    def validate_products(items: DataFrame) -> DataFrame:
        validated = validate_records(tag_products(items), PRODUCT_FIELDS)
        return validated.select(
            *columns, "category_key", "errors", "snapshot", raw_json.alias("raw")
        )

    def export_products() -> DataFrame:
        valid_records = filter_valid_batches(
            records.select(*columns, "errors"), ["run_id"]
        )
        return export_valid_runs(
            records, valid_records, PRODUCT_FIELDS, folder, PRODUCT_ORDER
        )

    records = stage_products(responses, REST, work_list, validate_products).withColumn(
        "retailer", col("supermarket")
    )
    return save_raw_during_export(
        records, folder, col("raw"), PRODUCT_ORDER, export_products
    )


def rest_categories_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each REST run's category response into a raw snapshot and a validated category CSV.

    A single invalid record rejects the run's entire list, but the raw snapshot is still saved.
    """
    responses, runs = read_log_and_runs(spark, data_dir, REST)
    return ingest_categories(
        responses, runs, resolve_output_folder(spark, output_dir)
    ).select(*CATEGORY_COLUMNS)


def rest_products_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Paginate through each REST run's categories, snapshot the tagged products, then validate and export them.

    A single invalid record rejects all of the run's products, so a run is never partially exported.
    """
    responses, runs = read_log_and_runs(spark, data_dir, REST)
    return ingest_products(
        responses,
        get_valid_categories(responses, runs, REST),
        resolve_output_folder(spark, output_dir),
    )


def rest_products_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load REST products with row-level validation, quarantining invalid records instead of rejecting the run."""
    validated = stage_validated_products(
        *read_log_and_runs(spark, data_dir, REST), REST
    )
    return accept_or_quarantine(
        validated, f"{resolve_output_folder(spark, output_dir)}/rest/products"
    )
