"""Data quality reports for the JSON sources: page states, rejected records, record counts and schemas."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    timestamp_seconds,
    transform,
    when,
)

from gondola.functions.json_values import as_string, as_integral_decimal
from gondola.operators.batches import compare_consecutive_runs, union_batches
from gondola.operators.profiling import count_products
from gondola.operators.records import count_fields, infer_table
from gondola.operators.responses import (
    GRAPHQL,
    JSON_SOURCES,
    PRODUCT_PAGE_KEY,
    REST,
    SCAN_KEY,
    JsonSource,
    extract_path,
    get_latest_page_states,
    records_digest,
)
from gondola.operators.scans import scan_categories, scan_products, summarise_pages
from gondola.operators.validation import (
    CATEGORY_FIELDS,
    PRODUCT_FIELDS,
    validate_records,
    default_ingestion_time,
    tag_category,
    tag_retailer,
    explode_validation_errors,
)
from gondola.sources.sinks import write_table
from gondola.sources.tables import read_table
from gondola.workspace import run_concurrently, materialize, resolve_output_folder


def _with_source_name(df: DataFrame, source: JsonSource) -> DataFrame:
    return df.select(lit(source.name).alias("source"), "*")


def json_page_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every REST and GraphQL page as ok, empty, failed or malformed, and count its records."""

    def get_page_states(source: JsonSource) -> DataFrame:
        return _with_source_name(
            get_latest_page_states(read_table(spark, data_dir, source.table), source),
            source,
        )

    return union_batches(*map(get_page_states, JSON_SOURCES)).drop("fetched_at")


def product_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all field validation errors in REST product records, to help diagnose and repair rejected runs."""
    items = scan_products(read_table(spark, data_dir, REST.table), REST)
    tagged = tag_category(tag_retailer(items, col("retailer")), col("fetched_at"))
    errors = explode_validation_errors(
        validate_records(tagged, PRODUCT_FIELDS), [*PRODUCT_PAGE_KEY, "pos"]
    )
    return write_table(
        errors, f"{resolve_output_folder(spark, output_dir)}/rejects/products"
    )


def category_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all field validation errors in the REST and GraphQL category lists."""

    def get_validation_errors(source: JsonSource) -> DataFrame:
        items = scan_categories(read_table(spark, data_dir, source.table), source)
        # Placeholders are enough: errors depend on which tags are set, not on their values.
        tagged = default_ingestion_time(
            tag_retailer(items, lit("")), timestamp_seconds(lit(0))
        )
        return _with_source_name(
            explode_validation_errors(
                validate_records(tagged, CATEGORY_FIELDS), ["run_id", "pos"]
            ),
            source,
        )

    rejects = union_batches(*map(get_validation_errors, JSON_SOURCES))
    return write_table(
        rejects, f"{resolve_output_folder(spark, output_dir)}/rejects/categories"
    )


def product_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected GraphQL products per page, category and run, and in total."""
    return count_products(
        summarise_pages(read_table(spark, data_dir, GRAPHQL.table), GRAPHQL)
    )


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with identical records within a scan, which suggests the server ignores the page number."""

    def find_duplicate_pages(source: JsonSource) -> DataFrame:
        pages = summarise_pages(
            read_table(spark, data_dir, source.table),
            source,
            digest=records_digest(source),
        )
        digest_counts = pages.groupBy(*SCAN_KEY, "digest").agg(
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            count("*").alias("pages"),
        )
        return _with_source_name(
            digest_counts.filter("pages > 1").drop("digest"), source
        )

    return union_batches(*map(find_duplicate_pages, JSON_SOURCES))


def graphql_scan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each GraphQL scan's collected counts with the totals that the server reported on page 1."""

    def extract_pagination_value(path: str) -> Column:
        value = extract_path(f"[0].data.getProductsByCategory.pagination.{path}")
        return when(col("page_no") == 1, as_integral_decimal(value).try_cast("int"))

    products = extract_path("".join(GRAPHQL.product_path), "array<struct<sku variant>>")
    pages = summarise_pages(
        read_table(spark, data_dir, GRAPHQL.table),
        GRAPHQL,
        skus=transform(products, lambda product: as_string(product["sku"])),
        reported_pages=extract_pagination_value("pages"),
        reported_total=extract_pagination_value("total.value"),
    )
    return (
        pages.withColumn("sku", explode("skus"))
        .groupBy(*SCAN_KEY, "pages_read")
        .agg(
            count("*").alias("records"),
            count_distinct("sku").alias("distinct_skus"),
            F.max("reported_pages").alias("reported_pages"),
            F.max("reported_total").alias("reported_total"),
        )
        .withColumn("shortfall", expr("reported_total - distinct_skus"))
    )


def record_schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw products with one column per JSON key, and report each key's types and completeness per retailer."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/inferred"
    key_columns = ["retailer", *PRODUCT_PAGE_KEY, "pos"]

    def infer_and_profile(source: JsonSource) -> DataFrame:
        items = materialize(
            scan_products(read_table(spark, data_dir, source.table), source).select(
                *key_columns, "item"
            )
        )
        field_counts = materialize(count_fields(items, ["retailer"]))
        write_table(
            infer_table(items, field_counts, key_columns),
            f"{output_path}/{source.name}",
        )
        return _with_source_name(field_counts, source)

    field_counts = union_batches(
        *run_concurrently(
            spark, *[partial(infer_and_profile, source) for source in JSON_SOURCES]
        )
    )
    record_counts = field_counts.filter("field IS NULL").selectExpr(
        "source", "retailer", "count AS records"
    )
    field_stats = (
        field_counts.filter("field IS NOT NULL")
        .groupBy("source", "retailer", "field")
        .agg(
            F.sum("count").alias("present"),
            expr("sum(if(json_type = 'null', 0, count)) AS non_null"),
            expr(
                "array_join(sort_array(collect_set(nullif(json_type, 'null'))), ',') AS json_types"
            ),
        )
    )
    return field_stats.join(record_counts, ["source", "retailer"]).select(
        "source", "retailer", "field", "records", "present", "non_null", "json_types"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys and value types added to or removed from a store's REST products between consecutive runs."""
    items = scan_products(read_table(spark, data_dir, REST.table), REST)
    field_counts = materialize(
        count_fields(items, ["run_id"]).filter("json_type != 'null'")
    )
    compared = compare_consecutive_runs(
        field_counts, read_table(spark, data_dir, "crawl_runs"), ["field", "json_type"]
    )
    return compared.filter("before IS NULL OR now IS NULL").selectExpr(
        "run_id",
        "field",
        "json_type",
        "previous_run_id",
        "if(before IS NULL, 'added', 'removed') AS drift",
        "coalesce(now, before) AS records",
    )
