"""Schemas and readers for the input tables. Each table is a file or directory named ``<name>.parquet``."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gondola.operators.batches import union_batches

SOURCES = ("rest", "graphql", "html")

# Caps the micro-batch size, which also limits how many rows a single key can send to one task.
MAX_BYTES_PER_TRIGGER = 16 * 2**30
UNLIMITED_FILE_AGE = "36500d"

_RESPONSE_SCHEMA = """
    response_id bigint, run_id bigint, retailer string, entity string, category_key string, page_no int,
    method string, url string, payload string, status int, body string, error string,
    fetched_at timestamp, elapsed_ms int"""

SCHEMAS = {
    "retailers": "retailer string, source string, base_url string, client_id string, product_query string",
    "crawl_runs": "run_id bigint, retailer string, store_reference string, started_at timestamp",
    "crawl_requests": """
        request_id bigint, run_id bigint, retailer string, entity string, category_key string, page_no int,
        method string, url string, payload string, headers array<struct<name string, value string>>,
        queued_at timestamp""",
    "rest_responses": _RESPONSE_SCHEMA,
    "graphql_responses": _RESPONSE_SCHEMA,
    "html_responses": _RESPONSE_SCHEMA,
    "output_files": "path string, content string, modified_at timestamp",
    "price_listings": """
        code string, name string, price bigint, category string, supermarket string,
        ingestion_time timestamp, loaded_at timestamp""",
    "catalog_products": """
        record_id bigint, retailer string, captured_at timestamp, sku string, name string, brand string,
        description string, sub_unit string, sub_qty double, price double, previous_price double,
        price_before_taxes double, tax_total double, stock double, is_available boolean,
        ean array<string>, related_products array<string>,
        categories array<struct<reference string, name string, level int>>,
        taxes array<struct<tax_name string, tax_value double, tax_sub_total double>>,
        promotion struct<
            type string, is_active boolean, start_date_time timestamp, end_date_time timestamp,
            conditions array<struct<quantity double, price double>>>,
        specifications array<struct<title string, entries array<struct<label string, value string>>>>""",
    "product_cards": """
        card_id bigint, titulo string, marca string, precio string, unidad_medida string,
        categoria_nivel_1 string, categoria_nivel_2 string, categoria_nivel_3 string, url_categoria string,
        ingestion_time timestamp, supermercado string""",
    "match_labels": """
        pair_id bigint, retailer_a string, name_a string, price_a bigint,
        retailer_b string, name_b string, price_b bigint, is_match boolean""",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as a file stream that also picks up files added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**file_stream_options())
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def file_stream_options() -> dict[str, str]:
    """Return file source options that cap the micro-batch size and lift Spark's default one-week file age limit."""
    return {
        "maxBytesPerTrigger": str(MAX_BYTES_PER_TRIGGER),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }


def read_responses(
    spark: SparkSession,
    data_dir: str,
    sources: Iterable[str] = SOURCES,
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> DataFrame:
    """Union the response logs of ``sources``, adding a ``source`` column to identify each row's origin."""
    return union_batches(
        *[
            read(spark, data_dir, f"{source}_responses").withColumn(
                "source", lit(source)
            )
            for source in sources
        ]
    )
