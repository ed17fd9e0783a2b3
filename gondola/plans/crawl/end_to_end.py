"""End-to-end job that fetches queued requests, ingests the responses and exports the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gondola.operators.batches import union_batches
from gondola.operators.live_fetch import SECONDS_PER_REQUEST, Transport
from gondola.plans.crawl.fetching import (
    fetch_html_captured,
    fetch_json_captured,
    live_crawl,
    read_fetched_responses,
)
from gondola.plans.ingest.all_retailers import ingest_runs, read_runs_with_source
from gondola.sources.tables import SOURCES
from gondola.workspace import run_concurrently, resolve_output_folder

# Select expressions that map each source's product columns to the common schema.
_PRODUCT_FIELDS = {
    "rest": [
        "category AS category_key",
        "0 AS leaf_pos",
        "supermarket",
        "code",
        "name",
        "price",
    ],
    "graphql": [
        "category_key",
        "0 AS leaf_pos",
        "retailer AS supermarket",
        "sku AS code",
        "name",
    ],
    "html": [
        "url_categoria AS category_key",
        "leaf_pos",
        "supermercado AS supermarket",
        "titulo AS name",
        "precio",
    ],
}


def _read_captured_responses(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    run_concurrently(
        spark,
        lambda: fetch_json_captured(spark, data_dir, output_dir),
        lambda: fetch_html_captured(spark, data_dir, output_dir),
    )
    return {
        source: read_fetched_responses(spark, output_dir, source) for source in SOURCES
    }


def fetch_and_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    seconds_per_request: float = SECONDS_PER_REQUEST,
) -> DataFrame:
    """Fetch every queued request, persist the responses and ingest all runs from only those responses.

    Captured responses are replayed by default. If ``transport`` is given, ``live_crawl`` sends the requests missing
    from its log in ``output_dir``, and that log is ingested. Writes the outputs of both the fetch jobs and the
    all-retailer ingestion. Returns the products from all sources, each with the ID of its originating request.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if transport:
        response_log = live_crawl(
            spark, data_dir, output_path, transport, seconds_per_request
        )
        responses = {
            source: response_log.filter(col("source") == source).drop("source")
            for source in SOURCES
        }
    else:
        responses = _read_captured_responses(spark, data_dir, output_path)
    ingested = ingest_runs(
        read_runs_with_source(spark, data_dir),
        responses.get,
        output_path,
        keep=["response_id"],
    )

    def select_with_lineage(source: str) -> DataFrame:
        _, products = ingested[source]
        renamed = products.selectExpr(
            "run_id",
            "page_no",
            "pos",
            "response_id AS request_id",
            *_PRODUCT_FIELDS[source]
        )
        return renamed.filter("page_no IS NOT NULL").withColumn("source", lit(source))

    lineage_columns = [
        "run_id",
        "category_key",
        "leaf_pos",
        "page_no",
        "pos",
        "request_id",
        "source",
    ]
    return union_batches(*map(select_with_lineage, SOURCES)).select(
        *lineage_columns, "supermarket", "code", "name", "price", "precio"
    )
