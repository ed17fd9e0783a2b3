"""Request planning: work lists, page requests and resume points for incomplete scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    current_timestamp,
    expr,
    greatest,
    lit,
    substring_index,
    when,
    xxhash64,
)

from gondola.functions.text import display_label
from gondola.functions.web import (
    REST_CATEGORY_ENDPOINT,
    category_payload,
    offset_url,
    page_offset,
    page_url,
    product_payload,
)
from gondola.operators.batches import union_batches
from gondola.operators.markup import MENU_LEVEL_SELECTORS, plan_pages
from gondola.operators.responses import (
    GRAPHQL,
    JSON_SOURCES,
    PRODUCT_PAGE_KEY,
    REST,
    SCAN_KEY,
    JsonSource,
    get_product_page_states,
    get_latest_product_pages,
    usable_body,
)
from gondola.operators.scans import expand_pages, compute_scan_progress
from gondola.operators.work_lists import (
    DEFAULT_SEED,
    with_key_count,
    deduplicate_keys,
    shuffle_keys,
    slice_keys,
)
from gondola.plans.ingest.html import read_menu_leaves
from gondola.plans.ingest.json_runs import read_valid_categories, build_work_list
from gondola.sources.sinks import write_table
from gondola.sources.tables import SOURCES, read_table
from gondola.workspace import resolve_output_folder

# Per-source (start, stop) bounds of the work list slice used for a trial crawl.
TRIAL_SLICES = {"rest": (15, -3), "graphql": (18, -2), "html": (18, -2)}


def read_retailer_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retailer settings required by ``build_page_requests``."""
    return read_table(spark, data_dir, "retailers").drop("source")


def read_work_list_progress(
    spark: SparkSession, data_dir: str, source: JsonSource
) -> DataFrame:
    """Return every work list category with its scan progress, including scans that have not started."""
    work_list = build_work_list(
        read_valid_categories(spark, data_dir, source),
        source,
        "retailer",
        "store_reference",
    )
    states = get_product_page_states(read_table(spark, data_dir, source.table), source)
    scans = work_list.join(compute_scan_progress(states), SCAN_KEY, "left")
    return scans.fillna({"pages_read": 0, "records": 0, "next_state": "missing"})


def build_page_requests(pages: DataFrame, source: JsonSource) -> DataFrame:
    """Build each product page's ``method``, ``url`` and ``payload`` from its retailer settings columns."""
    category = col("category_key")
    page_no = col("page_no")
    base_url = col("base_url")
    if source == REST:
        method = "GET"
        url = offset_url(base_url, category, page_no)
        payload = lit(None).cast("string")
    else:
        settings = [
            col(name) for name in ("client_id", "store_reference", "product_query")
        ]
        method = "POST"
        url = base_url
        payload = product_payload(category, page_no, *settings)
    requests = pages.withColumns(
        {"method": lit(method), "url": url, "payload": payload}
    )
    return requests.drop("base_url", "client_id", "product_query")


def to_request_queue(requests: DataFrame, entity: str = "products") -> DataFrame:
    """Add the remaining columns of the request queue schema to page requests."""
    return requests.withColumns(
        {
            "request_id": xxhash64(*PRODUCT_PAGE_KEY, "method", current_timestamp()),
            "entity": lit(entity),
            "headers": lit(None).cast("array<struct<name string, value string>>"),
            "queued_at": current_timestamp(),
        }
    )


def _build_recrawl_requests(
    spark: SparkSession, data_dir: str, source: JsonSource
) -> DataFrame:
    """Build a request for every page each scan has read, plus one more to detect the end of pagination."""
    scans = read_work_list_progress(spark, data_dir, source).join(
        read_retailer_settings(spark, data_dir), "retailer"
    )
    return build_page_requests(expand_pages(scans, col("pages_read") + 1), source)


def category_work_list(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build each REST run's work list: distinct slugs with a deterministic random order and first-page URLs."""
    categories = read_valid_categories(spark, data_dir, REST)
    run_key = ["run_id", "retailer"]
    slugs = shuffle_keys(
        with_key_count(deduplicate_keys(categories, "slug", "pos", run_key), run_key),
        "slug",
        seed,
        run_key,
    )
    return slugs.join(
        read_retailer_settings(spark, data_dir), "retailer", "left"
    ).select(
        "run_id",
        "slug",
        "seen_no",
        "visit_no",
        col("key_count").alias("slug_count"),
        offset_url(col("base_url"), col("slug"), lit(1)).alias("first_url"),
    )


def category_work_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positional slice of each run's work list used for a trial crawl."""
    categories_by_source = {
        source.name: read_valid_categories(spark, data_dir, source).select(
            "run_id", source.work_key, "pos"
        )
        for source in JSON_SOURCES
    }
    categories_by_source["html"] = read_menu_leaves(spark, data_dir).select(
        "run_id", "url", "leaf_pos"
    )

    def get_trial_slice(source: str) -> DataFrame:
        keys = with_key_count(
            deduplicate_keys(
                categories_by_source[source].toDF(*SCAN_KEY, "pos"),
                "category_key",
                "pos",
            )
        )
        return slice_keys(keys, *TRIAL_SLICES[source]).select(
            lit(source).alias("source"), "*"
        )

    return union_batches(*map(get_trial_slice, categories_by_source))


def rest_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offset-paginated URLs to rerun each REST scan with the current retailer settings."""
    return _build_recrawl_requests(spark, data_dir, REST).select(
        "run_id",
        col("category_key").alias("slug"),
        "page_no",
        page_offset(col("page_no")).alias("skip"),
        "url",
    )


def build_category_requests(
    spark: SparkSession, data_dir: str, rest_endpoint: str = REST_CATEGORY_ENDPOINT
) -> DataFrame:
    """Build the category request, with its store reference, for every run whose retailer has a known ``source``."""
    runs = read_table(spark, data_dir, "crawl_runs").join(
        read_table(spark, data_dir, "retailers"), "retailer"
    )
    source = col("source")
    base_url = col("base_url")
    category_list_url = concat(substring_index(base_url, "/", 3), lit(rest_endpoint))
    return runs.filter(source.isin(*SOURCES)).select(
        "run_id",
        "retailer",
        "source",
        "store_reference",
        lit("").alias("category_key"),
        lit(1).alias("page_no"),
        when(source == GRAPHQL.name, "POST").otherwise("GET").alias("method"),
        when(source == REST.name, category_list_url).otherwise(base_url).alias("url"),
        when(
            source == GRAPHQL.name,
            category_payload(col("client_id"), col("store_reference")),
        ).alias("payload"),
    )


def run_opening_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rest_endpoint: str = REST_CATEGORY_ENDPOINT,
) -> DataFrame:
    """Queue each run's first request: for the REST category list, the GraphQL category tree or the HTML home page."""
    queue = to_request_queue(
        build_category_requests(spark, data_dir, rest_endpoint), "categories"
    ).drop("store_reference")
    written = write_table(
        queue, f"{resolve_output_folder(spark, output_dir)}/requests/opening"
    )
    page_columns = ["entity", "category_key", "page_no"]
    return written.select(
        "run_id", "retailer", "source", *page_columns, "method", "url", "payload"
    )


def graphql_category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each GraphQL run's initial POST request, which batches the category tree and home page queries."""
    return (
        build_category_requests(spark, data_dir)
        .filter(col("source") == GRAPHQL.name)
        .select("run_id", "url", "payload")
    )


def graphql_request_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the POST payloads to rerun each GraphQL scan with the current retailer settings.

    The category requests that precede them are written to ``requests/graphql_categories``.
    """
    output_path = (
        f"{resolve_output_folder(spark, output_dir)}/requests/graphql_categories"
    )
    write_table(graphql_category_requests(spark, data_dir), output_path)
    return _build_recrawl_requests(spark, data_dir, GRAPHQL).select(
        *PRODUCT_PAGE_KEY, "url", "payload"
    )


def html_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each menu leaf into one request per page in its pager, labelled with the category breadcrumb."""
    leaves = read_menu_leaves(spark, data_dir).withColumn("category_key", col("url"))
    planned = plan_pages(leaves, read_table(spark, data_dir, "html_responses"))
    return expand_pages(planned, col("max_page")).select(
        "run_id",
        "leaf_pos",
        "page_no",
        "max_page",
        page_url(col("url"), col("page_no")).alias("page_url"),
        display_label(" > ", *MENU_LEVEL_SELECTORS).alias("breadcrumb"),
    )


def crawl_resume_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue a request for the page at which each incomplete JSON scan must resume.

    Only an empty page completes a scan; a missing, failed or malformed page must be refetched.
    """

    def build_resume_requests(source: JsonSource) -> DataFrame:
        attempts = (
            read_table(spark, data_dir, source.table)
            .filter("entity = 'products'")
            .groupBy(*PRODUCT_PAGE_KEY)
            .agg(count_distinct("response_id").alias("attempts"))
        )
        pages = (
            read_work_list_progress(spark, data_dir, source)
            .filter("next_state != 'empty'")
            .withColumn("page_no", col("pages_read") + 1)
            .withColumnsRenamed({"next_state": "reason", "records": "records_so_far"})
            .join(attempts, PRODUCT_PAGE_KEY, "left")
            .fillna(0, ["attempts"])
            .join(read_retailer_settings(spark, data_dir), "retailer", "left")
        )
        return build_page_requests(pages, source).withColumn("source", lit(source.name))

    queue = to_request_queue(
        union_batches(*map(build_resume_requests, JSON_SOURCES))
    ).drop("pages_read", "store_reference")
    written = write_table(
        queue, f"{resolve_output_folder(spark, output_dir)}/requests/resume"
    )
    return written.select(
        "source", *PRODUCT_PAGE_KEY, "reason", "attempts", "records_so_far"
    )


def html_resume_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue a request for each missing or failed HTML landing or listing page.

    Unlike a JSON scan, an HTML category crawl continues past a bad page, so it may have several gaps.
    """
    responses = read_table(spark, data_dir, "html_responses")
    categories = (
        read_menu_leaves(spark, data_dir)
        .selectExpr("run_id", "url AS category_key", "retailer")
        .distinct()
    )
    planned = expand_pages(
        plan_pages(categories, responses), greatest("max_page", lit(0)), first_page=0
    )
    fetched = get_latest_product_pages(
        responses.withColumn("is_good", usable_body().isNotNull())
    )
    category = col("category_key")
    page_no = col("page_no")
    pages_to_retry = planned.join(
        fetched.select(*PRODUCT_PAGE_KEY, "is_good"), PRODUCT_PAGE_KEY, "left"
    ).filter("is_good IS NOT TRUE")
    requests = pages_to_retry.select(
        *PRODUCT_PAGE_KEY,
        "retailer",
        expr("if(is_good IS NULL, 'missing', 'failed') AS reason"),
        lit("GET").alias("method"),
        when(page_no == 0, category)
        .otherwise(page_url(category, page_no))
        .alias("url"),
        lit(None).cast("string").alias("payload"),
    )
    written = write_table(
        to_request_queue(requests),
        f"{resolve_output_folder(spark, output_dir)}/requests/resume_html",
    )
    return written.select(*PRODUCT_PAGE_KEY, "reason", "url")
