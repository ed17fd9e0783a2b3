"""End-to-end crawls that start from the retailer settings and plan each step from the previous step's stored responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from gondola.functions.web import REST_CATEGORY_ENDPOINT, absolute_url, page_url
from gondola.operators.live_fetch import (
    CONNECTIONS_PER_HOST,
    SECONDS_PER_REQUEST,
    Transport,
    fetch_live,
)
from gondola.operators.markup import plan_pages
from gondola.operators.responses import (
    GRAPHQL,
    PAGE_KEY,
    PRODUCT_PAGE_KEY,
    REST,
    with_page_state,
    explode_items_with_json,
    usable_body,
    with_parsed_document,
)
from gondola.operators.scans import expand_pages
from gondola.plans.crawl.pagination import Fetch, make_replay_fetcher, paginate
from gondola.plans.crawl.planning import (
    build_page_requests,
    to_request_queue,
    build_category_requests,
    read_retailer_settings,
)
from gondola.plans.ingest import html, rest
from gondola.plans.ingest.json_runs import (
    save_raw,
    get_valid_categories,
    with_snapshot_name,
    build_work_list,
)
from gondola.sources.tables import read_table
from gondola.sources.transport import http_transport
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import resolve_output_folder

# The source of responses: a transport to the live storefronts, or a log of captured responses to replay.
StorefrontBackend = Transport | DataFrame

_REQUEST_COLUMNS = [*PRODUCT_PAGE_KEY, "retailer", "method", "url", "payload"]


def _make_fetcher(
    storefronts: StorefrontBackend,
    seconds_per_request: float,
    connections_per_host: int,
) -> Fetch:
    """Build a function that maps queued requests to response rows.

    When replaying a log, a request with no captured response gets an error and a null ``response_id``.
    """
    if isinstance(storefronts, DataFrame):
        replay = make_replay_fetcher(storefronts)
        error = expr("if(response_id IS NULL, 'no_response', error)")
        return lambda requests: replay(requests.drop("headers")).withColumn(
            "error", error
        )

    def send_requests(requests: DataFrame) -> DataFrame:
        requests_with_id = requests.withColumn("response_id", col("request_id"))
        return fetch_live(
            requests_with_id, storefronts, seconds_per_request, connections_per_host
        )

    return send_requests


def live_crawl_and_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    storefronts: StorefrontBackend | None = None,
    seconds_per_request: float = SECONDS_PER_REQUEST,
    connections_per_host: int = CONNECTIONS_PER_HOST,
    rest_endpoint: str = REST_CATEGORY_ENDPOINT,
    stop_on_repeated_page: bool = False,
) -> DataFrame:
    """Fetch each REST run's categories, paginate through their products, and export the validated products.

    Requests are sent over HTTP, rate-limited per host, unless ``storefronts`` overrides the backend. Every response,
    including failures, is committed to ``rest/responses`` before further processing, so an interrupted job resumes
    where it stopped and no request is retried. Snapshots, rejects and exports match those of the REST ingestion.
    A failed page stops pagination for its category only, as does a repeated page if ``stop_on_repeated_page`` is set.
    Returns the exported products with the ``url`` of their page.
    """
    folder = resolve_output_folder(spark, output_dir)
    response_log = VersionedTable(spark, f"{folder}/rest/responses")
    runs = read_table(spark, data_dir, "crawl_runs")
    settings = read_retailer_settings(spark, data_dir)
    fetcher = _make_fetcher(
        http_transport() if storefronts is None else storefronts,
        seconds_per_request,
        connections_per_host,
    )

    def fetch_pages(pages: DataFrame, entity: str = "products") -> DataFrame:
        return fetcher(to_request_queue(pages, entity)).withColumn(
            "response_id", coalesce("response_id", "request_id")
        )

    def fetch_products(pending_pages: DataFrame) -> DataFrame:
        return fetch_pages(
            build_page_requests(pending_pages.join(settings, "retailer"), REST)
        )

    category_requests = (
        build_category_requests(spark, data_dir, rest_endpoint)
        .filter(col("source") == REST.name)
        .select(*_REQUEST_COLUMNS)
    )
    response_log.append(
        with_page_state(fetch_pages(category_requests, "categories"), REST).drop(
            "document"
        ),
        load=0,
    )
    categories = rest.ingest_categories(response_log.read(), runs, folder)
    responses = paginate(
        build_work_list(categories, REST, "retailer"),
        REST,
        fetch_products,
        response_log,
        stop_on_repeated_page,
    )
    return rest.ingest_products(
        responses.drop("state", "records"), categories, folder, keep=["url"]
    )


def graphql_crawl_in_rounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    storefronts: StorefrontBackend | None = None,
    seconds_per_request: float = SECONDS_PER_REQUEST,
    connections_per_host: int = CONNECTIONS_PER_HOST,
) -> DataFrame:
    """Fetch each GraphQL run's category tree, paginate through its root categories, and save the raw products.

    Replays captured responses unless ``storefronts`` overrides the backend, e.g. with ``http_transport()``. Each round
    is committed to ``graphql/crawled_pages`` before the next is planned from it. Returns one row per request.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/graphql"
    response_log = VersionedTable(spark, f"{folder}/crawled_pages")
    runs = read_table(spark, data_dir, "crawl_runs")
    settings = read_retailer_settings(spark, data_dir)
    backend = (
        read_table(spark, data_dir, GRAPHQL.table)
        if storefronts is None
        else storefronts
    )
    fetcher = _make_fetcher(backend, seconds_per_request, connections_per_host)

    def fetch_products(pending_pages: DataFrame) -> DataFrame:
        return fetcher(
            to_request_queue(
                build_page_requests(pending_pages.join(settings, "retailer"), GRAPHQL)
            )
        )

    category_requests = (
        build_category_requests(spark, data_dir)
        .filter(col("source") == GRAPHQL.name)
        .drop("source")
    )
    response_log.append(
        with_page_state(
            fetcher(to_request_queue(category_requests, "categories")), GRAPHQL
        ).drop("document"),
        load=0,
    )
    root_categories = build_work_list(
        get_valid_categories(response_log.read(), runs, GRAPHQL),
        GRAPHQL,
        "retailer",
        "store_reference",
    )
    pages = paginate(root_categories, GRAPHQL, fetch_products, response_log)

    product_pages = pages.filter("entity = 'products' AND state = 'ok'").drop(
        "retailer"
    )
    documents = with_parsed_document(
        product_pages.join(with_snapshot_name(runs, "products"), "run_id"), col("body")
    )
    products = explode_items_with_json(
        documents, GRAPHQL.product_path, GRAPHQL.bare_list
    )
    save_raw(
        products,
        f"{folder}/products",
        col("item_json"),
        ["category_key", "page_no", "pos"],
    )
    return pages.selectExpr(
        *PAGE_KEY,
        "if(entity = 'products', page_no, 0) AS round_no",
        "response_id",
        "if(response_id IS NULL, 'missing', state) AS state",
        "records",
    )


def html_crawl_in_rounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    storefronts: StorefrontBackend | None = None,
    seconds_per_request: float = SECONDS_PER_REQUEST,
    connections_per_host: int = CONNECTIONS_PER_HOST,
) -> DataFrame:
    """Crawl each HTML run's home page, landing pages and listing pages, and export its product cards.

    Replays captured responses unless ``storefronts`` overrides the backend, e.g. with ``http_transport()``. Each of
    the three rounds is committed to ``html/responses`` before the next is planned from it, so a restarted job never
    refetches a stored page. Menus and cards are exported as in the HTML ingestion. Returns one row per request, with
    its state and card count. A URL shared by two menu leaves is requested once, but its cards are counted twice.
    """
    folder = resolve_output_folder(spark, output_dir)
    response_log = VersionedTable(spark, f"{folder}/html/responses")
    backend = (
        read_table(spark, data_dir, "html_responses")
        if storefronts is None
        else storefronts
    )
    fetcher = _make_fetcher(backend, seconds_per_request, connections_per_host)

    def fetch_and_store_round(round_no: int, pages: DataFrame, entity: str) -> None:
        responses = fetcher(to_request_queue(pages.select(*_REQUEST_COLUMNS), entity))
        response_log.append(
            responses.withColumn("round_no", lit(round_no)), load=round_no
        )

    def with_request_columns(pages: DataFrame) -> DataFrame:
        link = col("category_key")
        page_no = col("page_no")
        url = absolute_url(
            when(page_no == 0, link).otherwise(page_url(link, page_no)), col("base_url")
        )
        return pages.withColumns(
            {"method": lit("GET"), "url": url, "payload": lit(None).cast("string")}
        )

    fetch_and_store_round(
        0,
        build_category_requests(spark, data_dir).filter("source = 'html'"),
        "categories",
    )
    leaves = html.ingest_categories(
        response_log.read(), read_table(spark, data_dir, "crawl_runs"), folder
    )
    links = leaves.selectExpr("run_id", "url AS category_key", "retailer").distinct()
    links = links.join(
        read_retailer_settings(spark, data_dir).select("retailer", "base_url"),
        "retailer",
    )
    fetch_and_store_round(
        1, with_request_columns(links.withColumn("page_no", lit(0))), "products"
    )
    fetch_and_store_round(
        2,
        with_request_columns(
            expand_pages(plan_pages(links, response_log.read()), col("max_page"))
        ),
        "products",
    )

    cards = html.ingest_products(response_log.read(), leaves, folder)
    card_page_keys = cards.selectExpr(
        "run_id", "'products' AS entity", "url_categoria AS category_key", "page_no"
    )
    state = (
        when(isnull("response_id"), "missing")
        .when(usable_body().isNull(), "failed")
        .otherwise("ok")
    )
    requests = response_log.read().select(
        *PAGE_KEY, "round_no", "response_id", state.alias("state")
    )
    requests_with_counts = requests.join(
        card_page_keys.groupBy(*PAGE_KEY).agg(count("*").alias("cards")),
        PAGE_KEY,
        "left",
    )
    return requests_with_counts.fillna(0, ["cards"])
