"""Open-ended pagination across all categories in parallel: page n + 1 is requested only if page n had records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, expr, when

from gondola.operators.fetch import RESPONSE_COLUMNS
from gondola.operators.live_fetch import (
    CONNECTIONS_PER_HOST,
    SECONDS_PER_REQUEST,
    Transport,
    fetch_live,
)
from gondola.operators.responses import (
    JSON_SOURCES,
    PAGE_KEY,
    REST,
    JsonSource,
    get_latest_responses,
    with_page_state,
    records_digest,
)
from gondola.plans.crawl.planning import (
    build_page_requests,
    to_request_queue,
    read_retailer_settings,
)
from gondola.plans.ingest.json_runs import read_valid_categories, build_work_list
from gondola.sources.tables import read_table
from gondola.sources.transport import http_transport
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import resolve_output_folder, stage

# Adds the status, body and error columns to a DataFrame of requests.
Fetch = Callable[[DataFrame], DataFrame]


def _mark_duplicate_pages(
    pages: DataFrame, source: JsonSource, page_no: int
) -> DataFrame:
    """Set a page's state to ``repeated`` if its record digest matches one tracked by its scan.

    Each scan tracks the digests of its previous page and of its latest page whose number is a power of two.
    This detects cycles of any length (Brent, 1980) without rereading earlier pages.
    """
    digest = records_digest(source)
    is_duplicate = (col("state") == "ok") & array_contains("remembered", digest)
    marked = pages.withColumns(
        {
            "state": when(is_duplicate, "repeated").otherwise(col("state")),
            "remembered": array(
                digest if page_no.bit_count() == 1 else col("remembered")[0], digest
            ),
        }
    )
    return marked.withColumn("records", expr("if(state = 'ok', records, 0)"))


def paginate(
    categories: DataFrame,
    source: JsonSource,
    fetch: Fetch,
    page_log: VersionedTable,
    end_at_repeats: bool = False,
) -> DataFrame:
    """Fetch successive pages for each scan key in ``categories`` until all scans end, and return the page log.

    Each round's responses are committed to ``page_log`` before the next round is planned from them, so an
    interrupted crawl resumes after the last committed page number and never refetches a stored page. Without
    ``end_at_repeats``, a server that ignores the page number causes an infinite loop.
    """
    if end_at_repeats:
        categories = categories.withColumn("remembered", array().cast("array<string>"))
    while True:
        page_no = (page_log.last_load or 0) + 1
        if page_no > 1:
            categories = (
                page_log.read_newest_write()
                .filter("state = 'ok'")
                .select(*categories.columns)
            )
            if categories.isEmpty():
                return page_log.read()
        requests = categories.selectExpr(
            "*", f"{page_no} AS page_no", "'products' AS entity"
        )
        pages = with_page_state(fetch(requests), source).drop("document")
        page_log.append(
            _mark_duplicate_pages(pages, source, page_no) if end_at_repeats else pages,
            load=page_no,
        )


def make_replay_fetcher(responses: DataFrame) -> Fetch:
    """Return a fetcher that joins each request to its page's latest logged response, or nulls if there is none."""
    # Sort by page number so each round can skip reading the bodies of other pages.
    latest_responses = stage(
        get_latest_responses(responses)
        .select(*PAGE_KEY, *RESPONSE_COLUMNS)
        .sortWithinPartitions("page_no")
    )
    return lambda requests: requests.join(latest_responses, PAGE_KEY, "left")


def _count_scan_states(pages: DataFrame) -> DataFrame:
    """Count the scans that continued, finished or failed, per run and page number."""
    return pages.groupBy("run_id", col("page_no").alias("round_no")).agg(
        count("*").alias("requested"),
        expr("count_if(state = 'ok') AS continued"),
        expr("count_if(state = 'empty') AS finished"),
        expr("count_if(state NOT IN ('ok', 'empty')) AS broken"),
        F.sum("records").alias("records"),
    )


def crawl_in_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the REST crawl from captured responses, one page number per round, and count each round's outcomes."""
    pages = paginate(
        build_work_list(read_valid_categories(spark, data_dir, REST), REST),
        REST,
        make_replay_fetcher(
            read_table(spark, data_dir, REST.table).filter("entity = 'products'")
        ),
        VersionedTable(
            spark, f"{resolve_output_folder(spark, output_dir)}/crawled_pages"
        ),
    )
    return _count_scan_states(pages)


def paginate_storefronts(
    spark: SparkSession,
    data_dir: str,
    source: JsonSource,
    send: Fetch,
    output_dir: str | None = None,
) -> DataFrame:
    """Paginate as ``live_pagination`` does, using a custom ``send`` function to execute the HTTP requests."""
    settings = read_retailer_settings(spark, data_dir)

    def fetch(pages: DataFrame) -> DataFrame:
        return send(
            to_request_queue(
                build_page_requests(pages.join(settings, "retailer"), source)
            )
        )

    categories = build_work_list(
        read_valid_categories(spark, data_dir, source),
        source,
        "retailer",
        "store_reference",
    )
    page_log = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_pages/{source.name}"
    )
    return _count_scan_states(
        paginate(categories, source, fetch, page_log, end_at_repeats=True)
    )


def live_pagination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = REST.name,
    transport: Transport | None = None,
    seconds_per_request: float = SECONDS_PER_REQUEST,
    connections_per_host: int = CONNECTIONS_PER_HOST,
) -> DataFrame:
    """Paginate the listed categories of the live REST or GraphQL storefronts with per-host rate limiting.

    Writes the pages to ``live_pages/<source>`` and returns outcome counts per run and page number. A scan stops
    when a duplicate page is detected and is counted as ``broken``.
    """

    def send(requests: DataFrame) -> DataFrame:
        return fetch_live(
            requests,
            transport or http_transport(),
            seconds_per_request,
            connections_per_host,
        )

    json_source = {candidate.name: candidate for candidate in JSON_SOURCES}[source]
    return paginate_storefronts(spark, data_dir, json_source, send, output_dir)
