"""Process the request queue by replaying captured responses or fetching from live storefronts."""

from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from gondola.functions.web import (
    absolute_url,
    request_headers,
    request_method,
    url_host,
)
from gondola.operators.batches import union_batches
from gondola.operators.fetch import RESPONSE_COLUMNS, fetch_html, fetch_json
from gondola.operators.live_fetch import (
    CONNECTIONS_PER_HOST,
    SECONDS_PER_REQUEST,
    Transport,
    fetch_live,
)
from gondola.operators.ranking import number_rows, with_running_totals
from gondola.operators.responses import JSON_SOURCES, PAGE_KEY
from gondola.sources.sinks import latest_version_path, write_table
from gondola.sources.tables import SOURCES, read_responses, read_table
from gondola.sources.transport import http_transport
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import resolve_output_folder, stage

_RESPONSE_SUMMARY_COLUMNS = [
    "outcome",
    "response_id",
    "status",
    "CAST(octet_length(body) AS bigint) AS body_bytes",
]


def _read_queued_requests(
    spark: SparkSession, data_dir: str, *sources: str
) -> DataFrame:
    """Return deduplicated requests for retailers that use one of ``sources``, adding the ``source`` column."""
    retailers = read_table(spark, data_dir, "retailers").filter(
        col("source").isin(*sources)
    )
    requests = read_table(spark, data_dir, "crawl_requests")
    return requests.join(retailers.select("retailer", "source"), "retailer").distinct()


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued request's effective method and headers, with its own headers overriding the defaults."""
    requests = (
        read_table(spark, data_dir, "crawl_requests")
        .select("request_id", "method", "headers")
        .distinct()
    )
    headers = requests.select(
        "*", explode(request_headers("headers")).alias("header_name", "header_value")
    )
    return headers.select(
        "request_id",
        "header_name",
        request_method("method").alias("method"),
        "header_value",
    )


def fetch_json_captured(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay queued REST and GraphQL requests against the response logs, recording each failure as a row."""
    sources = [source.name for source in JSON_SOURCES]
    responses = fetch_json(
        _read_queued_requests(spark, data_dir, *sources),
        read_responses(spark, data_dir, sources),
        scope=["source", "run_id"],
    )
    written = write_table(
        responses, f"{resolve_output_folder(spark, output_dir)}/answered/json"
    )
    return written.selectExpr("request_id", "method", *_RESPONSE_SUMMARY_COLUMNS)


def fetch_html_captured(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay queued HTML requests against the response log, keeping error pages and their status codes."""
    responses = fetch_html(
        _read_queued_requests(spark, data_dir, "html"),
        read_table(spark, data_dir, "html_responses"),
    )
    written = write_table(
        responses, f"{resolve_output_folder(spark, output_dir)}/answered/html"
    )
    return written.selectExpr("request_id", *_RESPONSE_SUMMARY_COLUMNS)


def read_fetched_responses(
    spark: SparkSession, output_dir: str, source: str
) -> DataFrame:
    """Read the latest replay output for ``source`` from ``output_dir`` as a response log for ingestion.

    Each response takes its request's ID and queue time, so the latest request for a page takes precedence.
    """
    path = latest_version_path(
        spark, f"{output_dir}/answered/{'html' if source == 'html' else 'json'}"
    )
    fetched = spark.read.parquet(path).filter(col("source") == source)
    responses = fetched.withColumns(
        {"response_id": col("request_id"), "fetched_at": col("queued_at")}
    )
    return responses.select(
        *PAGE_KEY, "retailer", "method", "url", "payload", *RESPONSE_COLUMNS
    )


def host_request_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    html_seconds: float = 3.5,
    other_seconds: float = 6.25,
) -> DataFrame:
    """Assign each queued request the earliest send time within its host's rate limit and write the schedule.

    Each request must wait a minimum interval after the previous one. In closed form, its send time is the
    cumulative sum of intervals plus the running maximum of (queue time - cumulative sum), which avoids
    iterating over each host's requests sequentially.
    """
    sources = read_table(spark, data_dir, "retailers").select("retailer", "source")
    requests = (
        read_table(spark, data_dir, "crawl_requests")
        .distinct()
        .join(sources, "retailer", "left")
    )
    requests = stage(requests.withColumn("host", url_host(col("url"))))
    interval_us = when(col("source") == "html", round(html_seconds * 1e6)).otherwise(
        round(other_seconds * 1e6)
    )
    window_args = (["host"], ["queued_at", "request_id"])
    cumulative = stage(
        with_running_totals(
            requests.filter("host IS NOT NULL"),
            *window_args,
            slot=lit(1),
            paused=interval_us,
        )
    )
    scheduled = with_running_totals(
        cumulative, *window_args, F.max, lead=expr("unix_micros(queued_at) - paused")
    ).withColumns(
        {
            "slot": col("slot") - 1,
            "send_at": expr("timestamp_micros(paused + lead)"),
            "delay_us": expr("paused + lead - unix_micros(queued_at)"),
        }
    )
    queue = union_batches(
        scheduled.drop("paused", "lead"), requests.filter("host IS NULL")
    )
    written = write_table(
        queue, f"{resolve_output_folder(spark, output_dir)}/requests/scheduled"
    )
    return written.select("request_id", "host", "slot", "send_at", "delay_us")


def live_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    seconds_per_request: float = SECONDS_PER_REQUEST,
    connections_per_host: int = CONNECTIONS_PER_HOST,
    commit_every: int = 500,
    commit_seconds: float = 60.0,
) -> DataFrame:
    """Send queued requests to the storefronts with per-host rate limiting and log every attempt as a response.

    Requests are sent in batches of ``commit_every`` per retailer, and the log in ``output_dir`` is committed between
    batches. Fast batches share a commit: as many as fit into ``commit_seconds`` at the last observed throughput, up
    to twice the previous count. Requests already in the log are skipped. Failed requests are not retried here; the
    resume jobs requeue them.
    """
    response_log = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/live_responses",
        partition_by=["source"],
    )
    pending = _read_queued_requests(spark, data_dir, *SOURCES)
    if response_log.exists:
        pending = pending.join(response_log.read(), "request_id", "left_anti")
    queue = (
        number_rows(pending, ["retailer"], ["queued_at", "request_id"], "place")
        .join(
            read_table(spark, data_dir, "retailers").select("retailer", "base_url"),
            "retailer",
        )
        .withColumns(
            {
                "response_id": col("request_id"),
                "method": expr("if(source = 'html', 'GET', method)"),
                "url": absolute_url(col("url"), col("base_url")),
                "part": expr(f"place div {commit_every}"),
            }
        )
    )
    # Sort by batch number to enable data skipping when filtering to a range of batches.
    queue = stage(queue.sortWithinPartitions("part"))
    next_batch = 0
    batch_count = 1
    last_batch = queue.selectExpr("coalesce(max(part), 0)").first()[0]
    transport = transport or http_transport()
    while next_batch <= last_batch:
        start_time = monotonic()
        requests = queue.filter(
            col("part").between(next_batch, next_batch + batch_count - 1)
        )
        responses = fetch_live(
            requests, transport, seconds_per_request, connections_per_host, ["place"]
        )
        response_log.append(responses.drop("place", "part", "base_url"))
        target_count = int(batch_count * commit_seconds / (monotonic() - start_time))
        next_batch = next_batch + batch_count
        batch_count = max(1, min(target_count, 2 * batch_count))
    return response_log.read()
