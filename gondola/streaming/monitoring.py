"""Streaming crawl monitoring: error rates, scan progress and request timeouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, window

from gondola.operators.batches import union_batches
from gondola.operators.responses import (
    PAGE_KEY,
    REST,
    SCAN_KEY,
    is_error,
    get_latest_page_states,
    get_latest_responses,
)
from gondola.operators.scans import compute_scan_progress
from gondola.operators.series import with_first_event_within
from gondola.sources.tables import read_responses, stream_table
from gondola.sources.versioned_table import DerivedTable, VersionedTable
from gondola.streaming.runner import process_available_batches, deduplicate_stream
from gondola.workspace import materialize, resolve_output_folder

RESPONSE_TIMEOUT = timedelta(seconds=60)

# A window raises an alert when both its attempt count and its error rate reach these thresholds.
ALERT_MIN_ATTEMPTS = 5
ALERT_ERROR_PERCENT = 20


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("retailer", "window_start").agg(
        *[F.sum(name).alias(name) for name in ("attempts", "errors", "throttled")]
    )
    alert_condition = f"attempts >= {ALERT_MIN_ATTEMPTS} AND errors * 100 >= attempts * {ALERT_ERROR_PERCENT}"
    return totals.withColumn("alert", expr(alert_condition))


def stream_fetch_error_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on retailers whose fetches fail or are throttled, using one-hour windows sliding every 15 minutes."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/fetch_errors"
    table = VersionedTable(spark, f"{folder}/windows")
    attempts = read_responses(spark, data_dir, read=stream_table).select(
        "source",
        "response_id",
        "retailer",
        "fetched_at",
        lit(1).alias("attempts"),
        is_error().cast("int").alias("errors"),
        expr("if(status = 429, 1, 0) AS throttled"),
    )

    def upsert_counts(new_attempts: DataFrame, batch_id: int) -> None:
        windows = new_attempts.withColumn(
            "window_start", window("fetched_at", "1 hour", "15 minutes")["start"]
        )
        # Materialize even if the table already has this batch: evaluating it is what commits the streaming state.
        counts = materialize(_aggregate_counts(windows))
        table.upsert(
            counts, ["window_start", "retailer"], _aggregate_counts, load=batch_id
        )

    process_available_batches(
        deduplicate_stream(attempts, ["source", "response_id"]),
        folder,
        upsert_counts,
        output_mode="update",
    )
    return table.read()


def _summarise_scan_progress(page_states: DataFrame) -> DataFrame:
    progress_expr = "CASE next_state WHEN 'empty' THEN 'finished' WHEN 'missing' THEN 'waiting' ELSE 'blocked' END"
    scans = compute_scan_progress(get_latest_responses(page_states))
    return scans.selectExpr(
        *SCAN_KEY, "pages_read", "records", f"{progress_expr} AS progress"
    )


def stream_scan_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the progress of each REST scan, handling out-of-order pages and retries."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/scan_progress"
    scans = DerivedTable(spark, f"{folder}/scans", SCAN_KEY, _summarise_scan_progress)
    responses = stream_table(spark, data_dir, REST.table).filter("entity = 'products'")
    process_available_batches(
        responses,
        folder,
        lambda batch, batch_id: scans.merge(
            get_latest_page_states(batch, REST), batch_id
        ),
    )
    return scans.read()


def _match_requests_to_responses(events: DataFrame) -> DataFrame:
    requests = events.filter("request_id IS NOT NULL").distinct()
    responses = events.filter("request_id IS NULL")
    matched = with_first_event_within(
        requests, responses, PAGE_KEY, "happened_at", RESPONSE_TIMEOUT, "answered_at"
    )
    return matched.selectExpr(
        *PAGE_KEY,
        "request_id",
        "happened_at AS queued_at",
        "answered_at",
        "answered_at IS NULL AS timed_out",
    )


def stream_request_timeouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streaming requests to responses and flag requests with no response within one minute.

    A request is marked as timed out until a matching response arrives, however late it is delivered.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/request_timeouts"
    requests = DerivedTable(
        spark, f"{folder}/requests", PAGE_KEY, _match_requests_to_responses
    )
    events = union_batches(
        stream_table(spark, data_dir, "crawl_requests").selectExpr(
            *PAGE_KEY, "queued_at AS happened_at", "request_id"
        ),
        read_responses(spark, data_dir, read=stream_table).selectExpr(
            *PAGE_KEY, "fetched_at AS happened_at"
        ),
    )
    process_available_batches(
        events,
        folder,
        lambda batch, batch_id: requests.merge(batch.distinct(), batch_id),
    )
    return requests.read().select(
        "request_id", "run_id", "queued_at", "answered_at", "timed_out"
    )
