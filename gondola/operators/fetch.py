"""Replay a DataFrame of requests against captured responses. Failures are returned as rows with an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from gondola.functions.web import SUPPORTED_METHODS, request_method
from gondola.operators.batches import look_up
from gondola.operators.responses import (
    get_latest_responses,
    usable_body,
    with_parsed_document,
)

RESPONSE_COLUMNS = [
    "response_id",
    "status",
    "body",
    "error",
    "fetched_at",
    "elapsed_ms",
]


def _join_latest_captures(
    requests: DataFrame, captures: DataFrame, key: Sequence[str]
) -> DataFrame:
    latest = get_latest_responses(captures.select(*key, *RESPONSE_COLUMNS), key)
    return look_up(requests, latest, key, "left")


def _delivery_error() -> Column:
    return expr("""CASE
        WHEN response_id IS NULL THEN 'no_response'
        WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error' END""")


def _with_outcome(responses: DataFrame, error_type: Column) -> DataFrame:
    """Add ``outcome``. Only successful rows keep their body, and every failed row has an error."""
    return responses.withColumn("outcome", coalesce(error_type, lit("ok"))).withColumns(
        {
            "body": expr("if(outcome = 'ok', body, NULL)"),
            "error": expr("coalesce(error, nullif(outcome, 'ok'))"),
        }
    )


def fetch_json(
    requests: DataFrame, captures: DataFrame, scope: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Join each JSON request to the latest capture with the same scope, URL, method and POST payload."""
    post_payload = expr("if(method = 'POST', payload, NULL)")
    is_supported = col("method").isin(*SUPPORTED_METHODS)
    responses = _join_latest_captures(
        requests.withColumn("method", request_method("method")).withColumn(
            "_posted", post_payload
        ),
        captures.filter(is_supported).withColumn("_posted", post_payload),
        [*scope, "url", "method", "_posted"],
    )
    error_type = coalesce(
        when(~is_supported, "unsupported_method"),
        _delivery_error(),
        expr(
            "CASE WHEN status >= 400 THEN 'http_error' WHEN document IS NULL THEN 'bad_json' END"
        ),
    )
    return _with_outcome(
        with_parsed_document(responses, usable_body()), error_type
    ).drop("document", "_posted")


def fetch_html(
    requests: DataFrame, captures: DataFrame, scope: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Join each page request to the latest capture with the same scope and URL. HTTP error pages are kept."""
    responses = _join_latest_captures(
        requests.withColumn("method", lit("GET")), captures, [*scope, "url"]
    )
    return _with_outcome(responses, _delivery_error())
