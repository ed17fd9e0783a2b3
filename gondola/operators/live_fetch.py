"""Send a DataFrame of HTTP requests to the storefronts. Failures are returned as rows with an error."""

import sys
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from gondola.functions.web import (
    SUPPORTED_METHODS,
    request_headers,
    request_method,
    url_host,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request's method, URL, headers and payload; returns the status and body, or raises.
Transport = Callable[[str, str, dict[str, str], str | None], tuple[int, str]]

# Default rate limits for a live crawl.
SECONDS_PER_REQUEST = 5.0
CONNECTIONS_PER_HOST = 4

_RESPONSE_SCHEMA = pa.schema(
    {
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
    }
)
_RESPONSES_PER_BATCH = 128
_WAKE_UP_SECONDS = 0.02


def _throttle_requests(
    phases: Sequence[float], period: float, max_lateness: float
) -> Iterator[int]:
    """Yield each request's index when the wall-clock time modulo ``period`` reaches its phase.

    Requests with the same phase keep their order. A time slot is skipped if the task wakes up too late for it.
    """
    queues = defaultdict(deque)
    for index, phase in enumerate(phases):
        queues[phase].append(index)
    while queues:
        now = time.time()
        delay, phase = min(
            ((phase - now) % period if period else 0, phase) for phase in queues
        )
        time.sleep(delay)
        if time.time() - now - delay <= max_lateness:
            yield queues[phase].popleft()
            if not queues[phase]:
                del queues[phase]


def _send_request(
    transport: Transport,
    method: str,
    url: str,
    headers: list[tuple],
    payload: str | None,
) -> dict:
    start_time = time.monotonic()
    try:
        if method not in SUPPORTED_METHODS:
            raise ValueError(f"unsupported method {method}")
        status, body = transport(
            method, url, dict(headers), payload if method == "POST" else None
        )
        response = {"status": status, "body": body}
    except Exception as exc:
        response = {"error": f"{type(exc).__name__}: {exc}"}
    return {
        **response,
        "fetched_at": datetime.now(UTC),
        "elapsed_ms": int((time.monotonic() - start_time) * 1000),
    }


def fetch_live(
    requests: DataFrame,
    transport: Transport,
    seconds_per_request: float = SECONDS_PER_REQUEST,
    connections_per_host: int = CONNECTIONS_PER_HOST,
    order_by: Sequence[str] = ("queued_at", "request_id"),
) -> DataFrame:
    """Send each request once, sorted by ``order_by``, and add its status, body, error and timing.

    Each host is rate-limited to one request every ``seconds_per_request``. Its requests are distributed across
    ``connections_per_host`` tasks so that slow responses do not block its queue. Tasks use wall-clock time slots
    and need no shared state, so the limit holds across tasks, retries, calls and restarts, subject to clock skew
    between machines. Every action on the result resends the requests, so write it out before using it.
    """
    requests = requests.withColumn("method", request_method("method"))
    passthrough_schema = requests.drop("headers").schema
    host = coalesce(url_host(col("url")), lit(""))
    connection_id = pmod(xxhash64("request_id"), lit(connections_per_host))
    # Stagger hosts so that those handled by the same task are not due at the same time.
    phase = (connection_id + crc32(host) / 2**32) * seconds_per_request
    period = seconds_per_request * connections_per_host
    max_lateness = max(seconds_per_request / 20, _WAKE_UP_SECONDS)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            request_kwargs = batch.select(
                ["method", "url", "headers", "payload"]
            ).to_pylist()
            throttled_indices = _throttle_requests(
                batch["phase"].to_pylist(), period, max_lateness
            )
            while responses := {
                index: _send_request(transport, **request_kwargs[index])
                for index in islice(throttled_indices, _RESPONSES_PER_BATCH)
            }:
                response_batch = pa.RecordBatch.from_pylist(
                    list(responses.values()), _RESPONSE_SCHEMA
                )
                columns = [
                    *batch.select(passthrough_schema.names)
                    .take(list(responses))
                    .columns,
                    *response_batch.columns,
                ]
                yield pa.record_batch(
                    columns, [*passthrough_schema.names, *_RESPONSE_SCHEMA.names]
                )

    # Use one task per core: tasks mostly wait, so extra ones would queue and fewer would process hosts sequentially.
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    return (
        requests.withColumns({"headers": request_headers("headers"), "phase": phase})
        .repartition(num_partitions, host, connection_id)
        .sortWithinPartitions(*order_by)
        .mapInArrow(
            fetch_partition,
            StructType([*passthrough_schema, *from_arrow_schema(_RESPONSE_SCHEMA)]),
        )
    )
