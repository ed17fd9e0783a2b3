"""Structured Streaming jobs.

Each job processes the data that has arrived since its last run, updates its tables under ``output_dir``
and returns the current result. No job sets a watermark, because responses and batches can arrive weeks
late and late data must not be dropped.
"""

from gondola.streaming.monitoring import (
    stream_fetch_error_windows,
    stream_request_timeouts,
    stream_scan_progress,
)
from gondola.streaming.prices import stream_latest_prices, stream_price_alerts
from gondola.streaming.products import (
    stream_html_cards,
    stream_rest_products,
    stream_snapshot_files,
)

__all__ = [
    "stream_fetch_error_windows",
    "stream_html_cards",
    "stream_latest_prices",
    "stream_price_alerts",
    "stream_request_timeouts",
    "stream_rest_products",
    "stream_scan_progress",
    "stream_snapshot_files",
]
