"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from gondola.plans.ingest.sql import (
    PRODUCT_FIELDS,
    WITH_INGESTED,
    unnest_json_array_sql,
)
from gondola.plans.quality.sql import ALL_RESPONSES, JSON_PAGE_STATES

STREAM_REST_PRODUCTS = f"""
WITH answered AS (
    SELECT DISTINCT response_id, run_id, category_key, if(json_valid(body), body, NULL)::JSON AS doc
    FROM rest_responses WHERE entity = 'products' AND error IS NULL AND status < 400),
records AS (
    SELECT *, {unnest_json_array_sql("if(json_type(doc) = 'ARRAY', doc, json_extract(doc, '$.items'))")} FROM answered)
SELECT * FROM (
    SELECT response_id, pos, run_id, {PRODUCT_FIELDS}, category_key AS category, retailer AS supermarket,
        started_at AS ingestion_time
    FROM records JOIN crawl_runs USING (run_id))
WHERE code || name || price IS NOT NULL
"""

STREAM_FETCH_ERROR_WINDOWS = f"""
SELECT *, attempts >= 5 AND 5 * errors >= attempts AS alert FROM (
    SELECT retailer, to_timestamp((epoch_us(fetched_at) // 900000000 - quarters) * 900) AS window_start,
        count(*) AS attempts,
        count(*) FILTER (error IS NOT NULL OR status IS NULL OR status >= 400) AS errors,
        count(*) FILTER (status = 429) AS throttled
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM {ALL_RESPONSES}) GROUP BY ALL)
"""

STREAM_SCAN_PROGRESS = f"""{WITH_INGESTED},
states AS (SELECT * FROM ({JSON_PAGE_STATES}) WHERE source = 'rest' AND entity = 'products'),
scans AS (
    SELECT run_id, category_key, (count(list) + 1)::INT AS page_no,
        coalesce(sum(json_array_length(list)), 0)::BIGINT AS collected
    FROM (SELECT DISTINCT run_id, category_key FROM states)
    LEFT JOIN rest_scanned USING (run_id, category_key) GROUP BY run_id, category_key)
SELECT run_id, category_key, page_no - 1 AS pages_read, collected AS records,
    CASE WHEN state IS NULL THEN 'waiting' WHEN state = 'empty' THEN 'finished' ELSE 'blocked' END AS progress
FROM scans LEFT JOIN states USING (run_id, category_key, page_no)
"""

STREAM_REQUEST_TIMEOUTS = f"""
SELECT request_id, run_id, queued_at,
    min(fetched_at) FILTER (fetched_at BETWEEN queued_at AND queued_at + INTERVAL 60 SECOND) AS answered_at,
    answered_at IS NULL AS timed_out
FROM crawl_requests LEFT JOIN {ALL_RESPONSES} USING (run_id, entity, category_key, page_no)
GROUP BY request_id, run_id, queued_at
"""

STREAM_LATEST_PRICES = """
SELECT supermarket, code, max(ingestion_time) AS last_seen,
    first(price ORDER BY ingestion_time DESC, price) AS price, min(price) AS min_price, max(price) AS max_price
FROM price_listings WHERE code IS NOT NULL AND price > 0 GROUP BY ALL
"""

STREAM_PRICE_ALERTS = """
SELECT *, lag(ingestion_time) OVER product AS previous_time, lag(price) OVER product AS previous_price,
    if(price > previous_price, 'rise', 'cut') AS direction
FROM (
    SELECT supermarket, code, ingestion_time, min(price) AS price
    FROM price_listings WHERE code IS NOT NULL AND price > 0 GROUP BY ALL)
WINDOW product AS (PARTITION BY supermarket, code ORDER BY ingestion_time)
QUALIFY 5 * abs(price - previous_price)::HUGEINT >= previous_price
"""
