"""DuckDB reference queries for the expected table contents after all loads are merged."""

from gondola.plans.archive.sql import UNIFIED_LISTINGS
from gondola.plans.ingest.sql import WITH_INGESTED
from gondola.plans.quality.sql import ALL_RESPONSES

RESPONSE_STORE_COMPACTION = f"""
SELECT source, run_id, entity, category_key, page_no, response_id, retailer, status, error, fetched_at,
    strlen(body) AS body_bytes
FROM {ALL_RESPONSES}
QUALIFY 1 = row_number() OVER (
    PARTITION BY source, run_id, entity, category_key, page_no ORDER BY fetched_at DESC, response_id DESC)
"""

CURRENT_PRICES_UPSERT = f"""{WITH_INGESTED}
SELECT supermarket, code, name, price, category, ingestion_time,
    min(ingestion_time) OVER product AS first_seen,
    if(count(DISTINCT side) OVER product = 2, 'both', side) AS origin
FROM (
    SELECT *, 'archive' AS side FROM price_listings WHERE code IS NOT NULL
    UNION ALL BY NAME SELECT *, 'crawl' AS side FROM rest_products)
WINDOW product AS (PARTITION BY supermarket, code)
QUALIFY 1 = row_number() OVER (product ORDER BY ingestion_time DESC, price, category, name NULLS LAST)
"""

CATEGORY_DIMENSION_MERGE = f"""{WITH_INGESTED}
SELECT supermarket, id, name, slug, min(started_at) OVER category AS first_seen,
    max(started_at) OVER category AS last_seen, count(DISTINCT run_id) OVER category AS runs
FROM (SELECT *, 1 AS precedence FROM rest_categories UNION ALL SELECT *, 2 FROM graphql_categories)
JOIN crawl_runs USING (run_id)
WINDOW category AS (PARTITION BY supermarket, id)
QUALIFY 1 = row_number() OVER (category ORDER BY started_at DESC, run_id DESC, pos, precedence)
"""

PRICE_HISTORY_MERGE = """
WITH observations AS (
    SELECT supermarket, code, ingestion_time, min(price) AS price
    FROM price_listings WHERE code IS NOT NULL AND price > 0 GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY supermarket, code ORDER BY ingestion_time)
        - row_number() OVER (PARTITION BY supermarket, code, price ORDER BY ingestion_time) AS island
    FROM observations)
SELECT supermarket, code, min(ingestion_time) AS valid_from,
    lead(min(ingestion_time)) OVER (PARTITION BY supermarket, code ORDER BY min(ingestion_time)) AS valid_to,
    max(ingestion_time) AS last_seen, price, count(*) AS observations, valid_to IS NULL AS is_current
FROM islands GROUP BY supermarket, code, price, island
"""

DAILY_PRICES_WITH_LABELS = f"""
WITH kept AS (
    SELECT *, if(source = 'html', name || ' | ' || brand, code) AS product_ref FROM ({UNIFIED_LISTINGS})
    WHERE price > 0 AND isfinite(price) AND if(source = 'html', name, code) != ''),
products AS (
    SELECT source, supermarket, product_ref,
        first(name ORDER BY name IS NULL, ingestion_time DESC, name) AS name,
        first(brand ORDER BY brand IS NULL, ingestion_time DESC, brand) AS brand,
        first(category ORDER BY category IS NULL, ingestion_time DESC, category) AS category
    FROM kept GROUP BY ALL),
days AS (
    SELECT source, supermarket, product_ref, timezone('America/Asuncion', ingestion_time)::DATE AS price_date,
        min(price) AS price, count(*) AS sightings
    FROM kept GROUP BY ALL)
FROM days JOIN products USING (source, supermarket, product_ref)
"""
