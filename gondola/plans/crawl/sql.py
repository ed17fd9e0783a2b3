"""DuckDB reference queries for the crawl jobs."""

from gondola.plans.ingest.sql import WITH_INGESTED
from gondola.plans.quality.sql import ALL_RESPONSES, JSON_PAGE_STATES


def _recrawl_pages_sql(source: str) -> str:
    return f"""(
        SELECT run_id, category_key, 1 AS page_no FROM {source}_work
        UNION ALL
        SELECT run_id, category_key, page_no + 1
        FROM {source}_scanned JOIN {source}_work USING (run_id, category_key)
    ) JOIN crawl_runs USING (run_id) JOIN retailers USING (retailer)"""


def _form_encode_sql(text: str) -> str:
    return f"replace(replace(replace(url_encode({text}), '%20', '+'), '%2A', '*'), '~', '%7E')"


CATEGORY_WORK_LIST = f"""{WITH_INGESTED}
SELECT run_id, slug,
    (row_number() OVER (PARTITION BY run_id ORDER BY min(pos)) - 1)::INT AS seen_no,
    (row_number() OVER (PARTITION BY run_id ORDER BY md5('42:' || slug)) - 1)::INT AS visit_no,
    count(*) OVER (PARTITION BY run_id) AS slug_count,
    base_url || '?take=24&skip=0&classificationName=' || {_form_encode_sql("slug")} AS first_url
FROM rest_categories LEFT JOIN retailers ON retailer = supermarket
GROUP BY run_id, slug, base_url
"""

REST_PAGE_REQUESTS = f"""{WITH_INGESTED}
SELECT run_id, category_key AS slug, page_no, 24 * (page_no - 1)::BIGINT AS "skip",
    base_url || '?take=24&skip=' || "skip" || '&classificationName=' || {_form_encode_sql("category_key")} AS url
FROM {_recrawl_pages_sql("rest")}
"""

GRAPHQL_REQUEST_PAYLOADS = f"""{WITH_INGESTED}
SELECT run_id, category_key, page_no, base_url AS url,
    json_array(json_object(
        'operationName', 'GetProductsByCategory',
        'variables', json_object('getProductsByCategoryInput', json_object(
            'categoryReference', category_key, 'categoryId', 'null', 'clientId', client_id,
            'storeReference', store_reference, 'currentPage', page_no, 'pageSize', 100,
            'filters', json_object(), 'googleAnalyticsSessionId', '')),
        'query', product_query))::VARCHAR AS payload
FROM {_recrawl_pages_sql("graphql")}
"""

CRAWL_RESUME_REQUESTS = f"""{WITH_INGESTED},
states AS (SELECT * FROM ({JSON_PAGE_STATES}) WHERE entity = 'products'),
stops AS (
    SELECT source, run_id, category_key, (count(list) + 1)::INT AS page_no,
        coalesce(sum(json_array_length(list)), 0)::BIGINT AS records_so_far
    FROM (
        SELECT 'rest' AS source, * FROM rest_work LEFT JOIN rest_scanned USING (run_id, category_key)
        UNION ALL
        SELECT 'graphql', * FROM graphql_work LEFT JOIN graphql_scanned USING (run_id, category_key))
    GROUP BY source, run_id, category_key),
tries AS (
    SELECT source, run_id, category_key, page_no, count(*) AS attempts
    FROM {ALL_RESPONSES} WHERE entity = 'products' GROUP BY ALL)
SELECT source, run_id, category_key, page_no, coalesce(state, 'missing') AS reason,
    coalesce(attempts, 0) AS attempts, records_so_far
FROM stops
LEFT JOIN states USING (source, run_id, category_key, page_no)
LEFT JOIN tries USING (source, run_id, category_key, page_no)
WHERE state IS DISTINCT FROM 'empty'
"""

CRAWL_IN_ROUNDS = f"""{WITH_INGESTED},
states AS (SELECT * FROM ({JSON_PAGE_STATES}) WHERE source = 'rest' AND entity = 'products'),
requests AS (
    SELECT *, 1 AS page_no FROM rest_work
    UNION ALL
    SELECT run_id, category_key, page_no + 1 FROM rest_scanned JOIN rest_work USING (run_id, category_key))
SELECT run_id, page_no AS round_no, count(*) AS requested,
    count(*) FILTER (state = 'ok') AS continued,
    count(*) FILTER (state = 'empty') AS finished,
    count(*) FILTER (state IS NULL OR state IN ('failed', 'malformed')) AS broken,
    coalesce(sum(records), 0)::BIGINT AS records
FROM requests LEFT JOIN states USING (run_id, category_key, page_no) GROUP BY ALL
"""

GRAPHQL_CRAWL_IN_ROUNDS = f"""
WITH graphql_responses AS (
    FROM main.graphql_responses WHERE entity = 'products' OR category_key = '' AND page_no = 1)
FROM ({WITH_INGESTED},
states AS (SELECT * FROM ({JSON_PAGE_STATES}) WHERE source = 'graphql'),
requests AS (
    SELECT run_id, 'categories' AS entity, '' AS category_key, 1 AS page_no, source
    FROM crawl_runs JOIN retailers USING (retailer)
    UNION ALL
    SELECT run_id, 'products', category_key, page_no, source FROM {_recrawl_pages_sql("graphql")})
SELECT run_id, entity, category_key, page_no, if(entity = 'products', page_no, 0) AS round_no,
    response_id, coalesce(state, 'missing') AS state, coalesce(records, 0) AS records
FROM requests LEFT JOIN states USING (source, run_id, entity, category_key, page_no) WHERE source = 'graphql')
"""

REQUEST_DEFAULTS = """
SELECT request_id, header.name AS header_name, coalesce(upper(method), 'GET') AS method,
    arg_max(header.value, place) AS header_value
FROM (
    SELECT request_id, method, unnest(layers) AS header, generate_subscripts(layers, 1) AS place
    FROM (
        SELECT *, list_concat([
            {'name': 'Content-Type', 'value': 'application/json'},
            {'name': 'User-Agent', 'value': 'Mozilla/5.0'}], headers) AS layers
        FROM crawl_requests))
WHERE header.name IS NOT NULL AND header.value IS NOT NULL
GROUP BY ALL
"""

FETCH_JSON_CAPTURED = f"""
SELECT request_id, verb AS method,
    CASE WHEN verb NOT IN ('GET', 'POST') THEN 'unsupported_method'
        WHEN response_id IS NULL THEN 'no_response'
        WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
        WHEN status >= 400 THEN 'http_error'
        WHEN json_valid(body) THEN 'ok' ELSE 'bad_json' END AS outcome,
    response_id, status, if(outcome = 'ok', strlen(body), NULL) AS body_bytes
FROM (
    SELECT *, coalesce(upper(method), 'GET') AS verb
    FROM crawl_requests JOIN retailers USING (retailer) WHERE source IN ('rest', 'graphql')) AS request
LEFT JOIN {ALL_RESPONSES} AS capture
    ON capture.source = request.source AND capture.run_id = request.run_id AND capture.url = request.url
    AND capture.method = verb
    AND (verb = 'GET' OR verb = 'POST' AND capture.payload IS NOT DISTINCT FROM request.payload)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

FETCH_HTML_CAPTURED = """
SELECT request_id,
    CASE WHEN response_id IS NULL THEN 'no_response'
        WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error' ELSE 'ok' END AS outcome,
    response_id, status, if(outcome = 'ok', strlen(body), NULL) AS body_bytes
FROM crawl_requests JOIN retailers USING (retailer) LEFT JOIN html_responses USING (run_id, url)
WHERE source = 'html'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""
