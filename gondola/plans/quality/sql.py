"""DuckDB reference queries for the data quality reports."""

from gondola.plans.ingest.sql import (
    CATEGORY_FIELDS,
    CATEGORY_ID,
    PRODUCT_FIELDS,
    WITH_INGESTED,
    latest,
    member,
    ingestion_time_sql,
    json_string_sql,
    json_whole_number_sql,
)

ALL_RESPONSES = """(
    SELECT DISTINCT 'rest' AS source, * FROM rest_responses
    UNION ALL SELECT DISTINCT 'graphql', * FROM graphql_responses
    UNION ALL SELECT DISTINCT 'html', * FROM html_responses)"""

_PAGE = "run_id, entity, category_key, page_no"


def _nested_list_length_sql(parent_path: str, *keys: str) -> str:
    """Build SQL for the length of the JSON array nested under ``keys``: 0 if absent or null, -1 if malformed."""
    if not keys:
        return f"""CASE coalesce(json_type(doc, '{parent_path}'), 'NULL')
            WHEN 'ARRAY' THEN json_array_length(doc, '{parent_path}')::INT WHEN 'NULL' THEN 0 ELSE -1 END"""
    return f"""CASE coalesce(json_type(doc, '{parent_path}'), 'absent')
        WHEN 'absent' THEN 0 WHEN 'OBJECT' THEN {_nested_list_length_sql(f"{parent_path}.{keys[0]}", *keys[1:])} ELSE -1 END"""


JSON_PAGE_STATES = f"""
SELECT source, {_PAGE}, response_id,
    CASE WHEN doc IS NULL THEN 'failed' WHEN size > 0 THEN 'ok' WHEN size = 0 THEN 'empty'
        ELSE 'malformed' END AS state,
    greatest(size, 0) AS records
FROM (
    SELECT 'rest' AS source, *,
        if(json_type(doc) = 'ARRAY', {_nested_list_length_sql("$")}, {_nested_list_length_sql("$", "items")}) AS size
    FROM {latest("rest", "%", _PAGE)}
    UNION ALL
    SELECT 'graphql', *, CASE
        WHEN json_type(doc) != 'ARRAY' THEN -1
        WHEN entity = 'categories' THEN {_nested_list_length_sql("$[0]", "data", "getCategory")}
        ELSE {_nested_list_length_sql("$[0]", "data", "getProductsByCategory", "category", "products")} END
    FROM {latest("graphql", "%", _PAGE)})
"""


def _field_errors_sql(place: str, **raw_values: str) -> str:
    field_queries = [
        f"""SELECT {place}, '{field}', if({raw} IS NULL, 'missing', 'invalid'), ({raw})::VARCHAR
        FROM typed WHERE json_type(item) = 'OBJECT' AND {field} IS NULL"""
        for field, raw in raw_values.items()
    ]
    non_object_query = f"""SELECT {place}, 'record' AS field, 'invalid' AS error_type, item::VARCHAR AS input_json
        FROM typed WHERE json_type(item) != 'OBJECT'"""
    return " UNION ALL ".join([non_object_query, *field_queries])


PRODUCT_FIELD_ERRORS = f"""{WITH_INGESTED}, typed AS (SELECT *, {PRODUCT_FIELDS} FROM rest_records)
""" + _field_errors_sql(
    "run_id, category_key, page_no, pos",
    code=member("code"),
    name=member("name"),
    price=member("price"),
)

CATEGORY_FIELD_ERRORS = f"""{WITH_INGESTED}, typed AS (
    SELECT *, {CATEGORY_FIELDS}, {ingestion_time_sql("now()")} AS ingestion_time FROM (
        SELECT 'rest' AS source, * FROM rest_category_records
        UNION ALL SELECT 'graphql', * FROM graphql_category_records))
""" + _field_errors_sql(
    "source, run_id, pos",
    id=CATEGORY_ID,
    name=member("name"),
    slug=member("slug"),
    ingestion_time=member("ingestion_time"),
)

PRODUCT_PAGE_COUNTS = f"""{WITH_INGESTED}
SELECT CASE grouping(run_id, category_key, page_no)
        WHEN 0 THEN 'page' WHEN 1 THEN 'category' WHEN 3 THEN 'run' ELSE 'total' END AS grain,
    run_id, category_key, page_no, count(*) AS products
FROM graphql_records GROUP BY ROLLUP (run_id, category_key, page_no)
"""

REPEATED_PAGES = f"""{WITH_INGESTED}
SELECT source, run_id, category_key, min(page_no) AS first_page, max(page_no) AS last_page, count(*) AS pages
FROM (SELECT 'rest' AS source, * FROM rest_scanned UNION ALL SELECT 'graphql', * FROM graphql_scanned)
GROUP BY source, run_id, category_key, list HAVING count(*) > 1
"""

GRAPHQL_SCAN_COMPLETENESS = f"""{WITH_INGESTED},
reported AS (
    SELECT run_id, category_key,
        TRY_CAST({json_whole_number_sql(member("pages"))} AS INT) AS reported_pages,
        TRY_CAST({json_whole_number_sql(member("total.value"))} AS INT) AS reported_total
    FROM (SELECT *, json_extract(doc, '$[0].data.getProductsByCategory.pagination') AS item
          FROM graphql_scanned WHERE page_no = 1)),
collected AS (
    SELECT run_id, category_key, count(DISTINCT page_no)::INT AS pages_read, count(*) AS records,
        count(DISTINCT {json_string_sql(member("sku"))}) AS distinct_skus
    FROM graphql_records GROUP BY ALL)
SELECT *, reported_total - distinct_skus AS shortfall
FROM collected JOIN reported USING (run_id, category_key)
"""

_WITH_FIELDS = f"""{WITH_INGESTED},
objects AS (
    SELECT *, count(*) OVER (PARTITION BY source, retailer) AS records
    FROM (SELECT 'rest' AS source, * FROM rest_records UNION ALL SELECT 'graphql', * FROM graphql_records)
    WHERE json_type(item) = 'OBJECT'),
fields AS (
    SELECT source, retailer, run_id, records, field,
        CASE WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind) WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind != 'NULL' THEN 'number' END AS json_type
    FROM (SELECT *, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind FROM objects))
"""

RECORD_SCHEMA_INFERENCE = f"""{_WITH_FIELDS}
SELECT source, retailer, field, records, count(*) AS present, count(json_type) AS non_null,
    coalesce(string_agg(DISTINCT json_type, ',' ORDER BY json_type), '') AS json_types
FROM fields GROUP BY ALL
"""

SCHEMA_DRIFT = f"""{_WITH_FIELDS},
shapes AS (
    SELECT run_id, field, json_type, count(*) AS records
    FROM fields WHERE source = 'rest' AND json_type IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT run_id,
        lag(run_id) OVER (PARTITION BY retailer, store_reference ORDER BY started_at, run_id)
            AS previous_run_id
    FROM crawl_runs WHERE run_id IN (SELECT run_id FROM shapes) QUALIFY previous_run_id IS NOT NULL)
SELECT pairs.run_id, field, json_type, previous_run_id,
    if(min(shapes.run_id) = pairs.run_id, 'added', 'removed') AS drift, min(records) AS records
FROM pairs JOIN shapes ON shapes.run_id IN (pairs.run_id, previous_run_id)
GROUP BY pairs.run_id, field, json_type, previous_run_id HAVING count(*) = 1
"""

CRAWL_HEALTH_DAILY = f"""
SELECT source, retailer, timezone('America/Asuncion', fetched_at)::DATE AS fetch_date,
    count(*) AS attempts,
    count(*) FILTER (attempt_no > 1) AS retries,
    count(*) FILTER (error IS NOT NULL OR status IS NULL OR status >= 400) AS errors,
    count(*) FILTER (status = 429) AS throttled,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[ceil(0.95 * count(elapsed_ms))::INT] AS p95_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY source, {_PAGE} ORDER BY fetched_at, response_id) AS attempt_no
    FROM {ALL_RESPONSES})
GROUP BY ALL
"""

_CARD_TEXTS = """titulo marca precio unidad_medida categoria_nivel_1 categoria_nivel_2 categoria_nivel_3
    url_categoria supermercado""".split()
_CARD_TYPES = {
    "card_id": "bigint",
    "ingestion_time": "timestamp",
    **dict.fromkeys(_CARD_TEXTS, "string"),
}

CARD_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT supermercado, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count({name}) AS non_null, count(DISTINCT {name}) AS distinct_values
    FROM product_cards GROUP BY supermercado"""
    for name, data_type in _CARD_TYPES.items()
)

CARD_BATCH_PREVIEW = """
SELECT supermercado, ingestion_time,
    (row_number() OVER (PARTITION BY supermercado, ingestion_time ORDER BY card_id) - 1)::INT AS row_no,
    card_id, titulo, marca, precio, categoria_nivel_3
FROM product_cards QUALIFY row_no < 10
"""

BATCH_VOLUME_DROPS = """
SELECT *, coalesce(row_count < usual_rows / 2, false) AS is_drop FROM (
    SELECT supermarket, ingestion_time, count(*) AS row_count,
        median(count(*)) OVER (
            PARTITION BY supermarket ORDER BY ingestion_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM price_listings GROUP BY supermarket, ingestion_time)
"""

DUPLICATE_LISTINGS = """
SELECT supermarket, ingestion_time, code, count(*) AS copies, count(DISTINCT category) AS categories,
    min(price) AS min_price, max(price) AS max_price,
    CASE WHEN count(DISTINCT price) > 1 THEN 'price_conflict'
        WHEN count(DISTINCT category) > 1 THEN 'cross_listed' ELSE 'repeat' END AS kind
FROM price_listings WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

PRICE_OUTLIERS = """
SELECT *, CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 5 * median_price::HUGEINT THEN 'too_high'
    WHEN 5 * price::HUGEINT < median_price THEN 'too_low' END AS reason
FROM (
    SELECT *, quantile_disc(if(price > 0, price, NULL), 0.5) OVER (PARTITION BY supermarket, code)
        AS median_price
    FROM (
        SELECT DISTINCT supermarket, code, ingestion_time, price FROM price_listings WHERE code IS NOT NULL))
WHERE reason IS NOT NULL
"""

TAX_RECONCILIATION = """
SELECT retailer, captured_at, count(*) AS records, count(*) FILTER (NOT is_checked) AS unchecked,
    count(*) FILTER (is_checked AND abs(price - (price_before_taxes + tax_total)) > 1) AS price_mismatches,
    count(*) FILTER (is_checked AND abs(tax_total - lines) > 1) AS line_mismatches
FROM (
    SELECT *,
        coalesce(isfinite(price) AND isfinite(price_before_taxes) AND isfinite(tax_total), false)
            AS is_checked,
        coalesce(list_sum([tax.tax_sub_total FOR tax IN taxes IF isfinite(tax.tax_sub_total)]), 0) AS lines
    FROM catalog_products)
GROUP BY ALL
"""
