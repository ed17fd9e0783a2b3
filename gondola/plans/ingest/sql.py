"""DuckDB reference queries for the JSON ingestion jobs, and SQL fragments reused by other packages."""

_REST_LIST = "CASE WHEN json_type(doc) = 'ARRAY' THEN doc::JSON ELSE json_extract(doc, '$.items') END"
_CATEGORY_LISTS = {
    "rest": _REST_LIST,
    "graphql": "json_extract(doc, '$[0].data.getCategory')",
}
_PRODUCT_LISTS = {
    "rest": _REST_LIST,
    "graphql": "json_extract(doc, '$[0].data.getProductsByCategory.category.products')",
}
_ISO_CLOCK = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def json_string_sql(value: str) -> str:
    """Return SQL for the text of a JSON value, or NULL if it is not a string."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_whole_number_sql(value: str) -> str:
    """Return SQL that casts a JSON value to BIGINT, or NULL if it is not a whole number."""
    return f"""CASE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(({value})::VARCHAR AS BIGINT)
        WHEN json_type({value}) = 'DOUBLE' AND TRY_CAST({value} AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST({value} AS DOUBLE) AS BIGINT) END"""


def json_integer_sql(value: str) -> str:
    """Return SQL that coerces a JSON value to an integer using the same rules as the record schemas."""
    return rf"""CASE json_type({value})
        WHEN 'BOOLEAN' THEN (({value})::VARCHAR = 'true')::BIGINT
        WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract({json_string_sql(value)}, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
        ELSE {json_whole_number_sql(value)} END"""


def resolve_ambiguous_time_sql(local_time: str) -> str:
    """Return SQL that resolves a DST-ambiguous local time to its first occurrence; DuckDB defaults to the second."""
    instant = f"timezone('America/Asuncion', {local_time})"
    hour_earlier = f"({instant} - INTERVAL 1 HOUR)"
    return f"if(timezone('America/Asuncion', {hour_earlier}) = {local_time}, {hour_earlier}, {instant})"


def json_timestamp_sql(value: str) -> str:
    """Return SQL that coerces a JSON value to a timestamp using the same rules as the record schemas."""
    text = json_string_sql(value)
    return rf"""CASE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN to_timestamp(({value})::DOUBLE)
        WHEN regexp_full_match({text}, '{_ISO_CLOCK}(Z|[+-]\d\d(:?\d\d)?)')
        THEN TRY_CAST({text} AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{_ISO_CLOCK}')
        THEN {resolve_ambiguous_time_sql(f"TRY_CAST({text} AS TIMESTAMP)")} END"""


def member(key: str) -> str:
    """Return SQL that extracts ``key`` from the JSON column ``item``."""
    return f"json_extract(item, '$.{key}')"


def ingestion_time_sql(default: str) -> str:
    """Return SQL for the record's ingestion time, or ``default`` if it has no ingestion time or date field."""
    return f"""CASE WHEN json_exists(item, '$.ingestion_time') OR json_exists(item, '$.ingestion_date')
        THEN {json_timestamp_sql(member("ingestion_time"))} ELSE {default} END"""


def unnest_json_array_sql(array: str) -> str:
    """Return SELECT expressions that unnest a JSON array into one (item, pos) row per element."""
    elements = f"json_extract({array}, '$[*]')"
    return f"unnest({elements}) AS item, (generate_subscripts({elements}, 1) - 1)::INT AS pos"


def latest(source: str, entity: str, key: str) -> str:
    """Return a subquery for the latest response per ``key``, with its body as ``doc`` (NULL if failed or invalid JSON)."""
    return f"""(
        SELECT *, CASE WHEN error IS NULL AND status < 400 AND json_valid(body) THEN body END AS doc
        FROM {source}_responses WHERE entity LIKE '{entity}'
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC) = 1)"""


CATEGORY_ID = (
    f"if(json_exists(item, '$.reference'), {member('reference')}, {member('id')})"
)
CATEGORY_FIELDS = f"""
    coalesce({json_string_sql(CATEGORY_ID)}, ({json_integer_sql(CATEGORY_ID)})::VARCHAR) AS id,
    {json_string_sql(member("name"))} AS name, {json_string_sql(member("slug"))} AS slug"""
PRODUCT_FIELDS = f"""
    {json_string_sql(member("code"))} AS code, {json_string_sql(member("name"))} AS name,
    {json_integer_sql(member("price"))} AS price"""


def _source_ctes_sql(source: str, work_key: str) -> str:
    return f"""
{source}_category_records AS (
    SELECT run_id, {unnest_json_array_sql(_CATEGORY_LISTS[source])} FROM {latest(source, "categories", "run_id")}),
{source}_categories AS (
    SELECT * FROM (
        SELECT run_id, pos, {CATEGORY_FIELDS}, retailer AS supermarket,
            {ingestion_time_sql("started_at")} AS ingestion_time
        FROM {source}_category_records JOIN crawl_runs USING (run_id))
    QUALIFY bool_and(id || name || slug IS NOT NULL AND ingestion_time IS NOT NULL)
        OVER (PARTITION BY run_id)),
{source}_work AS (SELECT DISTINCT run_id, {work_key} AS category_key FROM {source}_categories),
{source}_scanned AS (
    SELECT run_id, retailer, category_key, page_no, doc, {_PRODUCT_LISTS[source]} AS list
    FROM {latest(source, "products", "run_id, category_key, page_no")}
    WHERE page_no > 0 AND json_array_length(list) > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY run_id, category_key ORDER BY page_no)),
{source}_records AS (
    SELECT run_id, retailer, category_key, page_no, {unnest_json_array_sql("list")} FROM {source}_scanned)"""


WITH_INGESTED = f"""
WITH {_source_ctes_sql("rest", "slug")}, {_source_ctes_sql("graphql", "id")},
rest_collected AS (
    SELECT *, code || name IS NOT NULL AND price IS NOT NULL AS is_valid FROM (
        SELECT run_id, category_key AS category, page_no, pos, {PRODUCT_FIELDS},
            crawl_runs.retailer AS supermarket, started_at AS ingestion_time
        FROM rest_records JOIN rest_work USING (run_id, category_key) JOIN crawl_runs USING (run_id))),
rest_products AS (
    SELECT * EXCLUDE (is_valid) FROM rest_collected QUALIFY bool_and(is_valid) OVER (PARTITION BY run_id))
"""

REST_CATEGORIES_INGEST = f"{WITH_INGESTED} SELECT * FROM rest_categories"

REST_PRODUCTS_INGEST = f"{WITH_INGESTED} SELECT * FROM rest_products"

GRAPHQL_CATEGORIES_INGEST = f"{WITH_INGESTED} SELECT * FROM graphql_categories"

GRAPHQL_PRODUCTS_WITH_RAW_JSON = f"""{WITH_INGESTED}
SELECT run_id, category_key, page_no, pos, crawl_runs.retailer,
    {json_string_sql(member("sku"))} AS sku, {json_string_sql(member("name"))} AS name, item::VARCHAR AS item
FROM graphql_records JOIN graphql_work USING (run_id, category_key) JOIN crawl_runs USING (run_id)
"""

REST_PRODUCTS_QUARANTINE = f"""{WITH_INGESTED}
SELECT run_id, category, page_no, pos, supermarket, if(is_valid, 'accepted', 'quarantined') AS outcome,
    if(is_valid, code, NULL) AS code, if(is_valid, name, NULL) AS name, if(is_valid, price, NULL) AS price
FROM rest_collected
"""

GRAPHQL_PRODUCTS_QUARANTINE = f"""{WITH_INGESTED},
typed AS (
    SELECT run_id, category_key AS category, page_no, pos, crawl_runs.retailer AS supermarket, {PRODUCT_FIELDS},
        if(json_exists(item, '$.sku'), {json_string_sql(member("sku"))}, code) AS sku,
        sku || name || price IS NOT NULL AS is_valid
    FROM graphql_records JOIN graphql_work USING (run_id, category_key) JOIN crawl_runs USING (run_id))
SELECT run_id, category, page_no, pos, supermarket, if(is_valid, 'accepted', 'quarantined') AS outcome,
    if(is_valid, sku, NULL) AS code, if(is_valid, name, NULL) AS name, if(is_valid, price, NULL) AS price
FROM typed
"""

INGEST_RESTART = f"""{WITH_INGESTED}
SELECT run_id,
    CASE WHEN count(pos) = 0 THEN 'empty' WHEN bool_and(is_valid) THEN 'loaded' ELSE 'rejected' END
        AS outcome,
    count(pos) AS collected,
    if(bool_and(is_valid), count(pos), 0) AS stored,
    if(bool_and(is_valid), count(DISTINCT code), 0) AS distinct_codes
FROM crawl_runs LEFT JOIN rest_collected USING (run_id)
WHERE run_id IN (SELECT run_id FROM rest_responses)
GROUP BY run_id
"""
