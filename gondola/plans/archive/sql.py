"""DuckDB reference queries for the expected output of the archive jobs."""

from gondola.plans.ingest.sql import (
    CATEGORY_FIELDS,
    PRODUCT_FIELDS,
    unnest_json_array_sql,
    resolve_ambiguous_time_sql,
    ingestion_time_sql,
)

CARD_PRICE = r"""TRY_CAST(replace(replace(regexp_extract(
    regexp_replace(precio, '[\s\v\x85\p{Z}]', '', 'g'),
    '^(?:[Gg][Ss]\.?|₲)?((?:\d{1,15}|\d{1,3}(?:\.\d{3}){1,4})(?:,\d+)?)$', 1), '.', ''), ',', '.')
    AS DOUBLE)"""

WITH_SNAPSHOTS = rf"""
WITH named AS (
    SELECT path, if(json_valid(content), content, NULL) AS doc,
        regexp_extract(path, '([^/]+)_([^_/]+)_(\d{{4}}-\d\d-\d\d_\d\d-\d\d-\d\d)\.json$',
            ['retailer', 'entity', 'stamp']) AS parts,
        try_strptime(parts['stamp'], '%Y-%m-%d_%H-%M-%S') AS clock
    FROM output_files),
snapshots AS (
    SELECT path, parts.retailer, parts.entity, {resolve_ambiguous_time_sql("clock")} AS saved_at,
        CASE WHEN json_type(doc) = 'ARRAY' THEN doc::JSON
            WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items') END AS list
    FROM named WHERE timezone('America/Asuncion', saved_at) = clock),
saved_records AS (SELECT path, retailer, entity, saved_at, {unnest_json_array_sql("list")} FROM snapshots),
saved_products AS (
    SELECT *, code || name || category || price IS NOT NULL AND ingestion_time IS NOT NULL AS is_valid
    FROM (
        SELECT path, pos, {PRODUCT_FIELDS},
            if(json_type(item, '$.category') = 'VARCHAR', item ->> 'category', NULL) AS category,
            retailer AS supermarket, {ingestion_time_sql("saved_at")} AS ingestion_time
        FROM saved_records WHERE entity = 'products'))
"""

VALID_SNAPSHOT_PRODUCTS = f"""{WITH_SNAPSHOTS}
SELECT * EXCLUDE (is_valid) FROM saved_products QUALIFY bool_and(is_valid) OVER (PARTITION BY path)
"""

SNAPSHOT_CATEGORIES_REPLAY = f"""{WITH_SNAPSHOTS}
SELECT * FROM (
    SELECT path, pos, {CATEGORY_FIELDS}, retailer AS supermarket, {ingestion_time_sql("saved_at")} AS ingestion_time
    FROM saved_records WHERE entity = 'categories')
QUALIFY bool_and(id || name || slug IS NOT NULL AND ingestion_time IS NOT NULL) OVER (PARTITION BY path)
"""

SNAPSHOT_INVENTORY = f"""{WITH_SNAPSHOTS}
SELECT path, retailer, entity, saved_at,
    CASE WHEN saved_at IS NULL THEN 'not_snapshot' WHEN list IS NULL THEN 'unreadable' ELSE 'ok' END AS state,
    json_array_length(list)::INT AS records,
    list IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY retailer, entity, list IS NULL ORDER BY saved_at DESC, path DESC) AS is_latest
FROM output_files LEFT JOIN snapshots USING (path)
"""

SNAPSHOT_WRITE = """
WITH batches AS (
    SELECT supermarket, ingestion_time, timezone('America/Asuncion', ingestion_time) AS clock,
        lower(supermarket) || '_products_' || strftime(clock, '%Y-%m-%d_%H-%M-%S') AS snapshot_name,
        count(*) AS size, count(*) - count(name) AS unnamed
    FROM price_listings GROUP BY supermarket, ingestion_time),
decided AS (
    SELECT *,
        1 = row_number() OVER (PARTITION BY snapshot_name ORDER BY ingestion_time, supermarket) AS written
    FROM batches)
SELECT supermarket, ingestion_time, snapshot_name,
    replace(strftime(clock, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || printf('-%02d:00', (epoch_us(ingestion_time) - epoch_us(clock)) // 3600000000) AS iso_time,
    written, if(written, size, 0) AS records, if(written, unnamed, 0) AS null_names
FROM decided
"""

LISTINGS_CSV_EXPORT = """
SELECT nullif(supermarket, '') AS supermarket,
    row_number() OVER (
        PARTITION BY listing.supermarket
        ORDER BY ingestion_time, listing.category, listing.code NULLS FIRST, listing.name NULLS FIRST, price
    ) - 1 AS row_index,
    nullif(code, '') AS code, nullif(name, '') AS name, price, nullif(category, '') AS category,
    ingestion_time
FROM price_listings AS listing
"""

UNIFIED_LISTINGS = f"""
SELECT 'rest' AS source, supermarket, code, name, NULL AS brand, price::DOUBLE AS price, category,
    ingestion_time
FROM price_listings
UNION ALL
SELECT 'graphql', retailer, sku, name, brand, price,
    [entry.name FOR entry IN categories IF entry.level = 1][1], captured_at
FROM catalog_products
UNION ALL
SELECT 'html', supermercado, NULL, titulo, marca, {CARD_PRICE}, categoria_nivel_2, ingestion_time
FROM product_cards
"""

_QUOTED_TEXT = '(?:[^"]|"")*'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?[^,\r\n]*'

CSV_EXPORTS_RELOAD = rf"""
WITH exports AS (
    SELECT path, [one FOR one IN regexp_extract_all(content, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') IF one != ''] AS records
    FROM output_files WHERE ends_with(path, '.csv')),
split AS (
    SELECT path, pos, [
        if(field[1] = '"', replace(regexp_replace(field, '^"({_QUOTED_TEXT})"?', '\1'), '""', '"'), field)
        FOR field IN regexp_extract_all(',' || record, ',({_CSV_FIELD})', 1)] AS fields
    FROM (SELECT path, unnest(records) AS record, generate_subscripts(records, 1)::INT - 2 AS pos FROM exports)
    WHERE pos >= 0),
typed AS (
    SELECT path, pos, TRY_CAST(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS amount,
        TRY_CAST(regexp_extract(fields[7], '^[\d-]{{10}}[T ][\d:.]+(Z|[+-]\d\d(:?\d\d)?)$') AS TIMESTAMPTZ) AS instant,
        len(fields) = 7 AND amount IS NOT NULL AND instant IS NOT NULL AS is_valid,
        if(is_valid, [nullif(field, '') FOR field IN fields], NULL) AS texts
    FROM split)
SELECT path, pos, is_valid, texts[2] AS code, texts[3] AS name, if(is_valid, amount, NULL) AS price,
    texts[5] AS category, texts[6] AS supermarket, if(is_valid, instant, NULL) AS ingestion_time
FROM typed
"""


def _with_day_key_sql(products: str) -> str:
    return f"""(
        SELECT *, lower(supermarket) AS supermarket_key,
            timezone('America/Asuncion', ingestion_time)::DATE AS price_date
        FROM {products} WHERE supermarket != '' AND code != '' AND price > 0)"""


ARCHIVE_BACKFILL = f"""
WITH candidates AS (FROM ({VALID_SNAPSHOT_PRODUCTS}) UNION ALL BY NAME FROM ({CSV_EXPORTS_RELOAD}) WHERE is_valid),
archived AS (
    SELECT supermarket_key, code, price_date, min(price) AS archive_price FROM {_with_day_key_sql("price_listings")} GROUP BY ALL)
SELECT supermarket_key, code, price_date, price, path, pos, archive_price,
    CASE WHEN archive_price IS NULL THEN 'added' WHEN archive_price = price THEN 'confirmed' ELSE 'conflict' END
        AS outcome
FROM {_with_day_key_sql("candidates")} LEFT JOIN archived USING (supermarket_key, code, price_date)
QUALIFY row_number() OVER (PARTITION BY supermarket_key, code, price_date ORDER BY price, path, pos) = 1
"""
