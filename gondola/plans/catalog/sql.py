"""DuckDB reference queries for the exact catalogue analyses."""

from gondola.plans.archive.sql import CARD_PRICE
from gondola.plans.prices.sql import IS_USABLE_BARCODE

LATEST_RECORDS = """(
    SELECT * FROM catalog_products WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY retailer, sku ORDER BY captured_at DESC, record_id DESC) = 1)"""

_CAPTURES = """(
    SELECT * FROM catalog_products WHERE sku IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY retailer, sku, captured_at))"""

# DuckDB has no regex lookahead, so match against the reversed title to extract the last pack size.
UNIT_PRICES = rf"""
WITH sized AS (
    SELECT card_id, {CARD_PRICE} AS price, unidad_medida,
        regexp_extract(reverse(lower(titulo)),
            '(?:^|[^\pL\p{{Nd}}])(gk|rg|g|lm|cc|tl|l|nu) *(\d+(?:[.,]\d+)?)(?: *x *(\d+))?',
            ['unit', 'amount', 'pieces']) AS backwards,
        reverse(backwards['unit']) AS unit,
        TRY_CAST(replace(reverse(backwards['amount']), ',', '.') AS DOUBLE)
            * coalesce(TRY_CAST(reverse(backwards['pieces']) AS DOUBLE), 1) AS amount
    FROM product_cards)
SELECT card_id, price,
    CASE WHEN unit IN ('g', 'gr', 'ml', 'cc') THEN amount / 1000 WHEN unit != '' THEN amount
        WHEN unidad_medida = 'kg' THEN 1 END AS quantity,
    CASE WHEN unit = 'un' THEN 'un' WHEN unit IN ('ml', 'cc', 'l', 'lt') THEN 'l'
        WHEN unit != '' OR unidad_medida = 'kg' THEN 'kg' END AS base_unit,
    price / nullif(quantity, 0) AS unit_price
FROM sized
"""

SHRINKING_PACKS = f"""
SELECT retailer, sku, captured_at, sub_unit, sub_qty, lag(sub_qty) OVER product AS previous_qty, price,
    lag(price) OVER product AS earlier_price,
    (price / sub_qty) / (earlier_price / previous_qty) AS unit_price_ratio
FROM {_CAPTURES}
WHERE price > 0 AND isfinite(price) AND sub_qty > 0 AND isfinite(sub_qty) AND sub_unit IS NOT NULL
WINDOW product AS (PARTITION BY retailer, sku ORDER BY captured_at)
QUALIFY sub_unit = lag(sub_unit) OVER product AND sub_qty < previous_qty
    AND price * previous_qty > earlier_price * sub_qty
"""

STOCKOUT_SPELLS = f"""
WITH judged AS (
    SELECT *, is_available IS FALSE OR coalesce(isfinite(stock) AND stock <= 0, false) AS is_out
    FROM {_CAPTURES} WHERE is_available IS NOT NULL OR isfinite(stock)),
followed AS (
    SELECT *, min(if(is_out, NULL, captured_at)) OVER (PARTITION BY retailer, sku ORDER BY captured_at DESC)
        AS back_at
    FROM judged)
SELECT retailer, sku, min(captured_at) AS first_out, max(captured_at) AS last_out, count(*) AS captures,
    back_at
FROM followed WHERE is_out GROUP BY ALL
"""

BRAND_SHELF_SHARE = """
WITH brands AS (
    SELECT retailer, date_trunc('month', timezone('America/Asuncion', captured_at))::DATE AS month_start,
        entry.reference AS category_reference, lower(trim(brand, ' ')) AS brand_key,
        count(DISTINCT sku) AS skus
    FROM (SELECT *, unnest(categories) AS entry FROM catalog_products)
    WHERE sku IS NOT NULL AND brand_key != '' AND entry.level = 1 AND entry.reference IS NOT NULL
    GROUP BY ALL)
SELECT *, skus / sum(skus) OVER shelf AS shelf_share, rank() OVER (shelf ORDER BY skus DESC)::INT AS brand_rank
FROM brands WINDOW shelf AS (PARTITION BY retailer, month_start, category_reference)
"""

PRODUCT_ATTRIBUTES = f"""
SELECT retailer, sku, lower(trim(entry.label, ' ')) AS attribute, trim(entry.value, ' ') AS attribute_value,
    part.title
FROM (
    SELECT *, unnest(part.entries) AS entry, generate_subscripts(part.entries, 1) AS entry_no
    FROM (SELECT retailer, sku, unnest(specifications) AS part,
              generate_subscripts(specifications, 1) AS part_no
          FROM {LATEST_RECORDS}))
WHERE attribute != '' AND attribute_value != ''
QUALIFY row_number() OVER (PARTITION BY retailer, sku, attribute ORDER BY part_no, entry_no) = 1
"""

PROMOTION_BEST_PRICES = """
SELECT record_id, retailer, sku, price, offer.price AS promo_price, offer.quantity AS min_quantity,
    offer.price / price AS price_ratio
FROM (SELECT *, unnest(promotion.conditions) AS offer FROM catalog_products)
WHERE price > 0 AND isfinite(price) AND promotion.is_active
    AND (promotion.start_date_time IS NULL OR promotion.start_date_time <= captured_at)
    AND (promotion.end_date_time IS NULL OR promotion.end_date_time > captured_at)
    AND offer.price > 0 AND isfinite(offer.price) AND offer.quantity > 0 AND isfinite(offer.quantity)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY offer.price, offer.quantity) = 1
"""

PROMOTION_PERIODS = """
WITH spans AS (
    SELECT DISTINCT retailer, sku, promotion.start_date_time AS opens, promotion.end_date_time AS closes
    FROM catalog_products WHERE sku IS NOT NULL AND promotion.is_active AND opens < closes),
starts AS (
    SELECT DISTINCT retailer, sku, opens FROM spans AS span
    WHERE NOT EXISTS (
        FROM spans AS other WHERE other.retailer = span.retailer AND other.sku = span.sku
            AND other.opens < span.opens AND other.closes >= span.opens))
SELECT retailer, sku, starts.opens AS period_start, max(closes) AS period_end, count(*) AS intervals
FROM spans ASOF JOIN starts USING (retailer, sku, opens) GROUP BY ALL
"""

DISCOUNT_CLAIM_AUDIT = """
SELECT *, CASE WHEN highest_before IS NULL THEN 'no_history'
    WHEN highest_before >= previous_price THEN 'supported' ELSE 'inflated' END AS verdict
FROM (
    SELECT record_id, retailer, sku, price, previous_price, (
        SELECT max(earlier.price) FROM catalog_products AS earlier
        WHERE earlier.retailer = claim.retailer AND earlier.sku = claim.sku
            AND earlier.price > 0 AND isfinite(earlier.price) AND earlier.captured_at < claim.captured_at
            AND earlier.captured_at >= claim.captured_at - INTERVAL 1440 HOUR) AS highest_before
    FROM catalog_products AS claim
    WHERE sku IS NOT NULL AND price > 0 AND previous_price > price AND isfinite(previous_price))
"""

PRODUCT_NAME_MATCHES = r"""
WITH products AS (
    SELECT supermarket, code, list_distinct(regexp_extract_all(
        lower(strip_accents(first(name ORDER BY ingestion_time DESC, name))), '[a-z]+|[0-9]+')) AS tokens
    FROM price_listings WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
occurrences AS (SELECT supermarket, code, len(tokens) AS size, unnest(tokens) AS token FROM products)
SELECT a.supermarket AS supermarket_a, a.code AS code_a, b.supermarket AS supermarket_b, b.code AS code_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM occurrences AS a JOIN occurrences AS b ON a.token = b.token AND a.supermarket < b.supermarket
GROUP BY a.supermarket, a.code, a.size, b.supermarket, b.code, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

CATEGORY_CROSSWALK = f"""
WITH shelves AS (
    SELECT retailer, category, list(DISTINCT barcode) AS barcodes
    FROM (
        SELECT supermarket AS retailer, category, code AS barcode FROM price_listings
        UNION ALL
        SELECT retailer, entry.reference, unnest(ean)
        FROM (SELECT retailer, ean, unnest(categories) AS entry FROM catalog_products) WHERE entry.level = 1)
    WHERE category IS NOT NULL AND {IS_USABLE_BARCODE} GROUP BY ALL),
best AS (
    SELECT a.retailer, a.category, b.retailer AS other_retailer, b.category AS other_category,
        len(list_intersect(a.barcodes, b.barcodes)) AS shared,
        shared / (len(a.barcodes) + len(b.barcodes) - shared) AS similarity
    FROM shelves AS a JOIN shelves AS b ON a.retailer != b.retailer WHERE shared > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY a.retailer, a.category, b.retailer ORDER BY similarity DESC, shared DESC, b.category))
SELECT own.*, back.other_category = own.category AS is_mutual
FROM best AS own JOIN best AS back
    ON (back.retailer, back.category, back.other_retailer) = (own.other_retailer, own.other_category, own.retailer)
"""

PRODUCT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE marks AS (
    SELECT DISTINCT * FROM (SELECT retailer, sku, unnest(ean) AS barcode FROM catalog_products)
    WHERE sku IS NOT NULL AND {IS_USABLE_BARCODE}),
neighbours AS (
    SELECT DISTINCT a.barcode, b.barcode AS other FROM marks AS a JOIN marks AS b USING (retailer, sku)),
reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT reachable.barcode, neighbours.other
    FROM reachable JOIN neighbours ON neighbours.barcode = reachable.other),
members AS (
    SELECT retailer, sku, min(other) AS cluster_barcode FROM marks JOIN reachable USING (barcode) GROUP BY ALL),
sizes AS (
    SELECT cluster_barcode, count(*) AS products, count(DISTINCT retailer) AS sellers FROM members GROUP BY ALL)
SELECT retailer, sku, cluster_barcode, coalesce(products, 1) AS cluster_products,
    coalesce(sellers, 1) AS cluster_retailers
FROM {LATEST_RECORDS} LEFT JOIN members USING (retailer, sku) LEFT JOIN sizes USING (cluster_barcode)
"""
