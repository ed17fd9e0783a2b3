"""DuckDB reference queries for the exact (non-approximate) price analyses."""

WITH_PRICES = r"""
WITH dated AS (
    SELECT *, timezone('America/Asuncion', ingestion_time)::DATE AS price_date,
        date_trunc('week', price_date)::DATE AS week_start,
        date_trunc('month', price_date)::DATE AS month_start
    FROM price_listings WHERE code IS NOT NULL),
priced AS (SELECT * FROM dated WHERE price > 0),
daily AS (SELECT supermarket, code, month_start, price_date, min(price) AS price FROM priced GROUP BY ALL),
steps AS (
    SELECT *, lag(price_date) OVER product AS previous_date, lag(price) OVER product AS previous_price
    FROM daily WINDOW product AS (PARTITION BY supermarket, code ORDER BY price_date)),
month_end AS (
    SELECT month_start, supermarket, code, first(price ORDER BY ingestion_time DESC, price) AS price
    FROM priced WHERE regexp_full_match(code, '\d{13}') GROUP BY ALL)
"""

IS_USABLE_BARCODE = r"""regexp_full_match(barcode, '\d{13}') AND barcode != '0000000000000'
    AND list_sum([(ascii(barcode[place]) - 48) * (3 - 2 * (place % 2)) FOR place IN range(1, 14)]) % 10 = 0"""

PRICE_CHANGES = f"""{WITH_PRICES}
SELECT supermarket, code, price_date, price, previous_date, previous_price,
    (price_date - previous_date)::INT AS days_between, price / previous_price AS price_ratio
FROM steps WHERE price != previous_price
"""

PRICE_CALENDAR_FILL = f"""{WITH_PRICES},
weekly AS (SELECT supermarket, code, week_start, min(price) AS price FROM priced GROUP BY ALL),
calendar AS (
    SELECT supermarket, code,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly GROUP BY supermarket, code)
SELECT calendar.*, price, ((calendar.week_start - weekly.week_start) // 7)::INT AS weeks_stale
FROM calendar ASOF JOIN weekly USING (supermarket, code, week_start)
"""

PRICE_RIGIDITY = f"""{WITH_PRICES},
usual AS (
    SELECT supermarket, code, category FROM dated GROUP BY supermarket, code, category
    QUALIFY row_number() OVER (PARTITION BY supermarket, code ORDER BY count(*) DESC, category) = 1)
SELECT supermarket, category, count(*) AS pairs, count(*) FILTER (price > previous_price) AS rises,
    count(*) FILTER (price < previous_price) AS cuts, (rises + cuts) / pairs AS change_share,
    avg(abs(ln(price / previous_price))) FILTER (price != previous_price) AS mean_abs_log_change
FROM steps JOIN usual USING (supermarket, code) WHERE previous_price IS NOT NULL
GROUP BY supermarket, category
"""

CHAINED_PRICE_INDEX = f"""{WITH_PRICES},
weekly AS (
    SELECT supermarket, category, code, week_start, min(price) AS price,
        dense_rank() OVER (PARTITION BY supermarket, category ORDER BY week_start) AS week_no
    FROM priced GROUP BY supermarket, category, code, week_start),
links AS (
    SELECT later.supermarket, later.category, later.week_start, count(earlier.price) AS matched,
        coalesce(exp(avg(ln(later.price / earlier.price))), 1) AS link
    FROM weekly AS later LEFT JOIN weekly AS earlier
        ON earlier.supermarket = later.supermarket AND earlier.category = later.category
        AND earlier.code = later.code AND earlier.week_no = later.week_no - 1
        AND later.price / earlier.price BETWEEN 0.25 AND 4
    GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY supermarket, category ORDER BY week_start) AS price_index
FROM links
"""

CATEGORY_PRICE_ROLLUP = f"""{WITH_PRICES}
SELECT month_start, supermarket, category, count(*) AS observations,
    count(DISTINCT (supermarket, code)) AS products, min(price) AS min_price,
    quantile_disc(price, 0.5) AS median_price, max(price) AS max_price, avg(price) AS mean_price
FROM (SELECT DISTINCT month_start, supermarket, category, code, ingestion_time, price FROM priced)
GROUP BY month_start, CUBE (supermarket, category)
"""

ASSORTMENT_CHURN = f"""{WITH_PRICES},
weeks AS (SELECT supermarket, week_start, list(DISTINCT code) AS codes FROM dated GROUP BY ALL),
compared AS (
    SELECT *, coalesce(lag(codes) OVER shop, []) AS previous,
        coalesce(flatten(list(codes) OVER (shop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), [])
            AS earlier
    FROM weeks WINDOW shop AS (PARTITION BY supermarket ORDER BY week_start))
SELECT supermarket, week_start, len(codes) AS listed,
    len([code FOR code IN codes IF NOT list_contains(earlier, code)]) AS added,
    len([code FOR code IN codes IF list_contains(earlier, code) AND NOT list_contains(previous, code)])
        AS returned,
    len([code FOR code IN previous IF NOT list_contains(codes, code)]) AS dropped
FROM compared
"""

TEMPORARY_SALES = f"""{WITH_PRICES}
SELECT supermarket, code, price_date AS start_date, lead(price_date) OVER product AS recovery_date,
    lag(price) OVER product AS regular_price, price AS sale_price, 1 - price / regular_price AS discount
FROM steps WHERE price IS DISTINCT FROM previous_price
WINDOW product AS (PARTITION BY supermarket, code ORDER BY price_date)
QUALIFY 10 * price::HUGEINT <= 9 * regular_price::HUGEINT AND recovery_date - price_date <= 21
    AND lead(price) OVER product >= regular_price
"""

TOP_PRICE_MOVERS = f"""{WITH_PRICES},
monthly AS (SELECT supermarket, code, month_start, quantile_disc(price, 0.5) AS price FROM daily GROUP BY ALL),
moves AS (
    SELECT *, price / previous_price AS price_ratio, if(price > previous_price, 'rise', 'cut') AS direction
    FROM monthly JOIN (
        SELECT supermarket, code, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
            price AS previous_price
        FROM monthly) USING (supermarket, code, month_start)
    WHERE price != previous_price)
SELECT supermarket, month_start, direction,
    row_number() OVER (
        PARTITION BY supermarket, month_start, direction
        ORDER BY greatest(price_ratio, 1) DESC, price_ratio, code)::INT AS rank_no,
    code, price, previous_price, price_ratio
FROM moves QUALIFY rank_no <= 10
"""

BARCODE_PRICE_SPREAD = f"""
WITH offers AS (
    SELECT supermarket AS retailer, code AS barcode, ingestion_time AS seen, price::DOUBLE AS price
    FROM price_listings
    UNION ALL SELECT retailer, unnest(ean), captured_at, price FROM catalog_products),
kept AS (
    SELECT barcode, date_trunc('month', timezone('America/Asuncion', seen))::DATE AS month_start, retailer,
        first(price ORDER BY seen DESC, price) AS price
    FROM offers WHERE price > 0 AND isfinite(price) AND {IS_USABLE_BARCODE} GROUP BY ALL)
SELECT barcode, month_start, count(*) AS sellers, min(price) AS min_price,
    quantile_disc(price, 0.5) AS median_price, max(price) AS max_price,
    first(retailer ORDER BY price, retailer) AS cheapest_retailer
FROM kept GROUP BY ALL HAVING count(*) > 1
"""

COMPETITOR_PRICE_ASOF = rf"""{WITH_PRICES},
pairs AS (
    SELECT own.*, other.supermarket AS rival, other.price AS rival_price
    FROM daily AS own LEFT JOIN daily AS other
        ON other.code = own.code AND other.supermarket != own.supermarket
        AND other.price_date BETWEEN own.price_date - 14 AND own.price_date
    WHERE regexp_full_match(own.code, '\d{{13}}')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY own.supermarket, own.code, own.price_date, rival ORDER BY other.price_date DESC))
SELECT supermarket, code, price_date, price, count(rival) AS rivals,
    first(rival ORDER BY rival_price, rival) AS best_rival, min(rival_price) AS best_rival_price,
    (1 + count(*) FILTER (rival_price < price))::INT AS price_rank
FROM pairs GROUP BY ALL
"""

BASKET_COST_RANKING = f"""{WITH_PRICES},
basket AS (
    SELECT month_start, code, quantile_disc(price, 0.5) AS usual FROM month_end GROUP BY month_start, code
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, code) <= 100),
shops AS (SELECT DISTINCT month_start, supermarket FROM month_end JOIN basket USING (month_start, code))
SELECT month_start, supermarket, count(price)::INT AS carried, (count(*) - count(price))::INT AS imputed,
    sum(coalesce(price, usual))::BIGINT AS basket_cost,
    rank() OVER (PARTITION BY month_start ORDER BY sum(coalesce(price, usual)))::INT AS cost_rank
FROM shops JOIN basket USING (month_start) LEFT JOIN month_end USING (month_start, supermarket, code)
GROUP BY month_start, supermarket
"""
