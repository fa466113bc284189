"""Reference SQL for the reports, in DuckDB's dialect, over the exported star tables.

Each constant states in plain SQL what one report returns; the tests run it on
DuckDB over the same Parquet tables and compare it with the DataFrame plan.
Tables are named as exported: wh_view, wh_product, wh_store, wh_location,
wh_device, wh_referrer, wh_date; the topic table is view_messages.
"""

TOTAL_EVENTS = "SELECT CAST(COUNT(*) AS BIGINT) AS total FROM wh_view"

TOP_PRODUCTS = """
SELECT p.product_id, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_product p ON f.product_key = p.product_key
GROUP BY p.product_id ORDER BY views DESC, p.product_id LIMIT 10
"""

TOP_COUNTRIES = """
SELECT l.country_code, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_location l ON f.location_key = l.location_key
WHERE l.country_code IS NOT NULL
GROUP BY l.country_code ORDER BY views DESC, l.country_code LIMIT 10
"""

TOP_REFERRERS = """
SELECT r.referrer_domain, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_referrer r ON f.referrer_key = r.referrer_key
GROUP BY r.referrer_domain ORDER BY views DESC, r.referrer_domain LIMIT 5
"""

TOP_STORES_FOR_DE = """
SELECT s.store_id, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f
JOIN wh_location l ON f.location_key = l.location_key
JOIN wh_store s ON f.store_key = s.store_key
WHERE l.country_code = 'DE'
GROUP BY s.store_id ORDER BY views DESC, s.store_id LIMIT 10
"""

PRODUCT_103324_VIEWS_BY_HOUR = """
SELECT CAST(event_hour AS SMALLINT) AS event_hour, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view
WHERE product_key IN (SELECT product_key FROM wh_product WHERE product_id = '103324')
GROUP BY event_hour ORDER BY event_hour NULLS LAST
"""

BROWSER_OS_VIEWS = """
SELECT d.browser, d.os, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_device d ON f.device_key = d.device_key
GROUP BY d.browser, d.os ORDER BY views DESC, d.browser, d.os LIMIT 10
"""

TOP_STORES_ALL_COUNTRIES = """
SELECT country_code, store_id, views, CAST(rank AS INT) AS rank FROM (
  SELECT l.country_code, s.store_id, CAST(COUNT(*) AS BIGINT) AS views,
         row_number() OVER (PARTITION BY l.country_code ORDER BY COUNT(*) DESC, s.store_id) AS rank
  FROM wh_view f
  JOIN wh_location l ON f.location_key = l.location_key
  JOIN wh_store s ON f.store_key = s.store_key
  WHERE l.country_code IN ('DE', 'FR', 'UK', 'ES', 'MX', 'IT')
  GROUP BY l.country_code, s.store_id
) WHERE rank <= 10
"""

TOP_PRODUCTS_PER_COUNTRY = """
SELECT country_code, product_id, views, CAST(rank AS INT) AS rank FROM (
  SELECT l.country_code, p.product_id, CAST(COUNT(*) AS BIGINT) AS views,
         row_number() OVER (PARTITION BY l.country_code ORDER BY COUNT(*) DESC, p.product_id) AS rank
  FROM wh_view f
  JOIN wh_location l ON f.location_key = l.location_key
  JOIN wh_product p ON f.product_key = p.product_key
  WHERE l.country_code IS NOT NULL
  GROUP BY l.country_code, p.product_id
) WHERE rank <= 10
"""

TOP_PRODUCTS_BY_DAY = """
SELECT event_date, product_id, views, CAST(rank AS INT) AS rank FROM (
  SELECT f.event_date, p.product_id, CAST(COUNT(*) AS BIGINT) AS views,
         row_number() OVER (PARTITION BY f.event_date ORDER BY COUNT(*) DESC, p.product_id) AS rank
  FROM wh_view f JOIN wh_product p ON f.product_key = p.product_key
  WHERE f.event_date IS NOT NULL
  GROUP BY f.event_date, p.product_id
) WHERE rank <= 10
"""

TOP_REFERRERS_PER_COUNTRY = """
SELECT country_code, referrer_domain, views, CAST(rank AS INT) AS rank FROM (
  SELECT l.country_code, r.referrer_domain, CAST(COUNT(*) AS BIGINT) AS views,
         row_number() OVER (PARTITION BY l.country_code ORDER BY COUNT(*) DESC, r.referrer_domain) AS rank
  FROM wh_view f
  JOIN wh_location l ON f.location_key = l.location_key
  JOIN wh_referrer r ON f.referrer_key = r.referrer_key
  WHERE l.country_code IS NOT NULL
  GROUP BY l.country_code, r.referrer_domain
) WHERE rank <= 5
"""

VIEWS_BY_DATE_HOUR = """
SELECT f.date_key, d.year, d.month, d.day, d.hour, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f LEFT JOIN wh_date d ON f.date_key = d.date_key
WHERE f.date_key IS NOT NULL
GROUP BY f.date_key, d.year, d.month, d.day, d.hour
"""

VIEWS_BY_COUNTRY_HOUR = """
SELECT l.country_code, CAST(f.event_hour AS SMALLINT) AS event_hour, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_location l ON f.location_key = l.location_key
WHERE l.country_code IS NOT NULL
GROUP BY l.country_code, f.event_hour
"""

VIEWS_BY_COUNTRY_DAY = """
SELECT l.country_code, f.event_date, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_location l ON f.location_key = l.location_key
WHERE l.country_code IS NOT NULL
GROUP BY l.country_code, f.event_date
"""

VIEWS_BY_COLLECTION = """
SELECT collection, CAST(COUNT(*) AS BIGINT) AS views,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM wh_view GROUP BY collection
"""

DEVICE_TYPE_SHARE_BY_COUNTRY = """
SELECT l.country_code, d.device_type, CAST(COUNT(*) AS BIGINT) AS views,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY l.country_code) AS share
FROM wh_view f
JOIN wh_location l ON f.location_key = l.location_key
JOIN wh_device d ON f.device_key = d.device_key
WHERE l.country_code IS NOT NULL
GROUP BY l.country_code, d.device_type
"""

BROWSER_OS_DEVICE_CUBE = """
SELECT d.browser, d.os, d.device_type,
       CAST(GROUPING(d.browser) * 4 + GROUPING(d.os) * 2 + GROUPING(d.device_type) AS INT) AS grouping_id,
       CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_device d ON f.device_key = d.device_key
GROUP BY CUBE (d.browser, d.os, d.device_type)
"""

COUNTRY_STORE_ROLLUP = """
SELECT l.country_code, s.store_id,
       CAST(CASE GROUPING(l.country_code) * 2 + GROUPING(s.store_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
       CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f
JOIN wh_location l ON f.location_key = l.location_key
JOIN wh_store s ON f.store_key = s.store_key
GROUP BY ROLLUP (l.country_code, s.store_id)
"""

PRODUCT_VIEWS_MOVING_24H = """
WITH hourly AS (
  SELECT p.product_id, date_trunc('hour', f.event_ts) AS hour_start, CAST(COUNT(*) AS BIGINT) AS views
  FROM wh_view f JOIN wh_product p ON f.product_key = p.product_key
  WHERE f.event_ts IS NOT NULL
  GROUP BY p.product_id, date_trunc('hour', f.event_ts)
)
SELECT product_id, hour_start, views,
       CAST(SUM(views) OVER (PARTITION BY product_id ORDER BY hour_start
            RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS BIGINT) AS views_24h
FROM hourly
"""

PRODUCT_DAILY_GROWTH = """
WITH daily AS (
  SELECT p.product_id, f.event_date, CAST(COUNT(*) AS BIGINT) AS views
  FROM wh_view f JOIN wh_product p ON f.product_key = p.product_key
  WHERE f.event_date IS NOT NULL
  GROUP BY p.product_id, f.event_date
)
SELECT d.product_id, d.event_date, d.views,
       CAST(COALESCE(y.views, 0) AS BIGINT) AS prev_views,
       CAST(d.views - COALESCE(y.views, 0) AS BIGINT) AS change
FROM daily d LEFT JOIN daily y ON y.product_id = d.product_id AND y.event_date = d.event_date - 1
"""

PRODUCT_VIEWS_BY_HOUR_ALL = """
SELECT p.product_id, CAST(f.event_hour AS SMALLINT) AS event_hour, CAST(COUNT(*) AS BIGINT) AS views
FROM wh_view f JOIN wh_product p ON f.product_key = p.product_key
GROUP BY p.product_id, f.event_hour
"""

OFFSET_GAP_AUDIT = """
SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS BIGINT) AS missing,
       CAST(COUNT(*) - COUNT(DISTINCT "offset") AS BIGINT) AS repeated
FROM view_messages GROUP BY topic, "partition"
"""
