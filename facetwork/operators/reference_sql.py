"""Reference SQL (DuckDB dialect) stating what the profiling and discovery jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

_INT = "'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _int_text(x: str) -> str:
    return f"(regexp_matches({x}, {_INT}) AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


def _int_or_null(x: str) -> str:
    return f"CASE WHEN {_int_text(x)} THEN CAST({x} AS BIGINT) END"


EVENTS_PER_TYPE = """
SELECT collection, count(*) AS events, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM raw_events GROUP BY collection"""

KEY_UNIQUENESS = """
SELECT 'raw_events' AS table_name, 'event_id' AS key_column, count(*) AS total_rows, count(DISTINCT event_id) AS distinct_keys,
       count(*) - count(DISTINCT event_id) AS duplicate_rows FROM raw_events
UNION ALL
SELECT 'raw_ip_locations', 'ip', count(*), count(DISTINCT ip), count(*) - count(DISTINCT ip) FROM raw_ip_locations
UNION ALL
SELECT 'raw_products', 'product_id', count(*), count(DISTINCT product_id), count(*) - count(DISTINCT product_id) FROM raw_products"""

EVENT_TIME_RANGE = f"""
SELECT make_timestamp(min({_int_or_null('time_stamp')}) * 1000000) AS first_event,
       make_timestamp(max({_int_or_null('time_stamp')}) * 1000000) AS last_event
FROM raw_events"""

IP_TABLE_CONFORMANCE = f"""
SELECT count(*) AS total, count(DISTINCT ip) AS distinct_ip,
       count(*) FILTER (WHERE latitude IS NOT NULL AND NOT regexp_matches(latitude, {_DEC})) AS lat_not_float,
       count(*) FILTER (WHERE longitude IS NOT NULL AND NOT regexp_matches(longitude, {_DEC})) AS lon_not_float,
       count(*) FILTER (WHERE NOT coalesce({_int_text('event_count')}, false)) AS event_count_not_int
FROM raw_ip_locations"""

LOOKUPS_PER_STATUS = f"""
SELECT geo_status, count(*) AS n_ips, sum({_int_or_null('event_count')}) AS n_events
FROM raw_ip_locations GROUP BY geo_status"""

TOP_COUNTRIES_BY_EVENTS = f"""
SELECT country_name, n_events, row_number() OVER (ORDER BY n_events DESC NULLS LAST, country_name ASC NULLS FIRST) AS rank
FROM (SELECT country_name, sum({_int_or_null('event_count')}) AS n_events
      FROM raw_ip_locations WHERE geo_status = 'FOUND' GROUP BY country_name)
QUALIFY rank <= 15"""

PRODUCT_TABLE_CONFORMANCE = f"""
SELECT count(*) AS total, count(DISTINCT product_id) AS distinct_product_id,
       count(*) FILTER (WHERE NOT coalesce({_int_text('product_id')}, false)) AS product_id_not_int,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT regexp_matches(price, {_DEC})) AS price_not_numeric,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(crawled_at,
           '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?$'), false))
         AS crawled_at_not_timestamp
FROM raw_products"""

TOP_CATEGORIES_BY_ROWS = """
SELECT category, n, row_number() OVER (ORDER BY n DESC, category ASC NULLS FIRST) AS rank
FROM (SELECT category, count(*) AS n FROM raw_products GROUP BY category)
QUALIFY rank <= 20"""

EVENT_IP_COVERAGE = """
SELECT count(*) AS events_with_ip, count(l.ip) AS matched_ip,
       count(*) FILTER (WHERE l.geo_status = 'FOUND') AS matched_with_location,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE l.geo_status = 'FOUND') / count(*), 2) END
         AS location_coverage_pct
FROM raw_events e LEFT JOIN raw_ip_locations l ON e.ip = l.ip WHERE e.ip IS NOT NULL"""

EVENT_PRODUCT_COVERAGE = """
SELECT count(*) AS distinct_product_id_in_events, count(p.product_id) AS found_in_products,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(p.product_id) / count(*), 2) END AS product_coverage_pct
FROM (SELECT DISTINCT product_id FROM raw_events WHERE product_id IS NOT NULL AND product_id <> '') e
LEFT JOIN raw_products p ON e.product_id = p.product_id"""

FUNNEL_COUNTS = """
WITH steps(step_number, step, collection) AS (VALUES (1, 'view', 'view_product_detail'), (2, 'add_to_cart', 'add_to_cart_action'),
                                               (3, 'checkout', 'checkout'), (4, 'success', 'checkout_success')),
c AS (SELECT s.step_number, s.step, (SELECT count(*) FROM raw_events e WHERE e.collection = s.collection) AS events FROM steps s)
SELECT CAST(step_number AS BIGINT) AS step_number, step, events,
       CASE WHEN max(events) FILTER (WHERE step_number = 1) OVER () > 0
            THEN 100.0 * events / max(events) FILTER (WHERE step_number = 1) OVER () END AS pct_of_views
FROM c"""

PRODUCT_LOAD_CHECK = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       count(DISTINCT product_id) AS expected, count(*) = count(DISTINCT product_id) AS matches
FROM raw_products"""

_WS = "' \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　'"
_PAGE_TYPES = ("('view_product_detail', 'select_product_option', 'select_product_option_quality', 'add_to_cart_action', "
               "'product_detail_recommendation_visible', 'product_detail_recommendation_noticed', 'back_to_product_action', "
               "'view_all_recommend', 'product_view_all_recommend_clicked')")

WORKLIST_CTE = f"""
refs AS (
  SELECT nullif(trim(coalesce(product_id, viewing_product_id), {_WS}), '') AS product_id,
         CASE WHEN collection = 'product_view_all_recommend_clicked' THEN referrer_url ELSE current_url END AS url
  FROM raw_events WHERE collection IN {_PAGE_TYPES}
  UNION ALL
  SELECT nullif(trim(regexp_replace(json_extract_string(c.el, '$.product_id'), '\\.0*$', ''), {_WS}), ''), NULL
  FROM (SELECT unnest(CAST(json_extract(payload, '$.cart_products') AS JSON[])) AS el
        FROM raw_events WHERE collection = 'checkout_success' AND json_valid(payload)
          AND json_type(json_extract(payload, '$.cart_products')) = 'ARRAY') c
),
worklist AS (
  SELECT product_id, max(CASE WHEN url <> '' THEN url END) AS url, count(*) AS event_count
  FROM refs WHERE product_id IS NOT NULL GROUP BY product_id
)"""

PRODUCT_WORKLIST = f"WITH {WORKLIST_CTE} SELECT * FROM worklist"

CATALOG_COVERAGE_SHARES = f"""WITH {WORKLIST_CTE},
ok AS (SELECT regexp_replace(trim(product_id, {_WS}), '\\.0*$', '') AS pid, category, crawled_at
       FROM raw_products WHERE lower(trim(success, {_WS})) = 'true'),
per AS (SELECT pid, arg_max(category, crawled_at) AS cat FROM ok GROUP BY pid),
c AS (SELECT count(*) AS catalogued, count(*) FILTER (WHERE cat IS NOT NULL AND cat <> '') AS with_category FROM per),
d AS (SELECT count(*) AS discovered FROM worklist)
SELECT discovered, catalogued, with_category,
       CASE WHEN discovered > 0 THEN catalogued / discovered END AS coverage,
       CASE WHEN catalogued > 0 THEN with_category / catalogued END AS category_share
FROM d, c"""

PAYLOAD_KEYS_BY_TYPE = """
WITH k AS (SELECT DISTINCT e.rid, e.collection, unnest(json_keys(e.payload)) AS path
           FROM (SELECT row_number() OVER () AS rid, collection, payload FROM raw_events
                 WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') e),
t AS (SELECT path, list_sort(list(DISTINCT collection)) AS types FROM k GROUP BY path),
a AS (SELECT list_sort(list(DISTINCT collection)) AS all_types FROM raw_events)
SELECT path, CAST(len(types) AS BIGINT) AS n_types,
       CASE WHEN types = all_types THEN 'all'
            ELSE array_to_string(types[1:4], ', ') || CASE WHEN len(types) > 4 THEN ' (+' || (len(types) - 4) || ')' ELSE '' END END AS label
FROM t, a"""

_HOST = ("lower(nullif(regexp_replace(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), "
         "'^.*@', ''), ':[0-9]*$', ''), ''))")

STOREFRONT_HOSTS_CTE = f"""
brand_hosts AS (
  SELECT host, count(*) AS products FROM (SELECT {_HOST} AS host FROM worklist WHERE url IS NOT NULL)
  WHERE contains(host, 'aurelle') GROUP BY host
)"""

BRAND_HOSTS_RANKED = f"""WITH {WORKLIST_CTE}, {STOREFRONT_HOSTS_CTE}
SELECT host, products, dense_rank() OVER (ORDER BY products DESC) AS rank FROM brand_hosts"""

DISCOVERY_TOTALS = f"""WITH {WORKLIST_CTE}, {STOREFRONT_HOSTS_CTE}
SELECT (SELECT count(*) FROM worklist) AS unique_products, (SELECT count(url) FROM worklist) AS with_url,
       (SELECT count(*) FROM worklist WHERE url IS NULL) AS cart_only, (SELECT count(*) FROM brand_hosts) AS hosts,
       (SELECT coalesce(list(host ORDER BY products DESC, host), []) FROM
          (SELECT * FROM brand_hosts ORDER BY products DESC, host LIMIT 5)) AS top_hosts"""

_CART_IDS = ("nullif(trim(regexp_replace(json_extract_string(el, '$.product_id'), '\\.0*$', ''), " + _WS + "), '')")

WIDENED_PRODUCT_REFERENCES = f"""
WITH refs AS (
  SELECT nullif(trim(coalesce(product_id, viewing_product_id), {_WS}), '') AS product_id, 'page' AS source
  FROM raw_events WHERE collection IN {_PAGE_TYPES}
  UNION ALL
  SELECT {_CART_IDS}, CASE WHEN collection = 'checkout_success' THEN 'success_cart' ELSE 'cart' END
  FROM (SELECT collection, unnest(CAST(json_extract(payload, '$.cart_products') AS JSON[])) AS el
        FROM raw_events WHERE collection IN ('checkout_success', 'view_shopping_cart', 'checkout') AND json_valid(payload)
          AND json_type(json_extract(payload, '$.cart_products')) = 'ARRAY')
  UNION ALL
  SELECT nullif(trim(json_extract_string(payload, '$.recommendation_product_id'), {_WS}), ''), 'recommendation'
  FROM raw_events WHERE json_valid(payload)
)
SELECT product_id, count(*) AS references, list_sort(list(DISTINCT source)) AS sources
FROM refs WHERE product_id IS NOT NULL GROUP BY product_id"""

RAW_COLUMN_CATALOG = """
SELECT table_name, CAST(ordinal_position AS BIGINT) AS ordinal_position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
       'YES' AS is_nullable
FROM information_schema.columns WHERE table_name IN ('raw_events', 'raw_ip_locations', 'raw_products')"""

OPTIONS_AS_PAIRS = """
WITH o AS (
  SELECT event_id, collection, json_extract(payload, '$.option') AS opt
  FROM raw_events WHERE json_valid(payload) AND json_exists(payload, '$.option')
)
SELECT event_id, collection,
  CASE json_type(opt)
    WHEN 'ARRAY' THEN list_transform(CAST(opt AS JSON[]), lambda e: {'option_label': json_extract_string(e, '$.option_label'),
                                                                    'value_label': json_extract_string(e, '$.value_label')})
    WHEN 'OBJECT' THEN list_transform(json_keys(opt), lambda k: {'option_label': k,
                                                                'value_label': json_extract_string(opt, '$."' || k || '"')})
    ELSE CAST([] AS STRUCT(option_label VARCHAR, value_label VARCHAR)[]) END AS options
FROM o"""

PATCHED_PRODUCTS = """
WITH upd AS (
  SELECT product_id, arg_max(host, crawled_at) AS host, arg_max(source_url, crawled_at) AS source_url,
         CAST(arg_max(http_status, crawled_at) AS VARCHAR) AS http_status,
         strftime(timezone('UTC', max(crawled_at)), '%Y-%m-%d %H:%M:%S.%f') AS crawled_at
  FROM fetched_pages GROUP BY product_id
)
SELECT coalesce(t.product_id, u.product_id) AS product_id, t.product_name, t.sku, t.price, t.currency, t.category,
       t.image_url, t.description,
       CASE WHEN u.product_id IS NOT NULL THEN u.source_url ELSE t.source_url END AS source_url,
       CASE WHEN u.product_id IS NOT NULL THEN u.host ELSE t.host END AS host,
       CASE WHEN u.product_id IS NOT NULL THEN u.crawled_at ELSE t.crawled_at END AS crawled_at,
       t.success,
       CASE WHEN u.product_id IS NOT NULL THEN u.http_status ELSE t.http_status END AS http_status,
       t.error, t._run_id, t._exported_at
FROM raw_products t FULL OUTER JOIN upd u ON t.product_id = u.product_id"""
