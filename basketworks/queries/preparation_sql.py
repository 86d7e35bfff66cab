"""DuckDB reference SQL for the queries in ``queries.preparation`` that don't depend on workbooks."""

from __future__ import annotations

from basketworks.queries.context_sql import SALE_LINE_COLUMNS

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]+"
_GIFT_TAG = r"(?i)\[(quà tặng|gift|quà tặng không bán)\]"
_NORMALIZED_NAME = (
    f"lower(trim(regexp_replace(product_name, '{_WHITE_SPACE}', ' ', 'g'), ' '))"
)

_SALES_CTES = rf"""
linked AS (
    SELECT *, {_NORMALIZED_NAME} AS normalized_name,
           regexp_extract(ltrim(regexp_replace(referral, '[\t\n\r]', '', 'g'), ' '),
                          '^(?:([A-Za-z][A-Za-z0-9+.-]*):)?//([^/?#]+)', ['scheme', 'host']) AS link
    FROM order_export
    WHERE product_name IS NULL OR (product_name <> '--' AND NOT regexp_matches(product_name, '{_GIFT_TAG}'))
),
sale_rows AS (
    SELECT *, if(link.host <> '' AND contains(link.host, '[') = contains(link.host, ']'),
                 lower(link.scheme) || '://' || link.host || '/', NULL) AS origin
    FROM linked
),
channelled AS (
    SELECT * RENAME (traffic_source AS declared_source),
           coalesce((SELECT arg_min(k.channel, priority) FROM channel_keywords k
                     WHERE contains(lower(origin), keyword)),
                    if(origin IS NULL, 'none', 'other')) AS channel
    FROM sale_rows
),
attributed AS (
    SELECT c.*, coalesce(d.traffic_source, g.traffic_source, 'Affiliate') AS traffic_source
    FROM channelled c LEFT JOIN declared_sources d USING (declared_source) LEFT JOIN channel_groups g USING (channel)
),
entries AS (
    SELECT {_NORMALIZED_NAME} AS normalized_name,
           arg_max(category, entry_no) AS category, arg_max(sub_category, entry_no) AS sub_category
    FROM product_taxonomy GROUP BY ALL
),
classified AS (
    SELECT a.* RENAME (product_category AS exported_category), order_time::DATE AS order_date,
           e.category IS NOT NULL AS listed, coalesce(e.category, 'Khác') AS product_category,
           coalesce(e.sub_category, 'Khác') AS sub_category
    FROM attributed a LEFT JOIN entries e USING (normalized_name)
    WHERE NOT coalesce(customer_email ILIKE 'test%' OR customer_email ILIKE '%@test.%', false)
)"""

PREPARE_SALE_FEED_SQL = (
    f"WITH {_SALES_CTES} SELECT {SALE_LINE_COLUMNS}, sub_category FROM classified"
)

PREPARE_GIFT_FEED_SQL = f"""
SELECT order_id,
       regexp_replace(regexp_replace(product_name, '{_GIFT_TAG}', '', 'g'),
                      '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g') AS gift_name
FROM order_export WHERE regexp_matches(product_name, '{_GIFT_TAG}')
"""

PREPARE_SHIPPING_FEED_SQL = (
    "SELECT order_id, shipping_fee FROM order_export WHERE product_name = '--'"
)

FEED_CSV_ROUND_TRIP_SQL = "SELECT * FROM bronze_transactions"

REFERRAL_PREVIEW_SQL = f"""
WITH {_SALES_CTES}
SELECT (row_number() OVER (ORDER BY min(order_time) NULLS LAST, referral NULLS FIRST))::INT AS row_no,
       referral, origin, min(order_time) AS first_seen
FROM sale_rows GROUP BY referral, origin QUALIFY row_no <= 10
"""

REFERRAL_ORIGIN_COUNTS_SQL = f"""
WITH {_SALES_CTES}
SELECT origin, count(*) AS row_count, count(DISTINCT referral) AS referral_count
FROM sale_rows WHERE origin IS NOT NULL GROUP BY ALL
"""

TRAFFIC_ATTRIBUTION_SQL = f"""
WITH {_SALES_CTES} SELECT declared_source, channel, traffic_source, count(*) AS row_count FROM attributed GROUP BY ALL
"""

TRAFFIC_VALUE_COUNTS_SQL = f"""
WITH {_SALES_CTES}
SELECT column_name, column_value, count(*) AS row_count
FROM (SELECT channel, declared_source, traffic_source FROM attributed)
UNPIVOT (column_value FOR column_name IN (channel, declared_source, traffic_source))
GROUP BY ALL
"""

TAXONOMY_CLASSIFICATION_SQL = f"""
WITH {_SALES_CTES}
SELECT product_name, normalized_name, listed, product_category, sub_category, count(*) AS row_count,
       count(*) FILTER (exported_category IS DISTINCT FROM product_category) AS changed_rows
FROM classified GROUP BY ALL
"""

APPROX_TAXONOMY_MATCHES_SQL = f"""
WITH {_SALES_CTES},
names(name, listed) AS (
    SELECT normalized_name, false FROM classified WHERE NOT listed
    UNION SELECT normalized_name, true FROM entries
),
trigrams AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, listed, substr(name, unnest(range(1, length(name) - 1)), 3) AS trigram FROM names)
)
SELECT u.name AS unlisted_name, t.name AS taxonomy_name, count(*) / (u.size + t.size - count(*)) AS similarity,
       category AS product_category, sub_category
FROM trigrams u JOIN trigrams t USING (trigram) JOIN entries ON normalized_name = t.name
WHERE t.listed AND NOT u.listed
GROUP BY u.name, t.name, u.size, t.size, category, sub_category
HAVING 5 * count(*) >= 3 * (u.size + t.size - count(*))
"""
