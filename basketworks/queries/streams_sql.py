"""DuckDB SQL equivalents of the final results of ``queries.streams``."""

from __future__ import annotations

from basketworks.queries.context_sql import (
    PER_LOAD_CTES,
    SINGLE_LOAD_CTES,
    item_name_expr,
    money_sum,
    build_pair_ctes,
)
from basketworks.queries.loads_sql import GOLD_ROW_CTES, STRICT_LOAD_CTES
from basketworks.queries.preparation_sql import (
    PREPARE_GIFT_FEED_SQL,
    PREPARE_SALE_FEED_SQL,
    PREPARE_SHIPPING_FEED_SQL,
)
from basketworks.queries.tables_sql import (
    ORDER_COLUMNS,
    ORDER_COMPARISON,
    SILVER_TRANSACTIONS_SQL,
    build_upsert_ctes,
)

STREAM_SILVER_UPSERT_SQL = SILVER_TRANSACTIONS_SQL

STREAM_DAILY_REVENUE_SQL = f"""
WITH {SINGLE_LOAD_CTES},
lines AS (
    SELECT DISTINCT order_id, order_date, traffic_source, product_name, product_version,
                    revenue, discount_amount, amount_received
    FROM cleaned WHERE order_date IS NOT NULL AND length(order_status) > 3
)
SELECT order_date, traffic_source, count(*) AS line_count,
       {money_sum("revenue")} AS revenue, {money_sum("amount_received")} AS amount_received
FROM lines GROUP BY ALL
"""

STREAM_PAIR_COUNTS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT 0, order_id, {item_name_expr("product_name")} AS item
    FROM bronze_transactions WHERE order_id IS NOT NULL AND length(trim(order_status, ' ')) > 3 AND item <> ''
),
{build_pair_ctes("FROM seen")}
SELECT product_a, product_b, pair_order_count FROM pair_counts
"""

STREAM_ORPHAN_WATCH_SQL = """
SELECT order_id, count(gift_name) AS gift_rows, count(shipping_fee) AS shipping_rows, min(load_date) AS first_load
FROM (FROM bronze_gifts UNION ALL BY NAME FROM bronze_shipping) ANTI JOIN bronze_transactions USING (order_id)
GROUP BY order_id
"""

STREAM_PREPARE_FEEDS_SQL = f"""
WITH feeds AS (
    SELECT 'sale' AS feed, * EXCLUDE (shipping_fee) FROM ({PREPARE_SALE_FEED_SQL})
    UNION ALL BY NAME SELECT 'gift' AS feed, * FROM ({PREPARE_GIFT_FEED_SQL})
    UNION ALL BY NAME SELECT 'shipping' AS feed, * FROM ({PREPARE_SHIPPING_FEED_SQL})
)
SELECT order_id, count(*) FILTER (feed = 'sale') AS sale_rows, count(*) FILTER (feed = 'gift') AS gift_rows,
       count(*) FILTER (feed = 'shipping') AS shipping_rows,
       count(*) FILTER (traffic_source = 'Affiliate') AS affiliate_rows,
       count(*) FILTER (product_category = 'Khác') AS other_category_rows,
       coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(shipping_fee), 0)::BIGINT AS shipping_fee
FROM feeds GROUP BY order_id
"""

STREAM_WAREHOUSE_REFRESH_SQL = f"""
WITH {PER_LOAD_CTES}, {STRICT_LOAD_CTES}, {GOLD_ROW_CTES},
offers AS (
    SELECT o.*, p.province_name, if(p.province_name IS NOT NULL, district, NULL) AS district_name
    FROM all_orders o
    LEFT JOIN (SELECT province_name, min(load) AS since FROM provinces JOIN committed USING (load) GROUP BY ALL) p
      ON p.province_name = o.province AND since <= o.load AND district IS NOT NULL
    WHERE o.load IN (FROM committed)
),
{build_upsert_ctes("offers", "order_id", ORDER_COMPARISON)},
facts AS (SELECT table_name, order_id FROM fact_rows WHERE load = (SELECT max(load) FROM committed))
SELECT {ORDER_COLUMNS}, count(*) FILTER (table_name = 'fact_order_line') AS line_count,
       count(*) FILTER (table_name = 'fact_gift') AS gift_count
FROM upserted LEFT JOIN facts USING (order_id) GROUP BY ALL
"""
