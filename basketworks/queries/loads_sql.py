"""DuckDB reference SQL for the queries in ``queries.loads`` that don't depend on file parsing."""

from __future__ import annotations

from basketworks.queries.baskets_sql import BASKET_PAIR_METRICS_SQL
from basketworks.queries.context_sql import (
    PER_LOAD_CTES,
    SINGLE_LOAD_CTES,
    item_name_expr,
)
from basketworks.queries.preparation_sql import PREPARE_SALE_FEED_SQL
from basketworks.queries.tables_sql import build_insert_only_ctes

GOLD_TABLES_CTE = """
gold_tables(table_name, column_count) AS (
    VALUES ('dim_region', 2), ('dim_province', 3), ('dim_district', 3), ('dim_customer', 3),
           ('dim_manufacturer', 2), ('dim_category', 2), ('dim_date', 10), ('dim_product', 5),
           ('dim_order', 7), ('dim_gift', 2), ('fact_order_line', 6), ('fact_gift', 3)
)"""

WAREHOUSE_SETUP_SQL = f"""
WITH {GOLD_TABLES_CTE}
SELECT 'gold' AS layer, *, 0::BIGINT AS row_count FROM gold_tables
UNION ALL VALUES ('silver', 'transactions', 23, 0), ('silver', 'gifts', 2, 0), ('silver', 'shipping', 2, 0)
UNION ALL SELECT 'bronze', 'transactions', 20, count(*) FROM bronze_transactions
UNION ALL SELECT 'bronze', 'gifts', 2, count(*) FROM bronze_gifts
UNION ALL SELECT 'bronze', 'shipping', 2, count(*) FROM bronze_shipping
"""

SILVER_LOAD_SQL = f"""
WITH {SINGLE_LOAD_CTES},
counts(table_name, bronze_rows, silver_rows) AS (
    SELECT 'transactions', count(*), (SELECT count(*) FROM silver) FROM bronze_transactions
    UNION ALL SELECT 'gifts', count(*), (SELECT count(*) FROM silver_gifts) FROM bronze_gifts
    UNION ALL SELECT 'shipping', count(*), (SELECT count(*) FROM silver_shipping) FROM bronze_shipping
)
SELECT *, bronze_rows - silver_rows AS rows_filtered_out FROM counts
"""

# A snapshot of the Gold rows after each ``committed`` load. Dimension rows persist from the load
# that first inserted them, while fact rows exist only for their own load.
GOLD_ROW_CTES = f"""{build_insert_only_ctes("FROM committed")},
held_products AS (
    SELECT product_name, product_version, min(load) AS first_load
    FROM products WHERE load IN (FROM committed) GROUP BY ALL
),
held_orders AS (
    SELECT order_id, min(load) AS first_load FROM dated_orders WHERE load IN (FROM committed) GROUP BY ALL
),
member_rows(table_name, load) AS (
    SELECT 'dim_' || dimension, first_load FROM inserted
    UNION ALL SELECT 'dim_product', first_load FROM held_products
    UNION ALL SELECT 'dim_order', first_load FROM held_orders
    UNION ALL SELECT 'dim_customer', min(load) FROM customers WHERE load IN (FROM committed) GROUP BY customer_email
),
fact_rows(table_name, load, order_id, revenue) AS (
    SELECT 'fact_order_line', load, s.order_id, revenue
    FROM silver s
    JOIN held_orders o ON o.order_id = s.order_id AND o.first_load <= load
    JOIN held_products p ON p.product_name = s.product_name AND p.product_version = version
                        AND p.first_load <= load
    UNION ALL
    SELECT 'fact_gift', load, g.order_id, NULL
    FROM silver_gifts g JOIN held_orders o ON o.order_id = g.order_id AND o.first_load <= load
),
gold_rows AS MATERIALIZED (
    SELECT c.load, table_name, NULL AS revenue FROM committed c JOIN member_rows m ON m.load <= c.load
    UNION ALL SELECT load, table_name, revenue FROM committed JOIN fact_rows USING (load)
)"""

GOLD_LOAD_SQL = f"""
WITH {SINGLE_LOAD_CTES}, {GOLD_TABLES_CTE}, committed AS (SELECT 0 AS load), {GOLD_ROW_CTES}
SELECT table_name, count(load) AS row_count,
       CASE table_name WHEN 'dim_product' THEN (SELECT count(*) FROM all_products WHERE product_name IS NULL)
                       WHEN 'dim_order' THEN (SELECT count(*) FROM all_orders WHERE order_date IS NULL)
                       ELSE 0 END AS set_aside
FROM gold_tables LEFT JOIN gold_rows USING (table_name) GROUP BY table_name
"""

LOADS_CTE = """
loads(load) AS (
    SELECT load_date FROM bronze_transactions
    UNION SELECT load_date FROM bronze_gifts UNION SELECT load_date FROM bronze_shipping
)"""

STRICT_LOAD_CTES = f"""{LOADS_CTE},
committed AS MATERIALIZED (
    FROM loads
    EXCEPT SELECT load FROM all_products WHERE product_name IS NULL
    EXCEPT SELECT load FROM all_orders WHERE order_date IS NULL
)"""

WAREHOUSE_DAILY_REFRESH_SQL = f"""
WITH {PER_LOAD_CTES}, {GOLD_TABLES_CTE}, {STRICT_LOAD_CTES}, {GOLD_ROW_CTES},
runs AS (
    SELECT l.load AS load_date, table_name, (SELECT max(c.load) FROM committed c WHERE c.load <= l.load) AS shown
    FROM loads l, gold_tables
)
SELECT load_date, r.table_name, if(shown = load_date, 'committed', 'rolled_back') AS status,
       count(g.load) AS row_count
FROM runs r LEFT JOIN gold_rows g ON g.load = shown AND g.table_name = r.table_name GROUP BY ALL
"""

WAREHOUSE_STEPWISE_REFRESH_SQL = f"""
WITH {PER_LOAD_CTES}, {LOADS_CTE}, committed AS (FROM loads), {GOLD_ROW_CTES},
shown_items AS MATERIALIZED (
    SELECT DISTINCT s.load, s.order_id, {item_name_expr("s.product_name")} AS item
    FROM silver s
    JOIN held_products p ON p.product_name = s.product_name AND p.product_version = version AND p.first_load <= s.load
    ASOF JOIN dated_orders o ON o.order_id = s.order_id AND s.load >= o.load
    WHERE o.active AND item <> ''
),
shown_pairs AS MATERIALIZED (
    SELECT load, count(*) AS orders
    FROM shown_items a JOIN shown_items b USING (load, order_id) WHERE a.item < b.item GROUP BY load, a.item, b.item
),
raw_rows(load) AS (
    SELECT load_date FROM bronze_transactions
    UNION ALL SELECT load_date FROM bronze_gifts UNION ALL SELECT load_date FROM bronze_shipping
),
clean_rows AS (
    SELECT load FROM silver
    UNION ALL SELECT load FROM silver_gifts UNION ALL SELECT load_date FROM bronze_shipping WHERE shipping_fee >= 0
),
steps AS (
    SELECT load AS load_date, step, if(step = 'bronze', earlier, load) AS in_silver,
           if(step = 'gold', load, earlier) AS in_gold
    FROM (SELECT load, lag(load) OVER (ORDER BY load) AS earlier FROM loads),
         unnest(['bronze', 'silver', 'gold']) s(step)
)
SELECT load_date, step,
       (SELECT count(*) FROM raw_rows WHERE load = load_date) AS bronze_rows,
       (SELECT count(*) FROM clean_rows WHERE load = in_silver) AS silver_rows,
       (SELECT count(*) FROM gold_rows WHERE load = in_gold AND table_name = 'dim_order') AS order_rows,
       (SELECT count(*) FROM gold_rows WHERE load = in_gold AND table_name = 'fact_order_line') AS line_rows,
       (SELECT count(*) FROM shown_pairs WHERE load = in_gold) AS pair_rows,
       (SELECT coalesce(sum(orders), 0)::BIGINT FROM shown_pairs WHERE load = in_gold) AS pair_orders
FROM steps
"""

EXPORT_TO_BASKET_PAIRS_SQL = f"""
WITH bronze_transactions AS (
    FROM ({PREPARE_SALE_FEED_SQL})
    WHERE coalesce(length(COLUMNS(['manufacturer', 'customer_name', 'customer_email', 'product_name'])), 0) <= 255
      AND coalesce(length(COLUMNS(['traffic_source', 'branch', 'product_category', 'province', 'district',
                                   'product_version', 'order_status', 'payment_method'])), 0) <= 100
)
FROM ({BASKET_PAIR_METRICS_SQL})
"""
