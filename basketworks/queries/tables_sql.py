"""DuckDB SQL equivalents of the queries in ``queries.tables``."""

from __future__ import annotations

from basketworks.queries.context_sql import PER_LOAD_CTES, SINGLE_LOAD_CTES

SILVER_TRANSACTIONS_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT manufacturer, customer_name, customer_email, order_date, year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month, quarter(order_date)::INT AS order_quarter,
       traffic_source, branch, product_category, province, order_id, product_name, district,
       product_version, order_status, payment_method, revenue, discount_amount, total_invoice,
       amount_received, quantity, shipping_fee
FROM silver
"""

SILVER_GIFTS_SQL = (
    f"WITH {SINGLE_LOAD_CTES} SELECT order_id, gift_name FROM silver_gifts"
)

SILVER_SHIPPING_SQL = (
    f"WITH {SINGLE_LOAD_CTES} SELECT order_id, shipping_fee FROM silver_shipping"
)

GOLD_GEOGRAPHY_SQL = f"""
WITH {SINGLE_LOAD_CTES},
r AS (
    SELECT region_name, row_number() OVER (ORDER BY region_name) AS member_id
    FROM silver WHERE region_name IS NOT NULL GROUP BY region_name
),
p AS (
    SELECT region_name, province_name,
           row_number() OVER (ORDER BY province_name, r.member_id) AS member_id, r.member_id AS parent_id
    FROM provinces JOIN r USING (region_name)
),
d AS (
    SELECT region_name, province_name, district AS district_name,
           row_number() OVER (ORDER BY district, p.member_id) AS member_id, p.member_id AS parent_id
    FROM (SELECT DISTINCT province, district FROM silver WHERE district IS NOT NULL)
    JOIN p ON province = province_name
)
SELECT 'district' AS geo_level, * FROM d
UNION ALL BY NAME SELECT 'province' AS geo_level, * FROM p
UNION ALL BY NAME SELECT 'region' AS geo_level, * FROM r
"""

_NAMES_CTE = """
names AS (
    SELECT load, 'manufacturer' AS dimension, manufacturer AS member_name FROM silver WHERE manufacturer <> '--'
    UNION SELECT load, 'category', product_category FROM silver WHERE product_category IS NOT NULL
    UNION SELECT load, 'gift', gift_name FROM silver_gifts
)"""

GOLD_NAME_DIMENSIONS_SQL = f"""
WITH {SINGLE_LOAD_CTES}, {_NAMES_CTE}
SELECT dimension, member_name, row_number() OVER (PARTITION BY dimension ORDER BY member_name) AS member_id
FROM names
"""

GOLD_DIM_CUSTOMER_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT row_number() OVER (ORDER BY customer_email) AS customer_id, customer_email, customer_name FROM customers
"""

GOLD_DIM_DATE_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS calendar_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, 'Q' || quarter(d) AS quarter_name, month(d)::INT AS month,
       monthname(d) AS month_name, day(d)::INT AS day, (dayofweek(d) + 1)::INT AS week_day,
       dayname(d) AS week_day_name
FROM (SELECT calendar_date AS d FROM calendar)
"""

_PRODUCTS_WITH_IDS = """
    SELECT row_number() OVER (ORDER BY product_name, product_version) AS product_id, * EXCLUDE (load)
    FROM products
"""

GOLD_DIM_PRODUCT_SQL = f"WITH {SINGLE_LOAD_CTES} {_PRODUCTS_WITH_IDS}"

ORDER_COLUMNS = """
    order_id, date_id, customer_email, province_name, district_name,
    traffic_source, order_status, payment_method
"""

GOLD_DIM_ORDER_SQL = f"WITH {SINGLE_LOAD_CTES} SELECT {ORDER_COLUMNS} FROM dated_orders"

GOLD_FACT_ORDER_LINE_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT order_id, product_id, product_name, product_version, quantity, revenue, discount_amount, amount_received
FROM order_lines JOIN ({_PRODUCTS_WITH_IDS}) USING (product_name, product_version)
"""

GOLD_FACT_GIFT_SQL = f"""
WITH {SINGLE_LOAD_CTES},
ids AS (SELECT gift_name, row_number() OVER (ORDER BY gift_name) AS gift_id FROM silver_gifts GROUP BY gift_name)
SELECT row_number() OVER (ORDER BY order_id, gift_id) AS fact_gift_id, order_id, gift_id, gift_name
FROM gift_lines JOIN ids USING (gift_name)
"""


def build_upsert_ctes(source_table: str, merge_key: str, compare_columns: str) -> str:
    """Build the ``upserted`` CTE, holding the latest change to ``compare_columns`` for each merge key."""
    return f"""
changes AS (
    FROM {source_table}
    QUALIFY row({compare_columns}) IS DISTINCT FROM lag(row({compare_columns})) OVER (PARTITION BY {merge_key} ORDER BY load)
),
upserted AS (
    SELECT *, min(load) OVER same_key AS first_load, count(*) OVER same_key - 1 AS update_count
    FROM changes WINDOW same_key AS (PARTITION BY {merge_key})
    QUALIFY load = max(load) OVER same_key
)"""


MERGE_CUSTOMERS_SQL = f"""
WITH {PER_LOAD_CTES},
offers AS (
    FROM customers
    UNION ALL SELECT DATE '-infinity', customer_email, customer_name FROM stored_customers
),
{build_upsert_ctes("offers", "customer_email", "coalesce(customer_name, '')")}
SELECT coalesce(
           s.customer_id,
           (SELECT greatest(max(customer_id), 0) FROM stored_customers)
           + row_number() OVER (PARTITION BY s.customer_id IS NULL ORDER BY first_load, customer_email)
       ) AS customer_id,
       customer_email, u.customer_name,
       CASE WHEN s.customer_id IS NULL THEN 'inserted' WHEN update_count > 0 THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       update_count
FROM upserted u LEFT JOIN stored_customers s USING (customer_email)
"""

MERGE_PRODUCTS_SQL = f"""
WITH {PER_LOAD_CTES}, {build_upsert_ctes("products", "product_name, product_version", "category_name, manufacturer_name")}
SELECT row_number() OVER (ORDER BY first_load, product_name, product_version) AS product_id, * EXCLUDE (load)
FROM upserted
"""

ORDER_COMPARISON = """
    date_id, customer_email, province_name, district_name,
    coalesce(traffic_source, ''), coalesce(order_status, ''), coalesce(payment_method, '')
"""

MERGE_ORDERS_SQL = f"""
WITH {PER_LOAD_CTES}, {build_upsert_ctes("dated_orders", "order_id", ORDER_COMPARISON)}
SELECT {ORDER_COLUMNS}, first_load, update_count FROM upserted
"""


def build_insert_only_ctes(loads_query: str) -> str:
    """Build the ``inserted`` CTE, holding the insert-only dimension members after the loads in ``loads_query``."""
    return f"""{_NAMES_CTE},
offered AS (
    FROM names
    UNION ALL BY NAME
    SELECT load, 'region' AS dimension, region_name AS member_name FROM silver WHERE region_name IS NOT NULL
    UNION ALL BY NAME
    SELECT load, 'province' AS dimension, province_name AS member_name, region_name FROM provinces
    UNION ALL BY NAME
    SELECT s.load, 'district' AS dimension, district AS member_name, province_name, region_name
    FROM (SELECT DISTINCT load, province, district FROM silver WHERE district IS NOT NULL) s
    JOIN provinces p ON p.province_name = s.province AND p.load <= s.load
    WHERE p.load IN ({loads_query})
    UNION ALL BY NAME
    SELECT load, 'date' AS dimension, calendar_date::VARCHAR AS member_name FROM calendar
),
inserted AS MATERIALIZED (
    SELECT dimension, member_name, province_name, region_name, min(load) AS first_load
    FROM offered WHERE load IN ({loads_query}) GROUP BY ALL
)"""


MERGE_INSERT_ONLY_DIMENSIONS_SQL = f"""
WITH {PER_LOAD_CTES},
{build_insert_only_ctes("SELECT load_date FROM bronze_transactions UNION SELECT load_date FROM bronze_gifts")}
SELECT m.*,
       CASE WHEN m.dimension = 'date' THEN replace(m.member_name, '-', '')::BIGINT
            ELSE row_number() OVER (
                PARTITION BY m.dimension
                ORDER BY m.first_load, m.member_name, p.first_load, m.province_name, r.first_load, m.region_name
            ) END AS member_id
FROM inserted m
LEFT JOIN inserted p ON p.dimension = 'province' AND p.member_name = m.province_name
                    AND p.region_name = m.region_name
LEFT JOIN inserted r ON r.dimension = 'region' AND r.member_name = m.region_name
"""
