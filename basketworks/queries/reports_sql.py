"""DuckDB SQL equivalents of the queries in ``queries.reports``, excluding the approximate ones."""

from __future__ import annotations

from basketworks.queries.context_sql import SINGLE_LOAD_CTES, money_sum

_QUANTITY_SUM = "coalesce(sum(quantity), 0)::BIGINT AS quantity"
_REVENUE_SUM = f"{money_sum('revenue')} AS revenue"
_DISCOUNT_SUM = f"{money_sum('discount_amount')} AS discount_amount"
_AMOUNT_RECEIVED_SUM = f"{money_sum('amount_received')} AS amount_received"
_ACTIVE_SALES_CTES = f"{SINGLE_LOAD_CTES}, sold AS (FROM order_lines WHERE active)"

PRODUCT_AVG_PRICE_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT product_name, product_version, count(*) AS line_count, avg(revenue::DOUBLE / quantity) AS avg_price
FROM order_lines WHERE quantity > 0 AND revenue > 0 GROUP BY ALL
"""

ORDER_PRODUCTS_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT order_id, product_name, category_name, manufacturer_name, order_date,
       year(order_date)::INT AS order_year, monthname(order_date) AS month_name
FROM order_lines WHERE order_status NOT IN ('Đã hủy', 'Hoàn hàng')
"""

ORDER_GIFTS_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT order_id, gift_name, order_date, order_status, customer_email, customer_name
FROM gift_lines LEFT JOIN customers USING (customer_email)
"""

REVENUE_BY_DAY_SQL = f"""
WITH {_ACTIVE_SALES_CTES},
daily AS (
    SELECT calendar_date, count(DISTINCT order_id) AS order_count,
           {_QUANTITY_SUM}, {_REVENUE_SUM}, {_DISCOUNT_SUM}, {_AMOUNT_RECEIVED_SUM}
    FROM calendar LEFT JOIN sold ON order_date = calendar_date GROUP BY calendar_date
)
SELECT *, (sum(amount_received) OVER (ORDER BY calendar_date ROWS 6 PRECEDING))::DECIMAL(28, 2) AS received_7d,
       (sum(amount_received) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date))::DECIMAL(28, 2)
           AS received_ytd
FROM daily
"""

REVENUE_BY_PERIOD_SQL = f"""
WITH {_ACTIVE_SALES_CTES},
periods AS (
    SELECT period_kind, date_trunc(period_kind, order_date)::DATE AS period_start,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_email) AS customer_count,
           {_REVENUE_SUM}, {_AMOUNT_RECEIVED_SUM}
    FROM sold, (VALUES ('month'), ('quarter'), ('year')) kinds(period_kind) GROUP BY ALL
)
SELECT p.*, earlier.amount_received AS received_year_before
FROM periods p LEFT JOIN periods earlier
  ON earlier.period_kind = p.period_kind AND earlier.period_start + INTERVAL 1 YEAR = p.period_start
"""

REVENUE_BY_CUSTOMER_SQL = f"""
WITH {_ACTIVE_SALES_CTES}
SELECT customer_email, customer_name, count(DISTINCT order_id) AS order_count,
       min(order_date) AS first_date, max(order_date) AS last_date,
       (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days, {_REVENUE_SUM}, {_AMOUNT_RECEIVED_SUM},
       rank() OVER (ORDER BY sum(amount_received) DESC) AS spend_rank
FROM sold JOIN customers USING (customer_email) GROUP BY customer_email, customer_name
"""

REVENUE_BY_GEOGRAPHY_SQL = f"""
WITH {_ACTIVE_SALES_CTES}
SELECT CASE grouping(region_name, province_name, district_name)
            WHEN 0 THEN 'district' WHEN 1 THEN 'province' WHEN 3 THEN 'region' ELSE 'total' END AS geo_level,
       region_name, province_name, district_name, count(DISTINCT order_id) AS order_count,
       {_QUANTITY_SUM}, {_REVENUE_SUM}, {_AMOUNT_RECEIVED_SUM}
FROM sold GROUP BY ROLLUP (region_name, province_name, district_name) HAVING count(*) > 0
"""

REVENUE_BY_PRODUCT_HIERARCHY_SQL = f"""
WITH {_ACTIVE_SALES_CTES}
SELECT ['both', 'category', 'manufacturer', 'total'][grouping(category_name, manufacturer_name) + 1]
           AS group_level,
       category_name, manufacturer_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT row(product_name, product_version)) AS product_count,
       {_QUANTITY_SUM}, {_REVENUE_SUM}, {_DISCOUNT_SUM}, {_AMOUNT_RECEIVED_SUM}
FROM sold GROUP BY CUBE (category_name, manufacturer_name) HAVING count(*) > 0
"""

REVENUE_BY_PROVINCE_AND_CATEGORY_SQL = f"""
WITH {_ACTIVE_SALES_CTES}
SELECT province_name, category_name, count(DISTINCT order_id) AS order_count,
       {_QUANTITY_SUM}, {_REVENUE_SUM}, {_DISCOUNT_SUM}, {_AMOUNT_RECEIVED_SUM}
FROM sold GROUP BY ALL
"""

REVENUE_BY_CHANNEL_SQL = f"""
WITH {SINGLE_LOAD_CTES},
takings AS (SELECT order_id, {_REVENUE_SUM}, {_AMOUNT_RECEIVED_SUM} FROM order_lines GROUP BY ALL),
given AS (SELECT order_id, count(*) AS gifts FROM gift_lines GROUP BY ALL),
charged AS (SELECT order_id, sum(shipping_fee) AS fees FROM silver_shipping GROUP BY ALL)
SELECT traffic_source, payment_method, count(*) AS order_count, count(*) FILTER (NOT active) AS inactive_orders,
       {money_sum("if(active, revenue, 0)")} AS revenue,
       {money_sum("if(active, amount_received, 0)")} AS amount_received,
       coalesce(sum(gifts) FILTER (active), 0)::BIGINT AS gift_count,
       {money_sum("if(active, fees, 0)")} AS shipping_fee
FROM dated_orders
LEFT JOIN takings USING (order_id) LEFT JOIN given USING (order_id) LEFT JOIN charged USING (order_id)
GROUP BY ALL
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH {_ACTIVE_SALES_CTES},
monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, category_name, product_name, product_version,
           {_QUANTITY_SUM}, {_AMOUNT_RECEIVED_SUM}
    FROM sold GROUP BY ALL
)
SELECT month_start, category_name,
       (row_number() OVER (
           PARTITION BY month_start, category_name ORDER BY amount_received DESC, product_name, product_version
       ))::INT AS product_rank,
       product_name, product_version, quantity, amount_received
FROM monthly QUALIFY product_rank <= 10
"""

CUSTOMER_COHORTS_SQL = f"""
WITH {_ACTIVE_SALES_CTES},
joined AS (
    SELECT customer_email, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM sold WHERE customer_email IS NOT NULL GROUP BY customer_email
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_email) AS buying_customers, {_AMOUNT_RECEIVED_SUM},
       buying_customers / cohort_size AS retention
FROM sold JOIN joined USING (customer_email) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""
