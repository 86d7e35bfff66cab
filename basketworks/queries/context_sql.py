"""DuckDB CTEs for the Silver layer, Gold layer and baskets, shared by the other ``*_sql`` modules.

They are kept as simple as possible and independent of the Spark code, so the two implementations cross-check each other.
"""

from __future__ import annotations

SALE_LINE_COLUMNS = """
    manufacturer, customer_name, customer_email, order_date, traffic_source, branch,
    product_category, province, order_id, product_name, district, product_version, order_status,
    payment_method, revenue, discount_amount, total_invoice, amount_received, quantity, shipping_fee
"""


def rounded_ratio(
    numerator: str, denominator: str, scale: int = 6, precision: int = 18
) -> str:
    """Return SQL for a ratio rounded half up, using integer arithmetic because DuckDB divides decimals as doubles."""
    unscaled_value = f"({2 * 10**scale} * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator})::HUGEINT, 0)"
    return f"(({unscaled_value})::DECIMAL(24, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def money_sum(amount: str) -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 for empty input."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"


def item_name_expr(product_name: str) -> str:
    """Return SQL that derives the basket item from a product name, or an empty string if there is none."""
    trimmed_name = f"trim(regexp_replace({product_name}, '[\\t\\n\\r]', ' ', 'g'), ' ')"
    return f"array_to_string(string_split(regexp_replace({trimmed_name}, ' {{1,8}}', ' ', 'g'), ' ')[1:3], ' ')"


def _cast_to_money(amount: str) -> str:
    return (
        f"coalesce(TRY_CAST(({amount})::VARCHAR AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2)"
    )


def _build_model_ctes(load_expr: str) -> str:
    """Build the model CTEs with ``load_expr`` as their ``load`` column. Each load is modelled independently."""
    return f"""
typed AS (
    SELECT {load_expr} AS load, order_id, order_date,
           trim(COLUMNS(['manufacturer', 'customer_name', 'customer_email', 'traffic_source', 'branch',
                         'product_category', 'province', 'product_name', 'district',
                         'product_version', 'order_status', 'payment_method']), ' '),
           {_cast_to_money("revenue")} AS revenue,
           abs({_cast_to_money("discount_amount")}) AS discount_amount,
           {_cast_to_money("total_invoice")} AS total_invoice,
           coalesce(quantity, 0) AS quantity,
           {_cast_to_money("shipping_fee")} AS shipping_fee
    FROM bronze_transactions WHERE order_id IS NOT NULL
),
cleaned AS (
    SELECT *, {_cast_to_money("if(length(order_status) > 3, revenue::DECIMAL(20, 2) - discount_amount, 0)")}
              AS amount_received
    FROM typed
),
ranked AS (
    SELECT *, coalesce(product_version, '') AS version,
           trim(if(contains(branch, '–'), string_split(branch, '–'), string_split(branch, '-'))[1], ' ')
               AS region_name,
           row_number() OVER (
               PARTITION BY load, order_id, product_name
               ORDER BY revenue DESC, {SALE_LINE_COLUMNS.replace(",", " NULLS FIRST,")}
           ) AS preference
    FROM cleaned
),
silver AS MATERIALIZED (SELECT * FROM ranked WHERE preference = 1),
silver_gifts AS (
    SELECT {load_expr} AS load, order_id, trim(gift_name, ' ') AS gift_name
    FROM bronze_gifts WHERE trim(gift_name, ' ') <> ''
),
silver_shipping AS (
    SELECT order_id, shipping_fee::DECIMAL(18, 2) AS shipping_fee FROM bronze_shipping WHERE shipping_fee >= 0
),
provinces AS (
    SELECT DISTINCT load, province AS province_name, region_name
    FROM silver WHERE province IS NOT NULL AND region_name IS NOT NULL
),
customers AS (
    SELECT load, customer_email, max(customer_name) AS customer_name
    FROM silver WHERE customer_email NOT IN ('', '--') GROUP BY ALL
),
calendar AS (
    SELECT load, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM silver GROUP BY load
),
all_products AS (
    SELECT load, product_name, version AS product_version,
           product_category AS category_name, manufacturer AS manufacturer_name
    FROM silver
    WHERE quantity > 0 AND revenue > 0 AND product_category IS NOT NULL AND manufacturer <> '--'
    GROUP BY load, product_name, version, product_category, manufacturer
    QUALIFY row_number() OVER (
        PARTITION BY load, product_name, version ORDER BY count(*) DESC, product_category, manufacturer
    ) = 1
),
products AS (SELECT * FROM all_products WHERE product_name IS NOT NULL),
all_orders AS (
    SELECT load, order_id, order_date, strftime(order_date, '%Y%m%d')::INT AS date_id,
           if(customer_email NOT IN ('', '--'), customer_email, NULL) AS customer_email,
           region_name, province, district, traffic_source, order_status, payment_method,
           coalesce(length(order_status) > 3, false) AS active
    FROM silver
    QUALIFY row_number() OVER (PARTITION BY load, order_id ORDER BY product_name NULLS FIRST) = 1
),
dated_orders AS MATERIALIZED (
    SELECT *, if(placed, province, NULL) AS province_name, if(placed, district, NULL) AS district_name
    FROM (
        SELECT *, district IS NOT NULL AND EXISTS (
                   FROM provinces p WHERE p.province_name = o.province AND p.load <= o.load
               ) AS placed
        FROM all_orders o WHERE order_date IS NOT NULL
    )
),
order_lines AS MATERIALIZED (
    SELECT o.*, p.* EXCLUDE (load), s.quantity, s.revenue, s.discount_amount, s.amount_received
    FROM silver s
    JOIN dated_orders o ON o.load = s.load AND o.order_id = s.order_id
    JOIN products p ON p.load = s.load AND p.product_name = s.product_name AND p.product_version = s.version
),
gift_lines AS (SELECT * FROM silver_gifts JOIN dated_orders USING (load, order_id)),
basket_items AS MATERIALIZED (
    SELECT DISTINCT load, order_id, order_date, customer_email, {item_name_expr("product_name")} AS item
    FROM order_lines WHERE active AND item <> ''
)"""


def build_pair_ctes(items_query: str) -> str:
    """Build the ``pairs`` CTE (counts and association metrics) from a query of distinct (part, order_id, item) rows."""
    return f"""
members AS MATERIALIZED (FROM ({items_query}) AS m(part, order_id, item)),
totals AS (SELECT part, count(DISTINCT order_id) AS n FROM members GROUP BY ALL),
item_counts AS (SELECT part, item, count(*) AS order_count FROM members GROUP BY ALL),
pair_counts AS (
    SELECT a.part, a.item AS product_a, b.item AS product_b, count(*) AS pair_order_count
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL
),
pairs AS MATERIALIZED (
    SELECT p.*, n, a.order_count AS a_orders, b.order_count AS b_orders,
           pair_order_count / n AS support,
           pair_order_count * n / (a.order_count * b.order_count) AS lift,
           {rounded_ratio("pair_order_count", "a.order_count")} AS confidence_a_to_b,
           {rounded_ratio("pair_order_count", "b.order_count")} AS confidence_b_to_a,
           {rounded_ratio("pair_order_count * n", "a.order_count * b.order_count")} AS rounded_lift
    FROM pair_counts p
    JOIN totals t ON t.part IS NOT DISTINCT FROM p.part
    JOIN item_counts a ON a.part IS NOT DISTINCT FROM p.part AND a.item = product_a
    JOIN item_counts b ON b.part IS NOT DISTINCT FROM p.part AND b.item = product_b
)"""


SINGLE_LOAD_CTES = _build_model_ctes("0")
PER_LOAD_CTES = _build_model_ctes("load_date")
