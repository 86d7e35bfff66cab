"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from __future__ import annotations

from basketworks.model import BRONZE
from basketworks.queries.context_sql import (
    SINGLE_LOAD_CTES,
    SALE_LINE_COLUMNS,
    money_sum,
    rounded_ratio,
)
from basketworks.queries.loads_sql import SILVER_LOAD_SQL


def _build_count_query(check_name: str, table: str, **conditions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{check_name}', '{subject}', count(*) FROM {table} WHERE {condition}"
        for subject, condition in conditions.items()
    )


def _build_shared_checks_query(lines: str, gifts: str, shipping: str) -> str:
    orphan_condition = f"NOT EXISTS (FROM {lines} l WHERE l.order_id = child.order_id)"
    numbered_by_key = f"""(SELECT row_number() OVER (PARTITION BY order_id, product_name) AS copy
                  FROM {lines} WHERE order_id IS NOT NULL)"""
    numbered_by_row = f"(SELECT row_number() OVER (PARTITION BY {SALE_LINE_COLUMNS}) AS copy FROM {lines})"
    return f"""
    {_build_count_query("orphans", f"{gifts} child", gifts=orphan_condition)}
    UNION ALL {_build_count_query("orphans", f"{shipping} child", shipping=orphan_condition)}
    UNION ALL {_build_count_query("duplicates", numbered_by_key, repeated_keys="copy = 2", key_surplus="copy > 1")}
    UNION ALL {_build_count_query("duplicates", numbered_by_row, row_surplus="copy > 1")}
    UNION ALL {_build_count_query("range", shipping, fee_negative="shipping_fee < 0")}
    UNION ALL {_build_count_query("range", lines, revenue_negative="revenue < 0", invoice_negative="total_invoice < 0")}
    UNION ALL {_build_count_query("range", lines, quantity_not_positive="quantity <= 0")}
"""


BRONZE_QUALITY_AUDIT_SQL = f"""
WITH findings(check_name, subject, finding) AS (
    {_build_shared_checks_query("bronze_transactions", "bronze_gifts", "bronze_shipping")}
    UNION ALL {_build_count_query("rows", "bronze_transactions", transactions="true")}
    UNION ALL {_build_count_query("rows", "bronze_gifts", gifts="true")}
    UNION ALL {_build_count_query("rows", "bronze_shipping", shipping="true")}
    UNION ALL {_build_count_query("range", "bronze_transactions", revenue_zero="revenue = 0")}
    UNION ALL {_build_count_query("range", "bronze_transactions", quantity_null="quantity IS NULL")}
    UNION ALL {_build_count_query("range", "bronze_transactions", discount_positive="discount_amount > 0")}
    UNION ALL {_build_count_query("range", "bronze_transactions", received_negative="amount_received < 0")}
)
FROM findings
"""

_MISSING_VALUE_CONDITIONS = {
    name: f"coalesce({name}::VARCHAR, '') = ''"
    for name in "order_id order_date product_name customer_email product_category order_status traffic_source".split()
}

SILVER_QUALITY_AUDIT_SQL = f"""
WITH {SINGLE_LOAD_CTES},
findings(check_name, subject, finding) AS (
    {_build_shared_checks_query("silver", "silver_gifts", "silver_shipping")}
    UNION ALL {_build_count_query("missing", "silver", **_MISSING_VALUE_CONDITIONS)}
    UNION ALL {_build_count_query("derived", "silver", order_year="false", order_month="false", order_quarter="false")}
    UNION ALL SELECT 'filtered', table_name, rows_filtered_out FROM ({SILVER_LOAD_SQL})
)
FROM findings
"""

BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name,
       count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS missing_count,
       count(*) FILTER (text LIKE ' %' AND trim(text, ' ') <> '') AS leading_space_count,
       count(*) FILTER (text LIKE '% ' AND trim(text, ' ') <> '') AS trailing_space_count,
       count(DISTINCT {name}) AS distinct_values
FROM (SELECT {name}, {name}::VARCHAR AS text FROM bronze_transactions)
""" for name in BRONZE["transactions"].columns)


def _build_per_layer_query(query: str) -> str:
    """Build SQL that runs ``query`` on the Bronze and Silver sale lines, each exposed as ``lines``."""
    return f"""
WITH {SINGLE_LOAD_CTES}
SELECT 'bronze' AS layer, * FROM (WITH lines AS (FROM bronze_transactions) {query})
UNION ALL SELECT 'silver', * FROM (WITH lines AS (FROM silver) {query})
"""


_CONFLICT_COLUMNS = """[
    'product_version', 'order_status', 'revenue', 'quantity',
    'discount_amount', 'total_invoice', 'payment_method', 'traffic_source'
]"""

DUPLICATE_CONFLICTS_SQL = _build_per_layer_query(f"""
    SELECT count(*) AS repeated_keys,
           sum((product_version > 1)::INT)::BIGINT AS count_diff_product_version,
           sum((order_status > 1)::INT)::BIGINT AS count_diff_order_status,
           sum((revenue > 1)::INT)::BIGINT AS count_diff_revenue,
           sum((quantity > 1)::INT)::BIGINT AS count_diff_quantity,
           sum((discount_amount > 1)::INT)::BIGINT AS count_diff_discount_amount,
           sum((total_invoice > 1)::INT)::BIGINT AS count_diff_total_invoice,
           sum((payment_method > 1)::INT)::BIGINT AS count_diff_payment_method,
           sum((traffic_source > 1)::INT)::BIGINT AS count_diff_traffic_source
    FROM (SELECT count(DISTINCT COLUMNS({_CONFLICT_COLUMNS}))
          FROM lines WHERE order_id IS NOT NULL GROUP BY order_id, product_name HAVING count(*) > 1)
""")

DATE_PROFILE_SQL = _build_per_layer_query("""
    SELECT min(order_date) AS earliest_date, max(order_date) AS latest_date,
           count(DISTINCT order_date) AS distinct_dates, sum((order_date IS NULL)::INT)::BIGINT AS null_dates,
           (max(order_date) - min(order_date))::INT AS date_span_days
    FROM lines
""")

VALUE_DISTRIBUTIONS_SQL = _build_per_layer_query(f"""
    SELECT column_name, column_value, count(*) AS row_count,
           {rounded_ratio("100 * count(*)", "SELECT count(*) FROM lines", 2, 5)} AS pct,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS FIRST))::INT
               AS value_rank
    FROM (SELECT unnest(['product_category', 'order_status', 'traffic_source']) AS column_name,
                 unnest([product_category, order_status, traffic_source]) AS column_value FROM lines)
    GROUP BY column_name, column_value
""")

MANUFACTURER_PLACEHOLDERS_SQL = """
WITH names AS (SELECT rtrim(manufacturer, ' ') AS manufacturer FROM bronze_transactions)
SELECT 'placeholder_rows' AS metric, manufacturer, count(*) AS metric_value
FROM names WHERE coalesce(manufacturer, '') IN ('', '--') GROUP BY ALL
UNION ALL
SELECT 'valid_manufacturers', NULL, count(DISTINCT manufacturer) FROM names WHERE manufacturer NOT IN ('', '--')
"""

INVOICE_FORMULA_CHECK_SQL = """
SELECT count(*) AS total_rows, sum(if(gap < 1, 1, 0))::BIGINT AS formula_match,
       sum(if(gap >= 1, 1, 0))::BIGINT AS formula_mismatch, max(gap) AS max_diff
FROM (SELECT abs(total_invoice - (revenue + discount_amount)) AS gap
      FROM bronze_transactions WHERE revenue IS NOT NULL AND total_invoice IS NOT NULL)
"""

QUANTITY_VIOLATION_BREAKDOWN_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT order_status, count(*) AS row_count, {rounded_ratio("100 * count(*)", "sum(count(*)) OVER ()", 2, 5)} AS pct
FROM silver WHERE quantity <= 0 GROUP BY order_status
"""

GIFT_NAME_MATCHES_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT DISTINCT gift_name, if(gift_name IN (SELECT product_name FROM silver), 'MATCHED', 'NO MATCH') AS status
FROM silver_gifts
"""

GIFT_MATCH_SUMMARY_SQL = f"""
SELECT *, {rounded_ratio("100 * matched", "total_distinct_gifts", 1, 5)} AS match_pct,
       if(5 * matched >= 4 * total_distinct_gifts, 'merge', 'keep_apart') AS recommendation
FROM (SELECT count(*) AS total_distinct_gifts, sum((status = 'MATCHED')::INT)::BIGINT AS matched,
             sum((status = 'NO MATCH')::INT)::BIGINT AS no_match
      FROM ({GIFT_NAME_MATCHES_SQL}))
"""

ORDER_ATTRIBUTE_CONSISTENCY_SQL = f"""
WITH {SINGLE_LOAD_CTES}
SELECT order_id, attribute_name, count(DISTINCT value) AS value_count,
       min(value) AS min_value, max(value) AS max_value
FROM silver UNPIVOT (value FOR attribute_name IN (traffic_source, order_status, payment_method))
GROUP BY ALL HAVING value_count > 1
"""

SHIPPING_COVERAGE_SQL = f"""
WITH {SINGLE_LOAD_CTES},
charges AS (
    SELECT order_id, count(shipping_fee) AS fees
    FROM (SELECT DISTINCT order_id FROM silver) LEFT JOIN silver_shipping USING (order_id) GROUP BY ALL
)
SELECT count(*) AS total_orders, count(*) FILTER (fees > 0) AS covered_orders,
       count(*) FILTER (fees > 1) AS multi_fee_orders,
       {rounded_ratio("100 * covered_orders", "total_orders", 1, 5)} AS coverage_pct
FROM charges
"""

QUALITY_SCORECARD_SQL = f"""
WITH {SINGLE_LOAD_CTES},
counts(check_name, violations) AS (
    SELECT 'critical_nulls', count(*) FROM silver WHERE {" OR ".join(_MISSING_VALUE_CONDITIONS.values())}
    UNION ALL SELECT 'exact_duplicates', count(*) - count(DISTINCT row({SALE_LINE_COLUMNS})) FROM silver
    UNION ALL SELECT 'key_duplicates', count(*) - count(DISTINCT row(order_id, product_name)) FROM silver
    UNION ALL SELECT 'negative_revenue', count(*) FROM silver WHERE revenue < 0
    UNION ALL SELECT 'negative_fee', count(*) FROM silver_shipping WHERE shipping_fee < 0
    UNION ALL SELECT 'quantity_not_cancelled', count(*)
              FROM silver WHERE quantity <= 0 AND order_status IS DISTINCT FROM 'Hủy'
)
SELECT *, violations = 0 AS passed FROM counts
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {SINGLE_LOAD_CTES},
outcomes AS (
    SELECT order_date, revenue, 'no_order_id' AS outcome FROM bronze_transactions WHERE order_id IS NULL
    UNION ALL
    SELECT r.order_date, r.revenue,
           CASE WHEN r.version <> s.version THEN 'other_version'
                WHEN r.preference > 1 THEN 'duplicate'
                WHEN p.product_name IS NULL THEN 'no_product'
                WHEN r.order_id NOT IN (SELECT order_id FROM dated_orders) THEN 'no_order'
                ELSE 'in_fact' END
    FROM ranked r
    JOIN silver s ON s.order_id = r.order_id AND s.product_name IS NOT DISTINCT FROM r.product_name
    LEFT JOIN products p ON p.product_name = r.product_name AND p.product_version = r.version
)
SELECT date_trunc('month', order_date)::DATE AS month_start, outcome, count(*) AS row_count,
       {money_sum("revenue")} AS revenue
FROM outcomes GROUP BY ALL
"""
