"""DuckDB reference SQL for the queries in ``queries.baskets`` that have exact results."""

from __future__ import annotations

from basketworks.queries.context_sql import (
    PER_LOAD_CTES,
    SINGLE_LOAD_CTES,
    build_pair_ctes,
    rounded_ratio,
)

_PAIR_CTES = f"{SINGLE_LOAD_CTES}, {build_pair_ctes('SELECT 0, order_id, item FROM basket_items')}"

_METRICS_SELECT = f"""
SELECT product_a, product_b, pair_order_count, a_orders AS product_a_orders, b_orders AS product_b_orders,
       {rounded_ratio("pair_order_count", "n")} AS support, confidence_a_to_b, confidence_b_to_a,
       rounded_lift AS lift_a_to_b, rounded_lift AS lift_b_to_a
FROM pairs
"""

BASKET_ITEMS_SQL = f"WITH {SINGLE_LOAD_CTES} SELECT order_id, item FROM basket_items"

BASKET_ITEM_SUPPORT_SQL = f"""
WITH {_PAIR_CTES}
SELECT item, order_count, n AS total_orders, {rounded_ratio("order_count", "n")} AS support
FROM item_counts JOIN totals USING (part)
"""

BASKET_PAIR_METRICS_SQL = f"WITH {_PAIR_CTES} {_METRICS_SELECT}"

BASKET_PAIRS_WITHOUT_RETURNS_SQL = f"""
WITH {SINGLE_LOAD_CTES},
standing AS (SELECT order_id FROM dated_orders WHERE order_status NOT IN ('Đã hủy', 'Hoàn hàng')),
{build_pair_ctes("SELECT 0, order_id, item FROM basket_items JOIN standing USING (order_id)")}
{_METRICS_SELECT}
"""

BASKET_PAIRS_IGNORING_CASE_SQL = f"""
WITH {SINGLE_LOAD_CTES},
usual AS (
    SELECT lower(rtrim(item, ' ')) AS folded, item AS spelling FROM basket_items GROUP BY item
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, item) = 1
),
merged AS (SELECT DISTINCT 0, order_id, spelling FROM basket_items JOIN usual ON folded = lower(rtrim(item, ' '))),
{build_pair_ctes("FROM merged")}
{_METRICS_SELECT}
"""

BASKET_PAIRS_INCREMENTAL_SQL = f"""
WITH {PER_LOAD_CTES},
latest AS (SELECT order_id, max(load) AS load FROM dated_orders GROUP BY ALL),
{build_pair_ctes("SELECT 0, order_id, item FROM basket_items JOIN latest USING (order_id, load)")}
{_METRICS_SELECT}
"""

_RULE_CTES = """
directed AS (
    SELECT product_a AS item, product_b AS partner, confidence_a_to_b AS confidence, * FROM pairs
    UNION ALL SELECT product_b, product_a, confidence_b_to_a, * FROM pairs
),
rules AS (
    SELECT item,
           (row_number() OVER (PARTITION BY item ORDER BY confidence DESC, rounded_lift DESC, partner))::INT
               AS partner_rank,
           partner, pair_order_count, confidence, rounded_lift AS lift
    FROM directed WHERE pair_order_count >= 3 AND rounded_lift > 1 QUALIFY partner_rank <= 5
)"""

BASKET_TOP_PARTNERS_SQL = f"WITH {_PAIR_CTES}, {_RULE_CTES} FROM rules"

BASKET_RULE_BACKTEST_SQL = f"""
WITH {SINGLE_LOAD_CTES},
later AS (FROM basket_items WHERE order_date > (SELECT max(order_date) - 90 FROM dated_orders)),
{build_pair_ctes("SELECT 0, order_id, item FROM basket_items ANTI JOIN later USING (order_id)")}, {_RULE_CTES},
tested AS (
    SELECT item, partner, confidence, lift,
           (SELECT count(*) FROM later l WHERE l.item = r.item) AS test_item_orders,
           (SELECT count(*) FROM later l WHERE l.item = r.partner) AS test_partner_orders,
           (SELECT count(*) FROM later a JOIN later b USING (order_id) WHERE a.item = r.item AND b.item = r.partner)
               AS test_pair_orders
    FROM rules r
)
SELECT tested.*, {rounded_ratio("test_pair_orders", "test_item_orders")} AS test_confidence,
       {rounded_ratio("test_pair_orders * h", "test_item_orders * test_partner_orders")} AS test_lift,
       CASE WHEN test_lift IS NULL THEN 'untested' WHEN test_lift > 1 THEN 'held' ELSE 'faded' END AS outcome
FROM tested, (SELECT count(DISTINCT order_id) AS h FROM later)
"""

BASKET_COMPLETION_SQL = f"""
WITH {_PAIR_CTES}, {_RULE_CTES},
candidates AS (
    SELECT order_id, partner AS suggested_item, item AS because_of, confidence AS score
    FROM basket_items b JOIN rules USING (item)
    WHERE NOT EXISTS (FROM basket_items held WHERE held.order_id = b.order_id AND held.item = partner)
    QUALIFY row_number() OVER (PARTITION BY order_id, partner ORDER BY confidence DESC, item) = 1
)
SELECT order_id,
       (row_number() OVER (PARTITION BY order_id ORDER BY score DESC, suggested_item))::INT AS suggestion_rank,
       suggested_item, because_of, score
FROM candidates QUALIFY suggestion_rank <= 3
"""

BASKET_PAIRS_BY_MONTH_SQL = f"""
WITH {SINGLE_LOAD_CTES}, {build_pair_ctes("SELECT date_trunc('month', order_date)::DATE, order_id, item FROM basket_items")}
SELECT p.part AS month_start, p.product_a, p.product_b, p.pair_order_count, p.support, p.lift,
       coalesce(earlier.pair_order_count, 0) AS previous_count
FROM pairs p LEFT JOIN pairs earlier
  ON earlier.product_a = p.product_a AND earlier.product_b = p.product_b
 AND earlier.part + INTERVAL 1 MONTH = p.part
"""

BASKET_SKU_PAIRS_SQL = f"""
WITH {SINGLE_LOAD_CTES}, {build_pair_ctes("SELECT 0, order_id, [product_name, product_version] FROM order_lines WHERE active")}
SELECT product_a[1] AS name_a, product_a[2] AS version_a, product_b[1] AS name_b, product_b[2] AS version_b,
       pair_order_count, a_orders, b_orders, lift
FROM pairs WHERE pair_order_count >= 2
"""

BASKET_CATEGORY_PAIRS_BY_SOURCE_SQL = f"""
WITH {SINGLE_LOAD_CTES},
{build_pair_ctes("SELECT DISTINCT traffic_source, order_id, category_name FROM order_lines WHERE active")}
SELECT part AS traffic_source, product_a AS category_a, product_b AS category_b,
       pair_order_count, a_orders, b_orders, support, lift
FROM pairs
"""

GIFT_ITEM_AFFINITY_SQL = f"""
WITH {_PAIR_CTES},
given AS (SELECT DISTINCT order_id, gift_name FROM gift_lines WHERE order_id IN (SELECT order_id FROM members)),
gift_counts AS (SELECT gift_name, count(*) AS gift_orders FROM given GROUP BY ALL)
SELECT gift_name, item, count(*) AS together_orders, gift_orders, order_count AS item_orders,
       count(*) / order_count AS confidence, count(*) * n / (gift_orders * order_count) AS lift
FROM given JOIN members USING (order_id) JOIN gift_counts USING (gift_name)
JOIN item_counts USING (part, item) JOIN totals USING (part)
GROUP BY gift_name, item, gift_orders, order_count, n
"""

NEXT_PURCHASE_PAIRS_SQL = f"""
WITH {SINGLE_LOAD_CTES},
steps AS (
    SELECT customer_email, order_id, lead(order_id) OVER visits AS next_order_id,
           lead(order_date) OVER visits - order_date AS gap
    FROM (SELECT DISTINCT customer_email, order_date, order_id FROM basket_items WHERE customer_email IS NOT NULL)
    WINDOW visits AS (PARTITION BY customer_email ORDER BY order_date, order_id)
)
SELECT a.item AS item_before, b.item AS item_after, count(*) AS step_count,
       count(DISTINCT s.customer_email) AS customer_count, avg(gap) AS avg_gap_days
FROM steps s JOIN basket_items a ON a.order_id = s.order_id JOIN basket_items b ON b.order_id = next_order_id
GROUP BY ALL HAVING step_count >= 2
"""

APPROX_FREQUENT_PAIRS_SQL = f"""
WITH {_PAIR_CTES}
SELECT product_a, product_b, pair_order_count AS count_estimate, n AS total_orders
FROM pairs WHERE 1000 * pair_order_count >= 3 * n
"""

_ITEMSET_CTES = f"""RECURSIVE {_PAIR_CTES},
occurrences(order_id, itemset) AS (
    SELECT order_id, [item] FROM members JOIN item_counts USING (part, item) JOIN totals USING (part)
    WHERE order_count >= 5 AND 2000 * order_count >= n
    UNION ALL
    SELECT order_id, larger FROM (
        SELECT o.order_id, list_append(itemset, item) AS larger, n, count(*) OVER (PARTITION BY larger) AS held
        FROM occurrences o JOIN members m ON m.order_id = o.order_id AND m.item > itemset[-1]
        JOIN totals USING (part)
    ) WHERE held >= 5 AND 2000 * held >= n
),
itemsets AS MATERIALIZED (
    SELECT itemset, len(itemset)::INT AS item_count, count(*) AS order_count,
           count(*) / (SELECT n FROM totals) AS support
    FROM occurrences GROUP BY itemset
)"""

FREQUENT_ITEMSETS_SQL = f"WITH {_ITEMSET_CTES} FROM itemsets"

ASSOCIATION_RULES_SQL = f"""
WITH {_ITEMSET_CTES},
splits AS (
    SELECT *, list_filter(itemset, lambda member: member <> consequent) AS antecedent
    FROM (SELECT *, unnest(itemset) AS consequent FROM itemsets WHERE item_count > 1)
)
SELECT antecedent, consequent, s.order_count, s.support, s.order_count / a.order_count AS confidence,
       confidence / c.support AS lift
FROM splits s JOIN itemsets a ON a.itemset = antecedent JOIN itemsets c ON c.itemset = [consequent]
WHERE 10 * s.order_count >= 3 * a.order_count
"""

ITEM_FAMILIES_SQL = f"""
WITH RECURSIVE {_PAIR_CTES},
strong AS (FROM pairs WHERE rounded_lift >= 2 AND pair_order_count >= 3 AND 5000 * pair_order_count >= n),
links(item, partner) AS MATERIALIZED (
    SELECT product_a, product_b FROM strong UNION ALL SELECT product_b, product_a FROM strong
),
reached(item, member) AS (
    SELECT item, item FROM item_counts
    UNION SELECT partner, member FROM reached JOIN links USING (item) WHERE member < partner
),
families AS (SELECT item, min(member) AS family FROM reached GROUP BY item)
SELECT item, family, count(*) OVER (PARTITION BY family) AS family_size,
       (SELECT count(*) FROM links l WHERE l.item = f.item) AS link_count
FROM families f
"""
