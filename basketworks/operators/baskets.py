"""Market-basket analysis: which items are bought together.

Baskets are represented as distinct (order_id, item) rows, so the catalogue bounds their size.
Combinations within a basket are generated in bounded chunks and pre-aggregated before the shuffle. A
basket is expanded into all of its pairs only when the result needs every pair.

With N baskets, of which n_a contain item a and n_ab contain both a and b: support is n_ab / N, the
confidence from a to b is n_ab / n_a, and lift is n_ab * N / (n_a * n_b).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.functions.dates import month_start
from basketworks.functions.numbers import lift, rounded_ratio
from basketworks.model import PRODUCT_KEY
from basketworks.operators.joins import GRID_CELL_SIZE, grid_join, lookup
from basketworks.operators.ranking import (
    first_per_group,
    add_row_numbers,
    top_n_per_group,
)
from basketworks.operators.sales import Sales
from basketworks.sources.scratch import materialize

PAIR = ("product_a", "product_b")

# Baskets with more items than this are excluded from pair expansion where possible.
LARGE_BASKET_THRESHOLD = 64
_BITS = 63


def basket_total(items: DataFrame) -> Column:
    """Return the basket count N, including single-item baskets, as a scalar subquery."""
    return (
        items.groupBy("order_id").count().agg(F.count_if(F.col("count") > 0)).scalar()
    )


def item_counts(items: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the order_count of each item, grouped by ``group_cols``."""
    return items.groupBy(*group_cols, "item").agg(F.count("*").alias("order_count"))


def item_support(items: DataFrame) -> DataFrame:
    """Compute each item's support: the fraction of baskets that contain it."""
    counts = item_counts(items).withColumn("total_orders", basket_total(items))
    return counts.withColumn(
        "support", rounded_ratio(["order_count"], ["total_orders"])
    )


def _collect_baskets(
    items: DataFrame, group_cols: Sequence[str] = (), *extra_cols: str
) -> DataFrame:
    """Return one row per basket, with ``members`` as a sorted array of (item, ``extra_cols``) structs."""
    sorted_members = F.sort_array(F.collect_set(F.struct("item", *extra_cols)))
    return items.groupBy("order_id", *group_cols).agg(sorted_members.alias("members"))


def _split_into_chunks(array_col: Column) -> Column:
    """Split a non-empty array into chunks small enough to be paired in one task."""
    starts = F.sequence(F.lit(1), F.size(array_col), F.lit(GRID_CELL_SIZE))
    return F.transform(starts, lambda start: F.slice(array_col, start, GRID_CELL_SIZE))


def _explode_pairs(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Explode collected baskets into one row per member pair ``a``, ``b``, with their items as ``PAIR``.

    Small baskets are exploded without a shuffle. Larger ones are split into chunks, and the chunk
    pairs are repartitioned across tasks to avoid skew.
    """
    members = F.col("members")
    size = F.size("members")
    chunk_pairs = (
        baskets.filter(size > GRID_CELL_SIZE)
        .select(*group_cols, _split_into_chunks(members).alias("chunks"))
        .select("*", F.posexplode("chunks").alias("place", "ours"))
        .select(
            *group_cols,
            "ours",
            F.explode(F.slice("chunks", F.col("place") + 1, F.size("chunks"))).alias(
                "theirs"
            ),
        )
        .repartition(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    return (
        chunk_pairs.union(
            baskets.filter(size.between(2, GRID_CELL_SIZE)).select(
                *group_cols, members, members
            )
        )
        .select(*group_cols, "theirs", F.explode("ours").alias("a"))
        .select(*group_cols, "a", F.explode("theirs").alias("b"))
        .filter("a.item < b.item")
        .withColumns({"product_a": F.col("a.item"), "product_b": F.col("b.item")})
    )


def _count_all_pairs(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return (
        _explode_pairs(baskets, group_cols)
        .groupBy(*group_cols, *PAIR)
        .agg(F.count("*").alias("pair_order_count"))
    )


def _count_frequent_pairs(
    items: DataFrame, group_cols: Sequence[str], min_orders: int
) -> DataFrame:
    """Return exact counts of the pairs in at least ``min_orders`` baskets, pruning candidates early.

    Infrequent items are dropped first. A frequent pair still occurs at least once after excluding any
    ``min_orders - 1`` baskets, so the largest baskets are never expanded into pairs. Instead, each item
    has a bitmask of those it appears in, and the bits shared by a pair's items are added to its count.
    """
    large_baskets = (
        items.groupBy("order_id")
        .count()
        .filter(F.col("count") > LARGE_BASKET_THRESHOLD)
    )
    largest = large_baskets.orderBy(F.desc("count"), "order_id").take(
        min(min_orders - 1, _BITS)
    )
    basket_bit = F.coalesce(
        *(
            F.when(F.col("order_id") == basket.order_id, 1 << index)
            for index, basket in enumerate(largest)
        ),
        F.lit(0),
    )
    stats = items.groupBy(*group_cols, "item").agg(
        F.count("*").alias("orders"), F.bit_or(basket_bit).alias("bits")
    )
    candidates = lookup(
        items.filter(basket_bit == 0),
        stats.filter(F.col("orders") >= min_orders),
        [*group_cols, "item"],
    )
    shared_bit_count = F.max(F.bit_count(F.col("a.bits").bitwiseAND(F.col("b.bits"))))
    return (
        _explode_pairs(_collect_baskets(candidates, group_cols, "bits"), group_cols)
        .groupBy(*group_cols, *PAIR)
        .agg((F.count("*") + shared_bit_count).alias("pair_order_count"))
        .filter(F.col("pair_order_count") >= min_orders)
    )


def pair_counts(
    items: DataFrame, group_cols: Sequence[str] = (), min_orders: int = 1
) -> DataFrame:
    """Return the pair_order_count of each pair in at least ``min_orders`` baskets, with product_a < product_b.

    ``group_cols`` are order-level columns. Pairs are counted separately within each group.
    """
    if min_orders > 1:
        return _count_frequent_pairs(items, group_cols, min_orders)
    return _count_all_pairs(_collect_baskets(items, group_cols), group_cols)


def _with_item_counts(
    pairs: DataFrame, counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    for side in PAIR:
        side_counts = counts.withColumnsRenamed(
            {"item": side, "order_count": f"{side}_orders"}
        )
        pairs = lookup(pairs, side_counts, [*group_cols, side], "left")
    return pairs


def metrics_from_counts(
    pairs: DataFrame, counts: DataFrame, basket_count: Column
) -> DataFrame:
    """Compute support, both confidences and lift to six decimal places from pair counts, item counts and N."""
    pair_orders = "pair_order_count"
    a_orders = "product_a_orders"
    b_orders = "product_b_orders"
    return (
        _with_item_counts(pairs, counts)
        .withColumn("total_orders", basket_count)
        .select(
            *PAIR,
            pair_orders,
            a_orders,
            b_orders,
            rounded_ratio([pair_orders], ["total_orders"]).alias("support"),
            rounded_ratio([pair_orders], [a_orders]).alias("confidence_a_to_b"),
            rounded_ratio([pair_orders], [b_orders]).alias("confidence_b_to_a"),
            rounded_ratio([pair_orders, "total_orders"], [a_orders, b_orders]).alias(
                "lift_a_to_b"
            ),
        )
        .withColumn("lift_b_to_a", F.col("lift_a_to_b"))
    )


def pair_metrics(items: DataFrame, min_orders: int = 1) -> DataFrame:
    """Compute counts, support, confidence and lift for every pair of items bought together."""
    if min_orders > 1:
        return metrics_from_counts(
            pair_counts(items, (), min_orders), item_counts(items), basket_total(items)
        )
    # Derive all three counts from the collected baskets so they reuse one shuffle of the lines.
    baskets = _collect_baskets(items)
    counts = item_counts(baskets.select(F.inline("members")))
    basket_count = baskets.agg(F.count_if(F.size("members") > 0)).scalar()
    return metrics_from_counts(_count_all_pairs(baskets), counts, basket_count)


def pair_ratios(
    items: DataFrame, group_cols: Sequence[str] = (), min_orders: int = 1
) -> DataFrame:
    """Return pairs with their counts and unrounded support and lift, computing N per group."""
    pairs = _with_item_counts(
        pair_counts(items, group_cols, min_orders),
        item_counts(items, group_cols),
        group_cols,
    )
    if group_cols:
        totals = items.groupBy(*group_cols).agg(
            F.count_distinct("order_id").alias("total_orders")
        )
        pairs = lookup(pairs, totals, group_cols, "left")
    else:
        pairs = pairs.withColumn("total_orders", basket_total(items))
    return pairs.select(
        *group_cols,
        *PAIR,
        "pair_order_count",
        F.col("product_a_orders").alias("a_orders"),
        F.col("product_b_orders").alias("b_orders"),
        (F.col("pair_order_count") / F.col("total_orders")).alias("support"),
        lift("pair_order_count", "product_a_orders", "product_b_orders").alias("lift"),
    )


def monthly_pairs(items: DataFrame) -> DataFrame:
    """Compute pair metrics per month of order_date, with each pair's count in the previous month."""
    pair_window = Window.partitionBy(*PAIR).orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(pair_window), 1) == F.col(
        "month_start"
    )
    previous_count = F.when(
        is_consecutive, F.lag("pair_order_count").over(pair_window)
    ).otherwise(0)
    pairs = pair_ratios(
        items.withColumn("month_start", month_start("order_date")), ["month_start"]
    )
    return pairs.drop("a_orders", "b_orders").withColumn(
        "previous_count", previous_count
    )


def product_pairs(sales: Sales, min_orders: int = 2) -> DataFrame:
    """Return product pairs, keyed by full name and version, in at least ``min_orders`` active orders.

    Products get integer ids in name order, and the ids are paired instead of the long names.
    """
    products = materialize(add_row_numbers(sales.product_names(), PRODUCT_KEY, "item"))
    items = materialize(
        sales.lines_of(sales.active_orders(), products).select("order_id", "item")
    )
    pairs = pair_ratios(items, min_orders=min_orders)
    for side in "ab":
        names = products.select("item", *PRODUCT_KEY).toDF(
            f"product_{side}", f"name_{side}", f"version_{side}"
        )
        pairs = lookup(pairs, names, [f"product_{side}"], "left")
    return pairs.select(
        "name_a",
        "version_a",
        "name_b",
        "version_b",
        "pair_order_count",
        "a_orders",
        "b_orders",
        "lift",
    )


def category_pairs(sales: Sales, group_col: str = "traffic_source") -> DataFrame:
    """Return category pairs that co-occur in active orders, grouped by the order attribute ``group_col``."""
    lines = sales.active_lines(group_col).select(
        "order_id", group_col, F.col("category_name").alias("item")
    )
    pairs = pair_ratios(materialize(lines.distinct()), [group_col])
    return pairs.withColumnsRenamed(
        {"product_a": "category_a", "product_b": "category_b"}
    )


def to_directed_pairs(pairs: DataFrame, **directed_cols: tuple[str, str]) -> DataFrame:
    """Emit (item, partner) in both directions. ``directed_cols`` maps columns to (a-to-b, b-to-a) sources."""
    column_map = {"item": PAIR, "partner": PAIR[::-1], **directed_cols}
    directions = [
        F.struct(
            *(F.col(sources[side]).alias(name) for name, sources in column_map.items())
        )
        for side in (0, 1)
    ]
    source_cols = {source for sources in column_map.values() for source in sources}
    return pairs.select(
        F.inline(F.array(*directions)),
        *(name for name in pairs.columns if name not in source_cols),
    )


def top_partners(items: DataFrame, count: int = 5, min_orders: int = 3) -> DataFrame:
    """Return each item's top ``count`` partners by confidence, among those with lift above 1."""
    correlated_pairs = pair_metrics(items, min_orders).filter("lift_a_to_b > 1")
    rules = to_directed_pairs(
        correlated_pairs,
        confidence=("confidence_a_to_b", "confidence_b_to_a"),
        lift=("lift_a_to_b", "lift_b_to_a"),
    )
    order_by = [F.desc("confidence"), F.desc("lift"), "partner"]
    top_rules = top_n_per_group(rules, ["item"], order_by, count, "partner_rank")
    return top_rules.select(
        "item", "partner_rank", "partner", "pair_order_count", "confidence", "lift"
    )


def shared_baskets(items: DataFrame, pairs: DataFrame, count_col: str) -> DataFrame:
    """Add the number of baskets containing both items to each (item, partner) row.

    Small baskets are expanded into pairs within their partition, regardless of how many partners their items
    have in ``pairs``. Large baskets are probed only for the requested pairs, so no others are generated.
    """
    pair_items = pairs.select(
        F.explode(F.array("item", "partner")).alias("item")
    ).distinct()
    relevant_items = lookup(items, pair_items, ["item"], "left_semi")
    baskets = (
        relevant_items.repartition("order_id")
        .groupBy("order_id")
        .agg(F.collect_list("item").alias("held"))
    )
    members = baskets.withColumn("item", F.explode("held"))
    is_large = F.size("held") > LARGE_BASKET_THRESHOLD
    small_pairs = members.filter(~is_large).select(
        "item", F.explode("held").alias("partner")
    )
    large_items = members.filter(is_large).select("order_id", "item")
    candidates = lookup(large_items, pairs.select("item", "partner"), ["item"])
    large_pairs = candidates.join(
        large_items.toDF("order_id", "partner").hint("merge"),
        ["order_id", "partner"],
        "left_semi",
    )
    counts = (
        small_pairs.union(large_pairs.select("item", "partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias(count_col))
    )
    return pairs.join(counts, ["item", "partner"], "left").fillna(0, count_col)


def complete_baskets(items: DataFrame, rules: DataFrame, count: int = 3) -> DataFrame:
    """Recommend up to ``count`` items missing from each basket, ranked by ``top_partners`` rule confidence.

    Rules are numbered by descending confidence, and each partner is encoded as its lowest rule number. Each
    basket is aggregated once using these integers, and names are joined back only for the selected rules.
    """
    order_by = [F.desc("confidence"), "partner", "item"]
    ranked_rules = materialize(
        add_row_numbers(rules.select("item", "partner", "confidence"), order_by, "rule")
    )
    partner_codes = ranked_rules.groupBy("partner").agg(F.min("rule").alias("code"))
    rules_by_item = (
        lookup(ranked_rules, partner_codes, ["partner"])
        .groupBy("item")
        .agg(F.collect_list(F.struct("rule", "code")).alias("offers"))
        .select("item", "offers.rule", "offers.code")
        .join(partner_codes.toDF("item", "own_code"), "item", "full")
    )
    candidates = F.sort_array(F.flatten(F.collect_list(F.arrays_zip("rule", "code"))))
    suggested_codes = F.slice(F.array_except("offers.code", "held"), 1, count)
    best_rule = F.element_at(
        "offers.rule", F.array_position("offers.code", F.col("chosen")).cast("int")
    )
    suggestions = (
        lookup(items.select("order_id", "item"), rules_by_item, ["item"])
        .repartition(
            int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id"
        )
        .groupBy("order_id")
        .agg(candidates.alias("offers"), F.collect_list("own_code").alias("held"))
        .select(
            "order_id", "offers", F.posexplode(suggested_codes).alias("place", "chosen")
        )
        .select(
            "order_id",
            (F.col("place") + 1).alias("suggestion_rank"),
            best_rule.alias("rule"),
        )
    )
    return lookup(suggestions, ranked_rules, ["rule"], "left").selectExpr(
        "order_id",
        "suggestion_rank",
        "partner AS suggested_item",
        "item AS because_of",
        "confidence AS score",
    )


def gift_affinity(items: DataFrame, gifts: DataFrame) -> DataFrame:
    """Compute confidence and lift from each purchased item to each gift, given (order_id, gift_name) rows."""
    orders = items.select("order_id").distinct()
    order_gifts = lookup(
        gifts.select("order_id", "gift_name").distinct(),
        orders,
        ["order_id"],
        "left_semi",
    )
    items_with_gifts = lookup(
        items, gifts.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    gift_counts = order_gifts.groupBy("gift_name").agg(
        F.count("*").alias("gift_orders")
    )
    return (
        grid_join(order_gifts, items_with_gifts, ["order_id"])
        .groupBy("gift_name", "item")
        .agg(F.count("*").alias("together_orders"))
        .transform(lookup, gift_counts, ["gift_name"], "left")
        .transform(lookup, item_counts(items), ["item"], "left")
        .withColumn("total_orders", basket_total(items))
        .select(
            "gift_name",
            "item",
            "together_orders",
            "gift_orders",
            F.col("order_count").alias("item_orders"),
            (F.col("together_orders") / F.col("order_count")).alias("confidence"),
            lift("together_orders", "gift_orders", "order_count").alias("lift"),
        )
    )


def with_next_order(orders: DataFrame) -> DataFrame:
    """Pair each order with the same customer's next_order_id and the gap_days between them.

    A window partitioned by customer would be skewed by shared accounts, such as the one for walk-in
    sales. Instead, orders are numbered globally and self-joined on consecutive row numbers.
    """
    numbered_orders = add_row_numbers(
        orders, ["customer_email", "order_date", "order_id"], "place"
    )
    next_orders = numbered_orders.select(
        "customer_email",
        (F.col("place") - 1).alias("place"),
        F.col("order_id").alias("next_order_id"),
        F.col("order_date").alias("next_date"),
    )
    return numbered_orders.join(next_orders, ["place", "customer_email"]).select(
        "customer_email",
        "order_id",
        "next_order_id",
        F.datediff("next_date", "order_date").alias("gap_days"),
    )


def next_purchases(items: DataFrame, min_steps: int = 2) -> DataFrame:
    """Count item-to-item transitions between customers' consecutive orders, with the average gap in days.

    ``items`` must include the order's customer_email and order_date. Baskets are joined as chunks of items,
    and the chunk pairs are repartitioned across tasks before they are exploded.
    """
    order_cols = ["customer_email", "order_date", "order_id"]
    grouped_items = (
        items.dropna(subset=order_cols).repartition("order_id").groupBy(*order_cols)
    )
    baskets = materialize(grouped_items.agg(F.collect_list("item").alias("held")))
    chunks = baskets.select("order_id", F.posexplode(_split_into_chunks(F.col("held"))))
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        materialize(with_next_order(baskets.select(*order_cols)))
        .join(chunks.toDF("order_id", "chunk", "before").hint("merge"), "order_id")
        .join(
            chunks.toDF("next_order_id", "next_chunk", "after").hint("merge"),
            "next_order_id",
        )
        .repartition(num_partitions, "order_id", "chunk", "next_chunk")
        .withColumn("item_before", F.explode("before"))
        .withColumn("item_after", F.explode("after"))
        .groupBy("item_before", "item_after")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("customer_email").alias("customer_count"),
            F.avg("gap_days").alias("avg_gap_days"),
        )
        .filter(F.col("step_count") >= min_steps)
    )


def normalize_item_names(items: DataFrame) -> DataFrame:
    """Map item names that differ only in case or trailing spaces to one canonical spelling.

    This matches a database with a case-insensitive collation. The canonical spelling is the one
    that appears in the most baskets.
    """
    normalized_name = F.lower(F.rtrim("item"))
    spellings = item_counts(items).withColumn("folded", normalized_name)
    canonical_names = first_per_group(
        spellings, ["folded"], [F.desc("order_count"), "item"]
    )
    normalized_items = items.select(
        "order_id", normalized_name.alias("folded")
    ).distinct()
    return lookup(normalized_items, canonical_names, ["folded"]).select(
        "order_id", "item"
    )
