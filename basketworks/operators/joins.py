"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.sources.scratch import materialize_observed

# Approximate number of rows from each side in one ``grid_join`` cell.
GRID_CELL_SIZE = 256
# Broadcast tables are built on the driver, where this many ids take about 50 MB.
MAX_BROADCAST_ROWS = 500_000
# ``split_lookup`` broadcasts at most this fraction of MAX_BROADCAST_ROWS, since rows may contain strings.
_HOT_KEY_FRACTION = 1 / 25


def with_join_hint(table: DataFrame, rows: int) -> DataFrame:
    """Add a sort-merge join hint if ``rows``, an upper bound on the row count, exceeds the broadcast limit.

    Spark's estimate is based on file size, but a few megabytes of ids expand to hundreds in a hash table.
    """
    return table.hint("merge") if rows > MAX_BROADCAST_ROWS else table


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table using null-safe key equality.

    AQE splits a skewed partition only if both sides come directly from a shuffle whose partitioning
    is not required downstream. A plain join to an aggregate reuses the aggregate's partitioning,
    which disables that optimization; null-safe keys force a separate shuffle for the join.

    Spark broadcasts ``table`` instead if it is small enough. It must never broadcast ``rows``, whose
    compressed size can be misleading, so an inner lookup is implemented as a left join and a filter.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    lookup_df = table.withColumnsRenamed(aliases)
    if how == "inner":
        joined = rows.join(
            lookup_df.selectExpr("*", "true AS _found"), F.expr(join_condition), "left"
        )
        return joined.filter(f"_found <=> ({join_condition})").drop(
            "_found", *aliases.values()
        )
    return rows.join(lookup_df, F.expr(join_condition), how).drop(*aliases.values())


def split_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], table_rows: int
) -> DataFrame:
    """Run an inner ``lookup`` of skewed ``rows`` against a table with unique keys and at most ``table_rows`` rows.

    If the table is too large to broadcast, only its hot keys are broadcast and the remaining keys
    use a shuffle join. This scans ``rows`` several times.
    """
    table = with_join_hint(table, table_rows)
    if table_rows <= MAX_BROADCAST_ROWS:
        return lookup(rows, table, keys)
    # At most n keys can each have more than 1/n of the rows, which bounds the broadcast size.
    is_hot_key = F.col("count") > rows.count() / (
        MAX_BROADCAST_ROWS * _HOT_KEY_FRACTION
    )
    hot_keys = rows.groupBy(*keys).count().filter(is_hot_key)
    hot_table, metrics = materialize_observed(
        lookup(table, hot_keys, keys, "left_semi")
    )
    if not metrics["rows"]:
        return lookup(rows, table, keys)
    return lookup(rows, hot_table, keys).union(
        lookup(lookup(rows, hot_table, keys, "left_anti"), table, keys)
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    cell_side: int = GRID_CELL_SIZE,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    A key that repeats on both sides has a small input but a huge output, so Spark's input-based skew
    handling would leave it to one task. Instead, its output is partitioned into a grid of bounded
    cells: each left row is replicated across one grid row and each right row across one grid column,
    so every pair is joined exactly once (Okcan and Riedewald, SIGMOD 2011). Non-skewed keys use a
    single cell and are not replicated.

    Grid height and width scale with the left and right row counts, so replication stays small relative
    to the output, and hot keys with no match on the other side are dropped. If both sides derive from
    one table, pass it as ``sized_by`` to count it once instead of counting each side.
    """
    if sized_by is None:
        sizing_df = union_with_label(
            {"left": left.select(*keys), "right": right.select(*keys)}, "_side"
        )
        left_count, right_count = (
            F.count_if(F.col("_side") == side) for side in ("left", "right")
        )
    else:
        sizing_df = sized_by
        left_count = F.count("*")
        right_count = F.count("*")
    grid_sizes = (
        sizing_df.groupBy(*keys)
        .agg(
            F.ceil(left_count / cell_side).alias("_rows"),
            F.ceil(right_count / cell_side).alias("_columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )
    join_keys = [*keys, "_row", "_column"]
    # An explicit partition count stops AQE from coalescing partitions with small input but large output.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt(rows: DataFrame, salt_axis: str, copy_axis: str) -> DataFrame:
        num_salts, num_copies = (
            F.coalesce(f"{axis}s", F.lit(1)).cast("int")
            for axis in (salt_axis, copy_axis)
        )
        salted = lookup(rows, grid_sizes, keys, "left").select(
            *rows.columns,
            F.pmod(F.hash(*rows.columns), num_salts).alias(salt_axis),
            F.explode(
                F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))
            ).alias(copy_axis),
        )
        return salted.repartition(num_partitions, *join_keys)

    return (
        salt(left, "_row", "_column")
        .join(salt(right, "_column", "_row"), join_keys)
        .drop("_row", "_column")
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, adding each one's mapping key as a leading ``label_col`` column."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
