"""Top-N selection, ranking and row numbering without sorting a large group or table in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.operators.joins import lookup
from basketworks.sources.scratch import materialize, materialize_observed

# Target rows per range partition and maximum number of partitions for ``add_row_numbers``.
ROWS_PER_RANGE = 250_000
MAX_RANGES = 50_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row numbers in ``rank_col``.

    Spark also applies the limit before the shuffle, which reduces the data shuffled for skewed groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting from 1 in the given sort order.

    Rows that tie on ``order_by`` must be interchangeable.
    """
    materialized, metrics = materialize_observed(df)
    return add_row_numbers_to_stored(
        materialized, metrics["rows"], order_by, output_col
    )


def add_row_numbers_to_stored(
    df: DataFrame,
    row_count: int,
    order_by: Sequence[Column | str],
    output_col: str,
    slice_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Like ``add_row_numbers``, but for a Parquet-backed DataFrame with a known row count.

    Rows are sorted within range partitions of bounded size, and each partition's numbers are offset
    by the preceding row count. Range boundaries are sampled, so the sorted rows are materialized
    before counting to keep the numbering stable across task retries.
    """
    if row_count <= slice_rows:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(output_col, F.monotonically_increasing_id() + 1)

    # Break ties by file name and row index so that equal rows can span multiple range partitions.
    tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
        "_address"
    )
    partitioned = materialize(
        df.select("*", tiebreaker)
        .repartitionByRange(
            min(math.ceil(row_count / slice_rows), MAX_RANGES), *order_by, "_address"
        )
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = partitioned.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_slice")) - F.col("rows")
    offsets = partition_stats.select(
        "_slice", (preceding_rows - F.col("first") + 1).alias("_shift")
    )
    with_offsets = lookup(partitioned, offsets, ["_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def add_row_numbers_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Like ``add_row_numbers``, but restarts from 1 in each group. Scales to groups of any size."""
    numbered = add_row_numbers(df, [*keys, *order_by], output_col)
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    row_number = F.col(output_col) - F.col("_start") + 1
    return (
        lookup(numbered, group_starts, keys)
        .withColumn(output_col, row_number)
        .drop("_start")
    )


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, ranking by ``value_col`` descending. Ties share a rank and leave gaps, as in SQL RANK."""
    numbered = add_row_numbers(df.select(value_col), [F.desc(value_col)], rank_col)
    return lookup(
        df,
        numbered.groupBy(value_col).agg(F.min(rank_col).alias(rank_col)),
        [value_col],
    )
