"""Assertions on a job's physical plans. Thresholds are lowered so that a small synthetic dataset exceeds them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_matches_sql, line, write_tables

Query = Callable[[SparkSession, str], DataFrame]


def write_shop_tables(folder: Path) -> str:
    """Write two deliveries of twelve orders each, with some lines resent unchanged and some with higher revenue."""
    days = (date(2021, 2, 1), date(2021, 3, 1))
    baskets = [("soap", "balm"), ("gel", "oil"), ("mask", "soap", "wax")]
    lines = [
        line(
            order_id,
            name,
            customer_email=f"{order_id % 8}@shop.example",
            load_date=days[order_id // 12],
        )
        for order_id in range(24)
        for name in baskets[order_id % 3]
    ]
    resent_lines = lines[::7] + [
        {**original, "revenue": 200} for original in lines[::5]
    ]
    gifts = [(order_id, "bag", days[order_id // 12]) for order_id in range(0, 24, 2)]
    return write_tables(
        folder, {"bronze_transactions": lines + resent_lines, "bronze_gifts": gifts}
    )


@contextmanager
def recorded_plans() -> Iterator[StringIO]:
    """Capture the plan of every DataFrame written or collected in the block. The buffer is filled on exit."""
    executed_dfs = []
    plans = StringIO()
    write = DataFrame.write
    collect = DataFrame.collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: executed_dfs.append(df) or write.fget(df)),
        )
        patch.setattr(
            DataFrame, "collect", lambda df: executed_dfs.append(df) or collect(df)
        )
        yield plans
    with redirect_stdout(plans):
        for df in executed_dfs:
            df.explain()


def assert_no_large_broadcast(
    spark: SparkSession, folder: Path, query: Query, reference_sql: str
) -> None:
    """Assert that the query matches the reference SQL and does not broadcast orders, customers or products."""
    data_dir = write_shop_tables(folder)
    with pytest.MonkeyPatch.context() as patch, recorded_plans() as plans:
        patch.setattr(
            "basketworks.operators.joins.MAX_BROADCAST_ROWS", 3, raising=False
        )
        assert_matches_sql(query(spark.newSession(), data_dir), data_dir, reference_sql)
    assert not re.findall(
        r"BroadcastHashJoin \[[^]]*?(order_id|customer_\w+|product_(?:id|name))",
        plans.getvalue(),
    )


def _find_full_scan_sorts(plans: str) -> list[str]:
    """Return the Sort nodes that consume a file scan with no shuffle or duplicate-key prefilter in between."""
    sorts, ancestors = [], {}
    for indent, node in re.findall(r"(?m)^([ :+-]*)(?:\*\(\d+\) )?(.*)", plans):
        ancestors = {
            depth: parent for depth, parent in ancestors.items() if depth < len(indent)
        }
        if re.match(r"Sort \[|\w*Exchange|Coalesce|Subquery|Filter .*xxhash64", node):
            ancestors[len(indent)] = node
        elif (
            node.startswith("FileScan")
            and ancestors
            and ancestors[max(ancestors)].startswith("Sort")
        ):
            sorts.append(ancestors[max(ancestors)])
    return sorts


@contextmanager
def no_scan_sorted() -> Iterator[StringIO]:
    """Capture plans with ``recorded_plans`` and assert that no task sorts its entire scan input."""
    with pytest.MonkeyPatch.context() as patch, recorded_plans() as plans:
        patch.setattr("basketworks.operators.repeats.MIN_SIFTED_ROWS", 0)
        yield plans
    assert not _find_full_scan_sorts(plans.getvalue())


def assert_no_full_scan_sort(
    spark: SparkSession, folder: Path, query: Query, reference_sql: str
) -> None:
    """Assert that the query matches the reference SQL and no task sorts its entire scan input."""
    data_dir = write_shop_tables(folder)
    with no_scan_sorted():
        assert_matches_sql(query(spark.newSession(), data_dir), data_dir, reference_sql)


def assert_no_partition_write_sort(
    spark: SparkSession, folder: Path, query: Query, reference_sql: str
) -> None:
    """Assert correct results and no full-scan sort, even for partitioned writes with Spark's default writer limit."""
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    session.conf.unset(config_key)
    data_dir = write_shop_tables(folder)
    partition_by = DataFrameWriter.partitionBy

    def record_writer_limit(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        writer_limits.append(int(session.conf.get(config_key)))
        return partition_by(writer, *columns)

    with pytest.MonkeyPatch.context() as patch, no_scan_sorted():
        patch.setattr(DataFrameWriter, "partitionBy", record_writer_limit)
        assert_matches_sql(query(session, data_dir), data_dir, reference_sql)
    assert writer_limits[0] > 3
    assert session.conf.get(config_key, None) is None
