"""Tests for table snapshots, running tables and scratch storage."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest

from basketworks.concurrency import run_concurrently
from basketworks.sources.files import StoragePath
from basketworks.sources.ranges import OrderRanges
from basketworks.sources.running import running_totals_table
from basketworks.sources.scratch import (
    IterationState,
    materialize,
    scratch_path,
    scratch_scope,
)
from basketworks.sources.snapshots import Snapshot
from tests.support import make_df, rows


def publish(snapshot: Snapshot, size: int) -> Snapshot:
    return snapshot.publish(
        {"numbers": snapshot.stage("numbers", snapshot.spark.range(size))}
    )


def test_snapshot_reads_are_isolated_from_newer_versions(spark, tmp_path):
    first = publish(Snapshot(spark, str(tmp_path)), 1)
    first_df = first.read("numbers")
    second = publish(first, 2)
    assert (
        first_df.count(),
        Snapshot.latest(spark, str(tmp_path)).read("numbers").count(),
    ) == (1, 2)
    assert Snapshot.at(spark, str(tmp_path), 1) == first
    assert second.unused_folders() == first.paths(first.tables["numbers"])


def test_conflicting_publish_from_same_version_is_rejected(spark, tmp_path):
    base_snapshot = Snapshot(spark, str(tmp_path))
    publish(base_snapshot, 1)
    with pytest.raises(FileExistsError):
        publish(base_snapshot, 2)
    assert Snapshot.latest(spark, str(tmp_path)).tables["numbers"].rows == 1


def test_running_table_defers_base_compaction_until_deltas_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("basketworks.sources.running.MAX_PENDING_FOLDERS", 2)
    stock = running_totals_table("stock", "item bigint, units bigint", ["item"])
    batches = [
        [(item, 1) for item in range(10)],
        [(0, -1)],
        [(1, 2)],
        [(0, 4), (2, -1), (3, 1), (11, 1)],
        [(11, -1)],
    ]
    snapshot = Snapshot(spark, str(tmp_path))
    expected = Counter()
    folder_counts = []
    for batch in batches:
        snapshot = snapshot.publish(
            {"stock": stock.stage(snapshot, make_df(spark, stock.schema, batch))}
        )
        expected += Counter(dict(batch))
        assert dict(rows(stock.read(snapshot))) == expected
        folder_counts.append(len(snapshot.tables["stock"].folders))
    assert folder_counts == [1, 2, 3, 2, 1]


def test_ranges_widen_where_order_ids_are_sparse(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    for id_expr in ("id", "xxhash64(id)"):
        orders_df = spark.range(500).selectExpr(f"{id_expr} AS order_id")
        ranges = OrderRanges.around(orders_df, snapshot, "orders", "order_id bigint")
        snapshot = snapshot.publish(
            {"orders": ranges.stage(ranges.read().union(orders_df)) + ranges.untouched}
        )
    assert (
        snapshot.read("orders").distinct().count()
        == snapshot.tables["orders"].rows
        == 1000
    )
    assert len(snapshot.tables["orders"].folders) <= 16


def test_iteration_state_keeps_only_latest_step(spark):
    state = IterationState(spark)
    first_df, _ = state.store(spark.range(3))
    first_file, *_ = first_df.inputFiles()
    second_df, metrics = state.store(first_df.filter("id > 0"))
    assert (rows(second_df), metrics["rows"]) == ([(1,), (2,)], 2)
    assert not StoragePath(spark, first_file).exists()


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    def write_scratch_file(_) -> StoragePath:
        return StoragePath(spark, materialize(spark.range(1)).inputFiles()[0])

    unscoped_file = write_scratch_file(None)
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, range(2), write_scratch_file).values()
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_file, *_ = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "table")
