"""Tests for streaming results after each micro-batch, including batch replay after a crash."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketworks.model import BRONZE
from basketworks.operators.prepare import split_feeds
from basketworks.plans.loads import load_bronze
from basketworks.plans.pair_ledger import (
    BASKETS,
    PAIR_COUNTS,
    apply_delivery,
    get_current_metrics,
)
from basketworks.plans.warehouse import Warehouse, initialize_warehouse
from basketworks.queries.context import read_rules
from basketworks.sources.deliveries import find_delivery
from basketworks.sources.feeds import read_feed
from basketworks.sources.inputs import INPUT_SCHEMAS, read_input
from basketworks.sources.ranges import RANGE_BITS
from basketworks.sources.snapshots import Snapshot
from basketworks.streaming import lines, orphans
from basketworks.streaming.deliveries import refresh_on_arrival
from basketworks.streaming.feeds import route_export
from basketworks.streaming.runner import read_landing, await_queries
from tests.support import CANCELLED, arrow_table, make_df, line, rows, make_sales


class LandingFolder:
    """A landing directory for test input files and the stream that reads it."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_landing(spark, str(folder), schema)

    def drop(self, *records) -> None:
        pq.write_table(
            arrow_table(self.schema, records),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def uncommit_last_batch(checkpoint_dir: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash just after the sink write."""
    last_batch_id = max(
        int(commit.name)
        for commit in (checkpoint_dir / "commits").iterdir()
        if commit.name.isdigit()
    )
    for commit in (checkpoint_dir / "commits").iterdir():
        if commit.name.strip(".").split(".")[0] == str(last_batch_id):
            commit.unlink()


@pytest.mark.parametrize(
    ("job", "table", "columns", "after_first", "after_second"),
    [
        (
            lines.upsert_silver,
            lines.SILVER_LINES,
            ["product_name", "revenue"],
            [("a", 100), ("b", 100)],
            [("a", 100), ("b", 300), ("c", 100)],
        ),
        (
            lines.total_daily_revenue,
            lines.DAILY_REVENUE,
            ["line_count", "revenue"],
            [(2, 200)],
            [(4, 600)],
        ),
        (
            lines.count_pairs,
            PAIR_COUNTS,
            [],
            [("a", "b", 1)],
            [("a", "b", 1), ("a", "c", 1), ("b", "c", 1)],
        ),
    ],
    ids=["silver", "revenue", "pairs"],
)
def test_table_is_up_to_date_after_each_batch(
    spark, tmp_path, job, table, columns, after_first, after_second
):
    landing = LandingFolder(spark, tmp_path / "landing", BRONZE["transactions"].schema)
    output_dir = tmp_path / "tables"

    def run_stream() -> list[tuple]:
        job(landing.stream, str(output_dir)).awaitTermination()
        return rows(table.read(Snapshot.latest(spark, str(output_dir))), *columns)

    landing.drop(line(1, "a"), line(1, "b"), line(None, "z"))
    assert run_stream() == after_first
    uncommit_last_batch(output_dir / "_progress")
    assert run_stream() == after_first
    landing.drop(line(1, " a"), line(1, "b", revenue=300), line(1, "c"))
    landing.drop(line(1, "a", revenue=5, order_status=CANCELLED))
    assert run_stream() == after_second
    assert Snapshot.latest(spark, str(output_dir)).version == 2


def test_sale_line_permanently_resolves_orphan_order(spark, tmp_path):
    landings = {
        feed: LandingFolder(spark, tmp_path / feed, "order_id bigint, load_date date")
        for feed in BRONZE
    }
    early = date(2024, 1, 1)
    late = date(2024, 2, 1)
    output_dir = str(tmp_path / "tables")

    def run_stream() -> list[tuple]:
        orphans.track_orphan_orders(
            {feed: landing.stream for feed, landing in landings.items()}, output_dir
        ).awaitTermination()
        return rows(orphans.open_orders(Snapshot.latest(spark, output_dir)))

    landings["gifts"].drop((1, late), (1, late), (2, late))
    landings["transactions"].drop((3, early), (None, early))
    assert run_stream() == [(1, 2, 0, late), (2, 1, 0, late)]
    uncommit_last_batch(tmp_path / "tables" / "_progress")
    landings["transactions"].drop((2, late))
    landings["shipping"].drop((1, early), (3, late))
    assert run_stream() == [(1, 2, 1, early)]


def test_routed_rows_reach_bronze_exactly_once_despite_batch_replay(
    spark, tmp_path, odd_dir
):
    landing = LandingFolder(spark, tmp_path / "landing", INPUT_SCHEMAS["order_export"])
    feeds_dir = tmp_path / "feeds"
    rules = read_rules(spark, odd_dir)
    taxonomy = read_input(spark, odd_dir, "product_taxonomy")
    for _ in range(2):
        landing.drop(
            line(1, "soap"), line(1, "soap"), line(1, "[gift] mini"), line(1, "--")
        )
        await_queries(route_export(landing.stream, rules, taxonomy, str(feeds_dir)))
        uncommit_last_batch(feeds_dir / "_progress" / "transactions")
    report = load_bronze(
        initialize_warehouse(spark, str(tmp_path / "warehouse")),
        find_delivery(spark, str(feeds_dir)),
    )
    assert report.rows == {"transactions": 4, "gifts": 2, "shipping": 2}


def test_csv_files_load_when_marked_ready_and_reload_when_corrected(
    spark, tmp_path, caplog
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"

    def write_delivery(day: int, order_date: str, marker: str | None) -> None:
        partition_dir = landing_dir / "transactions" / f"load_date=2024-01-0{day}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "orders.csv").write_text(
            f"header\n,,,{order_date},,,,,{day}{',' * 11}\n"
        )
        if marker:
            (partition_dir / marker).touch()

    def run_stream() -> list[tuple]:
        refresh_on_arrival(
            spark, str(landing_dir), str(warehouse_dir)
        ).awaitTermination()
        runs = rows(
            Warehouse(spark, str(warehouse_dir)).runs(),
            "started_at",
            "load_date",
            "status",
        )
        return [(load_date.day, status) for _, load_date, status in runs]

    write_delivery(1, "", None)
    assert run_stream() == []
    assert "2024-01-01 is waiting" in caplog.text
    (landing_dir / "transactions" / "load_date=2024-01-01" / "first.ready").touch()
    assert run_stream() == [(1, "rolled_back")]
    uncommit_last_batch(warehouse_dir / "_progress")
    assert run_stream() == [(1, "rolled_back")]
    write_delivery(1, "2023-12-31", "second.ready")
    write_delivery(2, "2024-01-01", None)
    assert run_stream() == [(1, "rolled_back"), (1, "committed")]
    assert rows(Warehouse(spark, str(warehouse_dir)).sales().orders(), "order_id") == [
        (1,)
    ]


def test_streaming_traffic_attribution_matches_batch_with_thousands_of_keywords(
    spark, tmp_path, odd_dir
):
    keywords = [(i, f"site{i}.", ["even", "odd"][i % 2]) for i in range(2000)]
    rules = replace(
        read_rules(spark, odd_dir),
        channel_keywords=make_df(spark, INPUT_SCHEMAS["channel_keywords"], keywords),
        channel_groups=make_df(
            spark, INPUT_SCHEMAS["channel_groups"], [("even", "Even"), ("odd", "Odd")]
        ),
    )
    hosts = ["site1999.example", "site1999.site8.example", "elsewhere.example"]
    export = [
        line(n, "soap", traffic_source=None, referral=f"https://{host}/")
        for n, host in enumerate(hosts)
    ]
    taxonomy = read_input(spark, odd_dir, "product_taxonomy")
    landing = LandingFolder(spark, tmp_path / "landing", INPUT_SCHEMAS["order_export"])
    landing.drop(*export)
    await_queries(
        route_export(landing.stream, rules, taxonomy, str(tmp_path / "feeds"))
    )

    streamed_df = read_feed(
        spark, str(tmp_path / "feeds" / "transactions"), BRONZE["transactions"]
    )
    assert rows(streamed_df) == rows(
        split_feeds(make_df(spark, landing.schema, export), rules, taxonomy)[
            "transactions"
        ]
    )
    assert rows(streamed_df, "order_id", "traffic_source") == [
        (0, "Odd"),
        (1, "Even"),
        (2, "Affiliate"),
    ]


def test_late_order_reads_and_rewrites_only_its_ledger_range(spark, tmp_path):
    order_ids = [i << RANGE_BITS for i in range(3)]
    initial_sales = make_sales(
        spark, [line(order_id, item) for order_id in order_ids for item in "ab"]
    )
    ledger = apply_delivery(Snapshot(spark, str(tmp_path)), initial_sales)
    oldest, middle, newest = ledger.tables[BASKETS].folders
    for folder in (oldest, newest):
        for file in (tmp_path / folder).glob("*.parquet"):
            file.write_text("made unreadable for this test")

    ledger = apply_delivery(
        ledger, make_sales(spark, [line(order_ids[1], "a"), line(order_ids[1], "c")])
    )
    assert rows(PAIR_COUNTS.read(ledger)) == [("a", "b", 2), ("a", "c", 1)]
    assert {oldest, middle, newest} - ledger.tables[BASKETS].folders.keys() == {middle}


def test_ledger_retracts_pairs_of_corrected_and_cancelled_orders(spark, tmp_path):
    initial_sales = make_sales(
        spark,
        [
            line(i, item)
            for i, items in enumerate(["abc", "ab", "ab"])
            for item in items
        ],
    )
    updated_sales = make_sales(
        spark, [line(0, "a"), line(0, "d"), line(1, "a", order_status=CANCELLED)]
    )
    ledger = apply_delivery(Snapshot(spark, str(tmp_path)), initial_sales)
    for _ in range(2):
        ledger = apply_delivery(ledger, updated_sales)
        counts_and_support = [row[:6] for row in rows(get_current_metrics(ledger))]
        assert counts_and_support == [
            ("a", "b", 1, 2, 1, 0.5),
            ("a", "d", 1, 2, 1, 0.5),
        ]
