"""Tests for warehouse loads, using deliveries small enough to verify by hand."""

from __future__ import annotations

import gc
import shutil
import weakref
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketworks.model import DIMENSIONS, GOLD
from basketworks.operators import reports
from basketworks.operators.constraints import violations
from basketworks.operators.merge import to_dimension_rows, merge_dimension
from basketworks.operators.sales import ORDER_DETAILS, DerivedSales
from basketworks.plans.gold_load import ConstraintError, GoldLoad
from basketworks.plans.loads import begin_gold_load, load_silver
from basketworks.plans.refresh import daily_refresh, refresh, resume, run_step
from basketworks.plans.warehouse import (
    MissingTablesError,
    Warehouse,
    migrate,
    initialize_warehouse,
)
from basketworks.queries.context import read_bronze
from basketworks.queries.loads import gold_integrity
from basketworks.sources.deliveries import Delivery, write_feeds
from basketworks.sources.ranges import RANGE_BITS
from tests.support import CANCELLED, assert_same_rows, bronze, make_df, line, rows


def january(day: int) -> date:
    return date(2021, 1, day)


FIRST_DELIVERY = [
    line(1, "alpha face cream day", product_version="50ml", discount_amount=-10.0),
    line(1, " alpha face cream day", product_version="30ml", revenue=60),
    line(1, "beta lip tint red", revenue=50, discount_amount=None),
    line(
        2,
        "alpha face cream night",
        order_date=january(3),
        product_version="50ml",
        revenue=120,
    ),
    line(
        2,
        "alpha face cream day",
        order_date=january(3),
        product_version="50ml",
        branch="East - Shop",
    ),
    line(2, "beta lip tint red", order_date=january(3), revenue=50),
    line(
        2,
        "gamma soap",
        order_date=january(3),
        manufacturer="M2",
        revenue=20,
        quantity=2,
    ),
    line(3, "alpha face cream day", order_date=january(3), product_version="50ml"),
    line(3, "delta bag", order_date=january(3), manufacturer="--", revenue=30),
    line(
        4,
        "beta lip tint red",
        order_date=january(4),
        order_status=CANCELLED,
        revenue=50,
        quantity=0,
    ),
    line(
        4,
        "gamma soap",
        order_date=january(4),
        order_status=CANCELLED,
        manufacturer="M2",
        revenue=20,
        quantity=0,
    ),
    line(5, "gamma soap", order_date=january(5), manufacturer="M2", revenue=10),
    line(None, "gamma soap", order_date=january(5), manufacturer="M2", revenue=10),
]
SECOND_DELIVERY = [
    line(5, "gamma soap", order_date=january(9), order_status=CANCELLED),
    line(6, "aloe gel", order_date=january(10), customer_email="aa@shop.example"),
]
INVALID_DELIVERY = [line(7, "aloe gel", order_date=None), line(8, None)]


def load(warehouse: Warehouse, lines, gifts=(), strict=True):
    warehouse.replace("bronze", bronze(warehouse.spark, lines, gifts))
    return resume(warehouse, strict)


def collect_gold_tables(warehouse: Warehouse) -> dict[str, list]:
    return {name: rows(df) for name, df in warehouse.tables("gold").items()}


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory) -> str:
    loaded_warehouse = initialize_warehouse(
        spark, str(tmp_path_factory.mktemp("first-load"))
    )
    load(
        loaded_warehouse,
        FIRST_DELIVERY,
        [(1, "mini"), (1, " mini"), (1, " "), (99, "orphan")],
    )
    return loaded_warehouse.location


@pytest.fixture
def warehouse(spark, first_load, tmp_path) -> Warehouse:
    """Return a per-test copy of a warehouse loaded with the first delivery."""
    return Warehouse(spark, shutil.copytree(first_load, str(tmp_path / "warehouse")))


def test_initial_load_populates_silver_gold_and_basket_pairs_view(spark, warehouse):
    assert warehouse.rows("silver") == {"transactions": 11, "gifts": 3, "shipping": 0}
    assert list(warehouse.rows("gold").values()) == [
        2,
        2,
        2,
        1,
        2,
        1,
        5,
        4,
        5,
        2,
        10,
        2,
    ]

    initialize_warehouse(spark, warehouse.location).expose_views()
    assert (
        spark.sql("SELECT sum(amount_received) FROM silver_transactions").first()[0]
        == 570
    )
    assert (
        spark.sql("SELECT sum(amount_received) FROM gold_fact_order_line").first()[0]
        == 540
    )
    assert rows(spark.sql("SELECT DISTINCT district_id FROM gold_dim_order")) == [(1,)]
    expected_pairs = [
        ("alpha face cream", "beta lip tint", "2 3 2 0.5 0.666667 1 1.333333 1.333333"),
        ("alpha face cream", "gamma soap", "1 3 2 0.25 0.333333 0.5 0.666667 0.666667"),
        ("beta lip tint", "gamma soap", "1 2 2 0.25 0.5 0.5 1 1"),
    ]
    assert rows(spark.table("basket_pairs")) == [
        (a, b, *map(Decimal, metrics.split())) for a, b, metrics in expected_pairs
    ]


def test_unpublished_load_is_invisible_resumable_and_idempotent(spark, warehouse):
    before = collect_gold_tables(warehouse)
    warehouse.replace("bronze", bronze(spark, SECOND_DELIVERY))
    load_silver(warehouse)
    begin_gold_load(warehouse, warehouse.layer("silver")).stage(DIMENSIONS)
    assert collect_gold_tables(warehouse) == before

    assert [
        step.layer for step in resume(Warehouse(spark, warehouse.location)).steps
    ] == ["gold"]
    assert resume(warehouse) is None
    gold = warehouse.tables("gold")
    assert [customer[:2] for customer in rows(gold["dim_customer"])] == [
        (1, "an@shop.example"),
        (2, "aa@shop.example"),
    ]
    products = rows(
        gold["dim_product"], "product_id", "product_name", "manufacturer_id"
    )
    assert products[3:] == [(4, "gamma soap", 1), (5, "aloe gel", 1)]
    assert rows(
        gold["dim_order"].filter("update_count = 1"), "order_id", "order_status"
    ) == [(5, CANCELLED)]
    assert rows(gold["dim_date"], "day") == [(1,), (2,), (3,), (4,), (5,), (9,), (10,)]
    assert rows(gold["fact_order_line"], "order_id", "product_id") == [(5, 4), (6, 5)]

    after = collect_gold_tables(warehouse)
    load(warehouse, SECOND_DELIVERY)
    assert collect_gold_tables(warehouse) == after


def test_invalid_rows_roll_back_strict_load_and_are_quarantined_otherwise(warehouse):
    before = warehouse.layer("gold")
    assert load(warehouse, INVALID_DELIVERY).status == "rolled_back"
    assert warehouse.layer("gold") == before

    run = resume(warehouse, strict=False)
    assert run.steps[-1].set_aside == {"dim_product": 1, "dim_order": 1}
    assert rows(warehouse.quarantine("gold", "dim_order"), "order_id") == [(7,)]
    statuses = [status for _, status in rows(warehouse.runs(), "started_at", "status")]
    assert statuses == ["committed", "rolled_back", "committed"]


def test_duplicate_dimension_keys_block_publish(warehouse):
    customers_df = warehouse.tables("gold")["dim_customer"]
    warehouse.replace("gold", {"dim_customer": customers_df.union(customers_df)})
    gold_load = begin_gold_load(warehouse, warehouse.layer("silver"))
    with pytest.raises(ConstraintError, match="dim_customer would break primary_key"):
        gold_load.stage(["dim_customer"])
    with pytest.raises(ConstraintError):
        gold_load.publish()


def test_load_compacts_small_dimension_files(warehouse):
    warehouse.replace(
        "gold",
        {
            "dim_date": warehouse.tables("gold")["dim_date"].repartitionByRange(
                5, "date_id"
            )
        },
    )
    gold_load = begin_gold_load(warehouse, warehouse.layer("silver"))
    gold_load.stage(["dim_date"])
    dim_date_df = gold_load.publish().read("dim_date")
    assert (dim_date_df.count(), len(dim_date_df.inputFiles())) == (5, 1)


def test_incremental_load_rewrites_only_affected_order_partitions(warehouse):
    range1_id = 1 << RANGE_BITS
    range2_id = 2 << RANGE_BITS
    load(warehouse, [line(range1_id, "gamma soap"), line(range2_id, "gamma soap")])
    files_before = set(warehouse.tables("gold")["dim_order"].inputFiles())
    load(
        warehouse,
        [
            line(range1_id, "gamma soap", order_status=CANCELLED),
            line(range1_id + 1, "gamma soap"),
        ],
        [(1, "mini")],
    )

    gold = warehouse.tables("gold")
    assert [
        file.split("/")[-2]
        for file in files_before & set(gold["dim_order"].inputFiles())
    ] == [f"range_{RANGE_BITS}=2"]
    assert rows(gold["dim_order"], "order_id", "update_count")[4:] == [
        (5, 0),
        (range1_id, 1),
        (range1_id + 1, 0),
        (range2_id, 0),
    ]
    assert rows(gold["fact_gift"], "order_id") == [(1,)]
    assert warehouse.rows("gold")["dim_order"] == 8
    unused_folders = warehouse.layer("gold").unused_folders()
    assert not any(
        folder in file
        for folder in unused_folders
        for file in gold["dim_order"].inputFiles()
    )


def test_step_updates_only_its_layer_and_view_tracks_gold(spark, warehouse):
    warehouse.expose_views("gold")
    warehouse.replace(
        "bronze", bronze(spark, [line(6, "aloe gel"), line(6, "gamma soap")])
    )
    run_step(warehouse, "silver")
    assert spark.table("basket_pairs").count() == 3
    run_step(warehouse, "gold")
    assert rows(spark.table("basket_pairs"), "product_a", "product_b") == [
        ("aloe gel", "gamma soap")
    ]

    warehouse.replace("bronze", bronze(spark, INVALID_DELIVERY))
    run_step(warehouse, "silver")
    with pytest.raises(ConstraintError):
        run_step(warehouse, "gold")


def test_failed_step_is_recorded_and_aborts_refresh(spark, tmp_path):
    warehouse = initialize_warehouse(spark, str(tmp_path))
    warehouse.snapshot("silver").publish({"gifts": None})
    with pytest.raises(MissingTablesError):
        refresh(warehouse, Delivery({}, january(1)))
    assert rows(warehouse.runs(), "load_date", "status", "steps.layer") == [
        (january(1), "failed", ["bronze"])
    ]
    assert initialize_warehouse(spark, str(tmp_path)).rows("silver")["gifts"] == 0


def test_daily_refresh_processes_each_delivery_once(spark, tmp_path):
    transactions_df = bronze(spark, INVALID_DELIVERY)["transactions"].withColumn(
        "load_date", F.lit(january(2))
    )
    write_feeds(spark, {"transactions": transactions_df}, str(tmp_path / "feeds"))
    results = [
        daily_refresh(spark, str(tmp_path / "feeds"), str(tmp_path / "warehouse"))
        for _ in range(2)
    ]
    assert [[run.status for run in runs] for runs in results] == [
        ["rolled_back"],
        ["skipped"],
    ]


def test_migration_drops_only_deprecated_tables_and_columns(warehouse):
    before = collect_gold_tables(warehouse)
    gold = warehouse.layer("gold")
    legacy_tables = {
        "dim_product": gold.read("dim_product").withColumn("avg_price", F.lit(1.5)),
        "order_products": reports.order_products(warehouse.sales()),
    }
    gold.publish({name: gold.stage(name, df) for name, df in legacy_tables.items()})

    assert migrate(warehouse) == ["dim_product", "order_products"]
    migrated = warehouse.layer("gold")
    assert "order_products" not in migrated.tables
    assert collect_gold_tables(warehouse) == before
    assert migrate(warehouse) == []
    assert warehouse.layer("gold") == migrated


def test_upsert_treats_null_and_empty_string_as_equal_but_can_write_null(spark):
    customer_dim = DIMENSIONS["dim_customer"]
    existing_rows = [(-4, "blank", None), (9, "cleared", "A"), (2, "absent", "B")]
    source_schema = "customer_email string, customer_name string"
    target_df = to_dimension_rows(
        customer_dim,
        make_df(spark, f"customer_id bigint, {source_schema}", existing_rows),
    )
    source_df = make_df(
        spark,
        source_schema,
        [("blank", ""), ("cleared", None), ("new z", "Z"), ("new a", None)],
    )
    assert rows(merge_dimension(customer_dim, target_df, source_df, january(2))) == [
        (-4, "blank", None, None, 0),
        (2, "absent", "B", None, 0),
        (9, "cleared", None, None, 1),
        (10, "new a", None, january(2), 0),
        (11, "new z", "Z", january(2), 0),
    ]


def test_violations_are_counted_for_each_constraint_type(spark):
    products = [
        (1, "a", "", 1, 1),
        (1, "b", "", 1, 1),
        (2, "b", "", 7, 7),
        (3, "c" * 256, "", None, 1),
        (4, None, "", 1, 7),
    ]
    tables = {
        "dim_product": make_df(
            spark,
            GOLD["dim_product"].schema,
            [(*product, None, 0) for product in products],
        ),
        "dim_category": make_df(spark, "category_id bigint", [(1,), (1,)]),
        "dim_manufacturer": make_df(spark, "manufacturer_id bigint", [(1,)]),
    }
    violation_counts = (
        violations(GOLD["dim_product"], tables.__getitem__).first().asDict()
    )
    assert violation_counts == {
        "not_null": 2,
        "length": 1,
        "primary_key": 1,
        "unique_key": 1,
        "foreign_key": 2,
    }


def test_loaded_gold_layer_has_no_constraint_violations(spark, odd_dir):
    assert rows(gold_integrity(spark, odd_dir), "violations") == [(0,)] * 60


def test_stored_and_derived_sales_match(spark, odd_dir, tmp_path):
    warehouse = initialize_warehouse(spark, str(tmp_path))
    warehouse.replace("bronze", read_bronze(spark, odd_dir))
    resume(warehouse, strict=False)
    silver = warehouse.tables("silver")
    stored_sales = warehouse.sales()
    derived_sales = DerivedSales(silver["transactions"], silver["gifts"])
    for analysis in (
        lambda sales: sales.active_lines(*ORDER_DETAILS),
        lambda sales: sales.basket_items("customer_email", "order_date"),
        lambda sales: reports.compute_channel_revenue(sales, silver["shipping"]),
        reports.order_gifts,
        reports.daily_revenue,
        reports.average_prices,
    ):
        expected_df = analysis(derived_sales)
        assert_same_rows(
            analysis(stored_sales).select(*expected_df.columns).collect(),
            expected_df.collect(),
        )


def test_rolled_back_load_is_released_without_cyclic_gc(
    spark, tmp_path, monkeypatch, request
):
    load_refs, original_stage = [], GoldLoad.stage
    monkeypatch.setattr(
        GoldLoad,
        "stage",
        lambda self: load_refs.append(weakref.ref(self)) or original_stage(self),
    )
    gc.disable()
    request.addfinalizer(gc.enable)
    assert (
        load(initialize_warehouse(spark, str(tmp_path)), INVALID_DELIVERY).status
        == "rolled_back"
    )
    assert [ref() for ref in load_refs] == [None]
