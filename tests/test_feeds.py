"""Tests for CSV feeds and the Bronze load. The malformed records are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from basketworks.model import BRONZE
from basketworks.plans.gold_load import ConstraintError
from basketworks.plans.intake import ingest_deliveries
from basketworks.plans.loads import load_bronze
from basketworks.plans.warehouse import (
    MissingTablesError,
    Warehouse,
    initialize_warehouse,
)
from basketworks.queries import loads, loads_sql
from basketworks.sources.deliveries import (
    find_dated_deliveries,
    find_delivery,
    write_feeds,
)
from basketworks.sources.feeds import read_feed, screen_feed
from tests.support import (
    assert_same_rows,
    bronze,
    make_df,
    line,
    rows,
    run_sql,
    write_tables,
)

GIFTS = BRONZE["gifts"]
EDGE_CASE_TEXT = st.none() | st.text(alphabet='a ,"\\\r\n\t#é😀', max_size=6)
SALE_FIELDS = "M,An,a@shop.example,2024-02-29,Direct,B,C,P,5000000001,soap,D,V,S,Cash,10,-1.5,8.5e0,.5,1,0".split(
    ","
)


def write_delivery(spark, folder, **csv_by_feed):
    for feed, text in csv_by_feed.items():
        (folder / feed / "day 1").mkdir(parents=True)
        (folder / feed / "day 1" / "a+b %20.csv").write_bytes(text.encode())
    return find_delivery(spark, str(folder))


def make_sale_record(**overrides) -> str:
    return ",".join(
        (
            dict(zip(BRONZE["transactions"].columns, SALE_FIELDS, strict=True))
            | overrides
        ).values()
    )


def reference_parse_csv(text: str) -> list[list[str | None]]:
    """Parse correctly quoted CSV text character by character, skipping the header and blank lines."""
    records = []
    fields = []
    field = ""
    in_quotes = False
    for character in text + "\n":
        in_quotes ^= character == '"'
        if in_quotes or character not in ",\n":
            field += character
            continue
        field = field.removesuffix("\r") if character == "\n" else field
        fields.append(
            field[1:-1].replace('""', '"') if field.startswith('"') else field or None
        )
        field = ""
        if character == "\n":
            records = records + [fields] * (fields != [None])
            fields = []
    return records[1:]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.integers(-(2**63), 2**63 - 1), EDGE_CASE_TEXT),
        min_size=100,
        max_size=200,
    )
)
@example(
    [
        (None, None),
        (1, ""),
        (2, "\r"),
        (3, "a\r"),
        (4, "\r\n"),
        (5, '"'),
        (6, '""'),
        (7, "\\"),
        (8, " "),
    ]
)
def test_arbitrary_text_round_trips_through_both_readers(
    spark, tmp_path_factory, gifts
):
    written = write_feeds(
        spark,
        {"gifts": make_df(spark, GIFTS.schema, gifts)},
        str(tmp_path_factory.mktemp("feeds")),
    )
    for read in (read_feed, screen_feed):
        assert_same_rows(
            read(spark, written.folders["gifts"], GIFTS)
            .select(*GIFTS.columns)
            .collect(),
            gifts,
        )


def test_validation_is_consistent_across_large_file(spark, tmp_path):
    text = "h\n" + "".join(
        f'{n},"a,{"x" * (n % 97)}\r\n""b"\r\n' for n in range(60_000)
    )
    validated = screen_feed(
        spark, write_delivery(spark, tmp_path, gifts=text).folders["gifts"], GIFTS
    )
    is_intact = "reason IS NULL AND gift_name = concat('a,', repeat('x', order_id % 97), '\r\n\"b')"
    assert validated.filter(is_intact).count() == 60_000


@pytest.mark.parametrize("strict", [False, True])
def test_strict_and_lenient_loads_preserve_quoted_crlf(spark, tmp_path, strict):
    csv_by_feed = {
        "gifts": 'h\r\n1,"x\r\ny"\r\n',
        "transactions": "h\r\n"
        + make_sale_record(product_name='"x\r\ny"')
        + "\r\n\r\n",
    }
    warehouse = initialize_warehouse(spark, str(tmp_path / "warehouse"))
    load_bronze(
        warehouse, write_delivery(spark, tmp_path / "feeds", **csv_by_feed), strict
    )
    assert rows(warehouse.tables("bronze")["gifts"]) == [(1, "x\r\ny")]
    assert rows(
        warehouse.tables("bronze")["transactions"], "product_name", "shipping_fee"
    ) == [("x\r\ny", 0)]


def test_reads_csv_files_with_hidden_or_special_names(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv", "_late/d.csv", "at 10:30.csv", "_day=1/e.csv"]
    for order_id, name in enumerate(
        [*names, "_SUCCESS", "_temporary/0/part.csv", "sent.ready"]
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"h\n{order_id},mini\n")
    assert rows(
        screen_feed(spark, str(tmp_path), GIFTS), "order_id", "file_path"
    ) == list(enumerate(names))


@pytest.mark.parametrize("feed", ["gifts", "shipping"])
def test_very_wide_record_is_rejected_for_field_count(spark, tmp_path, feed):
    folder = write_delivery(
        spark, tmp_path, **{feed: f"h\n{',' * 21_000}\n1,2\n"}
    ).folders[feed]
    assert rows(screen_feed(spark, folder, BRONZE[feed]), "order_id", "reason") == [
        (None, "field_count"),
        (1, None),
    ]


def test_load_handles_mixed_line_endings_blank_lines_and_empty_fields(spark, tmp_path):
    text = '\ufeffany header\r\n1, a \r\n\r\n\n2,""\r\n3,"x\r\ny"\n4,"z\r"\r\n5,\r\n6\n7,a,\n8,a,,b\n9,5" wide\n10,end'
    warehouse = initialize_warehouse(spark, str(tmp_path / "warehouse"))
    report = load_bronze(
        warehouse, write_delivery(spark, tmp_path / "feeds", gifts=text)
    )

    expected = [
        (1, " a "),
        (2, ""),
        (3, "x\r\ny"),
        (4, "z\r"),
        (9, '5" wide'),
        (10, "end"),
    ]
    assert rows(warehouse.tables("bronze")["gifts"]) == expected
    assert rows(warehouse.quarantine("bronze", "gifts")) == [
        ("day 1/a+b %20.csv", "field_count", "6"),
        ("day 1/a+b %20.csv", "field_count", "7,a,"),
        ("day 1/a+b %20.csv", "field_count", "8,a,,b"),
        ("day 1/a+b %20.csv", "missing_value", "5,"),
    ]
    assert (
        report.rows["gifts"],
        report.set_aside["gifts"],
        report.rows["shipping"],
    ) == (6, 4, 0)


def test_rejection_reason_is_first_failed_check(spark, tmp_path):
    expected = {
        make_sale_record(): None,
        "," * 19: None,
        make_sale_record(
            revenue='""', quantity='"-007"', product_name="😀" * 255
        ): None,
        make_sale_record(revenue="x") + ",": "field_count",
        make_sale_record().rpartition(",")[0]: "field_count",
        **{
            make_sale_record(revenue=value): "bad_value"
            for value in ("1.0", " 1", "+1", "2147483648", "١")
        },
        **{
            make_sale_record(total_invoice=value): "bad_value"
            for value in ("NaN", "Infinity", "1e999", "1d", "0x1p3")
        },
        **{
            make_sale_record(order_date=value): "bad_value"
            for value in ("2023-02-29", "2024-2-9", "2024-02-09 ", "0000-01-01")
        },
        make_sale_record(quantity="x", branch="b" * 101): "bad_value",
        make_sale_record(branch="b" * 101): "too_long",
        make_sale_record(product_name="😀" * 256): "too_long",
    }
    folder = write_delivery(
        spark, tmp_path, transactions="\n".join(["header", *expected])
    ).folders["transactions"]
    validated = (
        screen_feed(spark, folder, BRONZE["transactions"])
        .select("record", "reason")
        .collect()
    )
    assert validated == [
        (record.replace('"-007"', "-007"), reason)
        for record, reason in expected.items()
    ]


@pytest.mark.parametrize(
    ("record", "reason"),
    [
        ("1", "field_count"),
        ("+2,a", "bad_value"),
        (",a", "missing_value"),
        ("1,", "missing_value"),
    ],
)
def test_strict_load_fails_on_invalid_record_and_preserves_bronze(
    spark, tmp_path, record, reason
):
    warehouse = initialize_warehouse(spark, str(tmp_path / "warehouse"))
    load_bronze(
        warehouse,
        write_delivery(spark, tmp_path / "good", shipping="h\r\n1,5\r\n"),
        strict=True,
    )
    with pytest.raises(ConstraintError, match=reason):
        load_bronze(
            warehouse,
            write_delivery(spark, tmp_path / "bad", gifts=f"h\n1,a\n{record}\n"),
            strict=True,
        )
    assert warehouse.rows("bronze") == {"transactions": 0, "gifts": 0, "shipping": 1}


def test_read_feed_raises_on_cast_failure(spark, tmp_path):
    with pytest.raises(Exception, match="bad_value: x,a"):
        read_feed(
            spark,
            write_delivery(spark, tmp_path, gifts="h\nx,a\n").folders["gifts"],
            GIFTS,
        ).collect()


def test_intake_loads_each_delivery_atomically(spark, tmp_path):
    valid_feeds = {
        "transactions": f"h\n{make_sale_record()}\n{make_sale_record()}",
        "gifts": "h\n1,a",
        "shipping": "",
    }
    deliveries = {
        "": valid_feeds,
        "day/1": valid_feeds,
        "day/2": {**valid_feeds, "gifts": f"h\n2,b\n3,{'c' * 256}\n,d"},
        "_day 3": {"gifts": "h\n4,e\nx,f"},
    }
    files = [
        (f"{name}/{feed}.csv".lstrip("/"), feed, text)
        for name in deliveries
        for feed, text in deliveries[name].items()
    ]
    data_dir = write_tables(
        tmp_path, {"feed_files": [*files, ("other/returns.csv", "returns", "h\n1")]}
    )
    assert rows(loads.bronze_strict_intake(spark, data_dir)) == [
        ("", "loaded", 0, 2, 1, 0),
        ("_day 3", "incomplete", 1, 0, 0, 0),
        ("day/1", "loaded", 0, 2, 1, 0),
        ("day/2", "refused", 2, 0, 0, 0),
    ]


def test_intake_reports_errors_and_preserves_bronze_when_no_delivery_is_valid(
    spark, tmp_path
):
    warehouse = initialize_warehouse(spark, str(tmp_path / "warehouse"))
    ingest_deliveries(
        warehouse,
        write_delivery(
            spark, tmp_path / "good", transactions="h", gifts="h\n1,a", shipping="h"
        ),
    )
    intake = ingest_deliveries(
        warehouse,
        write_delivery(spark, tmp_path / "bad", gifts="h\n2,b\n3,\n4,", shipping="h"),
    )
    assert rows(intake.faults) == [
        ("day 1", "gifts", "day 1/a+b %20.csv", "missing_value", 2),
        ("day 1", "transactions", None, "no_file", 0),
    ]
    assert rows(warehouse.tables("bronze")["gifts"]) == [(1, "a")]


def test_constraint_audit_counts_bronze_and_silver_violations_per_column(
    spark, tmp_path
):
    padded, too_long = " " * 255 + "a", "b" * 256
    files = [
        (
            "t.csv",
            "transactions",
            "\n".join(
                [
                    "h",
                    *[make_sale_record(branch=too_long, product_name=padded)] * 2,
                    make_sale_record(revenue="x"),
                ]
            ),
        ),
        ("g.csv", "gifts", f'h\n,{too_long}\n1,{too_long}\n2,\n3,""'),
        ("s.csv", "shipping", "h\n1,\n2,5"),
    ]
    audit = loads.staging_constraint_audit(
        spark, write_tables(tmp_path, {"feed_files": files})
    )
    assert audit.count() == 34
    assert rows(audit.filter("violations > 0")) == [
        ("bronze", "gifts", "gift_name", "length", 4, 2),
        ("bronze", "gifts", "gift_name", "not_null", 4, 1),
        ("bronze", "gifts", "order_id", "not_null", 4, 1),
        ("bronze", "shipping", "shipping_fee", "not_null", 2, 1),
        ("bronze", "transactions", "branch", "length", 2, 2),
        ("bronze", "transactions", "product_name", "length", 2, 2),
        ("silver", "gifts", "gift_name", "length", 1, 1),
        ("silver", "transactions", "branch", "length", 1, 1),
    ]


def test_missing_tables_or_feed_folder_raise_without_writing(spark, tmp_path):
    with pytest.raises(MissingTablesError):
        load_bronze(
            Warehouse(spark, str(tmp_path / "warehouse")),
            write_delivery(spark, tmp_path, gifts="h\n1,a\n"),
        )
    assert not (tmp_path / "warehouse").exists()
    with pytest.raises(FileNotFoundError):
        find_delivery(spark, str(tmp_path / "misspelt"))


def test_new_feeds_supersede_previous_version(spark, tmp_path):
    for day, name in ((date(2024, 1, 1), "old"), (date(2024, 1, 2), "new")):
        feeds = bronze(spark, [line(1, name)])
        dated_feeds = {
            feed: df.selectExpr("*", f"DATE '{day}' AS load_date")
            for feed, df in feeds.items()
        }
        write_feeds(spark, dated_feeds, str(tmp_path))
    (delivery,) = find_dated_deliveries(spark, str(tmp_path))
    assert delivery.load_date == date(2024, 1, 2)
    lines = read_feed(spark, delivery.folders["transactions"], BRONZE["transactions"])
    assert rows(lines, "product_name") == [("new",)]
    feed_versions = [
        spark.read.csv(str(feed), header=True)
        for feed in sorted(tmp_path.rglob("transactions"))
    ]
    assert [rows(feed, "product_name") for feed in feed_versions] == [
        [("old",)],
        [("new",)],
    ]


def test_discovers_unversioned_partitions_alongside_published_feeds(spark, tmp_path):
    gifts = make_df(
        spark, f"{GIFTS.schema}, load_date date", [(1, "a", date(2024, 1, 1))]
    )
    write_feeds(spark, {"gifts": gifts}, str(tmp_path))
    (tmp_path / "version-00000002-unfinished" / "gifts" / "load_date=2024-01-03").mkdir(
        parents=True
    )
    (tmp_path / "gifts" / "load_date=2024-01-02").mkdir(parents=True)
    assert [
        delivery.load_date.day
        for delivery in find_dated_deliveries(spark, str(tmp_path))
    ] == [1, 2]
    (tmp_path / "gifts" / "load_date=2024-01-01").mkdir()
    with pytest.raises(FileExistsError, match="same delivery"):
        find_dated_deliveries(spark, str(tmp_path))


def reference_validate_record(feed: str, raw_values: list[str | None]) -> str | dict:
    """Return the rejection reason for an invalid record, or the parsed values for a valid one."""
    fields = BRONZE[feed].fields
    if len(raw_values) != len(fields):
        return "field_count"
    parsers = {"int": int, "bigint": int, "double": float, "date": date.fromisoformat}
    try:
        values = [
            parsers.get(f.type, str)(text) if text else text
            for f, text in zip(fields, raw_values)
        ]
    except ValueError:
        return "bad_value"
    if any(
        f.type == "int" and not -(2**31) <= (value or 0) < 2**31
        for f, value in zip(fields, values)
    ):
        return "bad_value"
    if feed != "transactions" and None in values:
        return "missing_value"
    if any(
        f.max_length and len(text or "") > f.max_length
        for f, text in zip(fields, raw_values)
    ):
        return "too_long"
    return dict(zip(BRONZE[feed].columns, values), feed=feed)


def test_archived_file_load_matches_reference_implementation(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    _, files = run_sql(data_dir, "FROM feed_files")
    validated = [
        (path, reference_validate_record(feed, row), feed)
        for path, feed, text in files
        for row in reference_parse_csv(text)
    ]
    accepted = [values for _, values, _ in validated if isinstance(values, dict)]
    rejected = [record for record in validated if isinstance(record[1], str)]

    loaded = loads.bronze_load(spark, data_dir)
    assert_same_rows(
        loaded.collect(), [map(values.get, loaded.columns) for values in accepted]
    )
    assert rows(loads.bronze_load_rejects(spark, data_dir)) == sorted(
        {(*key, rejected.count(key)) for key in rejected}
    )
    metrics = loads.refresh_load_metrics(spark, data_dir)
    assert metrics.count() == 18
    assert metrics.filter("layer = 'bronze'").groupBy().sum().first() == (
        len(accepted),
        len(rejected),
    )

    by_table = {
        f"bronze_{feed}": [values for values in accepted if values["feed"] == feed]
        for feed in BRONZE
    }
    reference_dir = write_tables(tmp_path, by_table)
    silver_gold_sql = f"""
        SELECT 'silver', table_name, silver_rows, 0 FROM ({loads_sql.SILVER_LOAD_SQL})
        UNION ALL SELECT 'gold', * FROM ({loads_sql.GOLD_LOAD_SQL})
    """
    assert_same_rows(
        metrics.filter("layer != 'bronze'").collect(),
        run_sql(reference_dir, silver_gold_sql)[1],
    )


def test_loads_archived_files_with_special_names(spark, tmp_path):
    files = [
        ("empty.csv", "gifts", ""),
        ("mark only.csv", "gifts", "\ufeff"),
        ("unknown.csv", "returns", "h\n1,2"),
        ("_ngày 1/.a:[b]*+%20.csv", "shipping", "h\n3,4\nx,y"),
        ("../plain.csv.gz", "shipping", "h\n5,6"),
    ]
    data_dir = write_tables(tmp_path, {"feed_files": files})
    assert rows(loads.bronze_load(spark, data_dir), "order_id", "shipping_fee") == [
        (3, 4),
        (5, 6),
    ]
    assert rows(loads.bronze_load_rejects(spark, data_dir)) == [
        (files[3][0], "bad_value", "shipping", 1)
    ]


def test_empty_archive_loads_as_empty_tables(spark, empty_dir):
    assert loads.bronze_load(spark, empty_dir).isEmpty()
    assert loads.bronze_load_rejects(spark, empty_dir).isEmpty()
    assert loads.bronze_strict_intake(spark, empty_dir).isEmpty()
    assert (
        rows(
            loads.staging_constraint_audit(spark, empty_dir),
            "checked_rows",
            "violations",
        )
        == [(0, 0)] * 34
    )
