"""Tests for the workbook reader and the preparation job. All input files, including corrupt ones, are synthetic."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from basketworks.model import EXPORT_HEADERS
from basketworks.queries import preparation, preparation_sql
from basketworks.sources.archives import unpack_files
from basketworks.sources.workbooks import read_workbooks
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    rows,
    write_tables,
)

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is sheet2.xml, so part names do not reflect sheet order."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="strings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": "not the first sheet",
        "xl/worksheets/sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sheet_row(*values) -> str:
    def make_cell(value) -> str:
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        if isinstance(value, str):
            return (
                f'<c t="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is></c>'
            )
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return f"<row>{''.join(map(make_cell, values))}</row>"


def test_cells_are_mapped_by_header_and_cast_to_column_types(spark, tmp_path):
    header = make_sheet_row(
        "Sản phẩm", "unknown", "Ngày", "Số lượng", "Đã thu", "Đơn hàng"
    )
    body = (
        make_sheet_row(" a\t", "x", 45108.99999999, 2.0, 1e-3, 2**62 + 1)
        + make_sheet_row("", "x", "soon", 1.5, "NaN", "DH-1")
        + make_sheet_row(None, None, 1e300, 2**31)
        + '<row><c r="A9" t="s"><v>1</v></c><c r="D9" t="e"><v>#N/A</v></c><c r="F9"><v>5E3</v></c></row>'
    )
    shared_strings = "<si><t>unused</t></si><si><r><t>rich </t></r><r><t>text_x000D_</t></r><rPh><t>sound</t></rPh></si>"
    (tmp_path / "orders.xlsx").write_bytes(make_workbook(header + body, shared_strings))
    actual_df = read_workbooks(spark, str(tmp_path)).rows
    assert rows(
        actual_df,
        "product_name",
        "order_time",
        "quantity",
        "amount_received",
        "order_id",
        "branch",
    ) == [
        (None,) * 6,
        (None,) * 6,
        (" a\t", datetime(2023, 7, 2), 2, 0.001, 2**62 + 1, None),
        ("rich text\r", None, None, None, 5000, None),
    ]


def test_reads_only_valid_top_level_workbooks(spark, tmp_path):
    valid_workbook = make_workbook(make_sheet_row("SKU") + make_sheet_row("s"))
    files = {
        "đơn [1] + 50%.xlsx": valid_workbook,
        "header only.xlsx": make_workbook(make_sheet_row("SKU")),
        "blank.xlsx": make_workbook(""),
        "UPPER.XLSX": valid_workbook,
        "old.xlsx.bak": valid_workbook,
        "year=2023/nested.xlsx": valid_workbook,
        "cut off.xlsx": valid_workbook[:-40],
        "broken midway.xlsx": make_workbook(
            make_sheet_row("SKU") + make_sheet_row("s") + "<row>"
        ),
    }
    data_dir = write_tables(tmp_path, {"export_workbooks": files.items()})
    assert rows(
        preparation.read_export_workbooks(spark, data_dir), "file_path", "sku"
    ) == [("đơn [1] + 50%.xlsx", "s")]
    unreadable_df = preparation.unreadable_workbooks(spark, data_dir)
    assert rows(unreadable_df, "file_path") == [
        ("broken midway.xlsx",),
        ("cut off.xlsx",),
    ]


def test_unpack_files_rejects_path_traversal(spark):
    files_df = make_df(spark, "path string, text string", [("../escaped.csv", "x")])
    with pytest.raises(Exception, match="leads out of the folder"):
        unpack_files(files_df, F.col("path"), F.col("text"))


def test_export_round_trips_through_workbooks_and_produces_same_feeds(spark, tmp_path):
    tables = generate_edge_case_tables()
    export_rows = [
        {name: value for name, value in row.items() if value != ""}
        for row in tables["order_export"]
    ]
    workbooks = []
    for index, headers in enumerate([list(EXPORT_HEADERS), sorted(EXPORT_HEADERS)]):
        body = [
            make_sheet_row(
                *(row.get(EXPORT_HEADERS[header].name) for header in headers)
            )
            for row in export_rows[index::2]
        ]
        workbooks.append(
            (f"{index}.xlsx", make_workbook(make_sheet_row(*headers) + "".join(body)))
        )
    data_dir = write_tables(
        tmp_path, {**tables, "order_export": export_rows, "export_workbooks": workbooks}
    )

    round_trip_df = preparation.read_export_workbooks(spark, data_dir).drop("file_path")
    assert_matches_sql(round_trip_df, data_dir, "FROM order_export")
    feed_summary_sql = f"""
        SELECT feed, traffic_source, product_category, count(*) AS row_count,
               count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS amount
        FROM (SELECT 'transactions' AS feed, revenue AS amount, * FROM ({preparation_sql.PREPARE_SALE_FEED_SQL})
              UNION ALL BY NAME SELECT 'gifts' AS feed, * FROM ({preparation_sql.PREPARE_GIFT_FEED_SQL})
              UNION ALL BY NAME SELECT 'shipping' AS feed, shipping_fee AS amount, *
                                FROM ({preparation_sql.PREPARE_SHIPPING_FEED_SQL}))
        GROUP BY ALL
    """
    assert_matches_sql(
        preparation.prepare_export_feeds(spark, data_dir), data_dir, feed_summary_sql
    )


def test_feeds_are_empty_without_workbooks(spark, empty_dir):
    assert preparation.prepare_export_feeds(spark, empty_dir).isEmpty()


def test_export_profile_counts_non_null_values_per_column(spark, odd_dir):
    export_rows = generate_edge_case_tables()["order_export"]
    expected = [
        (
            field.name,
            position,
            field.type,
            sum(row.get(field.name) is not None for row in export_rows),
            len(export_rows),
        )
        for position, field in enumerate(EXPORT_HEADERS.values(), start=1)
    ]
    assert_same_rows(
        preparation.export_column_profile(spark, odd_dir).collect(), expected
    )


def test_workbooks_are_read_or_reported_regardless_of_file_name(spark, tmp_path):
    file_names = [".c.xlsx", "_b.xlsx", "orders 10:30.xlsx"]
    for name in file_names:
        (tmp_path / name).write_bytes(
            make_workbook(make_sheet_row("SKU") + make_sheet_row("s") * 5000)
        )
    (tmp_path / "nothing.xlsx").touch()
    result = read_workbooks(spark, str(tmp_path))
    assert rows(result.rows.groupBy("file_path").count()) == [
        (name, 5000) for name in file_names
    ]
    assert rows(result.unreadable, "file_path") == [("nothing.xlsx",)]
