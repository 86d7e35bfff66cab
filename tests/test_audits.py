"""Tests for audit reports and edge cases in the data quality checks."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from basketworks.operators import checks, profiles
from basketworks.operators.silver import clean_tables
from basketworks.plans.audits import audit_bronze, audit_silver
from basketworks.sources.snapshots import Snapshot
from tests.support import bronze, make_df, line, rows


def parse_report_details(report) -> dict[str, list[dict]]:
    details_by_check = {}
    for check, detail in rows(
        report.filter("detail IS NOT NULL"), "check_name", "detail"
    ):
        details_by_check.setdefault(check, []).append(json.loads(detail))
    return details_by_check


def test_stored_reports_include_all_profiles(spark, tmp_path):
    raw = bronze(
        spark,
        [line(1, "soap"), line(1, "soap"), line(2, "gel", quantity=0)],
        [(1, "soap")],
    )
    audit_bronze(raw, str(tmp_path / "bronze"))
    audit_silver(raw, clean_tables(raw), str(tmp_path / "silver"))
    bronze_details = parse_report_details(
        Snapshot.latest(spark, str(tmp_path / "bronze")).read("report")
    )
    silver_details = parse_report_details(
        Snapshot.latest(spark, str(tmp_path / "silver")).read("report")
    )

    assert {check: len(results) for check, results in bronze_details.items()} == {
        "column_profile": 20,
        "date_profile": 1,
        "invoice_formula": 1,
        "manufacturer_placeholders": 1,
        "value_distributions": 3,
    }
    assert silver_details["gift_name_matches"] == [
        {"gift_name": "soap", "status": "MATCHED"}
    ]
    assert silver_details["gift_match_summary"][0]["recommendation"] == "merge"
    assert silver_details["duplicate_conflicts"][0]["count_diff_revenue"] is None
    assert silver_details["quantity_violation_breakdown"][0]["pct"] == 100
    assert {"date_profile", "value_distributions"} < silver_details.keys()


def test_date_part_check_flags_mismatches_and_ignores_nulls(spark):
    lines = clean_tables(bronze(spark, [line(1, "a"), line(2, "a", order_date=None)]))[
        "transactions"
    ]
    corrupted = (
        lines.fillna(9, "order_year")
        .replace(1, 2, "order_month")
        .replace(1, None, "order_quarter")
    )
    mismatch_counts = dict(
        rows(checks.count_where(corrupted, checks.date_part_mismatches()))
    )
    assert mismatch_counts == {"order_year": 0, "order_month": 1, "order_quarter": 0}


def test_invoice_formula_flags_difference_of_one_and_skips_null_discount(spark):
    lines = [
        line(1, "a", total_invoice=100.5),
        line(1, "a", total_invoice=99.0),
        line(1, "a", discount_amount=None),
    ]
    assert rows(profiles.invoice_formula(bronze(spark, lines)["transactions"])) == [
        (3, 1, 1, 1.0)
    ]


@pytest.mark.parametrize(("matched", "advice"), [(4000, "merge"), (3999, "keep_apart")])
def test_gift_recommendation_uses_unrounded_match_rate(spark, matched, advice):
    matches = make_df(
        spark,
        "status string",
        [("MATCHED",)] * matched + [("NO MATCH",)] * (5000 - matched),
    )
    assert rows(
        profiles.gift_match_summary(matches), "match_pct", "recommendation"
    ) == [(Decimal("80.0"), advice)]
