"""Data quality audits for Bronze and Silver. They never modify data or block a load.

An audit publishes one table, ``report``. A count check adds one row per subject, with the count in
``finding``. A profile adds one row per result row, as JSON in ``detail``. Previous reports remain
available as earlier snapshot versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.model import LAYERS
from basketworks.operators import checks, profiles
from basketworks.operators.constraints import count_column_violations
from basketworks.operators.joins import union_with_label
from basketworks.plans.warehouse import Warehouse
from basketworks.sources.scratch import materialize, scratch_scope
from basketworks.sources.snapshots import Snapshot

# Conditions that flag invalid values in raw order lines. Discounts are negative in the source data.
BRONZE_RANGE_RULES = {
    "revenue_negative": "revenue < 0",
    "revenue_zero": "revenue = 0",
    "quantity_not_positive": "quantity <= 0",
    "quantity_null": "quantity IS NULL",
    "discount_positive": "discount_amount > 0",
    "invoice_negative": "total_invoice < 0",
    "received_negative": "amount_received < 0",
}
# The rules that can still be violated after cleaning.
SILVER_RANGE_RULES = {
    name: BRONZE_RANGE_RULES[name]
    for name in ("revenue_negative", "quantity_not_positive", "invoice_negative")
}

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _build_count_aggs(conditions: Mapping[str, Column | str]) -> dict[str, Column]:
    return {
        name: F.count_if(F.expr(rule) if isinstance(rule, str) else rule)
        for name, rule in conditions.items()
    }


def _run_aggregate_checks(
    rows: DataFrame,
    counts: Mapping[str, Mapping[str, Column]],
    **profile_aggs: Sequence[Column],
) -> DataFrame:
    """Compute per-subject counts and profiles in a single aggregation of one table, and return report rows."""

    def build_entry(
        check: str, subject: str | None, finding: Column, detail: Column
    ) -> Column:
        return F.struct(F.lit(check), F.lit(subject), finding, detail).cast(
            "struct<check_name: string, subject: string, finding: bigint, detail: string>"
        )

    entries = [
        build_entry(check, *metric, F.lit(None))
        for check in counts
        for metric in counts[check].items()
    ]
    entries += [
        build_entry(
            check,
            None,
            F.lit(None),
            F.to_json(F.struct(*profile_aggs[check]), _JSON_OPTIONS),
        )
        for check in profile_aggs
    ]
    return rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _publish_report(
    tables: Mapping[str, DataFrame],
    check_dfs: Sequence[DataFrame],
    profile_dfs: Mapping[str, DataFrame],
    folder: str,
) -> DataFrame:
    """Add the checks common to both layers, and publish all results as one report."""
    common_checks = {
        "orphans": checks.orphan_counts(
            {name: tables[name] for name in ("gifts", "shipping")},
            tables["transactions"],
        ),
        "range": checks.count_where(
            tables["shipping"], {"fee_negative": F.col("shipping_fee") < 0}
        ),
    }
    detail_json = F.to_json(F.struct("*"), _JSON_OPTIONS).alias("detail")
    extra_df = union_with_label(
        {
            **common_checks,
            **{name: df.select(detail_json) for name, df in profile_dfs.items()},
        },
        "check_name",
    )
    previous = Snapshot.latest(extra_df.sparkSession, folder)
    report = previous.stage(
        "report", reduce(DataFrame.unionByName, check_dfs, extra_df)
    )
    return previous.publish({"report": report}).read("report")


def audit_bronze(bronze: Mapping[str, DataFrame], report_folder: str) -> DataFrame:
    """Run every check on the three raw tables, and publish and return the report."""
    lines = bronze["transactions"]
    profile_aggs = {
        "date_profile": profiles.date_profile_aggs(),
        "invoice_formula": profiles.invoice_check_aggs(),
    }
    counts = {
        "rows": {"transactions": F.count("*")},
        "range": _build_count_aggs(BRONZE_RANGE_RULES),
    }
    check_dfs = [
        _run_aggregate_checks(lines, counts, **profile_aggs),
        _run_aggregate_checks(
            checks.find_duplicate_line_groups(lines),
            {"duplicates": checks.duplicate_metrics()},
        ),
        *(
            _run_aggregate_checks(bronze[name], {"rows": {name: F.count("*")}})
            for name in ("gifts", "shipping")
        ),
    ]
    with scratch_scope(lines.sparkSession):
        profile_dfs = {
            "column_profile": profiles.column_profile(lines),
            "value_distributions": profiles.compute_value_distributions(
                {"bronze": lines}
            ),
            "manufacturer_placeholders": profiles.manufacturer_placeholders(lines),
        }
        return _publish_report(bronze, check_dfs, profile_dfs, report_folder)


def audit_silver(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], report_folder: str
) -> DataFrame:
    """Run every check on the three stored, cleaned tables, and publish and return the report."""
    lines = silver["transactions"]
    counts = {
        "missing": _build_count_aggs(checks.is_missing(lines, checks.CRITICAL_COLUMNS)),
        "derived": _build_count_aggs(checks.date_part_mismatches()),
        "range": _build_count_aggs(SILVER_RANGE_RULES),
    }
    duplicate_groups = checks.find_duplicate_line_groups(
        lines, *profiles.conflict_flag_aggs()
    )
    conflict_aggs = profiles.conflict_summary_aggs()
    check_dfs = [
        _run_aggregate_checks(lines, counts, date_profile=profiles.date_profile_aggs()),
        _run_aggregate_checks(
            duplicate_groups,
            {"duplicates": checks.duplicate_metrics()},
            duplicate_conflicts=conflict_aggs,
        ),
        checks.reconcile_layers(bronze, silver).selectExpr(
            "'filtered' AS check_name",
            "table_name AS subject",
            "rows_filtered_out AS finding",
            "NULL AS detail",
        ),
    ]
    with scratch_scope(lines.sparkSession):
        matches = materialize(profiles.match_gifts_to_products(silver["gifts"], lines))
        profile_dfs = {
            "value_distributions": profiles.compute_value_distributions(
                {"silver": lines}
            ),
            "quantity_violation_breakdown": profiles.count_invalid_quantities_by_status(
                lines
            ),
            "gift_name_matches": matches,
            "gift_match_summary": profiles.gift_match_summary(matches),
        }
        return _publish_report(silver, check_dfs, profile_dfs, report_folder)


def audit_staging_constraints(warehouse: Warehouse) -> DataFrame:
    """Count not-null and length constraint violations per column in the stored Bronze and Silver tables."""

    def audit_layer(layer: str) -> DataFrame:
        tables = warehouse.tables(layer)
        return union_with_label(
            {
                name: count_column_violations(LAYERS[layer][name], tables[name])
                for name in tables
            },
            "table_name",
        )

    return union_with_label(
        {layer: audit_layer(layer) for layer in ("bronze", "silver")}, "layer"
    )


def get_finding_counts(report: DataFrame) -> DataFrame:
    """Return (check_name, subject, finding) for the count checks in a report."""
    return report.filter("finding IS NOT NULL").drop("detail")
