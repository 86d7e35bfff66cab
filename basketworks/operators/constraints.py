"""Validate stored tables against the model's declared constraints, which file storage doesn't enforce."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.model import Table
from basketworks.operators.joins import lookup, with_join_hint, union_with_label

RULES = ("not_null", "length", "primary_key", "unique_key", "foreign_key")


def _any_of_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _duplicate_count_sql(key_cols: Sequence[str]) -> str:
    return (
        f"count(*) - count(DISTINCT struct({', '.join(key_cols)}))"
        if key_cols
        else "0L"
    )


def violations(
    table: Table,
    read_table: Callable[[str], DataFrame],
    rules: Sequence[str] = RULES,
    unique_parents: bool = False,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return a single row with the number of rows that violate each rule.

    Callers that validate parent key uniqueness can set ``unique_parents`` to skip one shuffle per parent.
    ``sizes`` holds the parent tables' row counts, used to avoid broadcasting large ones.
    """
    null_sql = _any_of_sql(
        f"{field.name} IS NULL" for field in table.fields if field.required
    )
    length_sql = _any_of_sql(
        f"length({field.name}) > {field.max_length}"
        for field in table.fields
        if field.max_length
    )
    # Evaluate row-level constraints during the scan so that only keys and flags go through the joins.
    key_cols = dict.fromkeys(
        (
            *table.primary_key,
            *table.natural_key,
            *(key.name for key in table.foreign_keys),
        )
    )
    df = read_table(table.name).selectExpr(
        *key_cols, f"{null_sql} AS _incomplete", f"{length_sql} AS _overlong"
    )
    for key in table.foreign_keys:
        parent_keys = read_table(key.parent).selectExpr(
            key.name, f"true AS has_{key.parent}"
        )
        parent_keys = parent_keys if unique_parents else parent_keys.distinct()
        df = lookup(
            df,
            with_join_hint(parent_keys, sizes[key.parent]) if sizes else parent_keys,
            [key.name],
            "left",
        )
    orphan_sql = _any_of_sql(
        f"{key.name} IS NOT NULL AND has_{key.parent} IS NULL"
        for key in table.foreign_keys
    )
    count_exprs = {
        "not_null": "count_if(_incomplete)",
        "length": "count_if(_overlong)",
        "primary_key": _duplicate_count_sql(table.primary_key),
        "unique_key": _duplicate_count_sql(table.natural_key),
        "foreign_key": f"count_if({orphan_sql})",
    }
    return df.agg(*(F.expr(count_exprs[rule]).alias(rule) for rule in rules))


def count_column_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return (column_name, rule, checked_rows, violations) for each not-null and length rule, in one scan."""
    rules = [
        (field.name, "not_null", F.isnull(field.name))
        for field in table.fields
        if field.required
    ]
    string_fields = [field for field in table.fields if field.max_length]
    rules += [
        (field.name, "length", F.length(field.name) > field.max_length)
        for field in string_fields
    ]
    results = [
        F.struct(F.lit(name), F.lit(rule), F.count("*"), F.count_if(violated))
        for name, rule, violated in rules
    ]
    violation_counts = df.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
    return violation_counts.toDF("column_name", "rule", "checked_rows", "violations")


def audit_constraints(
    tables: Iterable[Table],
    read_table: Callable[[str], DataFrame],
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return (table_name, rule, violations) for every rule on every table, including zero counts."""
    counts = union_with_label(
        {table.name: violations(table, read_table, sizes=sizes) for table in tables},
        "table_name",
    )
    return counts.unpivot("table_name", list(RULES), "rule", "violations")
