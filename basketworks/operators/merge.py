"""Upserts of incoming records into dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.text import null_to_empty
from basketworks.model import Dimension
from basketworks.operators.ranking import add_row_numbers_to_stored
from basketworks.sources.scratch import materialize_observed


def to_dimension_rows(
    dimension: Dimension, df: DataFrame, load_date: date | None = None
) -> DataFrame:
    """Project rows that already have ids onto the dimension schema and initialize the audit columns."""
    return df.select(
        *dimension.columns,
        F.lit(load_date).cast("date").alias("first_load"),
        F.lit(0).cast("bigint").alias("update_count"),
    )


def _comparable(dimension: Dimension) -> Column:
    """Build a struct of the SCD Type 1 attributes for change detection, treating null strings as empty."""
    return F.struct(
        *(
            (
                null_to_empty(field.name)
                if field.type == "string"
                else F.col(field.name)
            ).alias(field.name)
            for field in dimension.fields
            if field.name in dimension.overwritten
        )
    )


def _apply_updates(
    dimension: Dimension,
    target: DataFrame,
    source: DataFrame,
    load_date: date | None,
    how: str,
) -> DataFrame:
    """Update changed rows in ``target`` from ``source``. A full join also inserts new rows."""
    updates = source.select(
        *dimension.match_key,
        F.struct(*dimension.overwritten).alias("offer"),
        _comparable(dimension).alias("comparable_offer"),
    )
    is_new = F.isnull("update_count")
    use_source = F.col("taken")
    has_changed = F.coalesce(
        F.col("comparable_offer") != _comparable(dimension), F.lit(False)
    )
    values = {
        name: F.when(use_source, F.col(f"offer.{name}")).otherwise(F.col(name))
        for name in dimension.overwritten
    }
    audit_columns = {
        "first_load": F.when(is_new, load_date).otherwise(F.col("first_load")),
        "update_count": F.when(is_new, 0).otherwise(
            F.col("update_count") + use_source.cast("int")
        ),
    }
    return (
        target.join(updates.hint("merge"), dimension.match_key, how)
        .withColumn("taken", is_new | has_changed)
        .withColumns(values | audit_columns)
        .select(*target.columns)
    )


def merge_dimension(
    dimension: Dimension,
    target: DataFrame,
    source: DataFrame,
    load_date: date | None = None,
) -> DataFrame:
    """Upsert ``source``, which must have one row per key, into the ``target`` dimension.

    Existing rows keep their ids and are never deleted. New rows get surrogate ids in key order,
    starting after the current maximum. If any SCD Type 1 attribute changed, all of them are
    overwritten, even with nulls, so the merge is idempotent. Both sides are unique per key, so the
    joins cannot be skewed. Either may be large, so neither is broadcast.

    Returns ``target`` itself when the load is detected to be a no-op.
    """
    if dimension.overwritten and not dimension.generated_id:
        return _apply_updates(dimension, target, source, load_date, "full")

    existing_rows = (
        _apply_updates(dimension, target, source, load_date, "left")
        if dimension.overwritten
        else target
    )
    new_rows = source.join(target.hint("merge"), dimension.match_key, "left_anti")
    if id_col := dimension.generated_id:
        new_rows, metrics = materialize_observed(new_rows)
        if not metrics["rows"]:
            return existing_rows
        max_id = target.agg(F.greatest(F.max(id_col), F.lit(0))).scalar()
        numbered = add_row_numbers_to_stored(
            new_rows, metrics["rows"], dimension.match_key, id_col
        )
        new_rows = numbered.withColumn(id_col, F.col(id_col) + max_id)
    return existing_rows.unionByName(to_dimension_rows(dimension, new_rows, load_date))
