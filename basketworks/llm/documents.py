"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from basketworks.llm.texts import CHUNK_BYTES, chunks
from basketworks.tasks import (
    Columns,
    arrow_schema,
    to_record_batch,
    release_freed_memory,
    ship_library,
)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across runs."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the doc_id string modulo ``num_folds`` is ``fold``. Null IDs match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to size-limited chunks of texts.

    Only the text column is sent to the Python workers.
    """
    ship_library(docs.sparkSession)
    fields = arrow_schema(schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        parts = [
            to_record_batch(compute(texts[part]), fields).to_struct_array()
            for part in chunks(texts, chunk_bytes)
        ]
        release_freed_memory()
        return pa.chunked_array(parts, pa.struct(fields)).combine_chunks()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for every filter on its result.
    compute_udf = F.arrow_udf(compute_batch, f"struct<{schema}>").asNondeterministic()
    result_col = _temp_column_name()
    computed = docs.withColumn(result_col, compute_udf(sanitize_text()))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in fields.names}
    ).drop(result_col)


def row_key(*extra_columns: str) -> Column:
    """Build a compact row key whose content hash distinguishes different texts with the same doc_id."""
    return F.struct(
        document_id(), F.xxhash64("text", *extra_columns).alias("content")
    ).alias("key")


def tiebreak_columns(docs: DataFrame) -> list[Column]:
    """Return the numeric and string columns other than ``text``, which can be sorted or hashed to break ties."""
    names = [
        field.name
        for field in docs.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return [
        F.col("`{}`".format(name.replace("`", "``")))
        for name in names
        if name != "text"
    ]


def fetch_rows_by_key(docs: DataFrame, key: Column, selected: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each row of ``selected``, joined on its ``key`` column.

    Operators make their selection on narrow rows, then fetch the texts here in a single shuffle. Other
    columns of ``selected`` are added. For duplicate keys, the first row by the tiebreak columns is used.
    """
    key_col = _temp_column_name()
    rank_col = _temp_column_name()
    payload_col = _temp_column_name()
    key_window = Window.partitionBy(key_col).orderBy(
        *tiebreak_columns(docs), F.lit(True)
    )
    # If the key fields differed in nullability, the join would cast them and trigger another shuffle.
    key_type = selected.schema["key"].dataType.simpleString()
    ranked = docs.withColumn(key_col, key.cast(key_type)).withColumn(
        rank_col, F.row_number().over(key_window)
    )
    keys = selected.select(
        F.col("key").cast(key_type).alias(key_col),
        F.struct(*selected.columns).alias(payload_col),
    )
    extra_columns = {
        column: F.col(payload_col)[column]
        for column in selected.columns
        if column != "key"
    }
    joined = ranked.filter(F.col(rank_col) == 1).join(keys.hint("merge"), key_col)
    return joined.withColumns(extra_columns).drop(key_col, rank_col, payload_col)
