"""Read, validate and write the CSV feeds between the preparation step and the Bronze layer.

Feed files are UTF-8 and comma-separated, with one header record and LF or CRLF line endings. Quoted
fields may contain commas, line breaks and doubled quotes; backslashes are literal. Fields map to columns
by position. An unquoted empty field is null and a quoted one is an empty string. Whitespace is not trimmed.

Because quoted fields may span lines, files are not splittable and each is read by a single task.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from shutil import copyfileobj
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.functions.text import count_occurrences
from basketworks.model import Field, Table
from basketworks.sources.files import relative_path
from basketworks.sources.folders import FileEntry, SharedFolder, distribute_files
from basketworks.sources.scratch import scratch_path
from basketworks.tasks import Batches, Columns, map_batches, iter_rows

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READY_SUFFIX = ".ready"
# Parse errors prevent a record from being stored; constraint violations only break a declared rule.
PARSE_ERROR_REASONS = ("field_count", "bad_value")
CONSTRAINT_VIOLATION_REASONS = ("missing_value", "too_long")

_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "recursiveFileLookup": True,
    "columnNameOfCorruptRecord": "record",
    # Without a null sentinel, Spark reads both quoted and unquoted empty fields as null.
    "nullValue": "\uffffnull\uffff",
    "maxColumns": 1 << 18,
}
# Matches a quoted field, from its opening quote to its closing quote.
_QUOTED_FIELD = r'"(?<![^,]")[^"]*+"(?:"[^"]*+")*+'
# Marker, checksum and other non-data files written by Spark, Hadoop and feed producers.
_METADATA_FILE_PATTERN = re.compile(
    rf"(^|/)(_SUCCESS$|_temporary/|_spark_metadata/|\.[^/]*\.crc$)|{re.escape(READY_SUFFIX)}$"
)
# Paths that Spark silently skips or cannot open.
_UNREADABLE_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|:")
# Accepted formats for numeric and date values.
_VALUE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"[-+]?(\d++\.?\d*+|\.\d+)([eE][-+]?\d+)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}
_RECORDS_PER_FILE = 500_000


def is_data_file(path: str) -> bool:
    """Return whether a file in a feed's folder holds data rather than metadata."""
    return not _METADATA_FILE_PATTERN.search(path)


def write_feed(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to a new folder, partitioned by load_date if that column exists."""
    partition_cols = [name for name in df.columns if name == "load_date"]
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).partitionBy(
        partition_cols
    ).csv(folder)


def _copy_to_readable_paths(
    spark: SparkSession, source: SharedFolder, files: list[FileEntry]
) -> str:
    """Copy the files to a scratch folder as ``copy-<URL-encoded path>``, using Spark tasks."""
    path = scratch_path(spark, "copies")
    target = SharedFolder.new(spark, path)

    def copy_files(batches: Batches) -> Iterator[Columns]:
        for (name,) in iter_rows(batches):
            with source.reading(name) as src, target.writing(
                f"copy-{quote(name, safe='')}"
            ) as dst:
                copyfileobj(src, dst)
            yield [[name]]

    map_batches(distribute_files(spark, files), copy_files, "path string").write.format(
        "noop"
    ).mode("append").save()
    return path


def _read_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read every data file under the folder, regardless of name, as file_path plus the schema's columns."""

    def read_csv(root: str) -> DataFrame:
        df = spark.read.options(**_READ_OPTIONS).csv(root, schema)
        return df.select(
            relative_path(spark, F.col("_metadata.file_path"), root).alias("file_path"),
            "*",
        )

    source = SharedFolder.at(spark, folder)
    path = F.col("file_path")
    df = read_csv(folder).filter(~path.contains(":") & ~path.endswith(READY_SUFFIX))
    data_files = (
        file for file in source.files(recursive=True) if is_data_file(file.path)
    )
    unreadable_files = [
        file for file in data_files if _UNREADABLE_PATH_PATTERN.search(file.path)
    ]
    if not unreadable_files:
        return df
    copied_df = read_csv(_copy_to_readable_paths(spark, source, unreadable_files))
    return df.union(
        copied_df.withColumn(
            "file_path", F.url_decode(F.regexp_replace(path, "^copy-", ""))
        )
    )


def _read_raw_records(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read fields as strings, with file_path, the ``record`` text and a ``fits`` flag for a correct field count.

    Spark preserves quoted line breaks only when the line separator is LF, so the CR of a CRLF ends up
    in the last field. A number cannot end in CR, but a string can, and only the raw record shows
    whether that CR is data or part of the line ending. Spark exposes the raw text of corrupt records,
    so a feed whose last column is a string is read with an extra column to force a schema mismatch.
    """
    last_is_string = table.fields[-1].type == "string"
    column_names = table.columns + ["surplus"] * last_is_string
    raw_df = _read_files(
        spark, folder, ", ".join(f"{name} string" for name in (*column_names, "record"))
    )
    record = F.col("record")
    last_col = F.col(table.columns[-1])
    field_count_matches = record.isNull()
    has_crlf = last_col.endswith("\r")
    if last_is_string:
        unquoted = F.when(
            record.contains('"'), F.regexp_replace(record, _QUOTED_FIELD, "")
        ).otherwise(record)
        field_count_matches = (count_occurrences(unquoted, ",") + 1).eqNullSafe(
            len(table.columns)
        )
        has_crlf &= ~record.endswith('\r"')
    last_without_cr = F.nullif(F.left(last_col, F.length(last_col) - 1), F.lit(""))
    return raw_df.filter(~record.eqNullSafe("")).select(
        "file_path",
        F.coalesce(record, F.to_csv(F.struct(*column_names), CSV_OPTIONS)).alias(
            "record"
        ),
        field_count_matches.alias("fits"),
        *table.columns[:-1],
        F.when(has_crlf, last_without_cr).otherwise(last_col).alias(table.columns[-1]),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _cast_field(field: Field) -> Column:
    return F.col(field.name).try_cast(field.type)


def _is_malformed(field: Field) -> Column:
    """Flag numeric or date values that have an invalid format or are out of range."""
    text = F.col(field.name)
    value = _cast_field(field)
    in_range = (
        F.abs(value) < float("inf") if field.type == "double" else value.isNotNull()
    )
    return (text != "") & ~(
        text.rlike(rf"\A{_VALUE_PATTERNS[field.type]}\z") & in_range
    )


def screen_feed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read and validate a feed, returning the table's columns plus file_path, record and reason.

    ``reason`` is null for valid records, otherwise the first failed check: field_count, bad_value,
    missing_value or too_long. ``record`` holds the delivered fields with minimal quoting, or the raw
    text if the field count is wrong.
    """
    fields = table.fields
    reason = (
        F.when(~F.col("fits"), "field_count")
        .when(
            _any(_is_malformed(field) for field in fields if field.type != "string"),
            "bad_value",
        )
        .when(
            _any(_cast_field(field).isNull() for field in fields if field.required),
            "missing_value",
        )
        .when(
            _any(
                F.length(field.name) > field.max_length
                for field in fields
                if field.max_length
            ),
            "too_long",
        )
    )
    typed_cols = [_cast_field(field).alias(field.name) for field in fields]
    record = F.when(
        F.col("fits"), F.to_csv(F.struct(*table.columns), CSV_OPTIONS)
    ).otherwise(F.col("record"))
    return _read_raw_records(spark, folder, table).select(
        *typed_cols, "file_path", record.alias("record"), reason.alias("reason")
    )


def read_feed(
    spark: SparkSession, folder: str, table: Table, dated: bool = False
) -> DataFrame:
    """Read a feed with the table's schema, adding load_date from the partition path if ``dated``.

    Any record with a parse error fails the job.
    """
    error_message = F.format_string(
        "%s has a record with a %s: %s", "file_path", "reason", "record"
    )
    parse_check = F.when(
        F.col("reason").isin(*PARSE_ERROR_REASONS), F.raise_error(error_message)
    ).otherwise(True)
    load_date = (
        F.regexp_extract("file_path", "^load_date=([^/]*)", 1)
        .try_cast("date")
        .alias("load_date")
    )
    return (
        screen_feed(spark, folder, table)
        .filter(parse_check)
        .select(*table.columns, *[load_date] * dated)
    )
