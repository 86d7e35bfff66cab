"""Read a folder of order workbooks into a single typed DataFrame.

Files are decoded in parallel, one at a time per task; XLSX limits a sheet to about a million
rows. Python only extracts the cell values as strings. Spark casts them to the column types.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.model import EXPORT_HEADERS, ORDER_EXPORT, Field
from basketworks.sources.folders import SharedFolder, distribute_files
from basketworks.sources.scratch import materialize_observed
from basketworks.sources.xlsx import decode_workbooks
from basketworks.tasks import map_batches

log = logging.getLogger(__name__)

# Excel stores timestamps as fractional days since this date.
_EXCEL_EPOCH = date(1899, 12, 30)
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class WorkbookReadResult:
    """The parsed rows and read errors from a folder of workbooks."""

    rows: DataFrame
    """One record per sheet row, with file_path and the export's columns."""
    unreadable: DataFrame
    """One record per skipped file, with file_path and the error message in ``problem``."""


def _cast_cell(field: Field) -> Column:
    """Cast a cell's text to the field's type, returning null for invalid values."""
    cell = F.col(field.name)
    if field.type == "string":
        return cell
    number = cell.try_cast("double")
    if field.type == "double":
        return F.when(F.abs(number) < float("inf"), number)
    if field.type == "timestamp_ntz":
        seconds = F.floor(number * _SECONDS_PER_DAY + 0.5)
        timestamp = F.timestamp_add(
            "SECOND", seconds, F.lit(_EXCEL_EPOCH).cast(field.type)
        )
        return F.when(
            number.between(
                (date.min - _EXCEL_EPOCH).days, (date.max - _EXCEL_EPOCH).days
            ),
            timestamp,
        )
    return F.coalesce(
        cell.try_cast(field.type),
        F.when(number == F.rint(number), number.try_cast(field.type)),
    )


def read_workbooks(spark: SparkSession, folder: str) -> WorkbookReadResult:
    """Read the first sheet of every ``.xlsx`` file directly in the folder.

    Columns are matched by header, in any order. Unknown columns are ignored and missing ones are null.
    Each file is either read or reported as unreadable. Files are decoded once, into a scratch table.
    """
    source = SharedFolder.at(spark, folder)
    # Spark's own file listing would skip empty files and names that start with "_" or ".".
    paths_df = distribute_files(
        spark, [file for file in source.files() if file.path.endswith(".xlsx")]
    )
    raw_schema = ", ".join(
        f"{name} string" for name in ("file_path", "problem", *ORDER_EXPORT.columns)
    )
    raw_df = map_batches(
        paths_df, partial(decode_workbooks, source, list(EXPORT_HEADERS)), raw_schema
    )
    typed_cols = [_cast_cell(field).alias(field.name) for field in ORDER_EXPORT.fields]
    decoded_df, metrics = materialize_observed(
        raw_df.select("file_path", "problem", *typed_cols),
        unreadable=F.count("problem"),
        example=F.min(F.concat("file_path", F.lit(": "), "problem")),
    )
    if metrics["unreadable"]:
        log.warning(
            "skipped %(unreadable)d unreadable workbooks, such as %(example)s", metrics
        )
    return WorkbookReadResult(
        rows=decoded_df.filter("problem IS NULL").drop("problem"),
        unreadable=decoded_df.filter("problem IS NOT NULL").select(
            "file_path", "problem"
        ),
    )
