"""Route a stream of export rows into the three CSV feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketworks.operators.prepare import AttributionRules, split_feeds
from basketworks.sources.feeds import CSV_OPTIONS
from basketworks.streaming.runner import start


def route_export(
    export_df: DataFrame,
    rules: AttributionRules,
    taxonomy_df: DataFrame,
    feed_folder: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each incoming row to its feed, in the layout the Bronze load expects.

    Each feed runs as a separate streaming query and reads only the columns it needs. Spark's file
    sink records each committed batch's files in a metadata log that readers follow, so a restart
    neither loses nor duplicates rows.
    """
    return [
        start(
            feed_df.writeStream.format("csv").options(
                path=f"{feed_folder}/{feed}", **CSV_OPTIONS
            ),
            f"{feed_folder}/_progress/{feed}",
            interval,
        )
        for feed, feed_df in split_feeds(export_df, rules, taxonomy_df).items()
    ]
