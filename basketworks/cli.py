"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketworks.model import LAYERS
from basketworks.plans import audits, refresh
from basketworks.plans.intake import ingest_deliveries
from basketworks.plans.preparation import prepare_feeds
from basketworks.plans.warehouse import Warehouse, migrate, initialize_warehouse
from basketworks.queries.catalog import QUERIES
from basketworks.queries.context import read_rules
from basketworks.session import build_session
from basketworks.sources.deliveries import (
    Delivery,
    find_dated_deliveries,
    find_delivery,
)
from basketworks.sources.inputs import read_input
from basketworks.streaming.deliveries import refresh_on_arrival

_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's location"},
    "feeds": {"help": "the folder of CSV feeds"},
    "workbooks": {"help": "the folder of order workbooks"},
    "data": {"help": "the folder of input tables, such as product_taxonomy.parquet"},
    "statement": {
        "help": "SQL over bronze_*, silver_*, gold_*, basket_pairs and order_products"
    },
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of the queries below"},
    "layer": {"choices": LAYERS, "help": "the one layer to load"},
    "--feeds": {"help": "the folder of CSV feeds, for the Bronze step"},
    "--lenient": {
        "action": "store_true",
        "help": "quarantine bad rows instead of refusing the load",
    },
    "--load-date": {
        "type": date.fromisoformat,
        "help": "the delivery's day, as yyyy-MM-dd",
    },
    "--interval": {
        "help": "how often to look for deliveries, such as '1 minute'; by default once"
    },
    "--out": {
        "help": "a new folder to write the result to as Parquet, instead of showing it"
    },
}


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(50, truncate=False)


def _exit_code(runs: Iterable[refresh.RefreshRun | None]) -> int:
    return int(any(run and run.status == refresh.ROLLED_BACK for run in runs))


def _resolve_delivery(
    spark: SparkSession, feeds: str, load_date: date | None
) -> Delivery:
    """Return the delivery for ``load_date``, or the whole folder if no date is given or no delivery is dated."""
    deliveries_by_date = (
        {
            delivery.load_date: delivery
            for delivery in find_dated_deliveries(spark, feeds)
        }
        if load_date
        else {}
    )
    delivery = (
        deliveries_by_date.get(load_date, Delivery({}))
        if deliveries_by_date
        else find_delivery(spark, feeds, load_date)
    )
    if not delivery.folders:
        raise FileNotFoundError(
            f"{feeds} holds no feed for this load, which would empty the fact tables"
        )
    return delivery


def _setup(spark: SparkSession, warehouse: str) -> None:
    """Create any missing layers and tables."""
    initialize_warehouse(spark, warehouse)


def _migrate(spark: SparkSession, warehouse: str) -> None:
    """Drop deprecated columns and tables from Gold."""
    print("changed:", ", ".join(migrate(Warehouse(spark, warehouse))) or "nothing")


def _prepare(spark: SparkSession, workbooks: str, data: str, feeds: str) -> None:
    """Convert order workbooks into the three CSV feeds."""
    prepare_feeds(
        spark,
        workbooks,
        read_rules(spark, data),
        read_input(spark, data, "product_taxonomy"),
        feeds,
    )


def _load(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    load_date: date | None,
    lenient: bool,
) -> int:
    """Load a feed folder, as one delivery, through Bronze, Silver and Gold."""
    delivery = _resolve_delivery(spark, feeds, load_date)
    return _exit_code(
        [refresh.refresh(Warehouse(spark, warehouse), delivery, strict=not lenient)]
    )


def _load_layer(
    spark: SparkSession,
    layer: str,
    warehouse: str,
    feeds: str | None,
    load_date: date | None,
    lenient: bool,
) -> None:
    """Load a single layer: Bronze from a feed folder, Silver or Gold from its upstream layer."""
    delivery = _resolve_delivery(spark, feeds, load_date) if feeds else None
    refresh.run_step(Warehouse(spark, warehouse), layer, delivery, strict=not lenient)


def _ingest(spark: SparkSession, feeds: str, warehouse: str) -> int:
    """Ingest valid deliveries from each feed's subfolders into Bronze, and show errors for rejected ones."""
    result = ingest_deliveries(Warehouse(spark, warehouse), find_delivery(spark, feeds))
    _write_or_show(result.outcomes.orderBy("delivery"), None)
    _write_or_show(result.faults.orderBy("delivery"), None)
    return int(not result.faults.isEmpty())


def _refresh(spark: SparkSession, feeds: str, warehouse: str, lenient: bool) -> int:
    """Load each dated delivery that is new or has changed, oldest first."""
    return _exit_code(
        refresh.daily_refresh(spark, feeds, warehouse, strict=not lenient)
    )


def _resume(spark: SparkSession, warehouse: str, lenient: bool) -> int:
    """Resume an interrupted load."""
    return _exit_code([refresh.resume(Warehouse(spark, warehouse), strict=not lenient)])


def _watch(
    spark: SparkSession, feeds: str, warehouse: str, interval: str | None, lenient: bool
) -> None:
    """Load each dated delivery when a *.ready marker file arrives after its CSV files."""
    refresh_on_arrival(
        spark, feeds, warehouse, not lenient, interval
    ).awaitTermination()


def _audit(spark: SparkSession, warehouse: str) -> None:
    """Write the Bronze and Silver audit reports under the warehouse, and show their findings."""
    bronze, silver = (
        Warehouse(spark, warehouse).tables(layer) for layer in ("bronze", "silver")
    )
    _write_or_show(
        audits.get_finding_counts(
            audits.audit_bronze(bronze, f"{warehouse}/audits/bronze")
        ),
        None,
    )
    _write_or_show(
        audits.get_finding_counts(
            audits.audit_silver(bronze, silver, f"{warehouse}/audits/silver")
        ),
        None,
    )
    _write_or_show(audits.audit_staging_constraints(Warehouse(spark, warehouse)), None)


def _sql(spark: SparkSession, warehouse: str, statement: str, out: str | None) -> None:
    """Run a SQL statement against the warehouse's tables and views."""
    Warehouse(spark, warehouse).expose_views()
    _write_or_show(spark.sql(statement), out)


def _query(spark: SparkSession, name: str, data: str, out: str | None) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(QUERIES[name](spark, data), out)


_COMMANDS: dict[str, tuple[Callable[..., int | None], Sequence[str]]] = {
    "setup": (_setup, ["warehouse"]),
    "migrate": (_migrate, ["warehouse"]),
    "prepare": (_prepare, ["workbooks", "data", "feeds"]),
    "load": (_load, ["feeds", "warehouse", "--load-date", "--lenient"]),
    "step": (
        _load_layer,
        ["layer", "warehouse", "--feeds", "--load-date", "--lenient"],
    ),
    "intake": (_ingest, ["feeds", "warehouse"]),
    "refresh": (_refresh, ["feeds", "warehouse", "--lenient"]),
    "resume": (_resume, ["warehouse", "--lenient"]),
    "watch": (_watch, ["feeds", "warehouse", "--interval", "--lenient"]),
    "audit": (_audit, ["warehouse"]),
    "sql": (_sql, ["warehouse", "statement", "--out"]),
    "query": (_query, ["name", "data", "--out"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a delivery was rolled back or rejected."""
    options = vars(_build_parser().parse_args(argv))
    handler, _ = _COMMANDS[options.pop("command")]

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketworks").setLevel(logging.INFO)
    return handler(build_session(), **options) or 0
