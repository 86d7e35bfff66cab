"""Scheduled refresh job that loads Bronze, Silver and Gold in order and logs every run."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from basketworks.model import LAYERS
from basketworks.plans.gold_load import ConstraintError
from basketworks.plans.loads import (
    LoadReport,
    load_bronze,
    get_load_date,
    load_gold,
    load_silver,
)
from basketworks.plans.warehouse import Warehouse, initialize_warehouse
from basketworks.sources.deliveries import Delivery, find_dated_deliveries
from basketworks.sources.scratch import release_finished_jobs

log = logging.getLogger(__name__)

COMMITTED = "committed"
ROLLED_BACK = "rolled_back"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass
class RefreshRun:
    """An entry in the warehouse's run log.

    A run is rolled back on a constraint violation, which a retry would not fix, and marked failed on
    any other error. Skipped deliveries are reported but not written to the run log. ``fingerprint``
    identifies the input files of a full refresh, and ``gold_rows`` holds the published Gold row
    counts after the run.
    """

    load_date: date | None
    fingerprint: str | None = None
    started_at: datetime = field(default_factory=partial(datetime.now, UTC))
    seconds: float = 0.0
    status: str = FAILED
    error: str | None = None
    steps: list[LoadReport] = field(default_factory=list)
    gold_rows: dict[str, int] = field(default_factory=dict)


def _load_layer(
    warehouse: Warehouse, layer: str, delivery: Delivery | None, strict: bool
) -> LoadReport:
    if layer == "bronze":
        # Strict mode cannot quarantine rows, so accept over-length text: files have no column length limit.
        return load_bronze(
            warehouse, delivery, strict, tolerated=["too_long"] if strict else []
        )
    return load_silver(warehouse) if layer == "silver" else load_gold(warehouse, strict)


def _execute_run(
    warehouse: Warehouse,
    run: RefreshRun,
    layers: Iterable[str],
    delivery: Delivery | None,
    strict: bool,
) -> RefreshRun:
    start_time = time.monotonic()
    try:
        for layer in layers:
            run.steps.append(_load_layer(warehouse, layer, delivery, strict))
        run.status = COMMITTED
    except ConstraintError as error:
        run.status, run.error = ROLLED_BACK, str(error)
        log.warning("rolled back the delivery of %s: %s", run.load_date, run.error)
    except Exception as error:
        run.error = str(error)
        raise
    finally:
        run.seconds, run.gold_rows = time.monotonic() - start_time, warehouse.rows(
            "gold"
        )
        warehouse.record_run(asdict(run))
    release_finished_jobs(warehouse.spark)
    return run


def refresh(
    warehouse: Warehouse, delivery: Delivery, strict: bool = True
) -> RefreshRun:
    """Load one delivery through the three layers, stopping at the first step that fails.

    If ``strict``, no rows may be quarantined. A rolled-back run is returned; a failed run raises
    its error. In both cases the previous Gold snapshot stays readable and the run is safe to retry.
    """
    return _execute_run(
        warehouse,
        RefreshRun(delivery.load_date, delivery.fingerprint(warehouse.spark)),
        LAYERS,
        delivery,
        strict,
    )


def run_step(
    warehouse: Warehouse,
    layer: str,
    delivery: Delivery | None = None,
    strict: bool = True,
) -> RefreshRun:
    """Load a single layer: Bronze from a delivery, or Silver or Gold from its upstream layer.

    The step is written to the run log like a full refresh. Any failure, including a rollback, is
    raised so that a scheduler does not run downstream steps.
    """
    layer_index = list(LAYERS).index(layer)
    if (delivery is None) != bool(layer_index):
        raise ValueError("Bronze, and only Bronze, is loaded from a delivery")
    load_date = (
        get_load_date(warehouse.snapshot(list(LAYERS)[layer_index - 1]))
        if layer_index
        else delivery.load_date
    )
    run = _execute_run(warehouse, RefreshRun(load_date), [layer], delivery, strict)
    if run.status == ROLLED_BACK:
        raise ConstraintError(run.error)
    return run


def resume(warehouse: Warehouse, strict: bool = True) -> RefreshRun | None:
    """Resume an interrupted refresh using only the stored layers. Return None if all are up to date."""
    bronze, silver, gold = map(warehouse.layer, LAYERS)
    stale_layers = (
        ["silver"] if silver.notes.get("built_from") != bronze.version else []
    )
    if stale_layers or gold.notes.get("built_from") != silver.version:
        stale_layers.append("gold")
    run = RefreshRun(get_load_date(bronze), bronze.notes.get("fingerprint"))
    return (
        _execute_run(warehouse, run, stale_layers, None, strict)
        if stale_layers
        else None
    )


def refresh_pending_deliveries(
    warehouse: Warehouse, deliveries: Iterable[Delivery], strict: bool = True
) -> list[RefreshRun]:
    """Run a refresh for each dated delivery in order and return all results.

    A delivery is skipped if a run with the same load date and fingerprint was already committed or
    rolled back. If its files change, it is loaded as a new delivery.
    """
    processed_df = (
        warehouse.runs()
        .filter(F.col("status") != FAILED)
        .select("load_date", "fingerprint")
    )
    processed_keys = set(map(tuple, processed_df.collect()))
    runs = []
    for delivery in deliveries:
        delivery_key = delivery.load_date, delivery.fingerprint(warehouse.spark)
        if delivery_key in processed_keys:
            log.info("skipped the unchanged delivery of %s", delivery.load_date)
            runs.append(RefreshRun(*delivery_key, status=SKIPPED))
        else:
            runs.append(refresh(warehouse, delivery, strict))
    return runs


def daily_refresh(
    spark: SparkSession, feed_folder: str, location: str, strict: bool = True
) -> list[RefreshRun]:
    """Refresh the warehouse from a folder of dated deliveries, oldest first.

    A rolled-back delivery does not block later ones.
    """
    return refresh_pending_deliveries(
        initialize_warehouse(spark, location),
        find_dated_deliveries(spark, feed_folder),
        strict,
    )
