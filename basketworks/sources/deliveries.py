"""Discover and publish deliveries in feed folders.

Any producer may write plain CSV files to ``<folder>/<feed>/``, or for a dated delivery to
``<folder>/<feed>/load_date=yyyy-MM-dd/``. ``write_feeds`` instead writes each set of feeds to its own
folder, ``<folder>/version-<number>-<id>/<feed>/``, so that readers never see a mix of two versions.
The current version is the last one in name order that has a ``_SUCCESS`` marker.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketworks.concurrency import run_concurrently
from basketworks.model import BRONZE
from basketworks.sources.feeds import READY_SUFFIX, is_data_file, write_feed
from basketworks.sources.files import StoragePath, open_partitions, unique_folder_name
from basketworks.sources.folders import FileEntry, SharedFolder

_LOAD_DATE_PREFIX = "load_date="
_VERSION_FOLDER_PATTERN = re.compile(r"version-(\d{8})-\w+")
# CSV writers use little memory, so a task can keep this many load_date partitions open at once.
_MAX_OPEN_PARTITIONS = 64


@dataclass(frozen=True)
class Delivery:
    """The input files for one load, with one folder per delivered feed."""

    folders: Mapping[str, str]
    load_date: date | None = None

    def files(self, spark: SparkSession) -> list[tuple[str, FileEntry]]:
        """Return a (feed, file) pair for every file in the delivery."""
        folders = {
            feed: SharedFolder.at(spark, path)
            for feed, path in sorted(self.folders.items())
        }
        return [
            (feed, file)
            for feed, folder in folders.items()
            for file in folder.files(recursive=True)
        ]

    def fingerprint(self, spark: SparkSession) -> str:
        """Hash the names, sizes and modification times of the data files for change detection."""
        listing = [
            (feed, *file) for feed, file in self.files(spark) if is_data_file(file.path)
        ]
        return hashlib.sha256(repr(listing).encode()).hexdigest()

    def is_ready(self, spark: SparkSession) -> bool:
        """Return whether any folder has a ``.ready`` marker at least as recent as the latest data file."""
        files = [file for _, file in self.files(spark)]
        last_write_ns = max(
            (file.modified_ns for file in files if is_data_file(file.path)), default=0
        )
        return any(
            file.path.endswith(READY_SUFFIX) and file.modified_ns >= last_write_ns
            for file in files
        )

    def mark_ready(self, spark: SparkSession) -> None:
        StoragePath(
            spark,
            f"{min(self.folders.values())}/{unique_folder_name('sent')}{READY_SUFFIX}",
        ).create(b"")


def _list_versions(spark: SparkSession, folder: str) -> list[re.Match]:
    return list(
        filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch, StoragePath(spark, folder).children()
            ),
        )
    )


def write_feeds(
    spark: SparkSession, feeds: Mapping[str, DataFrame], folder: str
) -> Delivery:
    """Publish the feeds as the folder's next version, superseding the previous one."""
    next_version = (
        max((int(match[1]) for match in _list_versions(spark, folder)), default=0) + 1
    )
    version_path = f"{folder}/{unique_folder_name(f'version-{next_version:08d}')}"
    with open_partitions(spark, _MAX_OPEN_PARTITIONS):
        run_concurrently(
            spark, feeds, lambda feed: write_feed(feeds[feed], f"{version_path}/{feed}")
        )
    StoragePath(spark, f"{version_path}/_SUCCESS").create(b"")
    return Delivery({feed: f"{version_path}/{feed}" for feed in feeds})


def _iter_feed_folders(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Yield (feed, path) for the folder's unversioned feeds and for those in its current version."""
    if not StoragePath(spark, folder).exists():
        raise FileNotFoundError(f"there is no feed folder at {folder}")
    newest_first = (
        f"{folder}/{match[0]}" for match in reversed(_list_versions(spark, folder))
    )
    current_path = next(
        (
            path
            for path in newest_first
            if StoragePath(spark, f"{path}/_SUCCESS").exists()
        ),
        None,
    )
    for root in filter(None, [folder, current_path]):
        yield from (
            (feed, f"{root}/{feed}")
            for feed in StoragePath(spark, root).children()
            if feed in BRONZE
        )


def _build_delivery(
    folders: Iterable[tuple[str, str]], load_date: date | None
) -> Delivery:
    path_by_feed = {}
    for feed, path in folders:
        if path_by_feed.setdefault(feed, path) != path:
            raise FileExistsError(
                f"{path_by_feed[feed]} and {path} both claim to be the same delivery"
            )
    return Delivery(path_by_feed, load_date)


def find_delivery(
    spark: SparkSession, folder: str, load_date: date | None = None
) -> Delivery:
    """Return the current contents of a feed folder as a single delivery."""
    return _build_delivery(_iter_feed_folders(spark, folder), load_date)


def find_dated_deliveries(spark: SparkSession, folder: str) -> list[Delivery]:
    """Return one delivery per load_date across unversioned and published feeds, oldest first."""
    by_date = defaultdict(list)
    for feed, path in _iter_feed_folders(spark, folder):
        for name in StoragePath(spark, path).children():
            if name.startswith(_LOAD_DATE_PREFIX):
                by_date[
                    date.fromisoformat(name.removeprefix(_LOAD_DATE_PREFIX))
                ].append((feed, f"{path}/{name}"))
    return [
        _build_delivery(by_date[load_date], load_date) for load_date in sorted(by_date)
    ]
