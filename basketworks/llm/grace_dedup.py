"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Texts are duplicates if they are identical after ASCII lowercasing. Each task pre-aggregates its
input, so a text with millions of copies is shuffled about once per task. The shuffle is the first
level of partitioning. A partition that exceeds the memory budget is recursively split into spill
files using a different hash, until each fits in an open-addressing table. Hashes only select files
and slots: two texts are merged only after a full byte comparison.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from basketworks.llm.documents import (
    document_id,
    tiebreak_columns,
    sanitize_text,
    with_computed_columns,
)
from basketworks.operators.joins import lookup
from basketworks.sources.folders import SharedFolder
from basketworks.sources.scratch import scratch_path
from basketworks.tasks import Batches, Columns, map_batches, iter_rows, ship_library

TABLE_BYTES = 64 << 20
SPILL_FAN_OUT = 16

_ENTRY_OVERHEAD_BYTES = 200
# Header of a spilled group: content length, row length, group size and the priority tuple from claim().
_SPILL_HEADER = struct.Struct("<qqq?qq")


@dataclass(slots=True)
class DuplicateGroup:
    """A group of rows with the same content, tracking their largest ID and row count."""

    content: bytes
    keep_id: int | None
    size: int
    lot: int = 0
    """Tiebreaker for rows that share the largest ID."""
    row: bytes = b""
    """The serialised row to keep, if full rows are needed."""

    def claim(self) -> tuple[bool, int, int]:
        """Return the merge priority. When two groups merge, the higher-priority group's row is kept."""
        return self.keep_id is not None, self.keep_id or 0, self.lot


class ContentHashTable:
    """An open-addressing hash table of groups, with linear probing and a maximum load factor of 0.5."""

    def __init__(self):
        self._slots: list[DuplicateGroup | None] = [None] * 16
        self._count = self._bytes = 0

    def _slot_for(self, content: bytes) -> int:
        slot = xxh3_64_intdigest(content) % len(self._slots)
        while (existing := self._slots[slot]) and existing.content != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def add(self, group: DuplicateGroup) -> None:
        slot = self._slot_for(group.content)
        if existing := self._slots[slot]:
            existing.size += group.size
            if group.claim() > existing.claim():
                self._bytes += len(group.row) - len(existing.row)
                existing.keep_id, existing.lot, existing.row = (
                    group.keep_id,
                    group.lot,
                    group.row,
                )
            return
        self._slots[slot] = group
        self._count += 1
        self._bytes += len(group.content) + len(group.row) + _ENTRY_OVERHEAD_BYTES
        if 2 * self._count > len(self._slots):
            old_slots, self._slots = self._slots, [None] * (4 * len(self._slots))
            for entry in filter(None, old_slots):
                self._slots[self._slot_for(entry.content)] = entry

    def exceeds(self, budget: int) -> bool:
        """Check whether the table is over budget. A single text always fits, as partitioning cannot split it."""
        return self._bytes > budget and self._count > 1

    def drain(self) -> Iterator[DuplicateGroup]:
        """Yield all groups and clear the table."""
        for slot, group in enumerate(self._slots):
            if group:
                self._slots[slot] = None
                yield group
        self._count = self._bytes = 0


def _spill(
    groups: Iterable[DuplicateGroup], folder: SharedFolder, level: int
) -> list[str]:
    names = [f"bucket-{index}" for index in range(SPILL_FAN_OUT)]
    with ExitStack() as stack:
        files = [stack.enter_context(folder.writing(name)) for name in names]
        for group in groups:
            header = _SPILL_HEADER.pack(
                len(group.content), len(group.row), group.size, *group.claim()
            )
            files[xxh3_64_intdigest(group.content, level) % SPILL_FAN_OUT].write(
                header + group.content + group.row
            )
    return names


def _read_spill(folder: SharedFolder, name: str) -> Iterator[DuplicateGroup]:
    with folder.reading(name) as file:
        while header := file.read(_SPILL_HEADER.size):
            length, row_length, size, has_id, keep_id, tiebreak = _SPILL_HEADER.unpack(
                header
            )
            yield DuplicateGroup(
                file.read(length),
                keep_id if has_id else None,
                size,
                tiebreak,
                file.read(row_length),
            )


def merge_groups(
    groups: Iterator[DuplicateGroup], budget: int, spills: SharedFolder, level: int = 1
) -> Iterator[DuplicateGroup]:
    """Yield one group per distinct content, spilling to keep memory usage at about ``budget`` bytes."""
    table = ContentHashTable()
    for group in groups:
        table.add(group)
        if table.exceeds(budget):
            with spills.workspace() as folder:
                for name in _spill(chain(table.drain(), groups), folder, level):
                    yield from merge_groups(
                        _read_spill(folder, name), budget, folder, level + 1
                    )
    yield from table.drain()


def _preaggregate_groups(
    groups: Iterable[DuplicateGroup], budget: int
) -> Iterator[DuplicateGroup]:
    """Merge duplicates in an in-memory table, flushing its groups whenever it exceeds ``budget``."""
    table = ContentHashTable()
    for group in groups:
        table.add(group)
        if table.exceeds(budget):
            yield from table.drain()
    yield from table.drain()


def _spill_folder(docs: DataFrame) -> SharedFolder:
    return SharedFolder.at(docs.sparkSession, scratch_path(docs.sparkSession, "spills"))


def _hash_texts(texts: pa.Array) -> Columns:
    return [
        [
            hashlib.sha256(content).hexdigest()
            for content in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        ]
    ]


def find_duplicate_texts(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return (text_sha256, keep_id, group_size) for every text that occurs in more than one row.

    ``table_bytes`` limits how much text a task holds in memory; it doesn't affect the result.
    Spill files are written to the shared scratch folder, separately for each task attempt.
    """
    spills = _spill_folder(docs)

    def aggregate_partial(batches: Batches) -> Iterator[Columns]:
        singletons = (
            DuplicateGroup(text.lower(), doc_id, 1)
            for doc_id, text in iter_rows(batches)
        )
        for groups in batched(_preaggregate_groups(singletons, table_bytes), 256):
            yield list(
                zip(
                    *((group.content, group.keep_id, group.size) for group in groups),
                    strict=True,
                )
            )

    def aggregate_final(batches: Batches) -> Iterator[Columns]:
        groups = merge_groups(
            (DuplicateGroup(*row) for row in iter_rows(batches)), table_bytes, spills
        )
        duplicates = (group for group in groups if group.size > 1)
        hashed = (
            (hashlib.sha256(group.content).hexdigest(), group.keep_id, group.size)
            for group in duplicates
        )
        for rows in batched(hashed, 4096):
            yield list(zip(*rows, strict=True))

    texts = docs.select(document_id(), sanitize_text().cast("binary"))
    records = map_batches(
        texts, aggregate_partial, "content binary, keep_id long, size long"
    ).repartition("content")
    return map_batches(
        records, aggregate_final, "text_sha256 string, keep_id long, group_size long"
    )


def mark_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) per row, marking each group's largest ID as kept.

    Null and empty texts form one group. Identical rows are each counted and get the same result.
    A null ID has the lowest priority and is kept only if its group has no non-null ID.
    """
    rows = with_computed_columns(
        docs.select(document_id(), "text"), _hash_texts, "text_sha256 string"
    ).drop("text")
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup(
        rows,
        find_duplicate_texts(docs, table_bytes).hint("merge"),
        ["text_sha256"],
        "left",
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _deduplicate_rows(
    docs: DataFrame,
    merge: Callable[[Iterator[DuplicateGroup]], Iterator[DuplicateGroup]],
) -> DataFrame:
    """Deduplicate each partition with ``merge`` and return (row, content_hash) for each resulting group.

    Text is read from the row itself. A separate copy is sent to Python only if it needs ``sanitize_text``.
    """
    text_is_string = ("text", "string") in docs.dtypes

    def iter_singleton_groups(batches: Batches) -> Iterator[DuplicateGroup]:
        for batch in batches:
            rows = batch.select(["row"])
            raw_texts = (
                batch["row"].field("text").cast(pa.binary()) if text_is_string else None
            )
            for i, (sanitized, doc_id, tiebreak) in enumerate(
                iter_rows([batch.select(["mended", "doc_id", "lot"])])
            ):
                text = raw_texts[i].as_py() if sanitized is None else sanitized
                # Serialise the row, because a zero-copy slice would keep its entire batch in memory.
                yield DuplicateGroup(
                    text.lower(),
                    doc_id,
                    1,
                    tiebreak,
                    rows.slice(i, 1).serialize().to_pybytes(),
                )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        schema = first_batch.select(["row"]).schema
        for groups in batched(
            merge(iter_singleton_groups(chain([first_batch], batches))), 256
        ):
            rows = pa.concat_batches(
                [
                    pa.ipc.read_record_batch(pa.py_buffer(group.row), schema)
                    for group in groups
                ]
            )
            hashes = [xxh3_64_intdigest(group.content) >> 1 for group in groups]
            yield rows.append_column("content_hash", pa.array(hashes, pa.int64()))

    ship_library(docs.sparkSession)
    tiebreak = F.xxhash64("text", *tiebreak_columns(docs)).alias("lot")
    is_valid = F.is_valid_utf8("text") if text_is_string else F.lit(False)
    sanitized = (
        F.when(is_valid, None).otherwise(sanitize_text().cast("binary")).alias("mended")
    )
    records = docs.select(
        F.struct("*").alias("row"), sanitized, document_id(), tiebreak
    )
    return records.mapInArrow(
        deduplicate_partition,
        records.select("row", F.col("lot").alias("content_hash")).schema,
    )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Keep exactly one full row per ``mark_exact_duplicates`` group, using one pass and one shuffle.

    Full rows pass through the hash tables and spill files, so no join is needed. Ties on a group's
    largest ID are broken deterministically by a hash of the string and numeric columns.
    """
    preaggregated = _deduplicate_rows(
        docs, partial(_preaggregate_groups, budget=table_bytes)
    )
    shuffled = preaggregated.repartition("content_hash").select("row.*")
    merge = partial(merge_groups, budget=table_bytes, spills=_spill_folder(docs))
    return _deduplicate_rows(shuffled, merge).select("row.*")
