"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a folder of shards in doc_id order. All numbers are little-endian::

    <shard>.records   per document: length u64, length checksum u32, payload, payload checksum u32
                      payload: doc_id i64, doc_id non-null flag u8, bytes per id u8, token ids
    <shard>.index     per document: byte offset u64, token offset within the shard u64
    manifest/         Parquet, one row per shard

Checksums are masked CRC-32s (rotated and offset), so they also protect data that embeds checksums.
Each task attempt writes uniquely named shards. The manifest is written last and lists only the
shards of committed attempts. A folder without a manifest is an incomplete write.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketworks.llm.documents import document_id, sanitize_text
from basketworks.llm.texts import chunks
from basketworks.llm.tokenizing import ENCODING_CHUNK_BYTES, ID_TYPE, Encoder
from basketworks.sources.folders import SharedFolder
from basketworks.tasks import Batches, Columns, map_batches, iter_rows

SHARD_BYTES = 256 << 20

# Rotation and offset of the checksum mask used by LevelDB and TFRecord files.
_MASK_ROTATION, _MASK_DELTA = 15, 0xA282EAD8
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")
_INDEX_TYPE = np.dtype("<u8")
_SHARD_SCHEMA = (
    "shard string, n_records long, n_tokens long, n_bytes long, index_crc32 long"
)
_READ_BATCH_IDS = 1 << 20

Document = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a shard or its index fails checksum verification."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((crc >> _MASK_ROTATION | crc << (32 - _MASK_ROTATION)) + _MASK_DELTA)
        & 0xFFFFFFFF
    )


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document as a record, using two bytes per token id if all fit and four otherwise."""
    id_width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, id_width)
        + ids.astype(f"<u{id_width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def _read_with_checksum(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if file.read(_CHECKSUM.size) != masked_checksum(data):
        raise CorruptRecordError("its checksum is wrong or missing")
    return data


def read_record(file: BinaryIO) -> Document:
    """Read and deserialize the record at the current file position."""
    (length,) = _LENGTH.unpack(_read_with_checksum(file, _LENGTH.size))
    payload = _read_with_checksum(file, length)
    doc_id, has_id, id_width = _PAYLOAD_HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{id_width}", offset=_PAYLOAD_HEAD.size
    )


def _encode_documents(batches: Batches, encoder: Encoder) -> Iterator[Document]:
    for batch in batches:
        for chunk in chunks(batch["text"], ENCODING_CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk])
            yield from zip(
                batch["doc_id"][chunk].to_pylist(),
                np.split(ids, offsets[1:-1]),
                strict=True,
            )


def _write_shard(
    documents: Iterable[Document], folder: SharedFolder, shard: str, shard_bytes: int
) -> tuple:
    """Write documents until the shard is full, and return its manifest row."""
    entries, n_bytes, n_tokens = array("Q"), 0, 0
    with folder.writing(f"{shard}.records") as file:
        for doc_id, ids in documents:
            entries.extend((n_bytes, n_tokens))
            n_bytes += file.write(frame_record(doc_id, ids))
            n_tokens += len(ids)
            if n_bytes >= shard_bytes:
                break
    index = np.asarray(entries, _INDEX_TYPE).tobytes()
    with folder.writing(f"{shard}.index") as file:
        file.write(index)
    return shard, len(entries) // 2, n_tokens, n_bytes, zlib.crc32(index)


def write_records(
    docs: DataFrame, encoder: Encoder, path: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Tokenize each row and write it as one record to an empty folder, in ascending doc_id order.

    A null or empty text produces only the end token. Duplicate rows are preserved, ties on doc_id
    are broken by content hash, and null ids sort last. A document is never split across shards,
    regardless of its length.
    """
    folder = SharedFolder.new(docs.sparkSession, path)

    def write_shards(batches: Batches) -> Iterator[Columns]:
        documents = _encode_documents(batches, encoder)
        for shard_number, first_doc in enumerate(documents):
            shard = f"part-{TaskContext.get().partitionId():08d}-{shard_number:06d}-{uuid.uuid4().hex[:12]}"
            yield [
                [value]
                for value in _write_shard(
                    chain([first_doc], documents), folder, shard, shard_bytes
                )
            ]

    sort_keys = [F.asc_nulls_last("doc_id"), "content"]
    df = docs.select(
        document_id(), sanitize_text(), F.xxhash64("text").alias("content")
    )
    shards = map_batches(
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_shards,
        _SHARD_SCHEMA,
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", shard_start).write.parquet(f"{path}/manifest")


def _read_shards(
    folder: SharedFolder, seed: int | None, batches: Batches
) -> Iterator[Columns]:
    for shard, index_crc32, shard_start in iter_rows(batches):
        with folder.reading(f"{shard}.index") as file:
            index = file.read()
        if zlib.crc32(index) != index_crc32:
            raise CorruptRecordError(f"{shard}.index is damaged")
        entries = np.frombuffer(index, _INDEX_TYPE).reshape(-1, 2)
        if seed is not None:
            entries = np.random.default_rng([seed, shard_start]).permutation(entries)

        rows, buffered_tokens = [], 0
        with folder.reading(
            f"{shard}.records", 1 << 20 if seed is None else io.DEFAULT_BUFFER_SIZE
        ) as file:
            for record_number, (byte_offset, token_offset) in enumerate(entries, 1):
                file.seek(int(byte_offset))
                try:
                    doc_id, ids = read_record(file)
                except CorruptRecordError as error:
                    raise CorruptRecordError(
                        f"the record at byte {byte_offset} of {shard}.records: {error}"
                    ) from None
                rows.append(
                    (
                        doc_id,
                        shard_start + int(token_offset),
                        len(ids),
                        ids.astype(ID_TYPE).tobytes(),
                    )
                )
                buffered_tokens += len(ids)
                if buffered_tokens >= _READ_BATCH_IDS or record_number == len(entries):
                    yield list(zip(*rows, strict=True))
                    rows, buffered_tokens = [], 0


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its sizes and its global token offset, ``start``."""
    return spark.read.parquet(f"{path}/manifest")


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as (doc_id, start, n_tokens, ids), where ``start`` is the global token offset.

    Each task reads one shard and verifies every checksum; corruption fails the job with its location.
    With a seed, both the shard order and the record order within each shard are randomized. The
    index provides random access, so the records need no Spark shuffle.
    """
    manifest = read_manifest(spark, path)
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64("start", F.lit(shuffle_seed))
    )
    ranked_shards = manifest.withColumn(
        "turn", F.row_number().over(Window.orderBy(sort_key)) - 1
    )
    shards = ranked_shards.repartitionById(max(manifest.count(), 1), "turn").select(
        "shard", "index_crc32", "start"
    )
    read_partition = partial(_read_shards, SharedFolder.at(spark, path), shuffle_seed)
    return map_batches(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
