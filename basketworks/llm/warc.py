"""Write WARC files (ISO 28500) and scan them for records, tolerating corruption."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame

from basketworks.llm.documents import sanitize_text
from basketworks.sources.folders import SharedFolder
from basketworks.sources.scratch import materialize
from basketworks.tasks import Batches, Columns, map_batches, iter_rows

ARCHIVE_ENDINGS = (".warc", ".warc.gz")
ARCHIVE_BYTES = 10**9

_VERSION_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20


def format_record(
    page_id: int | None, url: str, html: bytes, captured_at: datetime
) -> bytes:
    """Serialize a page as a resource record. The target URI falls back to the record id if the URL is empty."""
    digest = hashlib.sha256(html).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {digest} {url}").urn
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or record_id,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + html + _BLANK_LINE


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write (page_id, url, html) rows as gzipped records to an empty folder, and return one row per file.

    Every row becomes a record, including duplicates, and null HTML is written as an empty page. A
    retried task overwrites its own files.
    """
    folder = SharedFolder.new(pages.sparkSession, path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        members = (
            zlib.compress(format_record(*page, captured_at), 3, _GZIP_FORMAT)
            for page in iter_rows(batches)
        )
        for file_number, first_member in enumerate(members):
            name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_number:04d}.warc.gz"
            )
            n_records = 0
            n_bytes = 0
            with folder.writing(name) as file:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                    if n_bytes >= archive_bytes:
                        break
            yield [name], [n_records], [n_bytes]

    df = pages.select(
        "page_id", sanitize_text("url"), sanitize_text("html").cast("binary")
    )
    return materialize(
        map_batches(df, write_partition, "file string, n_records long, n_bytes long")
    )


@dataclass(frozen=True)
class Span:
    """A byte range in a file: one record, or a gap between records if ``problem`` is ``unreadable``."""

    start: int
    end: int
    record_id: str | None = None
    target_uri: str | None = None
    problem: str | None = None


class _GzipMemberReader(io.RawIOBase):
    """A reader for the gzip member at the current position. At EOF, the file is positioned just past the member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("the member is cut off")
        buffer[: len(data)] = data
        return len(data)


def read_exactly(file: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield exactly ``size`` bytes from the file, in blocks of bounded size."""
    while size > 0:
        block = file.read(min(size, 1 << 20))
        if not block:
            raise ValueError("the file ends early")
        size -= len(block)
        yield block


def _check_record(stream: BinaryIO) -> tuple[dict[str, str], str | None]:
    """Validate one record and return its header fields, plus ``bad_digest`` on a digest mismatch or else None."""
    if not stream.readline(16).startswith(_VERSION_START):
        raise ValueError("no record starts here")
    fields, remaining_bytes = {}, _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise ValueError("the header doesn't end")
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
        remaining_bytes -= len(line)

    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    has_supported_digest = algorithm in ("md5", "sha1", "sha256", "sha512")
    hasher = hashlib.new(algorithm if has_supported_digest else "sha1")
    for block in read_exactly(stream, int(fields.get("content-length", ""))):
        hasher.update(block)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("the record doesn't end where its length says")
    if not has_supported_digest or expected_digest == hasher.hexdigest():
        return fields, None
    base32_digest = base64.b32encode(hasher.digest()).decode().lower().rstrip("=")
    return fields, (
        None if expected_digest.rstrip("=") == base32_digest else "bad_digest"
    )


def _try_read_record(file: BinaryIO, start: int, gzipped: bool) -> Span | None:
    file.seek(start)
    stream = io.BufferedReader(_GzipMemberReader(file)) if gzipped else file
    try:
        fields, problem = _check_record(stream)
        # A gzip member should hold one record. If it has several, validate them all and report a single span.
        while gzipped and stream.peek(1):
            problem = _check_record(stream)[1] or problem
    except (ValueError, zlib.error):
        return None
    return Span(
        start,
        file.tell(),
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
        problem,
    )


def _find_marker(file: BinaryIO, marker: bytes, start: int, file_size: int) -> int:
    """Return the offset of the marker's next occurrence, or ``file_size`` if there is none."""
    for position in range(start, file_size, _READ_BYTES):
        file.seek(position)
        if (match_offset := file.read(_READ_BYTES + len(marker)).find(marker)) >= 0:
            return position + match_offset
    return file_size


def scan_archive(file: BinaryIO, gzipped: bool) -> Iterator[Span]:
    """Yield spans covering every byte of the file in order, resuming at the next readable record after corruption."""
    file_size = file.seek(0, io.SEEK_END)
    prev_end = position = 0
    while position < file_size:
        if record := _try_read_record(file, position, gzipped):
            if prev_end < position:
                yield Span(prev_end, position, problem="unreadable")
            yield record
            prev_end = position = record.end
        else:
            position = _find_marker(
                file,
                _GZIP_START if gzipped else _VERSION_START,
                position + 1,
                file_size,
            )
    if prev_end < file_size:
        yield Span(prev_end, file_size, problem="unreadable")
