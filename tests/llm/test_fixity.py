"""Tests for WARC archiving and fixity audits. All pages and corruption are synthetic."""

from __future__ import annotations

import gzip
import io
import random
import shutil
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from basketworks.llm.fixity import (
    NODE_BYTES,
    ROOT_LEVEL,
    audit_replicas,
    build_trees,
    compare_trees,
    build_file_tree,
)
from basketworks.llm.warc import format_record, scan_archive, write_archives
from tests.llm.support import EDGE_CASE_ROWS, documents, fail_first_task_attempts
from tests.support import rows

CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)
RECORDS = [
    format_record(
        n, f"https://site.example/{n}", random.Random(n).randbytes(30_000), CAPTURED_AT
    )
    for n in range(80)
]
RECORD_OFFSETS = [0, *accumulate(map(len, RECORDS))]
ARCHIVE = b"".join(RECORDS)


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_replicas(tmp_path, **replicas: dict[str, bytes]) -> dict[str, str]:
    for replica, files in replicas.items():
        (tmp_path / replica / "crawl").mkdir(parents=True)
        for name, content in files.items():
            (tmp_path / replica / name).write_bytes(content)
    return {replica: str(tmp_path / replica) for replica in replicas}


def test_edge_case_pages_are_archived_with_task_retries_and_identical_replica_passes_audit(
    spark, tmp_path
):
    pages = [
        (page_id, html, None if page_id else "https://site.example/é\r\nX: y")
        for page_id, html in EDGE_CASE_ROWS
    ]
    pages_df = documents(spark, pages, ", url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    files_df = write_archives(
        fail_first_task_attempts(pages_df),
        str(tmp_path / "a"),
        CAPTURED_AT,
        archive_bytes=1000,
    )

    archived = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "a").glob("*.warc.gz")
    )
    expected = [
        format_record(page_id, url or "", (html or "").encode(), CAPTURED_AT)
        for page_id, html, url in pages
    ]
    assert len(archived) == sum(map(len, expected)) and all(
        record in archived for record in expected
    )
    assert b"https://site.example/%C3%A9%0D%0AX:%20y\r\n" in archived
    assert sum(count for (count,) in rows(files_df, "n_records")) == len(pages)
    replica_dir = shutil.copytree(tmp_path / "a", tmp_path / "b")
    assert audit_replicas(
        spark, {"a": str(tmp_path / "a"), "b": str(replica_dir)}
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(replica_dir), CAPTURED_AT)


@pytest.mark.parametrize("gzipped", [False, True])
def test_any_byte_change_propagates_from_its_leaf_to_the_root(gzipped):
    uncompressed = [
        format_record(n, "", b"quoting WARC/1.1\r\n\r\n\x1f\x8b\x08", CAPTURED_AT)
        for n in range(3)
    ]
    records = (
        [gzip.compress(record, mtime=0) for record in uncompressed]
        if gzipped
        else uncompressed
    )
    archive = b"".join(records)
    bounds = list(pairwise([0, *accumulate(map(len, records))]))
    intact = list(build_file_tree(io.BytesIO(archive), gzipped))
    assert [
        (node.start, node.end, node.problem) for node in intact if not node.level
    ] == [(*b, None) for b in bounds]
    for offset in range(len(archive)):
        corrupted = list(
            build_file_tree(io.BytesIO(flip_bit(archive, offset)), gzipped)
        )
        changed = [node for node in intact if node not in corrupted]
        assert [node.level for node in changed] == list(range(ROOT_LEVEL + 1))
        assert changed[0].start <= offset < changed[0].end


def test_spans_cover_file_with_invalid_bytes_between_records():
    content = b"rubbish" + RECORDS[0] + RECORDS[1][:500] + RECORDS[2] + RECORDS[3][:-1]
    spans = list(scan_archive(io.BytesIO(content), gzipped=False))
    assert [span.problem for span in spans] == [
        "unreadable",
        None,
        "unreadable",
        None,
        "unreadable",
    ]
    assert [span.start for span in spans] + [len(content)] == [0] + [
        span.end for span in spans
    ]


def test_audit_reports_offset_and_replica_for_each_corruption_type(spark, tmp_path):
    corrupt_payload = flip_bit(ARCHIVE, RECORD_OFFSETS[3] + 9000)
    corrupt_date = flip_bit(ARCHIVE, ARCHIVE.index(b"2024-01-01", RECORD_OFFSETS[72]))
    replica_dirs = write_replicas(
        tmp_path,
        a={
            "crawl/big.warc": ARCHIVE,
            "_small.warc": RECORDS[0],
            "bad.warc": RECORDS[0][:-9],
        },
        b={
            "crawl/big.warc": corrupt_payload[:-10],
            "_small.warc": b"",
            "bad.warc": RECORDS[0][:-9],
        },
        c={
            "crawl/big.warc": corrupt_date,
            "notes.txt": b"no archive",
            "bad.warc": RECORDS[0][:-9],
        },
    )
    report = audit_replicas(spark, replica_dirs)
    assert rows(
        report.groupBy("file", "start")
        .pivot("replica", list(replica_dirs))
        .agg(F.first("status"))
    ) == [
        ("_small.warc", 0, "intact", "empty", "missing"),
        ("bad.warc", 0, "unreadable", "unreadable", "unreadable"),
        ("crawl/big.warc", RECORD_OFFSETS[3], "intact", "bad_digest", "intact"),
        ("crawl/big.warc", RECORD_OFFSETS[72], "intact", "intact", "diverged"),
        ("crawl/big.warc", RECORD_OFFSETS[79], "intact", "unreadable", "intact"),
    ]
    assert (
        rows(report.filter(F.col("start") == RECORD_OFFSETS[79]), "target_uri")
        == [("https://site.example/79",)] * 3
    )


def test_comparison_skips_matching_subtrees(spark, tmp_path):
    trees = build_trees(
        spark,
        write_replicas(
            tmp_path, a={"x.warc": ARCHIVE}, b={"x.warc": flip_bit(ARCHIVE, 9000)}
        ),
    )
    in_matching_subtree = (F.col("level") == 0) & (F.col("start") >= NODE_BYTES[0])
    digest = F.when(in_matching_subtree, F.col("replica").cast("binary")).otherwise(
        F.col("digest")
    )
    tampered_trees = trees.withColumn("digest", digest)
    assert rows(compare_trees(tampered_trees, ["a", "b"]), "start", "status") == [
        (0, "bad_digest"),
        (0, "intact"),
    ]


def test_empty_input_produces_no_archives_or_audit_findings(spark, tmp_path):
    pages_df = documents(spark, [], ", url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    assert write_archives(pages_df, str(tmp_path), CAPTURED_AT).isEmpty()
    assert audit_replicas(spark, {"a": str(tmp_path), "b": str(tmp_path)}).isEmpty()
