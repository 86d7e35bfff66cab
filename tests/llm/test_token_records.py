"""Test binary token records: lossless round trips and detection of simulated corruption."""

from __future__ import annotations

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest

from basketworks.llm import queries
from basketworks.llm.token_records import (
    CorruptRecordError,
    frame_record,
    masked_checksum,
    read_manifest,
    read_record,
    read_records,
    write_records,
)
from basketworks.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    fail_first_task_attempts,
    reference_token_ids,
    generate_words,
)
from tests.support import configured, rows

VOCABULARY = "word_bpe_49k.json"
RECORDS = [
    *EDGE_CASE_ROWS,
    *((n * 37 % 400 + 100, " ".join(generate_words(n, n % 30))) for n in range(400)),
]


def reference_token_records(records: list[tuple]) -> list[tuple]:
    sorted_records = sorted(records, key=lambda record: (record[0] is None, record[0]))
    token_ids = [
        np.array([*reference_token_ids(VOCABULARY, text), 2], "<u4")
        for _, text in sorted_records
    ]
    offsets = [0, *accumulate(map(len, token_ids))]
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(sorted_records, offsets, token_ids)
    ]


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder.from_file(spark, resolve_tokenizer_path(VOCABULARY), end_id=2)


@pytest.fixture(scope="module")
def dataset(spark, encoder, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("records"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_records(
            fail_first_task_attempts(documents(spark, RECORDS)),
            encoder,
            path,
            shard_bytes=4000,
        )
    return path


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_token_records(
        rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    )
    actual_df = queries.token_record_round_trip(spark, sample_dir)
    assert rows(actual_df) == [
        (*record[:3], zlib.crc32(record[3])) for record in expected
    ]


def test_edge_case_rows_are_read_in_id_order_across_shards(spark, dataset):
    assert read_manifest(spark, dataset).count() > 8
    assert list(
        map(tuple, read_records(spark, dataset).collect())
    ) == reference_token_records(RECORDS)


def test_shuffled_read_is_deterministic_permutation_per_seed(spark, dataset):
    shuffled, same_seed, other_seed = (
        list(map(tuple, read_records(spark, dataset, seed).collect()))
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed
    assert sorted(shuffled, key=lambda record: record[1]) == reference_token_records(
        RECORDS
    )
    assert 0.3 < np.mean(np.diff([offset for _, offset, _, _ in shuffled]) > 0) < 0.7


def test_checksum_is_masked_crc32():
    # The CRC-32 of these digits is 0xCBF43926. Rotated right by 15 bits that is 0x724D97E8.
    assert (
        int.from_bytes(masked_checksum(b"123456789"), "little")
        == (0x724D97E8 + 0xA282EAD8) % 2**32
    )


def test_detects_any_bit_flip_or_truncation():
    record = frame_record(5, np.array([1, 70_000, 2], np.uint32))
    assert read_record(io.BytesIO(record))[1].tolist() == [1, 70_000, 2]
    bit_flips = [
        (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        for bit in range(8 * len(record))
    ]
    for corrupted in bit_flips + [record[:length] for length in range(len(record))]:
        with pytest.raises(CorruptRecordError):
            read_record(io.BytesIO(corrupted))


@pytest.mark.parametrize(
    ("ending", "complaint"),
    [("records", "record at byte 0"), ("index", "index is damaged")],
)
def test_reading_truncated_file_raises(spark, encoder, tmp_path, ending, complaint):
    write_records(documents(spark, [(1, "some text")]), encoder, str(tmp_path))
    (file,) = tmp_path.glob(f"*.{ending}")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match=complaint):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    write_records(documents(spark, []), encoder, str(tmp_path))
    assert read_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_records(documents(spark, []), encoder, str(tmp_path))
