"""Test Python worker memory usage. Spark reuses workers, so memory retained by one step affects all later steps."""

from __future__ import annotations

import gc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from basketworks.llm.documents import with_computed_columns
from basketworks.llm.grace_dedup import drop_exact_duplicates
from basketworks.llm.packing import split_documents
from basketworks.llm.queries import load_training_encoder
from basketworks.llm.tokenizing import _LoadedTokenizer
from basketworks.tasks import map_batches
from tests.llm.support import documents, generate_words
from tests.support import make_df, rows


def test_reused_worker_does_not_retain_tokenizer(spark):
    def count_tokenizers(batches):
        for _ in batches:
            yield [[sum(type(obj) is _LoadedTokenizer for obj in gc.get_objects())]]

    n_tasks = 2 * spark.sparkContext.defaultParallelism
    docs = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert len(split_documents(docs, load_training_encoder(spark)).collect()) == n_tasks
    assert (
        rows(map_batches(docs, count_tokenizers, "tokenizers long")) == [(0,)] * n_tasks
    )


def test_tasks_release_unused_arrow_memory(spark, monkeypatch):
    docs = documents(spark, [])
    captured_funcs = []
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("release"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda *args, udf=F.arrow_udf: captured_funcs.append(args[0]) or udf(*args),
    )
    monkeypatch.setattr(
        DataFrame,
        "mapInArrow",
        lambda _, function, schema: captured_funcs.append(function),
    )

    def fake_compute(_):
        events.append("work")
        return [[1]]

    with_computed_columns(docs, fake_compute, "one long")
    map_batches(docs, lambda batches: map(fake_compute, batches), "one long")
    udf_func, map_func = captured_funcs
    assert udf_func(pa.array(["a"])).to_pylist() == [{"one": 1}]
    assert [
        batch.to_pylist() for batch in map_func([pa.record_batch({"text": ["a"]})])
    ] == [[{"one": 1}]]
    assert events == ["work", "release", "work", "release"]


def test_exact_dedup_sends_each_text_to_python_once_before_and_after_shuffle(
    spark, monkeypatch
):
    input_dfs, map_in_arrow = [], DataFrame.mapInArrow
    monkeypatch.setattr(
        DataFrame,
        "mapInArrow",
        lambda *args: input_dfs.append(args[0]) or map_in_arrow(*args),
    )
    texts = [" ".join(generate_words(seed, 2000)) for seed in range(20)]
    assert drop_exact_duplicates(documents(spark, enumerate(texts))).count() == len(
        texts
    )
    assert [df.toArrow().nbytes for df in input_dfs] == pytest.approx(
        [sum(map(len, texts))] * 2, rel=0.1
    )


@pytest.mark.parametrize(
    "column",
    ["cast(raw AS string) AS text", "cast(raw AS string) AS TEXT", "raw AS text"],
)
def test_exact_dedup_compares_sanitized_utf8_and_returns_original_bytes(spark, column):
    # The invalid UTF-8 is synthetic test data.
    raw_texts = [b"a\xff", "A�".encode(), b"A\xfe", b"", None, b"b", b"B"]
    docs = make_df(spark, "doc_id bigint, raw binary", enumerate(raw_texts)).selectExpr(
        "doc_id", column
    )
    deduplicated_df = drop_exact_duplicates(docs).selectExpr("doc_id", "hex(text)")
    assert rows(deduplicated_df) == [(2, "41FE"), (4, None), (6, "42")]
