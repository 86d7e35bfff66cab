"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last return the same columns as ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.llm.grace_dedup import drop_exact_duplicates
from basketworks.llm.language_id import (
    fit_language_classifier,
    filter_by_language_confidence,
)
from basketworks.llm.mixing import mix_sources
from basketworks.llm.near_dedup import drop_near_duplicates
from basketworks.llm.queries import (
    build_packing_plan,
    read_documents,
    load_training_encoder,
)
from basketworks.sources.scratch import IterationState, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop documents that clearly match no known language."""
    return filter_by_language_confidence(docs, fit_language_classifier(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest ID in each cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice yields two identical rows."""
    return mix_sources(docs, load_training_encoder(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    state = IterationState(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs, _ = state.store(stage(spark, docs, sf_dir))
    return docs
