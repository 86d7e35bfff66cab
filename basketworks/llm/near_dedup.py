"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

1. All texts with the same shingle set are collapsed into one node.
2. Each bucket member is compared only with that bucket's centre, so a node has at most one
   candidate edge per band. An edge is kept if the full shingle sets meet the similarity threshold.
3. A star misses an edge between two members that aren't both similar to the centre. Members of
   buckets that still span several components therefore go through an exact prefix filter (Xiao, Wang,
   Lin and Yu, WWW 2008), which finds every edge between those components.

Buckets and candidates are not capped, so similar texts that share a bucket are always connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.llm.documents import (
    fetch_rows_by_key,
    row_key,
    sanitize_text,
    with_computed_columns,
)
from basketworks.llm.minhash import LshBanding, shingle_hashes, shingle_set
from basketworks.llm.texts import chunks
from basketworks.operators.graph import connected_components
from basketworks.operators.joins import grid_join, lookup
from basketworks.operators.ranking import first_per_group
from basketworks.sources.scratch import materialize, materialize_observed
from basketworks.tasks import Batches, Columns, map_batches, iter_rows

THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_RATE = 1e-5


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, crowd) for buckets with more than one node, where ``crowd`` is the bucket size."""
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node")
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return lookup(entries, bucket_sizes, ["bucket"])


def star_edges(members: DataFrame) -> DataFrame:
    """Return (node, other) edges from each bucket member to the bucket's centre.

    The centre is the member with the largest total bucket size across all bands. Among edited copies,
    that is the one closest to the original, so it is the most likely to be similar to each of the others.
    """
    node_totals = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    scored = lookup(members, node_totals, ["node"])
    centres = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("other")
    )
    return (
        lookup(members, centres, ["bucket"], "left")
        .filter("NOT node <=> other")
        .select("node", "other")
        .distinct()
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return (item, anchor) for edges whose Jaccard similarity, on unhashed shingles, meets the threshold."""

    def filter_similar(batches: Batches) -> Iterator[Columns]:
        get_shingles = lru_cache(maxsize=2)(shingle_set)

        def is_similar(text: bytes, other_text: bytes) -> bool:
            other_shingles = get_shingles(other_text, shingle_words)
            shingles = get_shingles(text, shingle_words)
            overlap = len(shingles & other_shingles)
            return (
                overlap * threshold.denominator
                >= (len(shingles) + len(other_shingles) - overlap) * threshold.numerator
            )

        for batch in batches:
            mask = [
                is_similar(*pair)
                for pair in iter_rows([batch.select(["text", "other_text"])])
            ]
            yield batch.select(["item", "anchor"]).filter(
                pa.array(mask, pa.bool_())
            ).columns

    contents = texts.select("node", F.col("text").cast("binary"))
    pairs = lookup(
        lookup(edges, contents, ["node"], "left"),
        contents.toDF("other", "other_text"),
        ["other"],
        "left",
    )
    ordered = pairs.selectExpr(
        "greatest(node, other) AS item",
        "least(node, other) AS anchor",
        "text",
        "other_text",
    )
    return map_batches(ordered, filter_similar, "item long, anchor long")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(rows, components.toDF("node", "component"), ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("contested")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (node, component) for the members of buckets that span several components."""
    labelled = _with_component(members, components)
    unresolved_buckets = (
        labelled.groupBy("bucket").agg(_spans_components()).filter("contested")
    )
    return (
        lookup(labelled, unresolved_buckets, ["bucket"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _build_prefix_index(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Index each text's rarest shingles. Any match in another component must share at least one of them.

    ``reach`` is the maximum overlap with another text if this is their rarest shared shingle.
    Texts that only quote a common passage have too few shared shingles and are pruned entirely.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                hash_sets = list(shingle_hashes(batch["text"][chunk], shingle_words))
                sizes = np.array([len(hashes) for hashes in hash_sets])
                columns = (
                    batch["node"][chunk].to_numpy(),
                    batch["component"][chunk].to_numpy(),
                    sizes,
                )
                yield *(np.repeat(column, sizes) for column in columns), np.concatenate(
                    hash_sets
                ).view(np.int64)

    shingles = map_batches(
        texts, explode_shingles, "node long, component long, size long, shingle long"
    )
    doc_frequencies = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), _spans_components())
        .filter("contested")
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    ranked = lookup(shingles, doc_frequencies, ["shingle"]).select(
        *shingles.columns, max_overlap.alias("reach")
    )
    return ranked.filter(
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )


def _cross_component_candidates(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (node, other) pairs from different components that pass the prefix filter."""

    def meets_threshold(overlap: Column, other_size_column: str) -> Column:
        total_size = F.col("size") + F.col(other_size_column)
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("nodes"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
    )
    eligible = materialize(lookup(prefixes, shingle_stats, ["shingle"], "left")).filter(
        meets_threshold(F.col("reach"), "least_size")
    )
    # Pairs within a shingle's largest component need no comparison, so exclude it from the probe side.
    probe_side = eligible.filter("component != largest").select(
        "shingle", "node", "component", "size", "reach"
    )
    index_side = eligible.selectExpr(
        "shingle",
        "node AS other",
        "component AS other_component",
        "size AS other_size",
        "reach AS other_reach",
        "component = largest AS stays_put",
    )
    is_canonical_pair = F.col("stays_put") | (
        F.col("component") < F.col("other_component")
    )
    is_candidate = is_canonical_pair & meets_threshold(
        F.least("reach", "other_reach"), "other_size"
    )
    return (
        grid_join(probe_side, index_side, ["shingle"])
        .filter(is_candidate)
        .select("node", "other")
        .distinct()
    )


def _link_nodes(
    nodes: DataFrame, keyed_texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return (item, anchor) for every connected node except each component's representative."""
    members = materialize(_find_shared_buckets(nodes))
    candidate_nodes = nodes.select("node", "key").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    texts = materialize(
        first_per_group(
            keyed_texts.join(candidate_nodes, "key"), ["node"], ["node"]
        ).drop("key")
    )
    components = connected_components(
        materialize(_verify_edges(star_edges(members), texts, threshold, shingle_words))
    )

    unresolved = materialize(
        lookup(texts, _find_unresolved_nodes(members, components), ["node"])
    )
    prefixes, metrics = materialize_observed(
        _build_prefix_index(unresolved, threshold, shingle_words)
    )
    if not metrics["rows"]:
        return components
    edges, metrics = materialize_observed(
        _verify_edges(
            _cross_component_candidates(prefixes, threshold),
            texts,
            threshold,
            shingle_words,
        )
    )
    return (
        connected_components(components.unionByName(edges))
        if metrics["rows"]
        else components
    )


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> DataFrame:
    """Return (key, n_shingles, leader) for every row, where ``leader`` is the key of its component's first row."""
    if not 0.1 <= threshold <= 1:
        raise ValueError("the threshold must be between 0.1 and 1")
    banding = LshBanding.for_threshold(threshold, shingle_words, miss_rate)
    texts = docs.select(row_key(), sanitize_text())
    sketches = with_computed_columns(
        texts, banding.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketches = materialize(sketches.drop("text"))

    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    unique_sketches = first_per_group(
        sketches.filter("n_shingles > 0"), ["digest"], [sort_key]
    )
    nodes = materialize(
        unique_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    components = _link_nodes(
        nodes, texts, Fraction(threshold).limit_denominator(10**6), shingle_words
    )

    labelled = _with_component(nodes.select("node", "digest", "key"), components)
    representatives = labelled.groupBy("component").agg(
        F.min(sort_key)["key"].alias("leader")
    )
    by_digest = lookup(labelled, representatives, ["component"], "left").select(
        "digest", "leader"
    )
    rows = lookup(sketches.drop("buckets"), by_digest, ["digest"], "left")
    return rows.select("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. A
    component is identified by its smallest doc_id, which is kept. A pair exactly at the threshold shares
    no bucket with a probability of about ``miss_rate``; more similar pairs are missed far less often.

    A text without words is never linked. Duplicate rows get the same result, and different texts with
    the same id are evaluated separately. ``component_id`` is null only if all of the component's ids are.
    """
    return _assign_components(docs, threshold, shingle_words, miss_rate).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return exactly one full row per ``mark_near_duplicates`` component, keeping the smallest id."""
    representatives = (
        _assign_components(docs, threshold, shingle_words, miss_rate)
        .select(F.col("leader").alias("key"))
        .distinct()
    )
    return fetch_rows_by_key(docs, row_key(), representatives)
