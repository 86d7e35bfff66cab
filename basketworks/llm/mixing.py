"""Temperature sampling: sample each source in proportion to a power of its token share.

An exponent of 1 keeps the corpus distribution and 0 weights all sources equally. In between, small
sources are upsampled and large ones downsampled. Each source is hashed into blocks of documents,
which are reshuffled every epoch. A source's budget is filled with full epochs, then the first blocks
of a partial epoch, then the first documents of a partial block. No step holds a whole source in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.llm.documents import (
    fetch_rows_by_key,
    row_key,
    uniform,
    with_computed_columns,
)
from basketworks.llm.tokenizing import ENCODING_CHUNK_BYTES, Encoder
from basketworks.operators.joins import lookup
from basketworks.sources.scratch import materialize

# Approximate number of blocks per window partition when computing a source's running token totals.
_STRETCH_BLOCKS = 1 << 14


@dataclass(frozen=True)
class MixtureConfig:
    """Constraints on a mixture. ``max_epochs`` takes precedence over ``target_entropy`` if they conflict."""

    budget_tokens: int | None = None
    """Total tokens to sample. Defaults to the corpus size and is capped at ``max_epochs`` times that size."""
    target_entropy: float | None = None
    """Minimum entropy of the weights in bits. Defaults to halfway between the corpus and uniform entropies."""
    max_epochs: float = 4.0
    """Maximum number of passes over any source."""
    block_tokens: int = 1 << 18
    seed: int = 0


def _bisect_boundary(
    predicate: Callable[[float], bool], safe: float, limit: float
) -> float:
    """Find the value closest to ``limit`` that satisfies a monotone predicate known to be true at ``safe``."""
    if predicate(limit):
        return limit
    for _ in range(60):
        midpoint = (safe + limit) / 2
        safe, limit = (midpoint, limit) if predicate(midpoint) else (safe, midpoint)
    return safe


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: float, config: MixtureConfig
) -> float:
    """Find the exponent closest to 1 that reaches the target entropy, or gets as close as ``max_epochs`` allows.

    ``source_counts`` holds the number of sources with each token count in ``sizes``. As the exponent
    falls, both the entropy and the epochs of the smallest source rise, so each limit is found by bisection.
    """

    def weights(exponent: float) -> np.ndarray:
        powers = (sizes / (sizes @ source_counts)) ** exponent
        return powers / (powers @ source_counts)

    def entropy(exponent: float) -> float:
        return float(-(weights(exponent) * np.log2(weights(exponent))) @ source_counts)

    target = config.target_entropy
    if target is None:
        target = (entropy(1.0) + entropy(0.0)) / 2
    entropy_bound = _bisect_boundary(
        lambda exponent: entropy(exponent) >= target - 1e-12, 0.0, 1.0
    )
    epoch_bound = _bisect_boundary(
        lambda exponent: (budget * weights(exponent) / sizes).max()
        <= config.max_epochs,
        1.0,
        0.0,
    )
    return max(entropy_bound, epoch_bound)


def compute_source_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return (source, source_tokens, exponent, weight, budget) from rows with ``source`` and ``n_tokens``."""
    totals = (
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
        .filter("source_tokens > 0")
    )
    totals = materialize(totals)
    # Safe to collect for any number of sources: N tokens allow fewer than sqrt(2N) distinct sizes.
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    corpus_tokens = float(sizes @ source_counts)
    budget = min(
        corpus_tokens if config.budget_tokens is None else config.budget_tokens,
        corpus_tokens * config.max_epochs,
    )
    exponent = (
        solve_exponent(sizes, source_counts, budget, config) if corpus_tokens else 1.0
    )

    weight = F.pow("source_tokens", F.lit(exponent)) / (
        math.fsum(sizes**exponent * source_counts) or 1.0
    )
    source_budget = F.least(
        F.round(weight * budget), F.col("source_tokens") * config.max_epochs
    ).cast("long")
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": source_budget}
    )


def _block_shuffle_position(epoch_column: str, seed: int) -> Column:
    """Return a block's position, from 0 to 1, in its source's shuffled block order for an epoch."""
    return uniform("source", "block", epoch_column, F.lit(seed))


def _tokens_before(within: list[str], order: list[Column | str]) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("n_tokens").over(window) - F.col("n_tokens")


def _last_epoch_budgets(block_assignments: DataFrame, seed: int) -> DataFrame:
    """Return (source, block, block_tokens, left): the budget remaining before each block in the last epoch."""
    position = _block_shuffle_position("whole_epochs", seed)
    blocks = materialize(
        block_assignments.groupBy(
            "source", "block", "n_blocks", "whole_epochs", "remainder"
        )
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumns(
            {
                "turn": position,
                "stretch": F.floor(position * F.col("n_blocks") / _STRETCH_BLOCKS),
            }
        )
    )
    range_totals = blocks.groupBy("source", "stretch").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    range_offsets = range_totals.select(
        "source", "stretch", _tokens_before(["source"], ["stretch"]).alias("start")
    )
    preceding_tokens = F.col("start") + _tokens_before(
        ["source", "stretch"], ["turn", "block"]
    )
    return lookup(blocks, range_offsets, ["source", "stretch"], "left").select(
        "source",
        "block",
        F.col("n_tokens").alias("block_tokens"),
        (F.col("remainder") - preceding_tokens).alias("left"),
    )


def sample_mixture(
    token_counts: DataFrame, config: MixtureConfig | None = None
) -> DataFrame:
    """Return (key, source, n_tokens, epoch, position, weight, exponent) for each time a row is sampled.

    ``token_counts`` has the columns ``key``, ``source`` and ``n_tokens``. Each source meets its budget
    to within half a document, and the sample counts of its documents differ by at most one.
    Sorting by ``position`` gives a training order that interleaves sources evenly, block by block.

    A null source is treated as a regular source. Rows without tokens are never sampled. Duplicate rows
    are sampled separately. The result depends on the seed, but not on the input partitioning.
    """
    config = config or MixtureConfig()
    token_counts = materialize(
        token_counts.select("key", "source", F.col("n_tokens").cast("long"))
    ).filter("n_tokens > 0")
    n_blocks = F.ceil(F.col("source_tokens") / config.block_tokens)
    block_assignments = lookup(
        token_counts, compute_source_budgets(token_counts, config), ["source"], "left"
    ).withColumns(
        {
            "n_blocks": n_blocks,
            "block": F.pmod(F.xxhash64("key", F.lit(config.seed)), n_blocks),
            "whole_epochs": F.expr("budget DIV source_tokens"),
            "remainder": F.col("budget") % F.col("source_tokens"),
        }
    )
    rows = lookup(
        block_assignments,
        materialize(_last_epoch_budgets(block_assignments, config.seed)),
        ["source", "block"],
        "left",
    )

    remaining = F.col("left")
    is_partial_block = (
        (remaining > 0) & (remaining < F.col("block_tokens"))
    ).eqNullSafe(True)
    doc_midpoint = (
        _tokens_before(["source", "block"], [uniform("key"), "key", "n_tokens"])
        + F.col("n_tokens") / 2
    )
    whole_blocks = rows.filter(~is_partial_block).withColumn("once_more", remaining > 0)
    flagged = whole_blocks.union(
        rows.filter(is_partial_block).withColumn("once_more", doc_midpoint < remaining)
    )
    n_samples = F.col("whole_epochs") + F.col("once_more").cast("long")
    sampled = flagged.withColumn(
        "epoch", F.explode(F.when(n_samples > 0, F.sequence(F.lit(0), n_samples - 1)))
    )
    position = (
        (F.col("epoch") + _block_shuffle_position("epoch", config.seed))
        * F.col("source_tokens")
        / F.col("budget")
    )
    return sampled.select(
        "key",
        "source",
        "n_tokens",
        "epoch",
        position.alias("position"),
        "weight",
        "exponent",
    )


def count_document_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return (key, source, n_tokens) for ``sample_mixture``. Counts include EOS, so empty text has one token."""
    rows = docs.select(row_key("source"), F.col("source").cast("string"), "text")
    token_counts = with_computed_columns(
        rows,
        lambda texts: [encoder.lengths(texts)],
        "n_tokens long",
        ENCODING_CHUNK_BYTES,
    )
    return token_counts.drop("text")


def mix_sources(
    docs: DataFrame, encoder: Encoder, config: MixtureConfig | None = None
) -> DataFrame:
    """Return each document, unchanged, as many times as ``sample_mixture`` samples it."""
    return fetch_rows_by_key(
        docs,
        row_key("source"),
        sample_mixture(count_document_tokens(docs, encoder), config).select("key"),
    )
