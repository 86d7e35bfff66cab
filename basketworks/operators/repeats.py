"""Bitmap prefilter for finding duplicate keys without sorting or shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.sources.scratch import materialize, materialize_observed

# Below this row count, sorting is faster than prefiltering.
MIN_SIFTED_ROWS = 250_000
# The bitmap uses one 64-bit word per duplicate key, capped at this many words (8 MB).
MAX_WORDS = 1 << 20


def _word_index(key_hash: Column, num_words: int) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )


def _build_bitmap(df: DataFrame, num_words: int) -> Column:
    """Return a scalar subquery for an array of ``num_words`` words with a bit set for each ``hashed`` value."""
    masks = df.select(
        _word_index(F.col("hashed"), num_words).alias("word"),
        _bit_mask(F.col("hashed")).alias("bits"),
    )
    zero_words = df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    merged = masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    sorted_words = merged.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    return materialize(sorted_words.select("words.bits")).scalar()


def is_possible_duplicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches every row with a duplicate key, treating nulls as equal.

    Only key hashes are shuffled, and duplicate hashes are recorded in a bitmap of bounded size.
    False positives are possible and increase as the bitmap fills, so the caller must still compare the
    actual keys. ``rows`` is evaluated here and again by the caller, so it must be deterministic.
    """
    if rows.count() < MIN_SIFTED_ROWS:
        return F.lit(True)
    key_hash = F.xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("hashed")).count()
    duplicates, metrics = materialize_observed(
        counts.filter("count > 1").select("hashed")
    )
    if not metrics["rows"]:
        return F.lit(False)
    num_words = min(metrics["rows"], MAX_WORDS)
    return (
        F.get(
            _build_bitmap(duplicates, num_words), _word_index(key_hash, num_words)
        ).bitwiseAND(_bit_mask(key_hash))
        != 0
    )
