"""Fuzzy name matching using a trigram similarity join instead of a cross join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.text import trigrams
from basketworks.operators.joins import grid_join, lookup
from basketworks.operators.prepare import deduplicate_taxonomy, find_unmatched_names
from basketworks.sources.scratch import materialize


def _get_prefix_trigrams(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each name's prefix trigrams and their positions. Any similar name must share at least one.

    Trigrams follow one global order, by ascending frequency among the known names. A name that must
    share k of its n trigrams cannot do so with the last k - 1 alone, so the prefix omits them.
    """
    occurrences = names.select(
        "name", "known", F.explode(trigrams(F.col("name"))).alias("trigram")
    )
    frequencies = (
        occurrences.filter("known")
        .groupBy("trigram")
        .agg(F.count("*").alias("frequency"))
    )
    sorted_trigrams = (
        lookup(occurrences, frequencies, ["trigram"], "left")
        .groupBy("name", "known")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "trigram"))).alias(
                "trigrams"
            )
        )
        .withColumn("size", F.size("trigrams"))
    )
    min_overlap = F.ceil(
        F.col("size") * threshold.numerator / threshold.denominator
    ).cast("int")
    prefix = F.slice("trigrams.trigram", 1, F.col("size") - min_overlap + 1)
    return sorted_trigrams.select(
        "name", "known", "size", F.posexplode(prefix).alias("place", "trigram")
    )


def find_similar_names(
    unknown: DataFrame, known: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return every (name, known_name, similarity) with trigram Jaccard similarity of at least ``threshold``.

    Both inputs must have distinct values in the ``name`` column. The result is exact. Prefix and
    positional filtering limit comparisons to candidate pairs that can still reach the threshold
    (Xiao, Wang, Lin and Yu, WWW 2008).
    """
    names = materialize(
        unknown.selectExpr("name", "false AS known").union(
            known.selectExpr("name", "true")
        )
    )
    prefixes = materialize(_get_prefix_trigrams(names, threshold))
    known_prefixes = prefixes.filter("known").selectExpr(
        "trigram", "name AS known_name", "size AS known_size", "place AS known_place"
    )
    total_size = F.col("size") + F.col("known_size")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    candidates = (
        grid_join(
            prefixes.filter("NOT known").drop("known"), known_prefixes, ["trigram"]
        )
        .filter(
            meets_threshold(
                F.least(
                    F.col("size") - F.col("place"),
                    F.col("known_size") - F.col("known_place"),
                )
            )
        )
        .select("name", "size", "known_name", "known_size")
        .distinct()
    )
    trigram_sets = names.withColumn("trigrams", trigrams(F.col("name")))
    known_trigram_sets = trigram_sets.filter("known").selectExpr(
        "name AS known_name", "trigrams AS known_trigrams"
    )
    overlap = F.size(F.array_intersect("trigrams", "known_trigrams"))
    return (
        candidates.transform(lookup, trigram_sets.filter("NOT known"), ["name"], "left")
        .transform(lookup, known_trigram_sets, ["known_name"], "left")
        .filter(meets_threshold(overlap))
        .select(
            "name", "known_name", (overlap / (total_size - overlap)).alias("similarity")
        )
    )


def suggest_taxonomy_entries(export: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Suggest similar entries, with their categories, for each sold product name missing from the taxonomy."""
    entries = deduplicate_taxonomy(taxonomy).withColumnRenamed(
        "normalized_name", "known_name"
    )
    matches = find_similar_names(
        find_unmatched_names(export, taxonomy).toDF("name"),
        entries.selectExpr("known_name AS name"),
    )
    return lookup(matches, entries, ["known_name"], "left").selectExpr(
        "name AS unlisted_name",
        "known_name AS taxonomy_name",
        "similarity",
        "product_category",
        "sub_category",
    )
