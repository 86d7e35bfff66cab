"""Column expressions for text processing. Unless stated otherwise, only U+0020 counts as a space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a missing value in the shop's export.
PLACEHOLDER = "--"

_SEPARATORS = " \t\n\r"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_placeholder(text: Column) -> Column:
    """Return whether the text is blank or the export's placeholder, ignoring trailing spaces."""
    return text.isNull() | F.rtrim(text).isin("", PLACEHOLDER)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalized_name(name: Column) -> Column:
    """Normalize a product name into a taxonomy join key: collapse Unicode whitespace, trim and lowercase."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def has_words(text: Column) -> Column:
    """Return whether the text contains anything other than spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(_SEPARATORS)) != ""


def collapse_spaces(text: Column) -> Column:
    """Replace tabs and line breaks with spaces, trim, and collapse each run of up to eight spaces to one."""
    return F.regexp_replace(
        F.btrim(text, F.lit(_SEPARATORS)), r"[ \t\n\r]{2,8}|[\t\n\r]", " "
    )


def basket_item(product_name: Column, words: int = 3) -> Column:
    """Derive the basket item from a product name's leading words, or return null if it has no words.

    Names start with the product type, so size and shade variants map to the same item. Filter on
    ``has_words`` rather than on the item: predicate pushdown would run this regex on every scanned row.
    """
    return F.when(
        has_words(product_name),
        F.substring_index(collapse_spaces(product_name), " ", words),
    )


def region_of(branch: Column) -> Column:
    """Extract the region from a branch name such as ``North-East – Depot``.

    An en dash separates region and store. A hyphen is used as the separator only when there is
    no en dash, because region names can also contain hyphens.
    """
    separator = F.when(branch.contains("–"), "–").otherwise("-")
    return F.trim(F.split_part(branch, separator, F.lit(1)))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array if the text has fewer than three code points."""
    start_positions = F.sequence(F.lit(1), F.length(text) - 2)
    ngrams = F.transform(start_positions, lambda start: F.substring(text, start, 3))
    return F.when(F.length(text) >= 3, F.array_distinct(ngrams)).otherwise(F.array())
