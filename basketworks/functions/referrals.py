"""Column expressions for parsing and classifying referral URLs."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AND_AUTHORITY = r"\A *(?:([A-Za-z][A-Za-z0-9+.\-]*):)?//([^/?#]+)"


def referral_origin(referral: Column) -> Column:
    """Extract ``scheme://authority/`` from a URL, or return null if it has no valid authority.

    Spark's ``parse_url`` rejects URLs with spaces or other invalid characters in the path, which
    occur in real referrals, so only the URL prefix is matched.
    """
    url = F.regexp_replace(referral, r"[\t\n\r]", "")
    scheme = F.regexp_extract(url, _SCHEME_AND_AUTHORITY, 1)
    authority = F.regexp_extract(url, _SCHEME_AND_AUTHORITY, 2)
    is_valid = (authority != "") & (authority.contains("[") == authority.contains("]"))
    return F.when(
        is_valid, F.concat(F.lower(scheme), F.lit("://"), authority, F.lit("/"))
    )


def first_keyword_label(
    text: Column, keyword_labels: Iterable[tuple[str, str]]
) -> Column:
    """Return the label of the first (keyword, label) pair whose keyword occurs in the text, or null."""
    # Spark constant-folds this JSON into one literal, so the plan doesn't grow with the number of rules.
    rules_json = json.dumps(
        [{"keyword": keyword, "label": label} for keyword, label in keyword_labels]
    )
    rules = F.from_json(
        F.lit(rules_json), "array<struct<keyword: string, label: string>>"
    )
    return F.get(F.filter(rules, lambda rule: text.contains(rule["keyword"])), 0)[
        "label"
    ]
