"""Spend-category normalisation.

A raw category is stripped of Unicode white space at both ends, lower-cased
and looked up: the six canonical categories map to themselves and four
synonyms map to a canonical one.  Anything else becomes NULL.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, functions as F

from .columns import as_column

# Every character Python treats as white space (str.isspace), built by rule.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Canonical spend categories, in the order of the spend columns.
CANONICAL_CATEGORIES = ("rent", "dining", "groceries", "travel", "rideshare", "other")

# Synonyms of canonical categories (keys already stripped and lower-cased).
CATEGORY_SYNONYMS = {
    "restaurants": "dining",
    "flights": "travel",
    "ride_share": "rideshare",
    "uber/lyft": "rideshare",
}


def category_lookup() -> dict[str, str]:
    mapping = {c: c for c in CANONICAL_CATEGORIES}
    mapping.update(CATEGORY_SYNONYMS)
    return mapping


def strip_unicode(c: str | Column) -> Column:
    return F.btrim(as_column(c), F.lit(UNICODE_WHITESPACE))


def normalize_category(c: str | Column) -> Column:
    """Canonical category of a raw value, or NULL if it is unknown or missing."""
    pairs = []
    for key, value in category_lookup().items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.lower(strip_unicode(c)))
