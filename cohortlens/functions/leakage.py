"""Which columns may feed a default model.

A column is left out when it is the label or an outcome known only after the
month (exact names), when its lower-cased name contains an outcome word, or
when it is an identifier, the split, load metadata or free text.
"""

from __future__ import annotations

# Outcome columns, matched exactly and case-sensitively.
EXACT_LEAK_COLUMNS = (
    "default_next", "profit_true", "chargeoff_loss", "pd_default", "balance_next",
    "interest_income", "interchange_rev", "reward_cost", "funding_cost",
)

# Outcome words, matched as substrings of the lower-cased column name.
LEAK_SUBSTRINGS = (
    "default", "profit", "chargeoff", "interchange", "interest_income", "reward_cost",
    "funding_cost", "pd_", "label",
)

# Identifiers, the split, load metadata and free text.
NON_FEATURE_COLUMNS = (
    "split", "record_id", "record_seq", "updated_at", "ingest_ts", "source_file",
    "service_notes",
)


def column_reason(name: str, extra_excluded=()) -> str:
    """'leak_exact', 'leak_substring', 'excluded' or 'feature'."""
    if name in EXACT_LEAK_COLUMNS:
        return "leak_exact"
    lowered = name.lower()
    if any(word in lowered for word in LEAK_SUBSTRINGS):
        return "leak_substring"
    if name in NON_FEATURE_COLUMNS or name in extra_excluded:
        return "excluded"
    return "feature"


def is_feature(name: str, extra_excluded=()) -> bool:
    return column_reason(name, extra_excluded) == "feature"


def feature_columns(columns, extra_excluded=()) -> list[str]:
    return [c for c in columns if is_feature(c, extra_excluded)]
