"""Column expressions shared by the operators."""

from scanledger.functions.columns import (
    both_directions,
    derived_family,
    distinct_commands,
    is_blank,
    newest_first,
    oldest_first,
    text_flag,
    top_one,
    whole_units,
)

__all__ = [
    "both_directions",
    "derived_family",
    "distinct_commands",
    "is_blank",
    "newest_first",
    "oldest_first",
    "text_flag",
    "top_one",
    "whole_units",
]
