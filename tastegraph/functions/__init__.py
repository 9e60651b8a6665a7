"""Built-in column expressions used by the operators."""

from tastegraph.functions.stats import centred_moments, floor_half_sum, guarded_pearson
from tastegraph.functions.text import (
    EDGE_WHITESPACE_CLASS,
    PACK_TRAILING_CLASS,
    RATING_WHITESPACE_CLASS,
    WHITESPACE_CLASS,
    digits_to_long,
    is_blank,
    is_comment,
    rstrip_ws,
    split_fields,
    strip_ws,
)

__all__ = [
    "EDGE_WHITESPACE_CLASS",
    "PACK_TRAILING_CLASS",
    "RATING_WHITESPACE_CLASS",
    "WHITESPACE_CLASS",
    "centred_moments",
    "digits_to_long",
    "floor_half_sum",
    "guarded_pearson",
    "is_blank",
    "is_comment",
    "rstrip_ws",
    "split_fields",
    "strip_ws",
]
