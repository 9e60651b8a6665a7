"""Column expressions for the plain-text layouts the batch jobs exchange.

Every helper returns a Spark ``Column`` built from built-in functions, so the
parsing stays inside whole-stage code generation; nothing here runs Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around rating text lines: space, tab, carriage return.
RATING_WHITESPACE_CLASS = "[ \\t\\r]"
# White space stripped from vector lines: space, tab, carriage return, line
# feed, form feed and vertical tab (the ASCII set).
WHITESPACE_CLASS = "[ \\t\\r\\n\\f\\x0B]"
# White space that separates names in an edge list: space, tab, CR, LF.
EDGE_WHITESPACE_CLASS = "[ \\t\\r\\n]"
# White space removed from the end of a packed record value: space, tab, CR, LF.
PACK_TRAILING_CLASS = "[ \\t\\r\\n]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rstrip_ws(col: Column | str, ws_class: str = WHITESPACE_CLASS) -> Column:
    """Remove trailing white space (``trim`` would leave a ``\\r``)."""
    return F.regexp_replace(_c(col), f"{ws_class}+\\z", "")


def strip_ws(col: Column | str, ws_class: str = WHITESPACE_CLASS) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_c(col), f"\\A{ws_class}+|{ws_class}+\\z", "")


def is_blank(col: Column | str, ws_class: str = WHITESPACE_CLASS) -> Column:
    """True for an empty line or one made of white space only."""
    return _c(col).rlike(f"\\A{ws_class}*\\z")


def is_comment(col: Column | str, ws_class: str = WHITESPACE_CLASS) -> Column:
    """True when the first non-blank character is ``#``."""
    return _c(col).rlike(f"\\A{ws_class}*#")


def digits_to_long(col: Column | str) -> Column:
    """Parse a non-empty run of ASCII digits as a signed 64-bit integer.

    Signs, fractions, other digit scripts, empty text and values beyond the
    64-bit range give null, so a null marks a malformed field. (``$`` would
    also match before a final line break, which the cast then trims.)
    """
    c = _c(col)
    return F.when(c.rlike("\\A[0-9]+\\z"), c.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )


def split_fields(col: Column | str, sep_regex: str) -> Column:
    """Split keeping trailing empty fields, so ``a\\tb\\t`` has three fields."""
    return F.split(_c(col), sep_regex, -1)
