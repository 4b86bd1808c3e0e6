"""Text cleaning as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s class plus
# the four information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Text that is empty after stripping becomes NULL; other text is kept unchanged."""
    c = _col(c)
    return F.when(strip_text(c) != F.lit(""), c)


def clean_cell(c) -> Column:
    """Stripped text, with empty text as NULL."""
    stripped = strip_text(c)
    return F.when(stripped != F.lit(""), stripped)


def normalize_ticker(c) -> Column:
    """Class suffixes are written with '-' in stored tickers: every '.' becomes '-'."""
    return F.replace(_col(c), F.lit("."), F.lit("-"))
