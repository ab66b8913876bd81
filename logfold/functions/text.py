"""Text expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD.

    Null stays null.
    """
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def is_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8; null input gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def fold_case(col: Column | str) -> Column:
    """Locale-independent Unicode lower-casing (a word-final sigma becomes ς)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def split_tokens(col: Column | str, sep: str = " ") -> Column:
    """Split on a single literal character the way a ``String.split`` with
    limit 0 does.

    Empty tokens before or between separators are kept, trailing empty tokens
    are dropped, an empty string gives one empty token and a string made only
    of separators gives none. Spark's ``split`` keeps trailing empties, so the
    trailing separators are stripped first.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _regex_escape(sep)))
    )


def field(col: Column, index: int) -> Column:
    """The ``index``-th (0-based) element of an array, or null when absent."""
    return F.get(col, index)


def _regex_escape(ch: str) -> str:
    return "\\" + ch if ch in ".^$*+?()[]{}|\\" else ch
