"""Column expressions for raw tab-separated lines and character n-grams.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; nothing here calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from item names before any test or n-gram: ASCII comma,
# line feed, tab and carriage return. Spaces, case and the full-width comma stay.
NAME_DELETE_PATTERN = r"[,\n\t\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """Every tab-separated field of ``line``, empty ones (trailing too) included."""
    return F.split(_col(line), "\t", -1)


def field_count(line: str | Column) -> Column:
    """Number of tab-separated fields; a line without a tab has one."""
    return F.size(split_fields(line))


def field(fields: str | Column, position: int) -> Column:
    """Field at a 0-based ``position`` of a split line, null when the line is shorter."""
    return F.get(_col(fields), position)


def clean_name(name: str | Column) -> Column:
    """Delete ASCII commas, LF, tab and CR from a name."""
    return F.regexp_replace(_col(name), NAME_DELETE_PATTERN, "")


def is_ascii_digits(value: str | Column) -> Column:
    """True when the whole value is one or more ASCII digits (``\\A``/``\\z`` anchors,
    so a trailing newline or a full-width digit does not pass)."""
    return _col(value).rlike(r"\A[0-9]+\z")


def char_ngrams(text: str | Column, n: int = 2) -> Column:
    """Array of every run of ``n`` consecutive code points of ``text``, stride 1.

    Repeats are kept, nothing is padded, folded or split on words, and spaces
    and line breaks count. Text shorter than ``n`` gives ``[]``; null gives null.
    The lookahead captures the window and the trailing ``.`` advances by one
    whole code point, so characters outside the Basic Multilingual Plane are
    never cut in half.
    """
    if not isinstance(n, int) or isinstance(n, bool) or n <= 0:
        raise ValueError(f"n-gram length must be a positive integer, got {n!r}")
    return F.regexp_extract_all(_col(text), F.lit(f"(?s)(?=(.{{{n}}}))."), 1)


def code_points(text: str | Column) -> Column:
    """Length of ``text`` in code points."""
    return F.char_length(_col(text))


def gram_total(text: str | Column, n: int = 2) -> Column:
    """Number of n-grams of ``text`` without building them: max(code points - n + 1, 0)."""
    return F.greatest(F.coalesce(code_points(text), F.lit(0)) - (n - 1), F.lit(0))
