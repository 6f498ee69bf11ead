"""Small column expressions: absence, path segments, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """The value, or NULL when it is NULL, '' or the text 'null'."""
    c = col_(c)
    return F.when(c.isNull() | (c == "") | (c == "null"), F.lit(None)).otherwise(c)


def last_segment(c: str | Column, sep: str = "/") -> Column:
    """Text after the last separator (the whole text when there is none)."""
    return F.substring_index(col_(c), sep, -1)


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII A-Z only; other characters are left as they are."""
    return F.translate(col_(c), _UPPER, _LOWER)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the two values differ, with NULL equal only to NULL."""
    return ~a.eqNullSafe(b)


def path_directories(path: str | Column) -> Column:
    """Every directory of a '/'-separated path: the root '' and each prefix that
    ends just before a '/'. Repeated prefixes (from a leading '/') appear once."""
    parts = F.split(col_(path), "/", -1)
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.array_join(F.slice(parts, 1, i), "/")))


def path_prefixes(path: str | Column) -> Column:
    """The directories of a path plus the path itself: every location prefix the
    path can lie under when prefixes are matched at segment boundaries."""
    return F.array_union(path_directories(path), F.array(col_(path)))


def segment_count(directory: str | Column) -> Column:
    """Number of '/'-separated segments; 0 for the root ''."""
    d = col_(directory)
    return F.when(d == "", F.lit(0)).otherwise(F.size(F.split(d, "/", -1)))
