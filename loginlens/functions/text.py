"""Text comparison helpers.

Producers write the same label with different case and sometimes with
trailing blanks (``passed``, ``Passed``, ``PASSED``, ``'begin_pwd '``).  Every
free-text test in the jobs therefore compares ``lower(rtrim(value))`` with a
lower-cased literal.  Identifiers (session ids, tokens, customer ids) are
compared exactly and never go through these helpers.

All helpers return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnOrName) -> Column:
    """Folded form of a text column: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_col(c)))


def is_text(c: ColumnOrName, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing blanks (NULL if c is NULL)."""
    return norm(c) == F.lit(value.rstrip(" ").lower())


def in_texts(c: ColumnOrName, values: Iterable[str]) -> Column:
    """``c`` is one of ``values`` ignoring case and trailing blanks."""
    return norm(c).isin([v.rstrip(" ").lower() for v in values])


def like_text(c: ColumnOrName, pattern: str) -> Column:
    """SQL ``LIKE`` that ignores case and trailing blanks; ``_`` stays a wildcard."""
    return F.rtrim(_col(c)).ilike(pattern)


def starts_text(c: ColumnOrName, prefix: str) -> Column:
    """``c`` starts with ``prefix`` ignoring case (a literal prefix, no wildcards)."""
    return F.startswith(F.lower(_col(c)), F.lit(prefix.lower()))


def contains_text(c: ColumnOrName, part: str) -> Column:
    """``c`` contains ``part`` ignoring case and trailing blanks (a literal, no wildcards)."""
    return F.contains(norm(c), F.lit(part.lower()))


def bounded(c: ColumnOrName, width: int) -> Column:
    """Cut a text value to ``width`` characters, like a bounded VARCHAR."""
    return F.substring(_col(c), 1, width)


def fill_missing(c: ColumnOrName, default: str = "#") -> Column:
    """Replace NULL by the producers' missing marker (``'#'`` by default)."""
    return F.coalesce(_col(c), F.lit(default))
