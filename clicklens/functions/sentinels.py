"""The action log marks absent values with sentinels instead of NULL.

Ids use ``-1`` and text uses the four lower-case letters ``null``. Both
tests are exact: ``NULL``, `` null`` or ``-01`` are ordinary values. A real
SQL NULL is treated as absent as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for an absent id column.
ID_SENTINEL = -1
# Sentinel for an absent text column (lower case only).
TEXT_SENTINEL = "null"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_or_null(c: str | Column) -> Column:
    """The id, or NULL when it is the ``-1`` sentinel or NULL."""
    c = _col(c)
    return F.when(c != F.lit(ID_SENTINEL), c)


def text_or_null(c: str | Column) -> Column:
    """The text, or NULL when it is exactly ``null`` or NULL."""
    c = _col(c)
    return F.when(c != F.lit(TEXT_SENTINEL), c)


def id_list(c: str | Column) -> Column:
    """A comma list as an array of its items.

    NULL when the text is absent. Empty items (``1,,2``, a trailing comma)
    are dropped; the other items stay untrimmed text, repeats kept, so
    `` 12`` and ``12`` are different ids.
    """
    text = text_or_null(c)
    return F.when(text.isNotNull(), F.array_remove(F.split(text, ",", -1), ""))


def has_id(c: str | Column) -> Column:
    """True when the id is present: neither NULL nor ``-1``.

    Written as two plain comparisons, never NULL, so a filter on it can be
    pushed into the Parquet scan.
    """
    c = _col(c)
    return c.isNotNull() & (c != F.lit(ID_SENTINEL))


def has_text(c: str | Column) -> Column:
    """True when the text is present: neither NULL nor exactly ``null``."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(TEXT_SENTINEL))
