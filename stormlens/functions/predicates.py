"""Row predicates over raw report text.

Missing text arrives either as NULL or as the string ``Nan``. The dashboard
treats any value that *contains* ``Nan`` as missing (so ``Nanbrook`` is
dropped while ``nan`` is kept); ``exact=True`` only rejects the whole value.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "Nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known(c: Column | str, exact: bool = False) -> Column:
    """True when the text is present: not NULL and free of ``Nan``.

    With ``exact=True`` only a value equal to ``Nan`` counts as missing.
    """
    c = _col(c)
    if exact:
        return c.isNotNull() & (c != F.lit(MISSING_TEXT))
    return c.isNotNull() & ~c.contains(MISSING_TEXT)


def in_labels(c: Column | str, labels: Iterable[str]) -> Column:
    """Exact, case-sensitive membership, for use as a condition; NULL never matches.

    A plain ``IN``, so that a filter reaches the Parquet scan.
    """
    return _col(c).isin(list(labels))


def not_in_labels(c: Column | str, labels: Iterable[str]) -> Column:
    """True for present values outside ``labels``; NULL is dropped."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(labels))


def mentions_any(c: Column | str, words: Iterable[str]) -> Column:
    """Case-sensitive substring test for any of ``words``; NULL never matches."""
    c = _col(c)
    return F.coalesce(reduce(lambda a, b: a | b, [c.contains(w) for w in words]), F.lit(False))
