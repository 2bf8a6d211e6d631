"""Tokens and short phrases from tweet text, as array expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters (any script).
LETTER_RUN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Lower-cased letter runs with stop words removed; empty for NULL text."""
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(LETTER_RUN), 0)
    words = F.transform(runs, F.lower)  # lower-casing first could split a run, as in "İzmir"
    stop = list(stop_words)
    if stop:
        words = F.filter(words, lambda w: ~w.isin(stop))
    return words


def phrases(words: Column | str) -> Column:
    """Single words plus pairs of adjacent words, joined by one space."""
    words = _col(words)
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.transform(following, lambda w, i: F.concat(words[i], F.lit(" "), w))
    return F.concat(words, pairs)
