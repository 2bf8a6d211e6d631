"""Reading casualty counts typed by hand.

Counts arrive as free text: ``3``, ``3.0``, `` 7 ``, ``2.5``, ``1,200``,
``many``, ``Nan``, empty, ``-1`` or values past the int range. A count is
read as a decimal number after trimming white space and truncated toward
zero; anything else, including NaN or infinity spellings and thousands
separators, gives NULL, as does a value outside the int range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

NOT_A_NUMBER = "not a number"
OUT_OF_RANGE = "out of range"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _as_double(c: Column | str) -> Column:
    t = trim_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """The count as an int, truncated toward zero; NULL when unreadable."""
    return _as_double(c).try_cast("int")


def count_problem(c: Column | str) -> Column:
    """Why a present count gives no int: ``not a number`` or ``out of range``.

    NULL when the count is absent (NULL, blank or exactly ``Nan``) or reads
    as an int.
    """
    c = _col(c)
    t = trim_space(c)
    absent = c.isNull() | (t == "") | (c == F.lit("Nan"))
    d = _as_double(c)
    return (
        F.when(absent, F.lit(None).cast("string"))
        .when(d.isNull(), F.lit(NOT_A_NUMBER))
        .when(d.try_cast("int").isNull(), F.lit(OUT_OF_RANGE))
    )
