"""Running a function over whole texts in Arrow batches.

Texts reach the function as UTF-8 bytes (a NULL text as ``None``), a few
megabytes at a time, so a task's memory does not depend on how many rows an
Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 << 20

#: Maps ASCII upper-case letters to lower case and leaves every other byte alone.
LOWER = bytes(range(256)).lower()

Compute = Callable[[list[bytes | None]], Sequence]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts take about ``limit`` bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    text: Column | str,
    keep: dict[str, Column],
    new: T.StructType,
    prepare: Callable[[], Compute],
) -> DataFrame:
    """Return the ``keep`` columns of every row and the ``new`` ones computed from its text.

    ``prepare`` runs once per task and returns the function that turns a list
    of texts into one sequence of values per new column.
    """
    rows = docs.select(
        *(c.alias(f"k{i}") for i, c in enumerate(keep.values())),
        (F.col(text) if isinstance(text, str) else text).cast("string").alias("text"),
    )
    kept = len(keep)
    schema = T.StructType([T.StructField(n, rows.schema[i].dataType) for i, n in enumerate(keep)] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, kept):
                columns = compute(part.column(kept).cast(pa.binary()).to_pylist())
                made = [pa.array(c, arrow.field(kept + i).type) for i, c in enumerate(columns)]
                old = [part.column(i).cast(arrow.field(i).type) for i in range(kept)]
                yield pa.RecordBatch.from_arrays(old + made, schema=arrow)

    return rows.mapInArrow(run, schema)


def in_fold(key: Column | str, folds: int, fold: int) -> Column:
    """Whether a row's key, written as text, falls into ``fold`` of ``folds`` by CRC-32; a NULL key counts as empty text."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % folds == fold


def whole_row(docs: DataFrame) -> Column:
    """All columns as one, so that no name can clash with those an operator adds."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns))
