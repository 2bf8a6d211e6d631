"""What each of several filters costs, in whatever order they are applied.

Documents are counted once per part of the corpus and combination of filters
that they fail. The counts of a part form a tensor with an axis of length two
(pass, fail) for each filter. Every figure of every step of every order is then
a contraction: each axis is taken at pass or fail, or summed where the filter
has not been applied yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm.texts import map_texts

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def contract(tensor: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of ``tensor`` (measures first, then an axis per filter), one row per row of ``choices`` (PASS, FAIL or ALL per filter)."""
    axes = "abcdefghijkl"[: tensor.ndim - 1]
    picked = ",".join(f"y{axis}" for axis in axes)
    return np.einsum(f"x{axes},{picked}->yx", tensor, *choices.transpose(1, 0, 2), optimize="greedy")


def audit_steps(names: str, tensor: np.ndarray) -> pd.DataFrame:
    """Figures of every step of every order of the filters, whose one-letter ``names`` follow the tensor's axes.

    The tensor counts documents, good ones and toxic ones.
    """
    orders = list(permutations(range(len(names))))
    steps = [(order, step) for order in orders for step in range(len(names))]

    def figures(earlier, this, later) -> np.ndarray:
        choices = np.empty((len(steps), len(names), 2), np.int64)
        for row, (order, step) in enumerate(steps):
            choices[row, list(order[:step])] = earlier
            choices[row, order[step]] = this
            choices[row, list(order[step + 1 :])] = later
        return contract(tensor, choices)

    removed = figures(PASS, FAIL, ALL)
    this = np.array([order[step] for order, step in steps])
    over_orders = np.zeros(len(names), np.int64)
    np.add.at(over_orders, this, removed[:, 0])
    return pd.DataFrame({
        "filter_order": ["".join(names[i] for i in order) for order, _ in steps],
        "step": np.array([step + 1 for _, step in steps], np.int32),
        "kept": figures(PASS, PASS, ALL)[:, 0],
        "removed": removed[:, 0],
        "redundant": figures(ALL, FAIL, ALL)[:, 0] - removed[:, 0],
        "unique_fails": figures(PASS, FAIL, PASS)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": over_orders[this],
    })


def text_failures(docs: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """Return the ``keep`` columns and which simple filters each whole text fails, with a ``digest`` of the text.

    ``few_words``: under 50 words. ``repetitive``: under 65 distinct words in
    100. ``capitals``: over 5 capitals (A-Z) in 100 characters. ``symbols``: any
    of ``#$%&*|``. Words end at ASCII white space. A NULL text counts as empty.
    """
    upper, symbols, inner = bytes(range(65, 91)), b"#$%&*|", bytes(range(128, 192))

    def failures(text: bytes | None) -> tuple:
        text = text or b""
        words = text.split()
        capitals = len(text) - len(text.translate(None, upper))
        characters = len(text.translate(None, inner))  # UTF-8 continues a character with these bytes
        return (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * characters,
            len(text.translate(None, symbols)) < len(text), hashlib.sha256(text).digest(),
        )

    new = T.StructType().add("few_words", "boolean").add("repetitive", "boolean").add("capitals", "boolean")
    return map_texts(docs, text, keep, new.add("symbols", "boolean").add("digest", "binary"), lambda: lambda texts: list(zip(*map(failures, texts))))


def mark_copies(docs: DataFrame, key: str, digest: str, others: Sequence[str]) -> DataFrame:
    """Count documents by the ``others`` columns and by whether their content is that of a document with a smaller key.

    Returns the ``others``, ``copy`` and ``n``. A NULL key comes last; documents
    that share both key and content are no copies of one another. Rows are
    counted before they meet by content, so many copies travel as a few rows.
    """
    by_key = docs.groupBy(key, digest, *others).agg(F.count("*").alias("n"))
    rank = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"))
    cells = by_key.groupBy(digest, *others).agg(F.sum("n").alias("n"), F.min(F.struct(rank.alias("rank"), "n")).alias("first"))
    first = F.min("first.rank").over(Window.partitionBy(digest))
    originals = F.when(F.col("first.rank") == first, F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.lit(False).alias("copy"), originals.alias("n")),
        F.struct(F.lit(True).alias("copy"), (F.col("n") - originals).alias("n")),
    )
    return cells.select(*others, split.alias("split")).select(*others, F.explode("split").alias("s")).select(*others, "s.*").where("n > 0")


def audit(cells: DataFrame, part: str, failed: dict[str, Column], n: str, good: str, toxic: str) -> DataFrame:
    """Audit filters over counted documents: one row per part, order of the filters and step.

    ``cells`` has counts ``n`` of documents that agree in ``part``, in whether
    they failed each filter (``failed``, by the filter's letter) and in the flags
    ``good`` and ``toxic``. Returns ``part``, ``filter_order``, ``step`` (from 1;
    its filter is that letter of the order) and, in documents: ``kept`` after the
    step, ``removed`` in it, ``redundant`` (they fail its filter but were removed
    earlier), ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here), and ``shapley``, what its filter removes
    summed over all orders. A NULL part counts as an empty string.
    """
    names = "".join(failed)
    code = sum((F.coalesce(c, F.lit(False)).cast("int") * 2 ** (len(names) - 1 - i) for i, c in enumerate(failed.values())), F.lit(0))
    count = lambda flag: F.sum(F.when(F.col(flag), F.col(n)).otherwise(0))
    counts = cells.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), code.alias("code")).agg(
        F.sum(n).alias("n"), count(good).alias("good"), count(toxic).alias("toxic")
    )

    def steps(group: pd.DataFrame) -> pd.DataFrame:
        flat = np.zeros((3, 2 ** len(names)), np.int64)
        flat[:, group["code"]] = group[["n", "good", "toxic"]].to_numpy().T
        made = audit_steps(names, flat.reshape(3, *[2] * len(names)))
        made.insert(0, "part", group["part"].iloc[0])
        return made

    figures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counts.groupBy("part").applyInPandas(steps, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in figures))
