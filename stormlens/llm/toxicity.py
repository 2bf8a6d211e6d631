"""Toxic texts, also where words are disguised.

Writers hide words by look-alike characters (``1d10t``), spaced letters
(``i d i o t``) and stretched ones (``iiidiot``). Each suspicious stretch is
read as a lattice of the letters it may stand for, and the most likely path
under a character language model of the corpus replaces it. The restored text
is then scored by words and word beginnings that toxic texts share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm.texts import LOWER, map_texts, slices

#: Most labelled texts, toxic or not, that the words are learned from.
LABEL_SAMPLE = 12_000

#: Letters that a character is used for in disguised words, and what a reader is assumed to pay for each swap.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t",
}
SWAP_COST, STAY_COST, SHRINK_COST = 1.0, 5.0, 0.5

#: Letters tell little about where words end, so of spaced letters up to so many readings count whose cost is this close to the least.
READINGS, CLOSE = 8, 3.0

#: Latin letters as UTF-8 bytes, and the characters that may stand for one.
_LETTERS, _SIGNS = rb"a-z\x80-\xbf\xc3-\xc9", rb"0-9@$!|+"
_NOT_INSIDE = rb"(?<![a-z0-9])(?<![\xc3-\xc9][\x80-\xbf])"
_ONE = rb"(?:[a-z%b]|[\xc3-\xc9][\x80-\xbf])(?![@$!|+]*[a-z0-9\xc3-\xc9])" % _SIGNS

#: Four single characters or more with one separator each, or a word with letters and signs or a letter three times.
SUSPICIOUS = re.compile(
    _NOT_INSIDE + rb"%b(?:[ .*_-]%b){3,}" % (_ONE, _ONE)
    + rb"|" + _NOT_INSIDE + rb"(?<![@$!|+])(?![\x80-\xbf])"
    + rb"(?:(?=[%b]*[%b])(?=[%b]*[%b])|(?=[%b]*?([a-z])\1\1))[%b%b]+" % (_SIGNS, _LETTERS, _LETTERS, _SIGNS, _LETTERS, _LETTERS, _SIGNS)
)
_LETTER = re.compile(rb"[a-z\xc3-\xc9]")
_SEPARATORS = re.compile(r"[ .*_-]")
_RUN = re.compile(r"[ .*_-]|(.)(?:[ .*_-]?\1)*", re.S)

#: Character classes of the language model: a to z, bytes of non-ASCII characters by their last bits, 0 for all others.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 37
CLASSES = 64

#: Lengths of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6, 7)


def count_trigrams(docs: DataFrame, text: str) -> np.ndarray:
    """How often each run of three character classes occurs in all texts; the table's size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                joined = b" \0".join(t or b"" for t in part.column(0).cast(pa.binary()).to_pylist()).translate(LOWER)
                c = _CLASS[np.frombuffer(b"\0" + joined + b"\0", np.uint8)]
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["at", "n"])

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    table = np.zeros(CLASSES**3)
    for row in rows.collect():
        table[row.at] = row.n
    return table


def letter_costs(trigrams: np.ndarray) -> np.ndarray:
    """Negative log probability of a character class after two others, smoothed by the shorter context."""
    three = trigrams.reshape(CLASSES, CLASSES, CLASSES)
    two = three.sum(0) + 0.1
    after_one = two / two.sum(1, keepdims=True)
    return -np.log((three + 5 * after_one) / (three.sum(2, keepdims=True) + 5))


class Restorer:
    """Rewrites disguised words as the letters they most likely stand for."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()
        self.read = lru_cache(100_000)(self._read)

    def _options(self, run: str, last: bool) -> list[tuple[float, str]]:
        """What a separator or a run of one repeated character may stand for, with its cost."""
        if _SEPARATORS.match(run):
            return [(0.0, ""), (0.0, " ")]
        letters = _SEPARATORS.sub("", run)[:3]  # longer runs mean no more than three
        letter, times = letters[0], len(letters)
        found = [(SWAP_COST * times, s * times) for s in LOOKS_LIKE.get(letter, "")]
        found.append((STAY_COST * times if found else 0.0, letters))
        if times > 2:
            found += [(c / times * n + SHRINK_COST, s[:n]) for c, s in found[:] for n in (1, 2)]
        if len(run) > 1 and _SEPARATORS.match(run[1]):
            found += [(c, f"{s[:n]} {s[n:]}") for c, s in found[:] for n in range(1, len(s))]
        if last and letter in "!|+":
            found.append((0.0, ""))  # punctuation after the word
        return found

    def _read(self, word: bytes) -> bytes:
        """The cheapest path through the lattice of ``word``, by Viterbi over the last two characters.

        Spaced letters give all readings that are close to the cheapest, one after another.
        """
        most = READINGS if _SEPARATORS.search(text := word.decode("latin-1")) else 1
        paths: dict[tuple[int, int], list[tuple[float, tuple]]] = {(0, 0): [(0.0, ())]}
        for run in _RUN.finditer(text):
            ahead: dict[tuple[int, int], list[tuple[float, tuple]]] = {}
            options = self._options(run.group(), run.end() == len(text))
            for (a, b), before in paths.items():
                for price, letters in options:
                    x, y, added = a, b, price
                    for letter in letters:
                        c = int(_CLASS[ord(letter)])
                        x, y, added = y, c, added + self.costs[x][y][c]
                    ahead.setdefault((x, y), []).extend((cost + added, (so_far, letters)) for cost, so_far in before)
            paths = {at: sorted(found, key=itemgetter(0))[:most] for at, found in ahead.items()}
        ends = [(cost + self.costs[a][b][0], path) for (a, b), found in paths.items() for cost, path in found]
        ends = sorted(ends, key=itemgetter(0))[:most]
        return " ".join(self._spell(path) for cost, path in ends if cost <= ends[0][0] + CLOSE).encode("latin-1")

    @staticmethod
    def _spell(path: tuple) -> str:
        """The letters along a path, which holds the way so far and its last letters."""
        parts = []
        while path:
            path, letters = path
            parts.append(letters)
        return "".join(reversed(parts))

    def restore(self, text: bytes | None) -> bytes:
        """The text with A-Z as lower case and disguised words restored."""

        def word(found: re.Match) -> bytes:
            own = found.group()
            if not _LETTER.search(own):  # a row of numbers
                return own
            return (self.read if len(own) <= 64 else self._read)(own)

        return SUSPICIOUS.sub(word, (text or b"").translate(LOWER))


_WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def word_features(restored: bytes) -> dict[bytes, list[bytes]]:
    """The distinct words of a text, each with its features: the word in full and how it begins."""
    return {w: [w + b"$", *(w[:n] for n in BEGINNINGS if len(w) >= n)] for w in set(restored.translate(_WORD_BYTES).split())}


def learn_words(labelled: DataFrame, text: str, toxic: str, costs: np.ndarray) -> dict[bytes, float]:
    """Features that mark toxic texts, each with the share of toxic texts among those that have it.

    A feature counts if a cautious estimate of that share is above one half and
    at least one toxic text in a hundred (and four) has it.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(costs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen = Restorer(shared.value), {0: Counter(), 1: Counter()}
        for batch in batches:
            for part in slices(batch, 0):
                for t, label in zip(part.column(0).cast(pa.binary()).to_pylist(), part.column(1).to_pylist()):
                    own = {f for made in word_features(restorer.restore(t)).values() for f in made}
                    seen[label].update(own)
                    seen[label][b""] += 1
        for label, counts in seen.items():
            rows = [pa.array(counts.keys(), pa.binary()), pa.array([label] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(rows, ["feature", "toxic", "n"])

    rows = labelled.select(F.col(text).cast("string"), F.col(toxic).cast("int")).mapInArrow(count, "feature binary, toxic int, n long")
    by_feature = rows.groupBy("feature").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("hits"), F.sum("n").alias("n")
    )
    texts = labelled.agg(F.coalesce(F.sum(F.col(toxic).cast("int")), F.lit(0))).first()[0]
    least = max(4, texts // 100)
    share, z = F.col("hits") / F.col("n"), 1.96
    cautious = (share + z * z / (2 * F.col("n")) - z * F.sqrt((share * (1 - share) + z * z / (4 * F.col("n"))) / F.col("n"))) / (1 + z * z / F.col("n"))
    found = by_feature.where((F.col("hits") >= least) & (cautious > 0.5) & (F.length("feature") > 0))
    return {bytes(r.feature): (r.hits + 0.5) / (r.n + 1) for r in found.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """Letter costs, toxic words with their shares, and how a text's evidence becomes a probability."""

    costs: np.ndarray
    words: dict[bytes, float]
    weights: np.ndarray

    def evidence(self) -> Callable[[bytes | None], tuple[float, float, float, float]]:
        """A function from a text to the log-odds of its toxic words, their number, its length and a constant."""
        restorer, known = Restorer(self.costs), self.words

        def one(text: bytes | None) -> tuple[float, float, float, float]:
            made = word_features(restorer.restore(text)).values()
            shares = [max(known.get(f, 0.0) for f in own) for own in made if not known.keys().isdisjoint(own)]
            return float(sum(np.log(s / (1 - s)) for s in shares)), float(len(shares)), float(np.log1p(len(made))), 1.0

        return one


def fit_weights(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a slight pull to zero."""
    at = np.zeros(evidence.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(evidence @ at, -30, 30)))
        slope = evidence.T @ (p - toxic) + 0.1 * at
        bend = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(len(at))
        at = at - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return at


def fit(docs: DataFrame, key: str, text: str, labels: DataFrame, toxic: str) -> ToxicityModel:
    """Learn the character model from all texts, and toxic words from labelled ones.

    ``labels`` has ``key`` and ``toxic`` (0 or 1; others are left out); at most
    ``LABEL_SAMPLE`` of them are used, drawn by a hash of the key.
    """
    costs = letter_costs(count_trigrams(docs, text))
    order = F.xxhash64(F.col(key), F.lit("sample"))
    chosen = labels.select(key, F.col(toxic).alias("label")).where(F.col("label").isin(0, 1)).orderBy(order, key).limit(LABEL_SAMPLE)
    labelled = docs.select(key, F.col(text).alias("content")).join(F.broadcast(chosen), key)
    words = learn_words(labelled, "content", "label", costs)
    seen = gather_evidence(labelled, "content", {"label": F.col("label")}, ToxicityModel(costs, words, np.zeros(4)))
    rows = np.array([(*r.evidence, r.label) for r in seen.collect()], float).reshape(-1, 5)
    return ToxicityModel(costs, words, fit_weights(rows[:, :4], rows[:, 4]))


def gather_evidence(docs: DataFrame, text: str, keep: dict[str, Column], model: ToxicityModel) -> DataFrame:
    """Return the ``keep`` columns and each whole text's ``evidence``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        one = shared.value.evidence()
        return lambda texts: [[one(t) for t in texts]]

    return map_texts(docs, text, keep, T.StructType().add("evidence", T.ArrayType(T.DoubleType())), prepare)


def score(docs: DataFrame, text: str, keep: dict[str, Column], model: ToxicityModel) -> DataFrame:
    """Return the ``keep`` columns and each whole text's ``score``: the probability that it is toxic.

    NULL and empty texts are scored as texts without toxic words.
    """
    total = reduce(add, (F.col("evidence")[i] * float(w) for i, w in enumerate(model.weights)))
    return gather_evidence(docs, text, keep, model).select(*keep, (1 / (1 + F.exp(-total))).alias("score"))
