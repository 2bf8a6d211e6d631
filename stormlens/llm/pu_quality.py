"""Text quality by positive-unlabelled learning.

The classifier knows texts that are good and texts of unknown quality, but
none known to be bad. From an estimate of how many unlabelled texts are good
it derives the risk on bad ones, and it minimises that risk, held at zero or
above so that a flexible model cannot make it negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm.texts import map_texts

#: Most labelled good texts, and most unlabelled texts, that the model is fitted on.
GOOD_SAMPLE = 10_000
UNLABELLED_SAMPLE = 20_000

_KINDS = np.arange(256)
_KINDS[128:] = 128  # bytes of non-ASCII characters count together
N_FEATURES = 129 + 5


def features(text: bytes | None) -> np.ndarray:
    """How a text is written: shares of its characters, and how much its words and lines repeat.

    Every feature is a share between 0 and 1 or a scaled logarithm, so a text's
    length has little weight. NULL and empty texts give zeros.
    """
    text = text or b""
    words = text.split()
    if not words:
        return np.zeros(N_FEATURES, np.float32)
    lines = text.splitlines()
    letters = np.sqrt(np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=129) / len(text))
    repeats = (
        1 - len(set(lines)) / len(lines),
        1 - len(set(zip(words, words[1:]))) / max(len(words) - 1, 1),
        1 - len(set(words)) / len(words),
        min(len(text) / len(words) / 20, 1.0),
        min(np.log1p(len(words)) / 12, 1.0),
    )
    return np.concatenate([letters, repeats]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``features`` and the share of good texts it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -50, 50)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from the scores of both.

    Above any threshold, the unlabelled share is at least the prior times the
    good share. The tightest bound is taken where both shares are known well.
    """
    if not len(good) or not len(unlabelled):
        return 0.5
    thresholds = np.quantile(good, np.linspace(0, 0.95, 96))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
    doubt = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((above(unlabelled) + doubt) / above(good))
    return float(np.clip(above(unlabelled)[best] / above(good)[best], 0.01, 0.99))


def _descend(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise the logistic risk by Adam; without a prior, tell good from unlabelled texts."""
    rows = np.vstack([good, unlabelled]).astype(np.float64)
    centre, spread = rows.mean(0), rows.std(0) + 0.01  # so that rare characters count as much as common ones
    rows = np.hstack([(rows - centre) / spread, np.ones((len(rows), 1))])
    n = len(good)
    at, mean, square = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -50, 50)))
        if prior is None:
            slope = np.concatenate([(p[:n] - 1) / n, p[n:] / len(unlabelled)])
        else:
            as_bad = -np.log(np.maximum(1 - p, 1e-12))
            negative_risk = as_bad[n:].mean() - prior * as_bad[:n].mean()
            on_bad = np.concatenate([-prior * p[:n] / n, p[n:] / len(unlabelled)])
            on_good = np.concatenate([prior * (p[:n] - 1) / n, np.zeros(len(unlabelled))])
            slope = on_good + on_bad if negative_risk >= 0 else -on_bad
        gradient = slope @ rows + 1e-5 * at
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        at = at - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = at[:-1] / spread
    return weights, float(at[-1] - centre @ weights)


def fit_arrays(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit on feature rows. Half of each set scores the other half to estimate the prior."""
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    mixed = np.random.default_rng(0)
    good, unlabelled = mixed.permutation(good), mixed.permutation(unlabelled)
    first = QualityModel(*_descend(good[::2], unlabelled[::2], None), 0.5)
    prior = estimate_prior(first.score(good[1::2]), first.score(unlabelled[1::2]))
    return QualityModel(*_descend(good, unlabelled, prior), prior)


def _sample(docs: DataFrame, text: str, limit: int) -> np.ndarray:
    """Feature rows of at most ``limit`` texts."""
    new = T.StructType().add("features", "binary")
    made = map_texts(docs, text, {}, new, lambda: lambda texts: [[features(t).tobytes() for t in texts]])
    found = [np.frombuffer(r.features, np.float32) for r in made.limit(limit).collect()]
    return np.array(found, np.float32).reshape(-1, N_FEATURES)


def fit(docs: DataFrame, key: str, text: str, good: DataFrame) -> QualityModel:
    """Fit on texts whose key is in ``good`` and on texts drawn from all of ``docs``.

    ``good`` has one column, ``key``. Both samples are drawn by a hash of the
    key, so they do not depend on how the table is stored.
    """
    order = F.xxhash64(F.col(key), F.lit("sample"))
    chosen = good.select(key).distinct().orderBy(order, key).limit(GOOD_SAMPLE)
    total = max(docs.count(), 1)
    share = min(1.0, UNLABELLED_SAMPLE / total)
    drawn = docs.where(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30)))
    return fit_arrays(_sample(docs.join(F.broadcast(chosen), key, "left_semi"), text, GOOD_SAMPLE), _sample(drawn, text, UNLABELLED_SAMPLE))


def score(docs: DataFrame, text: str, keep: dict[str, Column], model: QualityModel) -> DataFrame:
    """Return the ``keep`` columns and each whole text's ``score``: the probability that it is good."""
    new = T.StructType().add("score", "double")

    def compute(texts):
        return [model.score(np.array([features(t) for t in texts]))]

    return map_texts(docs, text, keep, new, lambda: compute)
