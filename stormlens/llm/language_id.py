"""Language identification in two steps.

First the family of languages is decided, then the language within it. Both
decisions are votes of linear support vector machines, one for every pair of
families and every pair of languages of one family, over the letter trigrams
of the whole text. Each machine is fitted in a task of its own.
"""

from __future__ import annotations


from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm.texts import LOWER, map_texts

#: Family of each language by its ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne or pa sa sd si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id jv ms su",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNKNOWN = "und"
#: Most texts of a language that a machine is fitted on.
LANGUAGE_SAMPLE = 1_000
DIMENSIONS = 4096
_ROWS_AT_ONCE = 1_000

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).translate(LOWER)
_HAS_LETTER = regex.compile(r"\p{L}").search


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def trigrams(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of a text's hashed letter trigrams, a vector of length one."""
    c = np.frombuffer(b" " + (text or b"").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    if len(c) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    mixed = ((c[:-2] * 961 + c[1:-1] * 31 + c[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    return np.sqrt(np.bincount(mixed, minlength=DIMENSIONS) / len(mixed)).astype(np.float32)


def fit_machine(rows: np.ndarray, side: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss; ``side`` is 1 or -1.

    Both sides weigh the same however many texts they have.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weigh = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    at = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; rows have a squared length of two
        lacking = np.maximum(1 - side * (rows @ ahead), 0)
        after = ahead - 0.25 * ((-2 * weigh * side * lacking) @ rows + penalty * ahead)
        ahead = after + step / (step + 3) * (after - at)
        at = after
    return at.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages per family, and a machine for every pair of families and of languages in one family."""

    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    machines: np.ndarray

    def _winners(self, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the name that wins most votes, then the largest margins, and the least margin it won or lost by."""
        at = {n: i for i, n in enumerate(names)}
        votes = np.zeros((len(margins), len(names)))
        least = np.full(votes.shape, np.inf)
        for k, (a, b) in enumerate(self.pairs):
            if a in at and b in at:
                m = margins[:, k]
                for name, own in ((a, m), (b, -m)):
                    votes[:, at[name]] += (own > 0) + np.tanh(own) / 1000
                    least[:, at[name]] = np.minimum(least[:, at[name]], own)
        best = votes.argmax(1)
        return best, least[np.arange(len(best)), best]

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        """The language of each text, ``und`` for one without a letter, and how sure that is."""
        named, sure = [], []
        families = sorted(self.languages)
        for start in range(0, len(texts), _ROWS_AT_ONCE):
            part = texts[start : start + _ROWS_AT_ONCE]
            margins = np.array([trigrams(t) for t in part]) @ self.machines[:, :-1].T + self.machines[:, -1]
            family, by = self._winners([f"family {f}" for f in families], margins)
            within = {f: self._winners(self.languages[families[f]], margins) for f in set(family.tolist())}
            for i, t in enumerate(part):
                language, margin = (x[i] for x in within[family[i]])
                known = _HAS_LETTER((t or b"").decode(errors="replace")) is not None
                named.append(self.languages[families[family[i]]][language] if known else UNKNOWN)
                sure.append(float(1 / (1 + np.exp(-4 * min(margin, by[i], 10)))) if known else 0.0)
        return named, sure


def fit(docs: DataFrame, text: str, language: str, key: str) -> LanguageModel:
    """Fit on texts of known language, at most about ``LANGUAGE_SAMPLE`` of each, drawn by a hash of ``key``."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    languages = defaultdict(list)
    for name in sorted(counts):
        languages[family_of(name)].append(name)
    pairs = [(f"family {a}", f"family {b}") for a, b in combinations(sorted(languages), 2)]
    pairs += [pair for names in languages.values() for pair in combinations(names, 2)]
    if not pairs:
        return LanguageModel(dict(languages), [], np.zeros((0, DIMENSIONS + 1), np.float32))

    # A language's share of its table, and of that the share that stands for its family.
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    limit = {name: min(1.0, LANGUAGE_SAMPLE / n) for name, n in counts.items()}
    for_family = {name: limit[name] / len(languages[family_of(name)]) for name in counts}
    problems = []
    for k, (a, b) in enumerate(pairs):
        for name in counts:
            side = (name == a or f"family {family_of(name)}" == a) - (name == b or f"family {family_of(name)}" == b)
            if side:
                problems.append((name, k, side, for_family[name] if a.startswith("family ") else limit[name]))
    table = docs.sparkSession.createDataFrame(problems, "language string, problem int, side int, share double")
    top = F.lit(0.0)
    for name, share in limit.items():
        top = F.when(F.col(language) == name, share).otherwise(top)
    drawn = labelled.where(draw < top)
    new = T.StructType().add("row", "binary")
    rows = map_texts(
        drawn, text, {"language": F.col(language), "draw": draw}, new, lambda: lambda texts: [[trigrams(t).tobytes() for t in texts]]
    )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        matrix = np.frombuffer(b"".join(group["row"]), np.float32).reshape(len(group), DIMENSIONS)
        fitted = fit_machine(matrix, group["side"].to_numpy(np.float32))
        return pd.DataFrame({"problem": [group["problem"].iloc[0]], "machine": [fitted.tobytes()]})

    dealt = rows.join(F.broadcast(table), "language").where("draw < share").select("problem", "side", "row")
    fitted = dealt.groupBy("problem").applyInPandas(fit_group, "problem int, machine binary").collect()
    machines = np.zeros((len(pairs), DIMENSIONS + 1), np.float32)
    for r in fitted:
        machines[r.problem] = np.frombuffer(r.machine, np.float32)
    return LanguageModel(dict(languages), pairs, machines)


def identify(docs: DataFrame, text: str, keep: dict[str, Column], model: LanguageModel) -> DataFrame:
    """Return the ``keep`` columns, each whole text's ``language`` and its ``score`` from 0 to 1.

    NULL texts, texts without a letter, and all texts if the model knows no
    language, are ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        if not shared.value.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        return shared.value.predict(texts)

    return map_texts(docs, text, keep, T.StructType().add("language", "string").add("score", "double"), lambda: compute)
