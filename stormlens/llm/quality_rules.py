"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes to keep it, to reject it,
or abstains. Expectation-maximisation estimates from the votes alone how often
each rule is right. The posterior probability that a text is good then decides,
instead of asking that it pass every rule.

Everything is an expression over columns: texts are measured where they lie,
and the estimation reads one row per pattern of votes, of which there are at
most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlens.llm.texts import whole_row
from stormlens.workspace import new_version, shared_dir

KEEP, REJECT, ABSTAIN = 1, -1, 0
#: Words in a row that count as repeated, a power of two.
REPEAT_WINDOW = 8

#: Lower-case letters, and letters and marks of scripts that have no case.
PLAIN = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
#: Scripts written without spaces between words. Two of their letters count as a term, as a word does elsewhere.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"

MEASURES = (
    "n_words", "n_terms", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_not_plain", "n_shouts",
)


@dataclass(frozen=True)
class Rule:
    """Votes on ``part`` / ``whole``: reject from ``bad`` on, keep up to ``good`` if that is given, else abstain.

    Most rules know one fault and say nothing about texts without it: most poor
    texts have a single fault, and votes of the other rules would hide it.
    """

    name: str
    part: str
    whole: str
    bad: float
    good: float | None = None

    def vote(self) -> Column:
        share = F.col(self.part) / F.nullif(F.col(self.whole), F.lit(0))
        vote = F.when(share >= self.bad, REJECT)
        return (vote if self.good is None else vote.when(share <= self.good, KEEP)).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols", "n_terms", bad=0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", bad=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", bad=0.3),
    Rule("shouts", "n_shouts", "n_terms", bad=0.2),
    Rule("long_words", "word_chars", "n_terms", bad=20.0),
    Rule("plain_letters", "n_not_plain", "word_chars", bad=0.5, good=0.1),
)


def measure(docs: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """Return the ``keep`` columns and the ``MEASURES`` of every whole text.

    Words are runs of characters other than ASCII white space; NULL has none.
    ``n_terms`` adds the words within runs of ``UNSPACED`` letters.
    ``n_repeat_words`` counts the words that lie in runs of ``REPEAT_WINDOW``
    words found at least twice in the text; ``n_dup_lines`` the lines with a
    word that equal an earlier one.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))

    def count(characters: str, among: Column) -> Column:
        return F.length(F.regexp_replace(among, f"[^{characters}]+", ""))

    kept = [c.alias(f"keep{i}") for i, c in enumerate(keep.values())]
    split = docs.select(
        *kept,
        F.filter(F.split(content, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        # What is neither plain nor white space is little, and holds all symbols.
        F.regexp_replace(content, rf"[\x20\x09-\x0Da-z{PLAIN}]+", "").alias("others"),
        # No unspaced script lies below U+0E00, and looking up a character's script takes long.
        count(UNSPACED, F.regexp_replace(content, r"[^\x{0E00}-\x{10FFFF}]+", "")).alias("n_unspaced"),
    )
    kept = [F.col(f"keep{i}") for i in range(len(kept))]
    others = F.col("others")
    counted = split.select(
        *kept, count("#*$%&|<>", others).alias("n_symbols"), count("!", others).alias("n_shouts"),
        F.size("words").alias("n_words"), (F.size("words") + F.floor(F.col("n_unspaced") / 2)).alias("n_terms"),
        F.length(F.array_join("words", "")).alias("word_chars"), F.length(others).alias("n_not_plain"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
    )
    length = 1
    while length < REPEAT_WINDOW:  # the hash of a run comes from those of its halves
        counted = counted.withColumn("runs", F.transform("runs", lambda h, i: F.xxhash64(h, F.get("runs", i + length))))
        length *= 2
    counted = counted.withColumn("runs", F.slice("runs", 1, F.greatest(F.col("n_words") - REPEAT_WINDOW + 1, F.lit(0))))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    repeated = counted.withColumn(
        "placed", F.when(F.size("runs") > F.size(F.array_distinct("runs")), placed)
    ).withColumn(
        "starts", F.sort_array(F.transform(F.filter("placed", lambda p, i: (
            F.coalesce(F.get("placed", i - 1).run == p.run, F.lit(False)) | F.coalesce(F.get("placed", i + 1).run == p.run, F.lit(False))
        )), lambda p: p.at)),
    )
    covered = F.transform("starts", lambda s, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(REPEAT_WINDOW))))
    total = F.coalesce(F.aggregate(covered, F.lit(0), add), F.lit(0))
    measured = repeated.withColumn("n_repeat_words", total)
    return measured.select(*(c.alias(n) for c, n in zip(kept, keep)), *(F.col(m).cast("long").alias(m) for m in MEASURES))


@dataclass(frozen=True)
class RuleModel:
    """Rules and how often each is right when it votes."""

    rules: tuple[Rule, ...]
    accuracies: tuple[float, ...]

    def weights(self) -> list[float]:
        """What each rule's vote adds to the log odds that a text is good."""
        return [math.log(a / (1 - a)) for a in self.accuracies]

    def probability(self) -> Column:
        """Posterior probability that a measured text is good; one half where no rule votes."""
        odds = (r.vote() * w for r, w in zip(self.rules, self.weights()))
        return 1 / (1 + F.exp(-reduce(add, odds)))


def estimate(patterns: dict[tuple[int, ...], int], rules: tuple[Rule, ...], tolerance: float = 1e-6) -> RuleModel:
    """Expectation-maximisation over how often each pattern of votes occurs, until no accuracy moves.

    Good and bad texts are taken to be equally likely before any vote, and
    every rule to be right four times in five until votes of others say
    otherwise.
    """
    model = RuleModel(rules, (0.8,) * len(rules))
    given = [sum(n for votes, n in patterns.items() if votes[i]) for i in range(len(rules))]
    while True:
        weights, right = model.weights(), [0.0] * len(rules)
        for votes, n in patterns.items():
            good = 1 / (1 + math.exp(-sum(v * w for v, w in zip(votes, weights))))
            for i, vote in enumerate(votes):
                right[i] += n * {KEEP: good, REJECT: 1 - good, ABSTAIN: 0}[vote]
        after = tuple(min(max((r + 8) / (g + 10), 0.5), 0.99) for r, g in zip(right, given))
        before, model = model.accuracies, RuleModel(rules, after)
        if max(abs(a - b) for a, b in zip(before, after)) < tolerance:
            return model


def fit(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> RuleModel:
    """Estimate from the votes alone how often each rule is right; 3 to the number of rules patterns reach the driver at most."""
    counted = measured.groupBy(*(r.vote().alias(f"vote{i}") for i, r in enumerate(rules))).count()
    return estimate({tuple(row[:-1]): row[-1] for row in counted.collect()}, rules)


def base_failed(length: str = "n_words") -> Column:
    """Whether a measured text has under twenty words (by the measure ``length``) or mostly repeats itself."""
    return (F.col(length) < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def keep_good(docs: DataFrame, text: str) -> DataFrame:
    """The rows of ``docs`` whose whole text the rules together find good, with all their columns.

    Texts with under twenty terms go, NULL and empty ones too. Terms count words
    within unspaced scripts, so a Chinese or Thai text isn't taken for a short one.
    """
    table = new_version(docs.sparkSession, "measured_texts")
    measure(docs, text, {"document": whole_row(docs)}).write.parquet(table)  # measured once, for the votes and the verdict
    measured = docs.sparkSession.read.parquet(table)
    good = fit(measured).probability() >= 0.5
    return measured.where(~base_failed("n_terms") & good).select("document.*")
