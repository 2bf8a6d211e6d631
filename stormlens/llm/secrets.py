"""Scan text versions for secrets, each distinct content once.

Every version is addressed by the digest of its content. A ledger keeps the
findings per content and rule set, so a run scans only content that this rule
set has not seen, adds it to the ledger, and joins the findings back to every
path that holds the content.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm.texts import map_texts, whole_row


@dataclass(frozen=True)
class Rule:
    """A kind of secret: where ``pattern`` matches, ``group`` must have ``least`` characters or the match is dropped."""

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 1


_GAP = rb"""(?:[\s>"']|\\[nrt])"""
_LABEL = rb"(?:[A-Z]+ )*PRIVATE KEY-----"
#: A key runs to its END line. Without one it runs over its headers and as far as base64 goes: long runs anywhere,
#: and shorter ones that fill the line.
_PRIVATE_KEY = (
    rb"-----BEGIN " + _LABEL + rb"(?:(?:[^-]|-(?!----))*-----END " + _LABEL
    + rb"|(?:" + _GAP + rb"+(?:Proc-Type|DEK-Info):\x20*[^\s\\]+)*"
    + rb"(?:" + _GAP + rb"+(?:[A-Za-z0-9+/=]{16,}|[A-Za-z0-9+/=]+(?=\x20*(?:[\r\n\\\"']|\Z))))*)"
)

#: Patterns over UTF-8 bytes, in the order in which findings at the same place are listed.
RULES = (
    Rule(
        "assign",
        rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    Rule("access", rb"AKIA[A-Z0-9]+", least=20),
    Rule("hex", rb"[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

SPAN = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
LEDGER = T.StructType().add("blob", "string").add("rules", "string").add("spans", T.ArrayType(SPAN))


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def scanner(rules: tuple[Rule, ...]):
    """A function from a text's bytes to its findings (kind, start, end) in characters, by start and then by rule."""
    compiled = [(r, re.compile(r.pattern)) for r in rules]

    def scan(text: bytes | None) -> list[tuple[str, int, int]]:
        text = text or b""
        found = sorted(
            (m.start(), number, m.end(), rule.kind)
            for number, (rule, pattern) in enumerate(compiled)
            for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least
        )
        spans, at, characters = [], 0, 0
        for start, _, end, kind in found:
            characters += len(text[at:start].decode(errors="replace"))
            at = start
            spans.append((kind, characters, characters + len(text[start:end].decode(errors="replace"))))
        return spans

    return scan


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger so far; a folder that does not exist yet is an empty ledger."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder):
        return spark.read.schema(LEDGER).parquet(path)
    return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, path: str, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every version of every path, scanning only content that is new to ``rules``.

    ``versions`` has a row per version with its ``path`` and whole ``text``;
    NULL counts as empty. ``ledger`` is a folder that all executors reach;
    it is created on first use and only ever added to. Returns one row per row
    of ``versions``: ``path``, ``blob`` (the content's SHA-256) and ``spans``
    (kind, start, end in characters, end exclusive).
    """
    spark, version = versions.sparkSession, rules_version(rules)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    blob = F.sha2(content, 256)
    known = _ledger(spark, ledger).where(F.col("rules") == version).select("blob")
    unseen = versions.select(blob.alias("blob"), content.alias("text")).dropDuplicates(["blob"]).join(known, "blob", "left_anti")
    new = T.StructType().add("spans", T.ArrayType(SPAN))

    def prepare():
        scan = scanner(rules)
        return lambda texts: [[scan(t) for t in texts]]

    scanned = map_texts(unseen, "text", {"blob": F.col("blob"), "rules": F.lit(version)}, new, prepare)
    scanned.write.mode("append").parquet(ledger)
    findings = _ledger(spark, ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
    # Two runs at once may both add a content; their findings are the same.
    findings = findings.select("blob", "spans").dropDuplicates(["blob"])
    nothing = F.array().cast(T.ArrayType(SPAN))
    return versions.select(F.col(path), blob.alias("blob")).join(findings, "blob", "left").select(
        path, "blob", F.coalesce("spans", nothing).alias("spans")
    )


def mask_secrets(docs: DataFrame, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` with every character of a secret in their text replaced by ``*``.

    Texts keep their length; NULL stays NULL.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        masked = []
        for t, found in zip(texts, spans):
            parts, at = [], 0
            for s in found if t is not None else ():
                if s["end"] > at:
                    start = max(s["start"], at)
                    parts += [t[at:start], "*" * (s["end"] - start)]
                    at = s["end"]
            masked.append(t if not parts else "".join([*parts, t[at:]]))
        return pd.Series(masked, dtype=object)

    rows = docs.select(whole_row(docs).alias("document"), F.col(text).cast("string").alias("content"))
    found = scan_versions(rows, "document", "content", ledger, rules)
    clean = mask(F.col("document")[text], F.col("spans"))
    return found.select(F.col("document").withField(text, clean).alias("document")).select("document.*")
