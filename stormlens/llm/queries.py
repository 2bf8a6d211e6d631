"""The corpus operators applied to a folder of tables, with production settings.

Every function takes the session and the folder, reads the whole table and
returns one row per document or page. The columns are digests and counts that
are cheap to store and compare; the operators' own results (ids, spans,
texts) come from the modules beside this one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.llm import filter_audit, language_id, ngram_lm, prefix_trie, pu_quality, quality_rules, repeated_passages, toxicity
from stormlens.llm.byte_bpe import encode_texts
from stormlens.llm.decontaminate import benchmark_passages
from stormlens.llm.secrets import scan_versions
from stormlens.llm.simhash import near_duplicates
from stormlens.llm.texts import in_fold
from stormlens.llm.url_filter import judge, page_links
from stormlens.sources.tables import table_path
from stormlens.workspace import new_version, shared_dir

#: Hosts and path beginnings that the crawl leaves out or lets through.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def multilingual_ranks() -> str:
    """Path of the multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    docs = _read(spark, data_dir, "documents")
    encoded = encode_texts(docs, "text", {"doc_id": F.col("doc_id")}, ranks_file or multilingual_ranks())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicates(_read(spark, data_dir, "documents"), "doc_id", "text", shingle=4, distance=4)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets found in each document: counts per kind and their spans.

    ``ledger`` keeps findings between runs; without it the run starts a new one.
    """
    ledger = ledger or new_version(spark, "secrets_ledger")
    found = scan_versions(_read(spark, data_dir, "documents"), "doc_id", "text", ledger)
    base = ("assign", "access", "hex")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and in which items."""
    found = benchmark_passages(
        _read(spark, data_dir, "documents"), "doc_id", "text", _read(spark, data_dir, "benchmark"), "item_id", "text", window=10
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is well written, learned from labelled good ones outside the held-out fifth."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    good = labels.where((F.col("quality") == 1) & ~in_fold("doc_id", 5, 0))
    model = pu_quality.fit(docs, "doc_id", "text", good)
    keep = {"doc_id": F.col("doc_id"), "held_out": in_fold("doc_id", 5, 0)}
    scored = pu_quality.score(docs, "text", keep, model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from labelled ones outside the held-out fifth."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = toxicity.fit(docs, "doc_id", "text", labels.where(~in_fold("doc_id", 5, 0)), "toxic")
    keep = {"doc_id": F.col("doc_id"), "held_out": in_fold("doc_id", 5, 0)}
    scored = toxicity.score(docs, "text", keep, model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of each document, and whether the rules together keep it."""
    shared_dir(spark)
    measured = quality_rules.measure(_read(spark, data_dir, "documents"), "text", {"doc_id": F.col("doc_id")}).checkpoint()
    model = quality_rules.fit(measured)
    probability, failed = model.probability(), quality_rules.base_failed()
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (probability >= 0.5)).alias("kept"), probability.alias("quality"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the declared language of those outside the held-out quarter."""
    docs = _read(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~in_fold("doc_id", 4, 2)), "text", "lang", "doc_id")
    keep = {"doc_id": F.col("doc_id"), "held_out": in_fold("doc_id", 4, 2)}
    return language_id.identify(docs, "text", keep, model).withColumnRenamed("language", "lang_pred")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled, by ``URL_RULES`` and by the pages it redirects to or names as canonical."""
    pages = _read(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    return judge(pages, "page_id", "url", page_links(pages, "url", "html"), rules)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of those outside the held-out seventh."""
    docs = _read(spark, data_dir, "documents")
    model = ngram_lm.fit(docs.where(~in_fold("doc_id", 7, 2)), "text")
    keep = {"doc_id": F.col("doc_id"), "held_out": in_fold("doc_id", 7, 2)}
    return ngram_lm.score(docs, "text", keep, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere (200 bytes or more in a row), and a digest of what is left."""
    cut = repeated_passages.cut_repeats(_read(spark, data_dir, "documents"), "doc_id", "text", length=200)
    return cut.select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in each of their 120 orders, per source: short, repetitive, capitals, symbols, exact copies."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    tests = ["few_words", "repetitive", "capitals", "symbols"]
    part = F.coalesce("source", F.lit(""))
    failures = filter_audit.text_failures(docs, "text", {"doc_id": F.col("doc_id"), "part": part})
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failures.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    cells = filter_audit.mark_copies(marked, "doc_id", "digest", ["part", *tests, "good", "toxic"])
    failed = dict(zip("ABCDE", map(F.col, [*tests, "copy"])))
    return filter_audit.audit(cells, "part", failed, "n", "good", "toxic")


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The trie of the conversations' beginnings, with a digest of the ids that end at each node.

    ``conversations`` has ``conv_id`` and ``turns``. Nodes are named by the
    smallest id that begins with them and their depth.
    """
    nodes = prefix_trie.prefix_trie(conversations, "conv_id", "turns")
    ends = prefix_trie.ending_ids(conversations, "conv_id", "turns")
    return nodes.join(ends, "node", "left").select(
        F.col("first").alias("conv_id"), "depth", F.col("parent_first").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
