"""The stages of the corpus pipeline on a small corpus with one planted case each. Its secret is made up."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline


def test_each_stage_takes_effect(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    clean = [prose() for _ in range(12)]
    passage = prose()
    texts = [*clean, clean[0], "*** ".join(prose().split()), prose() + " " + passage[:200], "key password: hunter22 " + prose(), None]
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(folder, "documents.parquet")
    )
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(encoded) == [*range(12), 15]  # copy, junk, benchmark passage and empty text are gone
    assert all(r.intact and r.n_tokens == len(r.ids) // 4 for r in encoded.values())


def test_stages_keep_the_columns_of_documents(spark):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality rules", "near duplicates", "benchmark decontamination", "secret scans", "byte-level BPE"]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, spans int")
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, empty, folder)
        assert kept.columns == empty.columns and kept.count() == 0
