"""Encoding equals the reference tokenizer library; decoding gives the text back."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stormlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, parse_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def both():
    with open(RANKS, "rb") as f:
        ranks = parse_ranks(f.read())
    return ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aeinrst é漢\n 1'", max_size=200))
def test_any_text(both, text):
    ours, library = both
    text = text.encode(errors="replace").decode()
    ids = ours.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert ours.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 20_000, "ha" * 5_000, " " * 5_000 + "x", "é" * 3_000])
def test_long_pieces(both, text):
    ours, library = both
    assert ours.encode(text).tolist() == library.encode_ordinary(text)


def test_table_with_odd_rows(spark, both):
    rows = [(1, "Plain text, 12 words", "x"), (1, "Plain text, 12 words", "x"), (None, "", "y"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_texts(docs, "text", {"doc_id": F.col("doc_id")}, RANKS).collect()
    want = [(k, both[1].encode_ordinary(t or "")) for k, t, _ in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=str) == sorted(want, key=str)
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)
    assert encode_texts(docs.limit(0), "text", {"doc_id": F.col("doc_id")}, RANKS).count() == 0
