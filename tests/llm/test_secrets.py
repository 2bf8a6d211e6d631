"""The scan ledger: what is found, and what is scanned again. All secrets here are made up."""

from __future__ import annotations

import base64
import random
import tempfile

from stormlens.llm import secrets

SCHEMA = "path string, text string, blob int"
KEY = "AKIA" + "ABCDEFGH12345678"  # made up for the test
TEXTS = [
    ("a", f"é Password: 'hunter22' and {KEY}", 1), ("b", f"é Password: 'hunter22' and {KEY}", 2), ("c", "token = abc", 3),
    ("d", "password=token:abcdefgh", 4), ("e", "0123456789abcdef01234567 ok", 5), ("f", "", 6), (None, None, 7), ("a", "clean", 8),
]


def spans(rows) -> dict:
    return {(r.path, r.blob): [tuple(s) for s in r.spans] for r in rows}


def test_findings_reach_every_path(spark):
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/new"
    got = secrets.scan_versions(spark.createDataFrame(TEXTS, SCHEMA), "path", "text", ledger).collect()
    assert len(got) == len(TEXTS)
    by_path = {p: s for (p, _), s in spans(got).items() if s}
    both = [("assign", 2, 21), ("access", 27, 47)]
    assert by_path == {"a": both, "b": both, "e": [("hex", 0, 24)]}


def test_only_unseen_content_and_rules_are_scanned(spark):
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/new"
    versions = spark.createDataFrame(TEXTS, SCHEMA)
    first = secrets.scan_versions(versions.limit(3), "path", "text", ledger).collect()
    assert spark.read.parquet(ledger).count() == len({r.blob for r in first}) == 2
    every = spans(secrets.scan_versions(versions, "path", "text", ledger).collect())
    assert spark.read.parquet(ledger).count() == 6  # two texts are equal, and NULL counts as empty
    assert spans(secrets.scan_versions(versions, "path", "text", ledger).collect()) == every
    assert spark.read.parquet(ledger).groupBy("blob", "rules").count().where("count > 1").count() == 0
    fewer = secrets.scan_versions(versions, "path", "text", ledger, secrets.RULES[:1]).collect()
    assert {s[0] for found in spans(fewer).values() for s in found} == {"assign"}
    assert spark.read.parquet(ledger).select("rules").distinct().count() == 2


def test_masking_keeps_length_and_columns(spark):
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/new"
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    masked = secrets.mask_secrets(docs, "text", ledger)
    assert masked.columns == docs.columns
    got = {r.blob: r.text for r in masked.collect()}
    assert got == {n: t for _, t, n in TEXTS} | {
        1: "é " + "*" * 19 + "' and " + "*" * 20, 2: "é " + "*" * 19 + "' and " + "*" * 20, 5: "*" * 24 + " ok",
    }
    assert secrets.mask_secrets(docs.limit(0), "text", ledger).count() == 0


def test_private_keys_are_masked_to_their_end(spark):
    body = base64.b64encode(random.Random(5).randbytes(200)).decode()  # made up for the test
    lines = [body[i : i + 64] for i in range(0, len(body), 64)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]
    keys = [
        "\n".join([begin, *lines, end]), "\r\n".join([begin, *headers, *lines, end]), "\\n".join([begin, *lines, end]),
        " ".join([begin, *lines, end]), "\n> ".join([begin, *lines, end]),
        "\n".join([begin, *lines]), "\n".join([begin, *headers, *lines]), "\\n".join([begin, *lines]), begin,
    ]
    docs = spark.createDataFrame([(f"é {k}\nThen more text, {k}", i) for i, k in enumerate(keys)], "text string, n int")
    masked = secrets.mask_secrets(docs, "text", tempfile.mkdtemp(prefix="ledger-") + "/new")
    stars = ["*" * len(k) for k in keys]
    assert {r.n: r.text for r in masked.collect()} == {i: f"é {s}\nThen more text, {s}" for i, s in enumerate(stars)}
