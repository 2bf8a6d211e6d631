"""Casualty-count parsing agrees with a plain Python reading on many random strings."""

from __future__ import annotations

import math
import random
import re

from stormlens.functions import count_problem, parse_count

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def python_reading(text):
    if text is None:
        return None, None
    stripped = text.strip(" \t\n\r\f\v")
    absent = stripped == "" or text == "Nan"
    if not NUMBER.fullmatch(stripped):
        return None, None if absent else "not a number"
    value = float(stripped)
    if not math.isfinite(value) or not INT_MIN <= math.trunc(value) <= INT_MAX:
        return None, "out of range"
    return math.trunc(value), None


def random_texts(n: int, seed: int = 7):
    rng = random.Random(seed)
    alphabet = "0123456789" * 3 + ".-+eE ,\tNna"
    texts = [None, "", " ", "Nan", "nan", "NaN", "inf", "1e400", "-0", "2147483648", "-2147483648.9"]
    for _ in range(n):
        texts.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))))
    return texts


def test_parse_matches_python(spark):
    texts = random_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = df.select("p", parse_count("p").alias("n"), count_problem("p").alias("why")).collect()
    for row in got:
        want_n, want_why = python_reading(row["p"])
        assert (row["n"], row["why"]) == (want_n, want_why), row["p"]
