"""Randomised comparison of the tokenisers with a plain-Python model of JVM splitting."""

import random
import re

from quarry.functions import text as T
from tests.bruteforce import jvm_split

ALPHABET = ["a", "B", "é", "é", "中", " ", " ", "\t", "\n", "\x0b", "\x0c", "\r", " ", "​", ",", "Σ"]


def _samples(n=400, seed=11):
    rng = random.Random(seed)
    out = ["", " ", "  ", "\t", " a", "a ", " A  b  "]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return out


def test_tokenisers_match_python_model(spark):
    values = _samples()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", T.split_single_space("v").alias("s"), T.split_whitespace_runs("v").alias("w"),
                     T.whitespace_words("v").alias("ww"), T.lowercase_tokens("v").alias("l")).collect()
    for r in rows:
        v = values[r.i]
        assert r.s == jvm_split(v, " "), repr(v)
        assert r.w == jvm_split(v, r"[ \t\n\x0b\f\r]+"), repr(v)
        assert r.ww == [t for t in re.split(r"[ \t\n\x0b\f\r]+", v) if t], repr(v)
        assert r.l == jvm_split(v.lower(), r"[ \t\n\x0b\f\r]"), repr(v)


def test_word_count_sum_equals_token_count(spark):
    from quarry.operators.wordcount import single_space_word_count, whitespace_word_count
    values = _samples(seed=5)
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    total_single = sum(len(jvm_split(v, " ")) for v in values if v != "")
    total_ws = sum(len([t for t in re.split(r"[ \t\n\x0b\f\r]+", v) if t]) for v in values)
    assert single_space_word_count(lines).groupBy().sum("cnt").first()[0] == total_single
    assert whitespace_word_count(lines).groupBy().sum("cnt").first()[0] == total_ws
