"""Estimates against exact counts computed in plain Python."""

import re
from collections import Counter

import duckdb
import pytest

from quarry.queries import text


def _tokens(base):
    c = Counter()
    for (v,) in duckdb.sql(f"SELECT value FROM read_parquet('{base}/corpus_lines.parquet')").fetchall():
        c.update(t for t in re.split(r"[ \t\n\x0b\f\r]+", v) if t)
    return c


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_words_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = len(_tokens(base))
    got = text.distinct_words_estimate(spark, base).first().distinct_words
    assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_frequent_words_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    counts = _tokens(base)
    total = sum(counts.values())
    got = {r.word: r.share for r in text.frequent_words_estimate(spark, base).collect()}
    for word, n in counts.items():
        if n / total >= 0.01:
            assert word in got
        if n / total < 0.005:
            assert word not in got
    for word, share in got.items():
        assert abs(share - counts[word] / total) <= 0.0005
