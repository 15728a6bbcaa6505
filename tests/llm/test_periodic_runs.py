"""Periodic runs against the definition, tried at every start and period."""

import random
from collections import Counter

from quarry.llm.periodic_runs import periodic_runs, with_runs


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_the_definition():
    rng = random.Random(5)
    for _ in range(3000):
        words = rng.choices(range(rng.randrange(1, 4)), k=rng.randrange(40))
        if rng.random() < 0.5:
            words += rng.choices(range(3), k=rng.randrange(1, 9)) * rng.randrange(1, 7)
        for shortest in (1, 4, 12):
            assert periodic_runs(words, shortest) == plain_runs(words, shortest), words


def test_rows(docs, no_docs, spark):
    rows = {(r.doc_id, r.n_words, len(r.runs), r.collapsed) for r in with_runs(docs).collect()}
    want = {(r.doc_id, len(words), 0, " ".join(words)) for r in docs.collect() for words in [(r.text or "").split()] if len(words) < 15_000}
    assert want <= rows
    assert with_runs(docs).count() == docs.count()
    assert with_runs(no_docs).count() == 0
    # made-up text that says one thing over and over
    odd = spark.createDataFrame([(1, "start " + "a b\tc " * 5000 + "d"), (2, "x " * 12), (3, "x " * 11)], "doc_id long, text string")
    found = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed) for r in with_runs(odd).collect()}
    assert found == {1: ([(1, 15000, 3)], "start a b c d"), 2: ([(0, 12, 1)], "x"), 3: ([], " ".join("x" * 11))}
    assert Counter(with_runs(odd).columns) == Counter(["doc_id", "n_words", "runs", "collapsed"])
