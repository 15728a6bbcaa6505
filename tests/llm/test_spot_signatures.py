"""Spot signatures against plain loops, and the search against comparing everything."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.spot_signatures import ANCHORS, alike, fingerprint, likeness, spots


def plain_chains(text, chain=3):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [i for i, w in enumerate(words) if w not in ANCHORS.split()]
    if len(content) < chain:
        return {tuple(words)} if words else set()
    return {tuple(words[i] for i in content[at:at + chain]) for at in range(len(content) - chain + 1)
            if at == 0 or content[at - 1] < content[at] - 1}


def test_signatures_and_likeness(spark):
    rng = random.Random(4)
    # invented prose
    words = ["the", "of", "und", "la", *(a + b for a in "bkmrst" for b in ("ado", "Ilo", "é7"))]
    texts = [None, "", " .. ", "the", "Stone", "the stone", *(" ".join(rng.choices(words, k=rng.randrange(1, 80))) + "!" for _ in range(60))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select("id", spots(F.col("text")).alias("spots")).cache()
    found = {r.id: r.spots for r in rows.collect()}
    want = [plain_chains(t) for t in texts]
    assert [len(found[i]) for i in range(len(texts))] == [len(w) for w in want]
    other = rows.select(F.col("id").alias("id2"), F.col("spots").alias("spots2"))
    pairs = rows.join(other, F.abs(F.col("id") - F.col("id2")) < 9)
    for r in pairs.select("id", "id2", likeness(F.col("spots"), F.col("spots2")).alias("all"), likeness(F.col("spots"), F.col("spots2"), 0.5).alias("high")).collect():
        a, b = want[r.id], want[r.id2]
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r["all"] - exact) < 1e-12 and r.high == (r["all"] if exact >= 0.5 else 0)
    printed = dict(rows.select("id", fingerprint(F.col("spots"))).collect())
    assert all(bytes.fromhex(printed[i]) == b"".join(s.to_bytes(4, "big", signed=True) for s in found[i]) for i in found)


def test_search_finds_all_alike(spark, docs, no_docs):
    def pairs(at_least):
        sets = {}
        for r in docs.collect():
            sets.setdefault((r.doc_id, r.text), plain_chains(r.text))
        rows = [(r.doc_id, sets[r.doc_id, r.text]) for r in docs.collect()]
        return Counter((i, j) for i, a in rows if i is not None and i % 5 == 0 for j, b in rows if a and b and len(a & b) >= at_least * len(a | b))

    queries = docs.where("doc_id % 5 = 0")
    for at_least in (0.5, 0.75):
        found = alike(queries, docs, at_least)
        assert Counter((r.query_id, r.id) for r in found.collect()) == pairs(at_least)
    assert alike(queries, no_docs).count() == alike(no_docs, docs).count() == 0
