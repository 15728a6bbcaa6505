"""Benchmark windows in documents against a search at every position."""

import re
from collections import Counter

from quarry.llm.decontamination import contamination, is_contaminated, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_matches_brute_force(spark, docs, texts):
    long = texts[-1].split(" ")
    items = [(1, " ".join(long[500:540])), (2, " ".join(long[510:523]).upper().replace("É", "é")), (3, "one"), (4, ""), (5, None),
             (6, "never seen anywhere"), (None, "two WORDS"), (3, "one"), (7, texts[12])]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    want = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])] - {None}
        want[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    result = contamination(docs, table)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in result.collect()) == want
    bad = {r.doc_id for r in result.where(is_contaminated()).collect()}
    left = without_contaminated(docs, table)
    assert left.columns == docs.columns and not bad & {r.doc_id for r in left.collect()} and bad


def test_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(no_docs, none).count() == 0
    assert contamination(docs, none).where("n_hit > 0").count() == 0
