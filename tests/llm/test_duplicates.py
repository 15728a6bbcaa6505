"""Exact and near duplicates against plain Python."""

from collections import Counter, defaultdict

import numpy as np

from quarry.llm.components import connected_components
from quarry.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from quarry.llm.ngram_join import linked_sets, near_duplicates, signatures, without_near_duplicates
from quarry.llm.shingles import shingle_set


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def rank(doc_id):
    return (doc_id is not None, doc_id)


def test_exact_groups(docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text in rows_of(docs, "doc_id", "text"):
        groups[text or ""].append(doc_id)
    want = Counter((i, max(g, key=rank), len(g)) for g in groups.values() for i in g)
    found = exact_duplicates(docs)
    assert Counter(rows_of(found, "doc_id", "keep_id", "group_size")) == want
    assert found.where("kept").count() == len(groups)
    assert exact_duplicates(no_docs).count() == 0


def test_one_row_of_each_text_stays(docs, no_docs):
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [t or "" for _, t in rows_of(left, "doc_id", "text")]
    assert len(texts) == len(set(texts)) and set(texts) == {t or "" for _, t in rows_of(docs, "doc_id", "text")}
    assert without_exact_duplicates(no_docs).columns == docs.columns


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, no_docs):
    rows = rows_of(docs, "doc_id", "text")
    sets = [shingles(t) for _, t in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and component[i] != component[j]:
                component = [component[j] if c == component[i] else c for c in component]
    smallest = {}
    for (doc_id, _), c in zip(rows, component):
        if doc_id is not None:
            smallest[c] = min(doc_id, smallest.get(c, doc_id))
    want = Counter((i, len(s), smallest.get(c)) for (i, _), s, c in zip(rows, sets, component))
    assert Counter(rows_of(near_duplicates(docs), "doc_id", "n_shingles", "component_id")) == want
    assert near_duplicates(no_docs).count() == 0
    left = without_near_duplicates(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))
    assert left.columns == docs.columns
    assert {i for i, in rows_of(left, "doc_id")} == {i for i, _, c in want if i is not None and c == i}


def test_one_near_copy_stays_whatever_the_ids(spark):
    base = [" ".join(f"{topic}{i}" for i in range(40)) for topic in ("null", "same", "row", "other", "mixed")]
    ids = {"null": (None, None, None), "same": (5, 5, 6), "row": (7, 7, 7), "other": (5, 8, 9), "mixed": (None, 3, None)}
    rows = [(i, text if topic == "row" else f"{text} {end}", topic) for (topic, own), text in zip(ids.items(), base) for i, end in zip(own, "abc")]
    table = spark.createDataFrame([*rows, (None, "", "no words"), (None, "", "no words")], "doc_id long, text string, topic string")
    left = rows_of(without_near_duplicates(table), "topic", "doc_id")
    assert Counter(left) == Counter({("null", None): 1, ("same", 5): 1, ("row", 7): 1, ("other", 5): 1, ("mixed", 3): 1, ("no words", None): 2})


def test_similar_sets_always_share_enough_signatures():
    rng = np.random.default_rng(1)
    for _ in range(400):
        size = int(rng.integers(1, 400))
        common = rng.integers(0, 2 ** 64, size, np.uint64)
        extra = int(rng.integers(0, size // 3 + 1))
        cut = int(rng.integers(0, extra + 1))
        a = np.unique(np.concatenate([common, rng.integers(0, 2 ** 64, cut, np.uint64)]))
        b = np.unique(np.concatenate([common, rng.integers(0, 2 ** 64, extra - cut, np.uint64)]))
        assert 100 * size >= 75 * (size + extra)
        signed = [[(set(s.tolist()), share) for s, share in signatures(x, 75)] for x in (a, b)]
        assert any(len(s & t) >= max(p, q) for s, p in signed[0] for t, q in signed[1])


def test_links_within_a_block():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [2, 3, 4, 5, 6], [9], [9], [1, 2, 3, 4, 5, 6])]
    assert linked_sets(sets, 75).tolist() == [0, 0, 0, 3, 3, 0]


def test_shingles_ignore_case_and_white_space():
    assert (shingle_set(" The  quick\nbrown FOX jumps over ") == shingle_set("the quick brown fox jumps over")).all()
    assert len(shingle_set("É b c d e")) == 1 and (shingle_set("É b") != shingle_set("é b")).all()


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)} | {(200, 200)}
