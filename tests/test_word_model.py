"""Learned words: lattices against all ways to cut, and planted words in invented text."""

import random
from collections import Counter

import numpy as np

from quarry.operators.word_model import Lattices, WordModel, _codes, cut_into_words, learn_words


def all_cuts(run, longest):
    if not run:
        yield []
    for n in range(1, min(longest, len(run)) + 1):
        for rest in all_cuts(run[n:], longest):
            yield [run[:n], *rest]


def test_lattices_equal_all_ways_to_cut():
    rng = random.Random(1)
    words = list("甲乙丙") + ["甲乙", "乙丙", "丙甲乙", "乙乙"]
    model = WordModel(words, np.array([rng.randrange(1, 50) for _ in words]))
    bits = dict(zip(model.words, model.bits))
    runs = ["".join(rng.choices("甲乙丙", k=rng.randrange(1, 9))) for _ in range(40)]
    lengths = np.array([len(r) for r in runs])
    lattices = Lattices(_codes("".join(runs)), np.cumsum(lengths) - lengths, lengths, model)
    expected, starts, at = Counter(), set(lattices.word_starts().tolist()), 0
    for run in runs:
        cuts = [(c, 2.0 ** -sum(bits[w] for w in c)) for c in all_cuts(run, 3) if all(w in bits for w in c)]
        total = sum(p for _, p in cuts)
        for cut, p in cuts:
            for w in cut:
                expected[w] += p / total
        marks = [i for i in range(len(run)) if at + i in starts] + [len(run)]
        chosen = [run[a:b] for a, b in zip(marks, marks[1:])]
        assert np.isclose(2.0 ** -sum(bits[w] for w in chosen), max(p for _, p in cuts))
        at += len(run)
    assert np.allclose(lattices.expected(len(words)), [expected[w] for w in model.words])


def test_finds_planted_words(spark):
    rng = random.Random(2)
    letters = [chr(0x4E00 + i) for i in range(300)]
    # an invented language of words of one to three characters
    planted = ["".join(rng.choices(letters, k=rng.choice([1, 2, 2, 3]))) for _ in range(400)]
    texts, truth = [], []
    for i in range(300):
        said = rng.choices(planted, weights=[1 / (r + 5) for r in range(400)], k=60)
        texts.append((f"t{i}", "，".join("".join(said[j:j + 6]) for j in range(0, 60, 6)) + " abc1。"))
        truth.append(said)
    texts += [("none", None), ("empty", ""), ("latin", "only Latin 12"), ("rare", "𠀀𠀁")]
    articles = spark.createDataFrame(texts, "path string, content string")
    words = {}
    for r in cut_into_words(articles, learn_words(articles)).orderBy("path", "pos").collect():
        words.setdefault(r.path, []).append(r.word)
        assert r.pos == len(words[r.path]) - 1
    assert words["latin"] == ["only", "Latin", "12"] and words["rare"] == ["𠀀", "𠀁"] and "none" not in words and "empty" not in words

    def spans(cut):
        ends = np.cumsum([len(w) for w in cut]).tolist()
        return set(zip([0, *ends], ends))

    found = [(spans(words[f"t{i}"][:-1]), spans(said)) for i, said in enumerate(truth)]
    assert all(words[f"t{i}"][-1] == "abc1" and "".join(words[f"t{i}"][:-1]) == "".join(said) for i, said in enumerate(truth))
    right = sum(len(a & b) for a, b in found)
    precision, recall = right / sum(len(a) for a, _ in found), right / sum(len(b) for _, b in found)
    assert precision > 0.85 and recall > 0.85, (precision, recall)


def test_no_han_text(spark):
    latin = spark.createDataFrame([("a", "x y")], "path string, content string")
    assert [r.word for r in cut_into_words(latin, learn_words(latin)).collect()] == ["x", "y"]
    assert cut_into_words(latin.limit(0), learn_words(latin.limit(0))).count() == 0
