"""Randomised rating and LIBSVM lines (made up for the test) against plain-Python parsers."""

import random
import re

from quarry.sources.records import parse_libsvm_lines, parse_ratings

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")


def _id(rng):
    return rng.choice([str(rng.randint(-10, 10 ** 6)), "+5", "007", "2147483647", "2147483648", "-2147483648",
                       " 3", "u1", "", "1.5"])


def _rating(rng):
    return rng.choice(["3.5", " 4.0 ", "4", "NaN", "", "-1.0", "7.5", ".5", "5.", "x", "1e3", "+2"])


def _rating_lines(n=400, seed=9):
    rng = random.Random(seed)
    out = ["user,item,rating", ""]
    for _ in range(n):
        parts = [_id(rng), _id(rng), _rating(rng)]
        k = rng.choice([3, 3, 3, 2, 4])
        out.append(",".join(parts[:k] if k <= 3 else parts + ["1"]))
    return out


def _python_ratings(lines):
    ok = []
    for line in lines:
        f = line.split(",")
        if len(f) != 3:
            continue
        u, i, r = f
        if not (re.fullmatch(r"[+-]?[0-9]+", u) and re.fullmatch(r"[+-]?[0-9]+", i)):
            continue
        if not (-2 ** 31 <= int(u) < 2 ** 31 and -2 ** 31 <= int(i) < 2 ** 31):
            continue
        if not DECIMAL.fullmatch(r.strip(" ")):
            continue
        ok.append((int(u), int(i), float(r)))
    return ok


def test_rating_parser(spark):
    lines = _rating_lines()
    parsed = parse_ratings(spark.createDataFrame([(l,) for l in lines], "value string"))
    got = sorted((r.user, r.item, round(r.rating, 4)) for r in parsed.valid.collect())
    want = sorted((u, i, round(r, 4)) for u, i, r in _python_ratings(lines))
    assert got == want
    assert parsed.invalid.count() == len(lines) - len(want)


def _libsvm_lines(n=400, seed=4):
    rng = random.Random(seed)
    out = ["# comment", "", "   "]
    for _ in range(n):
        idx = sorted(rng.sample(range(0, 15), rng.randint(0, 5)))
        if rng.random() < 0.1:
            idx.reverse()
        pairs = [f"{j}:{rng.choice(['1.5', '-0.25', '3', 'n/a', '.5'])}" for j in idx]
        sep = rng.choice([" ", "\t", "  "])
        out.append(rng.choice(["", " "]) + sep.join([rng.choice(["2.5", "-1", "x"])] + pairs) + rng.choice(["", " "]))
    return out


def _python_libsvm(lines):
    ok = []
    for line in lines:
        t = line.strip(" \t")
        if t == "" or t.startswith("#"):
            continue
        tokens = re.split(r"[ \t]+", t)
        if not DECIMAL.fullmatch(tokens[0]):
            continue
        idx, vals, good = [], [], True
        for p in tokens[1:]:
            m = re.fullmatch(r"([0-9]+):(" + DECIMAL.pattern + ")", p)
            if not m:
                good = False
                break
            idx.append(int(m.group(1)))
            vals.append(float(m.group(2)))
        if not good or any(j < 1 for j in idx) or any(a >= b for a, b in zip(idx, idx[1:])):
            continue
        ok.append((float(tokens[0]), tuple(j - 1 for j in idx), tuple(vals)))
    return ok


def test_libsvm_parser(spark):
    lines = _libsvm_lines()
    parsed = parse_libsvm_lines(spark.createDataFrame([(l,) for l in lines], "value string"))
    got = sorted((r.label, tuple(r.indices), tuple(r.values)) for r in parsed.valid.collect())
    assert got == sorted(_python_libsvm(lines))
