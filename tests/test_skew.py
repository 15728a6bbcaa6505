"""Results stay whole when one key holds a third of the rows and its partition is split."""

import contextlib

from pyspark.sql import functions as F


@contextlib.contextmanager
def _conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_top_words_of_a_hot_file(spark):
    from quarry.operators.wordcount import top_words_per_key
    rows = [("hot", " ".join(["w%d" % (i % 50)] * (1 + i % 7))) for i in range(3000)]
    rows += [(f"f{i}", "a b a") for i in range(1500)]
    lines = spark.createDataFrame(rows, "path string, value string").repartition(8)
    got = {(r.path, r.rank): (r.word, r.cnt) for r in top_words_per_key(lines, "path", 10).collect()}
    from collections import Counter
    hot = Counter()
    for p, v in rows:
        if p == "hot":
            hot.update(v.split())
    want = sorted(hot.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [got[("hot", k)] for k in range(1, 11)] == want
    assert got[("f0", 1)] == ("a", 2) and got[("f0", 2)] == ("b", 1)
