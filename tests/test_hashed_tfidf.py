import duckdb
import regex

from quarry.queries import news, text
from tests.bruteforce import hashed_tfidf, jvm_split


def _rows(base, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{base}/{table}.parquet')").fetchall()


def test_english_hashed_tfidf_against_python(spark, odd_dir):
    lines = _rows(odd_dir, "corpus_lines", "path, line_no, value")
    docs = {(p, n): jvm_split(v.lower(), r"[ \t\n\x0b\f\r]") for p, n, v in lines}
    expected = hashed_tfidf(docs, 1000, len(lines))
    got = {(r.path, r.line_no, r.bucket): (r.tf, r.weight)
           for r in text.english_hashed_tfidf(spark, odd_dir).collect()}
    assert len(got) == len(expected)
    for (p, n, b), (tf, w) in got.items():
        etf, ew = expected[((p, n), b)]
        assert tf == etf and abs(w - ew) < 1e-9


def _news_terms(content, stops):
    terms = []
    for m in regex.finditer(r"\p{Han}+|[\p{Latin}\p{Nd}]+", content):
        run = m.group()
        if regex.match(r"\p{Han}", run) and len(run) > 1:
            terms.extend(run[i:i + 2] for i in range(len(run) - 1))
        else:
            terms.append(run)
    return [t for t in terms if t not in stops]


def test_news_keywords_hashed_against_python(spark, small_dir):
    stops = {w for (w,) in _rows(small_dir, "stop_words", "word")}
    files = _rows(small_dir, "news_files", "path, content")
    docs = {p: _news_terms(c, stops) for p, c in files}
    expected = hashed_tfidf(docs, 100_000, len(files))
    per_doc = {}
    for (p, b), (_, w) in expected.items():
        per_doc.setdefault(p, []).append((-round(w, 6), b))
    got = news.news_keywords_hashed(spark, small_dir).collect()
    got_by_doc = {}
    for r in got:
        got_by_doc.setdefault(r.path, []).append((r.rank, r.bucket, r.weight))
    assert set(got_by_doc) == {p for p, v in per_doc.items() if v}
    for p, items in got_by_doc.items():
        want = sorted(per_doc[p])[:10]
        items.sort()
        assert [b for _, b, _ in items] == [b for _, b in want]
        assert all(abs(w + nw) < 1e-9 for (_, _, w), (nw, _) in zip(items, want))


def test_row_form_equals_mllib_vector_pipeline(spark, odd_dir):
    from pyspark.ml.feature import IDF, HashingTF, Tokenizer
    from pyspark.sql import functions as F
    lines = spark.read.parquet(f"{odd_dir}/corpus_lines.parquet")
    tokens = Tokenizer(inputCol="value", outputCol="words").transform(lines)
    hashed = HashingTF(inputCol="words", outputCol="tf", numFeatures=1000).transform(tokens)
    weighted = IDF(inputCol="tf", outputCol="w").fit(hashed).transform(hashed)
    want = {}
    for r in weighted.select("path", "line_no", "tf", "w").collect():
        for b, t, w in zip(r.tf.indices, r.tf.values, r.w.values):
            want[(r.path, r.line_no, int(b))] = (t, w)
    got = {(r.path, r.line_no, r.bucket): (r.tf, r.weight)
           for r in text.english_hashed_tfidf(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in got)
