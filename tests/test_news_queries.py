import pytest

from quarry.queries import news as Q
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (Q.news_term_counts, Q.NEWS_TERM_COUNTS_SQL),
    (Q.news_document_frequency, Q.NEWS_DOCUMENT_FREQUENCY_SQL),
    (Q.news_tfidf_weights, Q.NEWS_TFIDF_WEIGHTS_SQL),
    (Q.news_keywords_top10, Q.NEWS_KEYWORDS_TOP10_SQL),
    (Q.news_related_articles, Q.NEWS_RELATED_ARTICLES_SQL),
    (Q.news_article_names, Q.NEWS_ARTICLE_NAMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), base, sql)


def test_segmented_positions_follow_counts(spark, odd_dir):
    seg = Q.news_segmented_terms(spark, odd_dir)
    rows = seg.collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, []).append((r.pos, r.term))
    for path, items in by_path.items():
        assert sorted(p for p, _ in items) == list(range(len(items)))
    _, expected = duckdb_rows(odd_dir, Q.NEWS_TERMS_SQL)
    assert sorted((r.path, r.term) for r in rows) == sorted(expected)


def test_vocabulary_order_and_cap(spark, small_dir):
    vocab = Q.news_vocabulary(spark, small_dir, cap=50).collect()
    assert len(vocab) == 50
    vocab.sort(key=lambda r: r.vocab_index)
    assert [r.vocab_index for r in vocab] == list(range(50))
    totals = [r.total for r in vocab]
    assert totals == sorted(totals, reverse=True)
    full = {r.term: r.total for r in Q.news_vocabulary(spark, small_dir).collect()}
    assert min(full.values()) <= totals[-1]
    assert all(full[r.term] == r.total for r in vocab)


def test_hand_written_segmentation(spark):
    from quarry.functions.text import han_latin_terms
    df = spark.createDataFrame([("盧载埅，陌？峆 hend 鐗驎。a1b2 x 啊",), ("",), ("，。",), ("中a",)], "c string")
    got = [r[0] for r in df.select(han_latin_terms("c")).collect()]
    assert got == [["盧载", "载埅", "陌", "峆", "hend", "鐗驎", "a1b2", "x", "啊"], [], [], ["中", "a"]]


def test_vocabulary_cut_through_ties(spark):
    from quarry.operators.tfidf import most_frequent_terms
    totals = spark.createDataFrame([(f"t{i}", t) for i, t in enumerate([9, 7, 7, 5, 5, 5, 5, 2, 1])],
                                   "term string, total bigint").repartition(3)
    for cap in range(1, 11):
        kept = sorted((r.total, r.term) for r in most_frequent_terms(totals, cap).collect())
        want_totals = sorted([9, 7, 7, 5, 5, 5, 5, 2, 1], reverse=True)[:cap]
        assert sorted(t for t, _ in kept) == sorted(want_totals)
        assert len({w for _, w in kept}) == len(kept)


def test_vocabulary_agrees_with_count_vectorizer(spark, small_dir):
    from pyspark.ml.feature import CountVectorizer
    _, terms = Q._inputs(spark, small_dir)
    for cap in (50, 1000):
        ours = {r.term: r.total for r in Q.news_vocabulary(spark, small_dir, cap=cap).collect()}
        theirs = CountVectorizer(inputCol="terms", outputCol="v", vocabSize=cap).fit(terms).vocabulary
        assert len(ours) == len(theirs)
        cut = min(ours.values())
        assert {t for t, n in ours.items() if n > cut} <= set(theirs)


def test_long_stop_lists_are_joined_with_the_same_result(spark, small_dir):
    from quarry.queries.news import kept_terms, stop_entries
    from quarry.tables import read_table
    articles = read_table(spark, small_dir, "news_files")
    stops = stop_entries(read_table(spark, small_dir, "stop_words"))
    held, joined = ({r.path: r.terms for r in kept_terms(articles, stops, held=n).collect()} for n in (1000, 3))
    assert held == joined and any(held.values())


def test_learned_words_spell_the_runs_and_give_keywords(spark, small_dir, tmp_path):
    import re
    from quarry.tables import read_table
    words = {}
    for r in Q.news_learned_words(spark, small_dir, f"{tmp_path}/keywords").orderBy("path", "pos").collect():
        words.setdefault(r.path, []).append(r.word)
    texts = {r.path: "".join(re.findall(r"\w+", r.content)) for r in read_table(spark, small_dir, "news_files").collect()}
    assert all("".join(w) == texts[path] for path, w in words.items()) and words
    assert {p for p, t in texts.items() if t} == set(words)
    stops = {r.word for r in read_table(spark, small_dir, "stop_words").collect()}
    for r in spark.read.parquet(f"{tmp_path}/keywords").collect():
        assert r.term in words[r.path] and r.term not in stops and 1 <= r.rank <= 10
