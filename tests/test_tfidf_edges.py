"""Hand-written TF-IDF cases on made-up articles."""

import math

from pyspark.sql import functions as F

from quarry.operators.tfidf import term_frequencies, tfidf_weights, top_terms
from quarry.queries import news


def stop_table(spark, entries):
    return spark.createDataFrame([(e,) for e in entries], "stop string")


def _keywords(spark, articles, stops):
    terms = news.kept_terms(articles, stop_table(spark, stops))
    tf = term_frequencies(terms.select("path", F.explode("terms").alias("term")), ["path"])
    weights = tfidf_weights(tf, articles.count(), round_to=6)
    return {(r.path, r.rank): (r.term, r.weight) for r in top_terms(weights, ["path"], 10).collect()}


def test_edge_articles(spark):
    articles = spark.createDataFrame([
        ("a/1.txt", "共同 alpha beta gamma"),
        ("b/1.txt", "共同 的 的"),
        ("c/1.txt", "的。"),
        ("d/1.txt", ""),
        ("e/1.txt", "共同 " + " ".join(f"w{i}" for i in range(12))),
    ], "path string, content string")
    got = _keywords(spark, articles, ["的", "。"])
    n = 5
    # the term in every non-empty article weighs ln(6/4) here, and stays in the ranking
    assert got[("b/1.txt", 1)] == ("共同", round(math.log((n + 1) / (3 + 1)), 6))
    assert not any(p in ("c/1.txt", "d/1.txt") for p, _ in got)
    assert sum(1 for p, _ in got if p == "a/1.txt") == 4
    assert sum(1 for p, _ in got if p == "e/1.txt") == 10
    ranked = [got[("e/1.txt", k)] for k in range(1, 11)]
    assert ranked == sorted(ranked, key=lambda tw: (-tw[1], tw[0]))


def test_term_in_every_document_weighs_zero(spark):
    articles = spark.createDataFrame([("x", "共同 a"), ("y", "共同 b")], "path string, content string")
    terms = news.kept_terms(articles, stop_table(spark, []))
    tf = term_frequencies(terms.select("path", F.explode("terms").alias("term")), ["path"])
    w = {(r.path, r.term): r.weight for r in tfidf_weights(tf, 2).collect()}
    assert w[("x", "共同")] == math.log(3 / 3) == 0.0
    assert w[("x", "a")] == math.log(3 / 2)
