"""The physical plans keep the shapes that make the jobs scale."""

import contextlib
import io

from pyspark.sql import functions as F

from quarry.operators.tfidf import is_common
from quarry.queries import news, text


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_word_count_aggregates_before_the_shuffle_and_prunes_columns(spark, small_dir):
    plan = _plan(text.whitespace_word_count(spark, small_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_top_words_limit_each_group_before_and_after_the_shuffle(spark, small_dir):
    plan = _plan(text.top_words_per_file(spark, small_dir))
    assert "WindowGroupLimit" in plan and ", Partial" in plan and ", Final" in plan


def test_stop_words_are_a_broadcast_anti_join(spark, small_dir):
    plan = _plan(text.stop_filtered_word_count(spark, small_dir))
    assert "BroadcastHashJoin LeftAnti" in plan


def test_articles_are_segmented_once_for_their_keywords(spark, small_dir):
    df = news.news_keywords_top10(spark, small_dir)
    df.collect()
    # the term counts are stored before; only they and the number of articles are read
    assert "regexp_extract_all" not in df._jdf.queryExecution().executedPlan().toString()


def test_only_terms_of_very_many_documents_are_broadcast(spark):
    rows = spark.createDataFrame([(80, 80), (190_000, 190_000), (250_000, 1_000_000), (250_000, 10**9)], "df long, n long")
    assert [r[0] for r in rows.select(is_common(F.col("df"), F.col("n"))).collect()] == [False, False, True, False]


def test_term_counts_are_not_sorted_to_weigh_them(spark):
    from quarry.operators.tfidf import tfidf_weights
    tf = spark.createDataFrame([("a", "x", 2), ("a", None, 1), ("b", "x", 1), ("b", "y", 3)], "path string, term string, tf long")
    weights = tfidf_weights(tf, F.lit(2), round_to=6)
    plan = _plan(weights)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert {tuple(r) for r in weights.select("path", "term", "weight").collect()} == {("a", "x", 0.0), ("b", "x", 0.0), ("b", "y", 1.216395)}
