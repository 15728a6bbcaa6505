"""Keyword extraction for Chinese news articles (tables ``news_files`` and ``stop_words``).

Terms: overlapping bigrams inside runs of Han characters, lone Han characters, and
maximal runs of Latin letters and digits; terms equal to a stop entry are dropped.
Documents are keyed by full path because base names repeat across folders.

The stop list is removed inside each document's term array by MLlib's
``StopWordsRemover`` (a hash-set lookup per term, order and repeats kept), so
segmenting and filtering need no shuffle; term positions come from ``posexplode``.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators.overlap import most_shared
from quarry.operators.tfidf import (document_frequencies, hashed_term_frequencies, idf,
                                    term_frequencies, tfidf_weights, top_terms)
from quarry.operators.word_model import cut_into_words, learn_words
from quarry.plans.dealing import in_whole_keys
from quarry.session import checkpoint_root, scratch_folder
from quarry.tables import read_table, stored

#: Stop entries that are held in memory by every task; longer lists are joined.
HELD_STOP_WORDS = 100_000
VOCABULARY_CAP = 262_144


def stop_entries(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """(stop): the distinct entries of a stop list."""
    return stop_words.select(F.col(column).alias("stop")).where("stop IS NOT NULL").distinct()


def kept_terms(articles: DataFrame, stops: DataFrame, content_col: str = "content",
               held: int = HELD_STOP_WORDS) -> DataFrame:
    """(path, terms): each article's terms in order, without the entries of ``stops``.

    A list of more than ``held`` entries is joined to the terms, which shuffles them;
    articles must then differ in ``path``.
    """
    segmented = articles.select("path", T.han_latin_terms(content_col).alias("all_terms"))
    first = [r.stop for r in stops.limit(held + 1).collect()]
    if len(first) <= held:
        remover = StopWordsRemover(inputCol="all_terms", outputCol="terms",
                                   stopWords=sorted(first), caseSensitive=True)
        return remover.transform(segmented).select("path", "terms")
    # stored without its partitioning, so that adaptive execution can split common terms in the join
    checkpoint_root(stops.sparkSession)
    stops = stops.repartition(int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    placed = segmented.select("path", F.posexplode_outer("all_terms").alias("pos", "term"))
    # one row for each article and term: a common term doesn't fill a task by itself
    known = placed.groupBy("path", "term").agg(F.collect_list("pos").alias("at")).join(stops, F.col("term") == F.col("stop"), "left")
    kept = F.when(F.col("stop").isNull(), F.transform("at", lambda pos: F.struct(pos.alias("pos"), F.col("term").alias("term"))))
    return (known.groupBy("path").agg(F.sort_array(F.flatten(F.collect_list(kept))).alias("kept"))
                 .select("path", F.col("kept.term").alias("terms")))


def _tables(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "news_files"), stop_entries(read_table(spark, base_dir, "stop_words"))


def _inputs(spark: SparkSession, base_dir: str):
    articles, stops = _tables(spark, base_dir)
    return articles, kept_terms(articles, stops)


def _term_counts(articles: DataFrame, stops: DataFrame) -> DataFrame:
    """(path, term, tf) of the kept terms."""
    terms = kept_terms(in_whole_keys(articles.select("path", "content"), "content", "path"), stops)
    # explode_outer: a plain explode adds a filter that segments every article again
    return term_frequencies(terms.select("path", F.explode_outer("terms").alias("term")).where("term IS NOT NULL"), ["path"])


def news_segmented_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, pos, term): every kept term occurrence with its 0-based position."""
    _, terms = _inputs(spark, base_dir)
    return terms.select("path", F.posexplode_outer("terms").alias("pos", "term")).where("term IS NOT NULL")


def news_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, term, tf) per article."""
    return _term_counts(*_tables(spark, base_dir))


def news_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """(term, df, idf) with N the number of articles, empty ones included."""
    articles, stops = _tables(spark, base_dir)
    n_docs = articles.select(F.count(F.lit(1))).scalar()
    dfs = document_frequencies(_term_counts(articles, stops))
    return dfs.select("term", "df", idf(F.col("df"), n_docs).cast("double").alias("idf"))


def news_vocabulary(spark: SparkSession, base_dir: str, cap: int = VOCABULARY_CAP) -> DataFrame:
    """(term, total, vocab_index): the ``cap`` most frequent terms, index 0 the most frequent.

    Totals are an aggregate; the cut comes from the histogram of totals (see
    ``most_frequent_terms``), and indices are numbered over the at most ``cap``
    survivors, a bound fixed by the parameter.
    """
    from quarry.operators.tfidf import most_frequent_terms
    _, terms = _inputs(spark, base_dir)
    totals = (terms.select(F.explode_outer("terms").alias("term")).where("term IS NOT NULL")
                   .groupBy("term").agg(F.count(F.lit(1)).alias("total")))
    order = [F.col("total").desc(), F.col("term")]
    kept = most_frequent_terms(totals, cap)
    index = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
    return kept.select("term", "total", index.alias("vocab_index"))


def news_tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, term, tf, weight): full TF-IDF rows, unrounded."""
    articles, stops = _tables(spark, base_dir)
    n_docs = articles.select(F.count(F.lit(1))).scalar()
    return tfidf_weights(_term_counts(articles, stops), n_docs).select("path", "term", "tf", "weight")


def keywords(articles: DataFrame, stops: DataFrame, k: int = 10) -> DataFrame:
    """(path, article, rank, term, weight): each article's top-k terms by TF-IDF rounded
    to 6 places, ties by term; N counts every article, empty ones included."""
    n_docs = articles.select(F.count(F.lit(1))).scalar()
    weights = tfidf_weights(_term_counts(articles, stops), n_docs, round_to=6)
    top = top_terms(weights, ["path"], k)
    return top.select("path", T.basename("path").alias("article"), "rank", "term", "weight")


def news_keywords_top10(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-k keywords of the stored articles (see ``keywords``)."""
    articles = read_table(spark, base_dir, "news_files")
    return keywords(articles, stop_entries(read_table(spark, base_dir, "stop_words")), k)


def news_related_articles(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """(path, rank, related_path, shared): the articles that share most of an article's keywords.

    Keywords are the ten terms of highest weight, those of weight zero left out.
    """
    found = news_keywords_top10(spark, base_dir).where("weight > 0")
    return most_shared(found, k, "path", "term").select(F.col("name").alias("path"), "rank", F.col("other").alias("related_path"), "shared")


def news_learned_words(spark: SparkSession, base_dir: str, keywords_folder: str | None = None) -> DataFrame:
    """(path, pos, word): the articles cut into words that are learned from them.

    Each article's ten keywords among these words, stop words left out, are written to
    ``keywords_folder`` (path, rank, term, weight), by default a new scratch folder.
    """
    articles = read_table(spark, base_dir, "news_files")
    words = stored(cut_into_words(articles, learn_words(articles)), "words")
    stops = stop_entries(read_table(spark, base_dir, "stop_words"))
    counts = term_frequencies(words.withColumnRenamed("word", "term").join(stops, F.col("term") == F.col("stop"), "left_anti"), ["path"])
    weights = tfidf_weights(counts, articles.select(F.count(F.lit(1))).scalar(), round_to=6)
    top_terms(weights, ["path"]).select("path", "rank", "term", "weight").write.parquet(keywords_folder or scratch_folder(spark, "keywords"))
    return words


def keywords_job(spark: SparkSession, articles_path: str, stop_words_path: str, k: int = 10) -> DataFrame:
    """Keywords of article files: each file matching ``articles_path`` is read whole as
    one article, and the stop list is a text file with one entry per line."""
    from quarry.sources.files import scan_text_lines, scan_whole_files
    articles = scan_whole_files(spark, articles_path)
    return keywords(articles, stop_entries(scan_text_lines(spark, stop_words_path), "value"), k)


def news_keywords_hashed(spark: SparkSession, base_dir: str, num_buckets: int = 100_000,
                         k: int = 10) -> DataFrame:
    """(path, rank, bucket, weight): top-k hashed-feature buckets per article.

    The bucket table has at most ``num_buckets`` rows, known before the job runs,
    so its document frequencies are broadcast while that bound is small.
    """
    articles, terms = _inputs(spark, base_dir)
    n_docs = articles.select(F.count(F.lit(1))).scalar()
    tf = hashed_term_frequencies(terms, ["path"], F.col("terms"), num_buckets)
    dfs = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    if num_buckets <= 2_000_000:
        dfs = F.broadcast(dfs)
    weight = F.round(F.col("tf") * idf(F.col("df"), n_docs), 6).cast("double")
    weights = tf.join(dfs, "bucket").select("path", F.col("bucket").cast("int").alias("bucket"),
                                            weight.alias("weight"))
    top = top_terms(weights, ["path"], k, term_col="bucket")
    return top.select("path", "rank", "bucket", "weight")


def news_article_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, article, chars): base name of each file and its length in code points."""
    articles = read_table(spark, base_dir, "news_files")
    return articles.select("path", T.basename("path").alias("article"),
                           F.char_length("content").cast("bigint").alias("chars"))


# --- SQL stating the same results (DuckDB) -------------------------------------------------

NEWS_TERMS_SQL = r"""
WITH runs AS (
  SELECT path, unnest(regexp_extract_all(content, '\p{Han}+|[\p{Latin}\p{Nd}]+')) AS run FROM news_files),
terms AS (
  SELECT path, unnest(CASE WHEN length(run) >= 2 AND regexp_matches(run, '^\p{Han}')
                           THEN list_transform(range(1, length(run)), lambda i: substring(run, i, 2))
                           ELSE [run] END) AS term
  FROM runs)
SELECT path, term FROM terms WHERE term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
"""

NEWS_TERM_COUNTS_SQL = f"""
SELECT path, term, count(*)::BIGINT AS tf FROM ({NEWS_TERMS_SQL}) GROUP BY path, term
"""

NEWS_DOCUMENT_FREQUENCY_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM news_files),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM ({NEWS_TERM_COUNTS_SQL}) GROUP BY term)
SELECT term, df, ln((n.n + 1.0) / (df + 1.0)) AS idf FROM dfs CROSS JOIN n
"""

NEWS_TFIDF_WEIGHTS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM news_files),
tf AS ({NEWS_TERM_COUNTS_SQL}),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.path, tf.term, tf.tf, tf.tf * ln((n.n + 1.0) / (dfs.df + 1.0)) AS weight
FROM tf JOIN dfs USING (term) CROSS JOIN n
"""

NEWS_KEYWORDS_TOP10_SQL = f"""
WITH w AS (SELECT path, term, round(weight, 6) AS weight FROM ({NEWS_TFIDF_WEIGHTS_SQL})),
r AS (SELECT path, term, weight,
             row_number() OVER (PARTITION BY path ORDER BY weight DESC, term) AS rank FROM w)
SELECT path, regexp_extract(path, '[^/]*$') AS article, rank::INTEGER AS rank, term, weight
FROM r WHERE rank <= 10
"""

NEWS_RELATED_ARTICLES_SQL = f"""
WITH k AS (SELECT path, term FROM ({NEWS_KEYWORDS_TOP10_SQL}) WHERE weight > 0),
pairs AS (SELECT a.path, b.path AS related_path, count(*)::INTEGER AS shared
          FROM k a JOIN k b ON a.term = b.term AND a.path <> b.path GROUP BY ALL),
r AS (SELECT path, (row_number() OVER (PARTITION BY path ORDER BY shared DESC, related_path))::INTEGER AS rank,
             related_path, shared FROM pairs)
SELECT * FROM r WHERE rank <= 5
"""

NEWS_ARTICLE_NAMES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS article, length(content)::BIGINT AS chars FROM news_files
"""


def news_keywords_vector_form(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """(path, rank, term, weight): the same keywords computed through MLlib's
    ``CountVectorizer`` and ``IDF`` vectors with a 262,144-term vocabulary."""
    from quarry.operators.tfidf import vector_tfidf_top_terms
    _, terms = _inputs(spark, base_dir)
    return vector_tfidf_top_terms(terms, "path", "terms", k, vocab_size=VOCABULARY_CAP)

NEWS_SEGMENTED_TERMS_SQL = r"""
WITH runs AS (
  SELECT path, regexp_extract_all(content, '\p{Han}+|[\p{Latin}\p{Nd}]+') AS rs FROM news_files),
r AS (SELECT path, unnest(rs) AS run, unnest(range(len(rs))) AS ri FROM runs),
t AS (
  SELECT path, ri, run,
         unnest(CASE WHEN length(run) >= 2 AND regexp_matches(run, '^\p{Han}')
                     THEN range(1, length(run)) ELSE [0] END) AS ti
  FROM r),
terms AS (SELECT path, ri, ti, CASE WHEN ti = 0 THEN run ELSE substring(run, ti, 2) END AS term FROM t),
kept AS (SELECT * FROM terms WHERE term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL))
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY ri, ti) - 1)::INTEGER AS pos, term FROM kept
"""
