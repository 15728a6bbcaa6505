"""Batch jobs over lines of text files (table ``corpus_lines``: path, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators import sketches, wordcount
from quarry.operators.tfidf import exploded_terms, hashed_term_frequencies, term_frequencies, tfidf_weights, top_terms
from quarry.plans.dealing import for_each_key
from quarry.plans.ordering import with_place
from quarry.tables import read_table, stored


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "corpus_lines")


def text_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies, most frequent first: empty lines dropped, cut at single spaces."""
    counts = wordcount.single_space_word_count(_lines(spark, base_dir).select("value"))
    return wordcount.most_frequent_first(counts)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The command-line word count: read text files, write ``(word,cnt)`` lines sorted by
    count; refuses to overwrite an existing output folder."""
    counts = wordcount.single_space_word_count(spark.read.text(input_path))
    wordcount.save_counts_as_text(wordcount.most_frequent_first(counts), output_path)


def whitespace_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, cnt) over non-empty tokens between whitespace runs."""
    return wordcount.whitespace_word_count(_lines(spark, base_dir).select("value"))


def word_frequency_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """(rank, word, cnt, covered): the corpus's words by frequency, ties in code point order.

    ``covered`` is the share of all tokens that the words up to this one make up.
    """
    counts = stored(whitespace_word_count(spark, base_dir), "word-counts")
    placed = with_place(counts, F.desc("cnt"), F.col("word"), amount="cnt")
    tokens = counts.select(F.sum("cnt")).scalar()
    return placed.select(F.col("place").alias("rank"), "word", "cnt", (F.col("up_to") / tokens).alias("covered"))


def folder_word_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """(folder, files, tokens, distinct_words, median_length, p90_length) of each folder's files.

    The row without a folder is for all files.  Each file is read once, for its summary.
    """
    summaries = stored(sketches.word_summaries(_lines(spark, base_dir)), "word-summaries")
    folder = F.regexp_extract("path", "^(.*)/", 1)
    each = sketches.word_statistics(summaries.withColumn("folder", folder), "folder")
    return each.unionByName(sketches.word_statistics(summaries).withColumn("folder", F.lit(None).cast("string")))


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, word, cnt) for each file separately."""
    return wordcount.word_count_per_key(_lines(spark, base_dir).select("path", "value"), "path")


def top_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, rank, word, cnt): the ten most frequent words of each file."""
    return wordcount.top_words_per_key(_lines(spark, base_dir).select("path", "value"), "path", 10)


def stop_filtered_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, cnt) after removing exact stop-list matches."""
    return wordcount.stop_filtered_word_count(_lines(spark, base_dir).select("value"),
                                              read_table(spark, base_dir, "stop_words"))


def lowercase_token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """(token, cnt) over the lower-casing single-whitespace tokenizer; empty tokens count."""
    return wordcount.lowercase_token_count(_lines(spark, base_dir).select("value"))


def distinct_words_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: approximate number of distinct whitespace-separated words."""
    words = _lines(spark, base_dir).select(F.explode(T.whitespace_split("value")).alias("word"))
    return sketches.distinct_estimate(words.where(F.col("word") != ""), "word", relative_sd=0.01)


def frequent_words_estimate(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """(word, share) for words making up at least ``min_share`` of all tokens."""
    counts = wordcount.whitespace_word_count(_lines(spark, base_dir).select("value"))
    return sketches.frequent_items(counts, "word", "cnt", min_share)


def english_hashed_tfidf(spark: SparkSession, base_dir: str, num_buckets: int = 1000) -> DataFrame:
    """(path, line_no, bucket, tf, weight): hashed TF-IDF with every line a document.

    Tokens come from the lower-casing tokenizer (empty tokens included).  The
    document-frequency table has at most ``num_buckets`` rows, a bound known before
    the job runs, so it is broadcast while that bound is small.
    """
    lines = _lines(spark, base_dir)
    docs = lines.select("path", "line_no", T.lowercase_tokens("value").alias("terms"))
    tf = hashed_term_frequencies(docs, ["path", "line_no"], F.col("terms"), num_buckets)
    n_docs = lines.select(F.count(F.lit(1))).scalar()
    dfs = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    if num_buckets <= 2_000_000:
        dfs = F.broadcast(dfs)
    weight = F.col("tf") * F.ln((n_docs + F.lit(1)) / (F.col("df") + F.lit(1)))
    return tf.join(dfs, "bucket").select("path", "line_no", F.col("bucket").cast("int").alias("bucket"),
                                         F.col("tf").cast("double").alias("tf"),
                                         weight.cast("double").alias("weight"))


def english_keywords_per_file(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """(path, rank, term, weight): each file's top-k lower-cased terms by TF-IDF,
    stop words removed, N the number of distinct files, weights rounded to 6 places."""
    stops = read_table(spark, base_dir, "stop_words").select(F.col("word").alias("term")).distinct()

    def counts(lines: DataFrame) -> DataFrame:
        return term_frequencies(exploded_terms(lines, ["path"], T.whitespace_split(F.lower("value"))).where(F.col("term") != ""), ["path"])

    tf = for_each_key(_lines(spark, base_dir).select("path", "value"), "value", "path", counts).join(stops, "term", "left_anti")
    n_docs = _lines(spark, base_dir).select(F.count_distinct("path")).scalar()
    weights = tfidf_weights(tf, n_docs, round_to=6)
    return top_terms(weights, ["path"], k).select("path", "rank", "term", "weight")


# --- SQL stating the same results (DuckDB) -------------------------------------------------

_WS = r"'[ \t\n\x0B\f\r]+'"

TEXT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(CASE WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS word
      FROM corpus_lines WHERE value <> '')
GROUP BY word
"""

WHITESPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_split_to_array(value, {_WS})) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT path, word, count(*)::BIGINT AS cnt
FROM (SELECT path, unnest(regexp_split_to_array(value, {_WS})) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY path, word
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, rank::INTEGER AS rank, word, cnt FROM (
  SELECT path, word, cnt, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS rank
  FROM ({WORD_COUNT_PER_FILE_SQL}))
WHERE rank <= 10
"""

STOP_FILTERED_WORD_COUNT_SQL = f"""
SELECT word, cnt FROM ({WHITESPACE_WORD_COUNT_SQL})
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
"""

LOWERCASE_TOKEN_COUNT_SQL = """
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS chars),
toks AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(lower(value), ws.chars) = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(rtrim(lower(value), ws.chars), '[ \\t\\n\\x0B\\f\\r]') END) AS token
  FROM corpus_lines, ws)
SELECT token, count(*)::BIGINT AS cnt FROM toks GROUP BY token
"""

ENGLISH_KEYWORDS_PER_FILE_SQL = f"""
WITH n AS (SELECT count(DISTINCT path) AS n FROM corpus_lines),
toks AS (SELECT path, unnest(regexp_split_to_array(lower(value), {_WS})) AS term FROM corpus_lines),
kept AS (SELECT path, term FROM toks
         WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
tf AS (SELECT path, term, count(*) AS tf FROM kept GROUP BY path, term),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.path, tf.term, round(tf.tf * ln((n.n + 1.0) / (dfs.df + 1.0)), 6) AS weight
      FROM tf JOIN dfs USING (term) CROSS JOIN n),
r AS (SELECT path, term, weight,
             row_number() OVER (PARTITION BY path ORDER BY weight DESC, term) AS rank FROM w)
SELECT path, rank::INTEGER AS rank, term, weight FROM r WHERE rank <= 10
"""

WORD_FREQUENCY_RANKS_SQL = f"""
WITH c AS ({WHITESPACE_WORD_COUNT_SQL}),
r AS (SELECT row_number() OVER o AS rank, word, cnt, sum(cnt) OVER o AS up_to FROM c WINDOW o AS (ORDER BY cnt DESC, word))
SELECT rank, word, cnt, (up_to / (SELECT sum(cnt) FROM c))::DOUBLE AS covered FROM r
"""
