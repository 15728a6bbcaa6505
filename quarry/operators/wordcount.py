"""Word counts over lines of text.

Every count is an ``explode`` of a token array followed by ``groupBy().count()``:
Spark adds a map-side partial aggregate, so a word that makes up a third of the
corpus is pre-summed in every task and crosses the shuffle once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.plans.dealing import for_each_key
from quarry.plans.ranking import top_k_per_group


def count_tokens(lines: DataFrame, tokens: Column, keys: tuple[str, ...] = (),
                 word_col: str = "word", count_col: str = "cnt", drop_empty: bool = False) -> DataFrame:
    """One row per (keys, token) with the token's number of occurrences.

    With ``drop_empty`` empty tokens are removed after the explode by a plain
    filter, which stays in generated code (a lambda over the array would not).
    """
    exploded = lines.select(*keys, F.explode(tokens).alias(word_col))
    if drop_empty:
        exploded = exploded.where(F.col(word_col) != "")
    return exploded.groupBy(*keys, word_col).agg(F.count(F.lit(1)).alias(count_col))


def single_space_word_count(lines: DataFrame, value_col: str = "value",
                            drop_empty_lines: bool = True) -> DataFrame:
    """Batch word count: drop empty lines, cut at single spaces, count (word, cnt)."""
    if drop_empty_lines:
        lines = lines.where(F.col(value_col) != "")
    return count_tokens(lines, T.split_single_space(value_col))


def most_frequent_first(counts: DataFrame, count_col: str = "cnt", word_col: str = "word") -> DataFrame:
    """Global sort by count, descending; words break ties so reruns are identical."""
    return counts.orderBy(F.col(count_col).desc(), F.col(word_col))


def save_counts_as_text(counts: DataFrame, path: str, word_col: str = "word",
                        count_col: str = "cnt") -> None:
    """Write one ``(word,cnt)`` line per row, keeping row order; fails if ``path`` exists."""
    lines = counts.select(F.format_string("(%s,%d)", F.col(word_col), F.col(count_col)).alias("value"))
    lines.write.mode("errorifexists").text(path)


def whitespace_word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(word, cnt) over non-empty tokens between whitespace runs."""
    return count_tokens(lines, T.whitespace_split(value_col), drop_empty=True)


def word_count_per_key(lines: DataFrame, key: str = "path", value_col: str = "value") -> DataFrame:
    """(key, word, cnt): whitespace word counts of each file (or other key) separately."""
    return for_each_key(lines, value_col, key, lambda some: count_tokens(some, T.whitespace_split(value_col), keys=(key,), drop_empty=True))


def top_words_per_key(lines: DataFrame, key: str = "path", k: int = 10,
                      value_col: str = "value") -> DataFrame:
    """(key, rank, word, cnt): the k most frequent words of each key, ties by word."""
    counts = word_count_per_key(lines, key, value_col)
    ranked = top_k_per_group(counts, [key], [F.col("cnt").desc(), F.col("word")], k)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), "word", "cnt")


def stop_filtered_word_count(lines: DataFrame, stop_words: DataFrame, value_col: str = "value",
                             stop_col: str = "word") -> DataFrame:
    """Whitespace word count without words equal to a stop entry (exact, case-sensitive).

    Counting first and removing stop words afterwards joins the vocabulary, not every
    token, against the stop list; adaptive execution broadcasts the list if it is small.
    """
    counts = whitespace_word_count(lines, value_col)
    stops = stop_words.select(F.col(stop_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    return counts.join(stops, "word", "left_anti")


def lowercase_token_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(token, cnt) over lower-cased tokens cut at every single whitespace character."""
    return count_tokens(lines, T.lowercase_tokens(value_col), word_col="token")


def trending_words(totals: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """(day, rank, word, cnt, previous, rise): the ``k`` words of each day that rose most.

    ``totals`` has one row (day, word, total) for each day and word; a null word stands for
    records without any.  ``previous`` is the word's total in the ``days`` calendar days before, and
    ``rise`` compares the two per day, each taken as one higher so that rare words don't win
    by chance.  Days with less than ``days`` days of records before them aren't ranked.
    """
    first = totals.select(F.min("day")).scalar()
    before = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counted = (totals.where("word IS NOT NULL")
               .withColumn("previous", F.coalesce(F.sum("total").over(before), F.lit(0)))
               .where(F.date_diff("day", first) >= days)
               .withColumn("rise", F.round((days * F.col("total") + days) / (F.col("previous") + days), 6)))
    return (top_k_per_group(counted, ["day"], [F.desc("rise"), F.col("word")], k)
            .select("day", F.col("rank").cast("int").alias("rank"), "word", F.col("total").alias("cnt"), "previous", "rise"))
