"""Approximate and threshold aggregates: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_words


def distinct_estimate(tokens: DataFrame, col: str, relative_sd: float = 0.01,
                      out_col: str = "distinct_words") -> DataFrame:
    """HyperLogLog++ estimate of distinct values; one row.  Mergeable partial sketches
    are built per task, so the plan is one map stage and a one-row final merge."""
    return tokens.agg(F.approx_count_distinct(col, rsd=relative_sd).cast("double").alias(out_col))


def frequent_items(counts: DataFrame, item_col: str, count_col: str, min_share: float,
                   share_col: str = "share") -> DataFrame:
    """Items whose share of the total count is at least ``min_share``.

    The total is a scalar subquery over the same aggregate, which Spark evaluates once
    and reuses; shares are exact, so any error bound on an estimate is met.
    """
    total = counts.select(F.sum(count_col)).scalar()
    share = F.col(count_col) / total
    return (counts.where(share >= F.lit(min_share))
                  .select(F.col(item_col), share.cast("double").alias(share_col)))


def quantiles_estimate(values: DataFrame, col: str, probabilities: list[float],
                       names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles: each result's rank is within 1/accuracy of the exact one."""
    q: Column = F.percentile_approx(F.col(col), probabilities, accuracy)
    return values.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


#: Size of the distinct-word summaries (standard error 0.8%) and of the word-length ones (rank error under 1%).
THETA_LOG_ENTRIES, KLL_SIZE = 14, 400


def word_summaries(lines: DataFrame, key_col: str = "path", value_col: str = "value") -> DataFrame:
    """(key, tokens, words, lengths): a small summary of each key's words, to be stored and merged.

    ``words`` is a theta sketch of the distinct words, ``lengths`` a KLL sketch of the words'
    lengths in code points.  A key without words has no tokens and empty sketches.
    """
    words = lines.select(key_col, F.explode_outer(whitespace_words(value_col)).alias("word"))
    return words.groupBy(key_col).agg(F.count("word").alias("tokens"), F.theta_sketch_agg("word", THETA_LOG_ENTRIES).alias("words"),
                                      F.kll_sketch_agg_bigint(F.length("word").cast("long"), KLL_SIZE).alias("lengths"))


def word_statistics(summaries: DataFrame, *group_cols: str) -> DataFrame:
    """(group, files, tokens, distinct_words, median_length, p90_length) from stored summaries alone.

    Words that several summaries of a group share count once.  Lengths are null without tokens.
    """
    merged = summaries.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.theta_union_agg("words", THETA_LOG_ENTRIES).alias("words"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    length = lambda share: F.when(F.col("tokens") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(share)))
    return merged.select(*group_cols, "files", "tokens", F.theta_sketch_estimate("words").cast("double").alias("distinct_words"),
                         length(0.5).alias("median_length"), length(0.9).alias("p90_length"))
