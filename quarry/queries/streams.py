"""Streaming word-count jobs.

Production sources are a Kafka topic or a socket (``quarry.streaming.sources``).
These jobs replay the stored tables through the file source instead - the topic
dump ``topic_records`` and the text lines ``corpus_lines`` - run until all input
is processed, and return the sink's final state as a DataFrame.  State, offsets
and sinks live under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.wordcount import trending_words
from quarry.session import scratch_folder
from quarry.streaming import sources as S
from quarry.streaming import wordcount as W
from quarry.streaming.compaction import newest_rows, start_compacted
from quarry.streaming.periods import start_periods, word_periods
from quarry.tables import read_table, table_glob


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.landed_files(spark, table_glob(base_dir, "topic_records"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.landed_files(spark, table_glob(base_dir, "corpus_lines")).select("value")


def kafka_value_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """(topic_partition, record_offset, text) of every record, keys and timestamps dropped."""
    return W.topic_text(read_table(spark, base_dir, "topic_records"))


def _run_totals(spark: SparkSession, words: DataFrame, purpose: str, mode: str, snapshot_rows: int = 0,
                show_rows: int = 0):
    folder = scratch_folder(spark, purpose)
    query = W.start_totals(W.running_totals(words), f"{folder}/sink", f"{folder}/checkpoint",
                           mode=mode, available_now=True, snapshot_rows=snapshot_rows, show_rows=show_rows)
    W.run_to_end(query)
    return folder


def kafka_running_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, total) over all topic messages: full state emitted after every batch."""
    folder = _run_totals(spark, W.topic_words(_topic(spark, base_dir)), "topic-totals", "complete")
    return W.latest_snapshot(spark, f"{folder}/sink")


def kafka_word_totals_changed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, total), emitting only changed words per batch; the last emission per word."""
    folder = _run_totals(spark, W.topic_words(_topic(spark, base_dir)), "topic-changes", "update")
    return W.last_emitted(spark, f"{folder}/sink")


def kafka_hourly_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """(hour, word, total) of all topic messages, late ones counted in the hour they belong to."""
    folder = scratch_folder(spark, "topic-hours")
    W.run_to_end(W.start_totals(W.hourly_totals(_topic(spark, base_dir)), f"{folder}/sink", f"{folder}/checkpoint",
                                mode="update", available_now=True))
    return W.last_emitted(spark, f"{folder}/sink", ("hour", "word"))


def kafka_word_active_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, first_ts, last_ts, total): each word's periods of use, a day's absence apart."""
    folder = scratch_folder(spark, "word-periods")
    W.run_to_end(start_periods(_topic(spark, base_dir), f"{folder}/sink", f"{folder}/checkpoint", available_now=True))
    return word_periods(spark, f"{folder}/sink", f"{folder}/checkpoint")


def kafka_trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """(day, rank, word, cnt, previous, rise): each day's ten words that rose most against the week before.

    The stream keeps daily totals; the ranking is made from them when it is asked for, so a
    late record corrects every day it bears on.
    """
    folder = scratch_folder(spark, "topic-days")
    W.run_to_end(start_compacted(W.daily_totals(_topic(spark, base_dir)), f"{folder}/sink", f"{folder}/checkpoint",
                                 ("day", "word"), available_now=True))
    return trending_words(newest_rows(spark, f"{folder}/sink", ("day", "word")))


def state_snapshots(records: DataFrame) -> DataFrame:
    """(batch_id, rank, word, total): the first ten entries of the state after each batch of
    ``records``, a stream of topic messages that is read to its present end."""
    spark = records.sparkSession
    folder = _run_totals(spark, W.topic_words(records), "topic-snapshots", "complete", snapshot_rows=10)
    snaps = spark.read.parquet(f"{folder}/sink_snapshots")
    return snaps.select(F.col("batch_id").cast("bigint"), F.col("rank").cast("int"), "word", "total")


def batch_word_counts(records: DataFrame) -> DataFrame:
    """(batch_id, word, cnt): counts within each micro-batch of ``records``, without running state."""
    spark = records.sparkSession
    folder = scratch_folder(spark, "topic-batch-counts")
    W.run_to_end(W.start_batch_counts(W.topic_words(records), f"{folder}/sink", f"{folder}/checkpoint", available_now=True))
    return spark.read.parquet(f"{folder}/sink").select(F.col("batch_id").cast("bigint"), "word", "cnt")


def socket_running_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, total) over text lines cut at single spaces, empty lines kept; the first ten
    rows of the state are logged after every batch."""
    folder = _run_totals(spark, W.line_words(_lines(spark, base_dir)), "line-totals", "complete", show_rows=10)
    return W.latest_snapshot(spark, f"{folder}/sink")


def socket_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """(value) of every line received, exactly as sent."""
    folder = scratch_folder(spark, "line-ingest")
    query = W.start_append(_lines(spark, base_dir), f"{folder}/sink", f"{folder}/checkpoint", available_now=True)
    W.run_to_end(query)
    return spark.read.parquet(f"{folder}/sink").select("value")


# --- SQL stating the same results (DuckDB) -------------------------------------------------

SOCKET_RUNNING_WORD_TOTALS_SQL = """
SELECT word, count(*)::BIGINT AS total
FROM (SELECT unnest(CASE WHEN value = '' THEN ['']
                         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM corpus_lines)
GROUP BY word
"""

SOCKET_LINES_INGEST_SQL = "SELECT value FROM corpus_lines"


# --- long-running jobs over live sources ---------------------------------------------------

def topic_word_totals_job(spark: SparkSession, brokers: str, topic: str, sink_folder: str,
                          checkpoint: str, mode: str = "complete", trigger: str = W.DEFAULT_TRIGGER,
                          show_rows: int = 10, keep_batches: int | None = None):
    """Start the running word count over a Kafka topic and return the streaming query.

    Every ``trigger`` interval the totals are written to ``sink_folder`` (one folder per
    micro-batch: the full state in ``complete`` mode, the changed words in ``update``
    mode) and the first ``show_rows`` rows are logged.  With ``keep_batches``,
    ``complete`` mode only keeps that many of the snapshots written by this run.  Offsets and state
    live in ``checkpoint``; restarting with the same folder resumes the totals.
    """
    words = W.topic_words(S.kafka_records(spark, brokers, topic))
    return W.start_totals(W.running_totals(words), sink_folder, checkpoint, mode=mode, trigger=trigger,
                          show_rows=show_rows, keep_batches=keep_batches if mode == "complete" else None)


def socket_word_totals_job(spark: SparkSession, host: str, port: int, sink_folder: str,
                           checkpoint: str, mode: str = "complete", trigger: str = W.DEFAULT_TRIGGER,
                           show_rows: int = 10, keep_batches: int | None = None):
    """Start the running single-space word count over lines from a socket.  State is
    checkpointed, but lines sent while the query is down cannot be replayed."""
    words = W.line_words(S.socket_lines(spark, host, port))
    return W.start_totals(W.running_totals(words), sink_folder, checkpoint, mode=mode, trigger=trigger,
                          show_rows=show_rows, keep_batches=keep_batches if mode == "complete" else None)
