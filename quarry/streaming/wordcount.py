"""Running word totals over streams.

The state is a streaming aggregate (``groupBy(word).count()``) kept by Spark's state
store and checkpointed with the source offsets, so a restarted query resumes the
totals without losing or double-counting records.  Output goes through
``foreachBatch`` into a Parquet folder with one sub-folder per micro-batch; a
re-run batch overwrites its own folder, which keeps the sink idempotent.

* ``complete`` mode writes the whole state after every batch (snapshots);
* ``update`` mode writes only the words whose total changed, for large vocabularies;
  ``quarry.streaming.compaction`` keeps such a sink small over many batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import text as T

DEFAULT_TRIGGER = "5 seconds"
LOG = logging.getLogger("quarry.streaming")


def topic_text(records: DataFrame) -> DataFrame:
    """(topic_partition, record_offset, text): keys dropped, values decoded as UTF-8."""
    return records.select("topic_partition", "record_offset", T.decode_utf8(F.col("value")).alias("text"))


def topic_words(records: DataFrame) -> DataFrame:
    """One row per token of each message, split on whitespace runs; null values give none."""
    text = T.decode_utf8(F.col("value"))
    return records.where(F.col("value").isNotNull()).select(F.explode(T.split_whitespace_runs(text)).alias("word"))


def hourly_totals(records: DataFrame) -> DataFrame:
    """(hour, word, total): tokens per UTC hour of the records' own timestamps.

    There is no watermark: however late a record arrives, it corrects its hour.  A record
    that is delivered again, at the same partition and offset, doesn't count again.
    """
    once = records.dropDuplicates(["topic_partition", "record_offset"]).where("value IS NOT NULL")
    tokens = F.explode(T.split_whitespace_runs(T.decode_utf8(F.col("value"))))
    return (once.select(F.window("ts", "1 hour")["start"].alias("hour"), tokens.alias("word"))
                .groupBy("hour", "word").agg(F.count(F.lit(1)).alias("total")))


def daily_totals(records: DataFrame) -> DataFrame:
    """(day, word, total): tokens per UTC day of the records' own timestamps, each record once.

    Records without a word count under a null word, so that every day with records is known.
    """
    once = records.dropDuplicates(["topic_partition", "record_offset"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    tokens = once.select(day.alias("day"), F.explode_outer(T.whitespace_split(T.decode_utf8(F.col("value")))).alias("word"))
    return (tokens.withColumn("word", F.when(F.col("word") != "", F.col("word")))
            .groupBy("day", "word").agg(F.count(F.lit(1)).alias("total")))


def line_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token of each line, cut at single spaces; empty lines are kept."""
    return lines.select(F.explode(T.split_single_space(value_col)).alias("word"))


def running_totals(words: DataFrame) -> DataFrame:
    """(word, total) as a streaming aggregate."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def _writer(folder: str, show_rows: int = 0, snapshot_rows: int = 0, keep_batches: int | None = None):
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        # what follows reads the rows just written: each action on ``batch`` would run its state stage again
        batch = batch.sparkSession.read.schema(batch.schema).parquet(f"{folder}/batch_id={batch_id}")
        if keep_batches:
            # Only folders this query wrote in this run are removed, oldest first.
            if batch_id not in written:
                written.append(batch_id)
            while len(written) > keep_batches:
                _delete(batch.sparkSession, f"{folder}/batch_id={written.pop(0)}")
        if snapshot_rows:
            top = batch.orderBy(F.col("total").desc(), F.col("word")).limit(snapshot_rows)
            ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word"))))
            ranked.write.mode("overwrite").parquet(f"{folder}_snapshots/batch_id={batch_id}")
        if show_rows:
            first = batch.limit(show_rows).collect()
            LOG.warning("batch %d, first %d rows of the state: %s", batch_id, len(first),
                     ", ".join(f"({r['word']},{r['total']})" for r in first))
    return write


def start_totals(totals: DataFrame, sink_folder: str, checkpoint: str, mode: str = "complete",
                 trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                 show_rows: int = 0, snapshot_rows: int = 0, keep_batches: int | None = None) -> StreamingQuery:
    """Start writing ``totals`` to ``sink_folder``.

    ``trigger`` is the micro-batch interval; ``available_now`` instead processes
    what is available and stops.  ``show_rows`` logs the first rows of each
    batch's output (logger ``quarry.streaming``), ``snapshot_rows`` also keeps the
    top rows of each batch in ``<sink_folder>_snapshots``.  ``keep_batches`` bounds the
    sink of a long-running ``complete``-mode query: after each batch, folders older
    than the last ``keep_batches`` written by this run are deleted.
    """
    writer = (totals.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_writer(sink_folder, show_rows, snapshot_rows, keep_batches)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def start_batch_counts(words: DataFrame, sink_folder: str, checkpoint: str,
                       trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Counts within each micro-batch only (no running state): (batch_id, word, cnt)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        counts.write.mode("overwrite").parquet(f"{sink_folder}/batch_id={batch_id}")
    writer = words.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_append(rows: DataFrame, sink_folder: str, checkpoint: str,
                 trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Append every incoming row to a Parquet folder (exactly once through the file sink log)."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink_folder)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_batches(spark: SparkSession, sink_folder: str) -> DataFrame:
    return spark.read.parquet(sink_folder)


def latest_snapshot(spark: SparkSession, sink_folder: str) -> DataFrame:
    """The full state written by the last batch of a ``complete``-mode query."""
    batches = read_batches(spark, sink_folder)
    last = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == last).select("word", "total")


def last_emitted(spark: SparkSession, sink_folder: str, keys: tuple[str, ...] = ("word",)) -> DataFrame:
    """For each word, or other ``keys``, the row of the last batch that emitted it (``update`` mode)."""
    batches = read_batches(spark, sink_folder)
    return batches.groupBy(*keys).agg(F.max_by("total", "batch_id").alias("total"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
