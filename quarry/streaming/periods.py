"""Word totals that end when a word stays away, and start anew when it returns.

Spark's keyed state holds each active word's current period, and a timer for it.  A word that
isn't seen for the idle time leaves the state; its period goes to the sink, as does one that a
much later record ends.  Records that arrive late give short periods of their own.  Periods
closer than the gap are one: ``word_periods`` joins what the sink and the state hold, so the
result doesn't depend on the order of arrival.  For the same reason each task joins the
occurrences it has read before they are sent to their word's state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from quarry.functions import text as T
from quarry.session import ROCKSDB_STATE

DAY = 24 * 3600
PERIOD = "word string, first long, last long, total long"
#: Occurrences that a task holds to join them into periods.
HELD_OCCURRENCES = 500_000


def joined_occurrences(gap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns (word, ts) into periods (word, first, last, total) of occurrences at most ``gap`` seconds apart.

    Occurrences without a time stay as they are.
    """
    def batch_of(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "first", "last", "total"])

    def periods(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        words = rows["word"].dictionary_encode().combine_chunks()
        word, ts = words.indices.to_numpy(), rows["ts"].to_numpy()
        order = np.lexsort((ts, word))
        word, ts = word[order], ts[order]
        begins = np.flatnonzero(np.r_[True, (np.diff(word) != 0) | (np.diff(ts) > gap * 1_000_000)])
        ends = np.r_[begins[1:], len(ts)]
        return batch_of(words.dictionary.take(pa.array(word[begins])), ts[begins], ts[ends - 1], ends - begins)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch["ts"].null_count:
                timeless = batch.filter(pc.is_null(batch["ts"]))
                yield batch_of(timeless["word"], timeless["ts"], timeless["ts"], np.ones(timeless.num_rows, "int64"))
                batch = batch.filter(pc.is_valid(batch["ts"]))
            held.append(batch)
            if sum(b.num_rows for b in held) >= HELD_OCCURRENCES:
                yield periods(held)
                held = []
        if any(b.num_rows for b in held):
            yield periods(held)
    return join


class CurrentPeriod(StatefulProcessor):
    """Each word's current period, in microseconds, and when it was last seen, in milliseconds."""

    def __init__(self, gap: int, idle: int):
        self.gap, self.idle = gap * 1_000_000, idle * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.period = handle.getValueState("period", "first long, last long, total long, seen long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.period.get()
        periods = self.joined([*((r.first, r.last, r.total) for r in rows), *([known[:3]] if known else [])])
        now = timerValues.getCurrentProcessingTimeInMs()
        self.period.update((*periods.pop(), now))
        if not known:
            self.handle.registerTimer(now + self.idle)
        yield from self.ended(key, periods)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, last, total, seen = self.period.get()
        if seen + self.idle > timerValues.getCurrentProcessingTimeInMs():
            self.handle.registerTimer(seen + self.idle)
        else:
            self.period.clear()
            yield from self.ended(key, [(first, last, total)])

    def joined(self, periods: list[tuple]) -> list[tuple]:
        """Periods in order, those closer than the gap made one."""
        found: list[tuple] = []
        for first, last, total in sorted(periods):
            if found and first - found[-1][1] <= self.gap:
                before = found.pop()
                first, last, total = before[0], max(last, before[1]), total + before[2]
            found.append((first, last, total))
        return found

    def ended(self, key, periods: list[tuple]) -> Iterator[Row]:
        return (Row(word=key[0], first=first, last=last, total=total) for first, last, total in periods)


def start_periods(records: DataFrame, sink_folder: str, checkpoint: str, gap: int = DAY, idle: int = DAY,
                  trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Start following the words of ``records`` (topic messages).

    ``gap`` seconds between two occurrences end a period; a word that no record holds for
    ``idle`` seconds of running time leaves the state.  A record delivered again, at the same
    partition and offset, doesn't count again.  The state lives in RocksDB.
    """
    spark = records.sparkSession
    once = records.dropDuplicates(["topic_partition", "record_offset"]).where("value IS NOT NULL")
    words = once.select(F.explode(T.split_whitespace_runs(T.decode_utf8(F.col("value")))).alias("word"), F.unix_micros("ts").alias("ts"))
    ended = words.mapInArrow(joined_occurrences(gap), PERIOD).groupBy("word").transformWithState(CurrentPeriod(gap, idle), PERIOD, "append", "ProcessingTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_folder}/batch_id={batch_id}")

    # timers ask for batches without data for ever; a run over what is available would never end
    settings = {**ROCKSDB_STATE, "spark.sql.streaming.noDataMicroBatches.enabled": str(not available_now).lower(),
                # as the keyed state has it: both steps then run in the same Python workers
                "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        writer = ended.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def active_words(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(word, first, last, total) of the periods in the state after the last finished batch."""
    state = spark.read.format("statestore").option("stateVarName", "period").load(checkpoint)
    return state.select(F.col("key.word").alias("word"), "value.first", "value.last", "value.total")


def word_periods(spark: SparkSession, sink_folder: str, checkpoint: str, gap: int = DAY) -> DataFrame:
    """(word, first_ts, last_ts, total): all periods so far, ended and current."""
    found = spark.read.schema(PERIOD).parquet(sink_folder).select("word", "first", "last", "total").union(active_words(spark, checkpoint))
    in_order = Window.partitionBy("word").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (found.withColumn("new", F.coalesce((F.col("first") - reached > gap * 1_000_000).cast("int"), F.lit(1)))
                .withColumn("period", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("word", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("total").alias("total"))
            .select("word", F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"), "total"))
