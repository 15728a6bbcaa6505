"""Periods of use against plain Python, and a state that forgets idle words."""

import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pytest

from quarry.queries.streams import kafka_word_active_periods
from quarry.streaming import periods
from quarry.streaming.periods import active_words, joined_occurrences, start_periods, word_periods
from quarry.streaming.sources import landed_files
from quarry.streaming.wordcount import run_to_end
from tests.bruteforce import jvm_split

RECORD = "topic_partition int, record_offset bigint, ts timestamp, key binary, value binary"


def plain_periods(rows, gap):
    """``rows`` are (partition, offset, microseconds, value)."""
    times = defaultdict(list)
    for us, value in {(p, o): (us, v) for p, o, us, v in rows}.values():
        for word in jvm_split(bytes(value).decode("utf-8", "replace"), r"[ \t\n\x0b\f\r]+") if value is not None else ():
            times[word].append(us)
    found = set()
    for word, at in times.items():
        at.sort()
        cuts = [0, *(i for i in range(1, len(at)) if at[i] - at[i - 1] > gap * 1_000_000), len(at)]
        found |= {(word, at[a], at[b - 1], b - a) for a, b in zip(cuts, cuts[1:])}
    return found


def as_micros(periods):
    rows = periods.selectExpr("word", "unix_micros(first_ts)", "unix_micros(last_ts)", "total").collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def test_periods_match_python(spark, odd_dir):
    rows = duckdb.sql(f"SELECT topic_partition, record_offset, epoch_us(ts)::BIGINT, value FROM read_parquet('{odd_dir}/topic_records.parquet')").fetchall()
    assert as_micros(kafka_word_active_periods(spark, odd_dir)) == plain_periods(rows, 24 * 3600)


def test_idle_words_leave_the_state_and_late_records_join_periods(spark, tmp_path):
    # made-up messages in three files, each read by a restarted query
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    landings = [[(0, "a b"), (1, "a")], [(60, "c")], [(2, "late a"), (30, "a"), (31, "b"), (3, "a")]]
    records, offset, seen = [], 0, []
    for i, messages in enumerate(landings):
        batch = []
        for hour, text in messages:
            batch.append((0, offset, start + timedelta(hours=hour), None, bytearray(text.encode())))
            offset += 1
        records += batch
        spark.createDataFrame([*batch, records[0]], RECORD).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        stream = landed_files(spark, f"{tmp_path}/in/*", schema=spark.createDataFrame([], RECORD).schema)
        run_to_end(start_periods(stream, f"{tmp_path}/sink", f"{tmp_path}/checkpoint", idle=3, available_now=True))
        seen.append({r.word for r in active_words(spark, f"{tmp_path}/checkpoint").collect()})
        time.sleep(3)
    assert seen == [{"a", "b"}, {"c"}, {"a", "b", "late"}]
    want = plain_periods([(p, o, int(t.timestamp() * 1e6), v) for p, o, t, _, v in records], 24 * 3600)
    assert as_micros(word_periods(spark, f"{tmp_path}/sink", f"{tmp_path}/checkpoint")) == want


@pytest.mark.parametrize("held, frequent", [(1000, [("a", 0, 99, 100)]), (60, [("a", 0, 59, 60), ("a", 60, 99, 40)])])
def test_a_task_sends_periods_instead_of_occurrences(monkeypatch, held, frequent):
    monkeypatch.setattr(periods, "HELD_OCCURRENCES", held)
    seconds = [*(("a", s) for s in range(100)), ("b", 5), ("b", 300), ("c", None), ("c", None)]
    batches = [pa.RecordBatch.from_pydict({"word": [w for w, _ in part], "ts": pa.array([s if s is None else s * 1_000_000 for _, s in part], "int64")})
               for part in (seconds[i:i + 20] for i in range(0, len(seconds), 20))]
    sent = [tuple(r.values()) for batch in joined_occurrences(60)(iter(batches)) for r in batch.to_pylist()]
    want = [(w, a * 1_000_000, b * 1_000_000, n) for w, a, b, n in [*frequent, ("b", 5, 5, 1), ("b", 300, 300, 1)]]
    assert sorted(sent, key=str) == sorted([*want, ("c", None, None, 1), ("c", None, None, 1)], key=str)


def test_a_single_word_without_a_time_is_kept(spark, tmp_path):
    # made-up messages
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(0, 0, None, None, bytearray(b"x")), (0, 1, at, None, bytearray(b"y y"))]
    spark.createDataFrame(rows, RECORD).write.parquet(f"{tmp_path}/topic_records.parquet")
    us = int(at.timestamp() * 1e6)
    assert as_micros(kafka_word_active_periods(spark, str(tmp_path))) == {("x", None, None, 1), ("y", us, us, 2)}
