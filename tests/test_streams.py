import pytest

from quarry.queries import streams as Q
from tests.oracle import assert_same_rows


def test_socket_totals_equal_batch_count(spark, small_dir):
    assert_same_rows(Q.socket_running_word_totals(spark, small_dir), small_dir, Q.SOCKET_RUNNING_WORD_TOTALS_SQL)


def test_socket_lines_arrive_whole(spark, odd_dir):
    assert_same_rows(Q.socket_lines_ingest(spark, odd_dir), odd_dir, Q.SOCKET_LINES_INGEST_SQL)


def test_decode_matches_python(spark, odd_dir):
    import duckdb
    rows = duckdb.sql(f"SELECT topic_partition, record_offset, value FROM read_parquet('{odd_dir}/topic_records.parquet')").fetchall()
    want = {(p, o): (None if v is None else bytes(v).decode("utf-8", "replace")) for p, o, v in rows}
    got = {(r.topic_partition, r.record_offset): r.text for r in Q.kafka_value_decode(spark, odd_dir).collect()}
    assert got == want


def _python_totals(base):
    import duckdb
    from collections import Counter
    from tests.bruteforce import jvm_split
    c = Counter()
    for (v,) in duckdb.sql(f"SELECT value FROM read_parquet('{base}/topic_records.parquet')").fetchall():
        if v is None:
            continue
        c.update(jvm_split(bytes(v).decode("utf-8", "replace"), r"[ \t\n\x0b\f\r]+"))
    return c


@pytest.mark.parametrize("query", [Q.kafka_running_word_totals, Q.kafka_word_totals_changed_only])
def test_topic_totals(spark, odd_dir, query):
    got = {r.word: r.total for r in query(spark, odd_dir).collect()}
    assert got == dict(_python_totals(odd_dir))


def test_snapshots_and_batch_counts(spark, small_dir, tmp_path):
    from quarry.streaming.sources import landed_files
    totals = _python_totals(small_dir)
    landing = str(tmp_path / "landing")
    records = spark.read.parquet(f"{small_dir}/topic_records.parquet")
    records.repartition(3, "record_offset").write.parquet(landing)
    stream = lambda: landed_files(spark, landing, max_files_per_trigger=1)
    snaps = Q.state_snapshots(stream()).collect()
    last = max(r.batch_id for r in snaps)
    assert len({r.batch_id for r in snaps}) == 3
    top = sorted((r.rank, r.word, r.total) for r in snaps if r.batch_id == last)
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(w, t) for _, w, t in top] == want
    counts = Q.batch_word_counts(stream()).collect()
    assert len({r.batch_id for r in counts}) == 3
    summed = {}
    for r in counts:
        summed[r.word] = summed.get(r.word, 0) + r.cnt
    assert summed == dict(totals)


def test_hourly_totals_match_python(spark, odd_dir):
    import duckdb
    from collections import Counter
    from tests.bruteforce import jvm_split
    rows = duckdb.sql(f"SELECT DISTINCT ON (topic_partition, record_offset) epoch_us(ts)::BIGINT, value "
                      f"FROM read_parquet('{odd_dir}/topic_records.parquet')").fetchall()
    want = Counter()
    for us, value in rows:
        if value is not None:
            want.update((us // 3_600_000_000 * 3600, w) for w in jvm_split(bytes(value).decode("utf-8", "replace"), r"[ \t\n\x0b\f\r]+"))
    got = Q.kafka_hourly_word_totals(spark, odd_dir).selectExpr("unix_timestamp(hour) AS hour", "word", "total").collect()
    assert len(got) == len(want) and {(r.hour, r.word): r.total for r in got} == dict(want)


def test_a_late_or_repeated_record_corrects_its_hour(spark, tmp_path):
    """Made-up records: the second file holds a late one and one delivered again."""
    from datetime import datetime
    from quarry.streaming import sources as S
    from quarry.streaming import wordcount as W
    schema = "topic_partition int, record_offset long, ts timestamp, key binary, value binary"
    first = (0, 0, datetime(2026, 11, 2, 10, 59), None, b"a b")
    for name, rows in (("one", [first, (0, 1, datetime(2026, 11, 9), None, b"a")]),
                       ("two", [first, (0, 2, datetime(2026, 11, 2, 10, 0), None, b"a")])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "landing" / name))
        stream = S.landed_files(spark, str(tmp_path / "landing" / "*"), schema)
        W.run_to_end(W.start_totals(W.hourly_totals(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"), mode="update", available_now=True))
    got = W.last_emitted(spark, str(tmp_path / "out"), ("hour", "word")).selectExpr("date_format(hour, 'd HH') AS hour", "word", "total")
    assert {tuple(r) for r in got.collect()} == {("2 10", "a", 2), ("2 10", "b", 1), ("9 00", "a", 1)}


def test_hand_written_restart(spark, tmp_path):
    """Made-up lines: `a b a`, restart, then `b c`."""
    from pyspark.sql import functions as F
    from quarry.streaming import sources as S
    from quarry.streaming import wordcount as W
    landing = tmp_path / "landing"
    spark.createDataFrame([("a b a",)], "value string").write.parquet(str(landing / "one"))
    src = str(landing) + "/*"
    schema = "value string"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    W.run_to_end(W.start_totals(W.running_totals(W.line_words(S.landed_files(spark, src, schema))), out, ckpt,
                                available_now=True))
    spark.createDataFrame([("b c",)], "value string").write.parquet(str(landing / "two"))
    W.run_to_end(W.start_totals(W.running_totals(W.line_words(S.landed_files(spark, src, schema))), out, ckpt,
                                available_now=True))
    assert {r.word: r.total for r in W.latest_snapshot(spark, out).collect()} == {"a": 2, "b": 2, "c": 1}

    out2, ckpt2 = str(tmp_path / "out2"), str(tmp_path / "ckpt2")
    landing2 = tmp_path / "landing2"
    spark.createDataFrame([("a b a",)], "value string").write.parquet(str(landing2 / "one"))
    src2 = str(landing2) + "/*"
    W.run_to_end(W.start_totals(W.running_totals(W.line_words(S.landed_files(spark, src2, schema))), out2, ckpt2,
                                mode="update", available_now=True))
    spark.createDataFrame([("b c",)], "value string").write.parquet(str(landing2 / "two"))
    W.run_to_end(W.start_totals(W.running_totals(W.line_words(S.landed_files(spark, src2, schema))), out2, ckpt2,
                                mode="update", available_now=True))
    batches = spark.read.parquet(out2)
    last = batches.select(F.max("batch_id")).first()[0]
    assert {r.word: r.total for r in batches.where(F.col("batch_id") == last).collect()} == {"b": 2, "c": 1}


def test_socket_source_is_declared_without_connecting(spark):
    from quarry.streaming.sources import socket_lines
    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.schema.simpleString() == "struct<value:string>"
    assert W_line_words_schema(lines) == "struct<word:string>"


def W_line_words_schema(lines):
    from quarry.streaming.wordcount import line_words
    return line_words(lines).schema.simpleString()


def test_totals_with_rocksdb_state(spark, tmp_path):
    from quarry.session import ROCKSDB_STATE
    from quarry.streaming import sources as S
    from quarry.streaming import wordcount as W
    landing = tmp_path / "landing"
    spark.createDataFrame([("a b a",), ("b",)], "value string").write.parquet(str(landing / "one"))
    previous = {k: spark.conf.get(k, None) for k in ROCKSDB_STATE}
    try:
        for k, v in ROCKSDB_STATE.items():
            spark.conf.set(k, v)
        stream = S.landed_files(spark, str(landing) + "/*", "value string")
        out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
        W.run_to_end(W.start_totals(W.running_totals(W.line_words(stream)), out, ckpt, available_now=True))
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert {r.word: r.total for r in W.latest_snapshot(spark, out).collect()} == {"a": 2, "b": 2}


def test_kafka_columns_feed_the_word_count(spark):
    import datetime
    from quarry.streaming.sources import kafka_columns
    from quarry.streaming.wordcount import running_totals, topic_text, topic_words
    # made-up records in the Kafka source's schema; one value holds an invalid byte
    raw = spark.createDataFrame(
        [(b"k", b"a  b\ta", "t", 0, 0, datetime.datetime(2026, 11, 1), 0),
         (None, b" c\xff", "t", 1, 5, datetime.datetime(2026, 11, 2), 0),
         (None, None, "t", 1, 6, datetime.datetime(2026, 11, 2), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    records = kafka_columns(raw)
    assert records.columns == ["topic_partition", "record_offset", "ts", "key", "value"]
    texts = {(r.topic_partition, r.record_offset): r.text for r in topic_text(records).collect()}
    assert texts == {(0, 0): "a  b\ta", (1, 5): " c�", (1, 6): None}
    totals = {r.word: r.total for r in running_totals(topic_words(records)).collect()}
    assert totals == {"a": 2, "b": 1, "": 1, "c�": 1}


def test_keep_batches_bounds_the_sink(spark, tmp_path):
    import os
    from quarry.streaming import sources as S
    from quarry.streaming import wordcount as W
    landing = tmp_path / "landing"
    for i, text in enumerate(["a b", "b c", "c d"]):
        spark.createDataFrame([(text,)], "value string").write.parquet(str(landing / f"f{i}"))
    stream = S.landed_files(spark, str(landing) + "/*", "value string", max_files_per_trigger=1)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    W.run_to_end(W.start_totals(W.running_totals(W.line_words(stream)), out, ckpt, available_now=True,
                                keep_batches=1))
    left = [d for d in os.listdir(out) if d.startswith("batch_id=")]
    assert len(left) == 1 and int(left[0].split("=")[1]) >= 2
    assert {r.word: r.total for r in W.latest_snapshot(spark, out).collect()} == {"a": 1, "b": 2, "c": 2, "d": 1}
