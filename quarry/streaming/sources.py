"""Streaming sources: a Kafka topic, a TCP socket, or files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(spark: SparkSession, brokers: str, topic: str,
                  starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """(topic_partition, record_offset, ts, key, value) from a Kafka topic.

    Offsets are tracked in the query's checkpoint, so a restarted query resumes where
    it stopped.  Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_columns(reader.load())


def kafka_columns(raw: DataFrame) -> DataFrame:
    """The Kafka source's columns (key, value, topic, partition, offset, timestamp, ...)
    renamed to (topic_partition, record_offset, ts, key, value)."""
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
                      F.col("timestamp").alias("ts"), "key", "value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """(value) text lines read from a TCP endpoint.  A socket cannot replay data, so
    lines sent while the query is stopped are lost."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def landed_files(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None,
                 file_format: str = "parquet") -> DataFrame:
    """Rows of files as they appear under ``path``; each file is read once, and the
    checkpoint remembers which files were processed."""
    if schema is None:
        schema = spark.read.format(file_format).load(path).schema
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
