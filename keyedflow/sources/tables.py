"""Declared schemas of the keyed-stream tables and readers for them.

Schemas are always given to Spark, never inferred, so batch and streaming
readers agree and a streaming file source can start on an empty folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("pt", T.TimestampType()),
    T.StructField("src_part", T.IntegerType()),
])

FEED_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

WORD_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SEEN_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

WORD_STORE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

LATEST_TEMPS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

COMMIT_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("query_name", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "seen_words": SEEN_WORDS_SCHEMA,
    "word_store": WORD_STORE_SCHEMA,
    "latest_temps": LATEST_TEMPS_SCHEMA,
    "commit_log": COMMIT_LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema, as a batch or a stream."""
    schema = SCHEMAS.get(name)
    path = table_path(base_dir, name)
    if streaming:
        reader = spark.readStream
        if schema is not None:
            reader = reader.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def readings(spark: SparkSession, base_dir: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, base_dir, "readings", streaming)


def feed_messages(spark: SparkSession, base_dir: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages", streaming)


def word_lines(spark: SparkSession, base_dir: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, base_dir, "word_lines", streaming)
