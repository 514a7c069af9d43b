"""Queue topics as message frames with the ``feed_messages`` columns.

A Kafka topic read through Spark's Kafka source is renamed to
``topic_name, part_no, msg_offset, msg_time, msg_key, payload`` (key and value as
text), the same shape as a stored message table, so every job runs unchanged on
either. The Kafka source needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source rows to message rows (text key and payload)."""
    return df.select(F.col("topic").alias("topic_name"), F.col("partition").alias("part_no"),
                     F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_time"),
                     F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("payload"))


def read_topics(spark: SparkSession, bootstrap: str, topics: list[str], streaming: bool = True,
                options: dict | None = None) -> DataFrame:
    """Subscribe to ``topics``; a stream by default, or a bounded batch read."""
    reader = spark.readStream if streaming else spark.read
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(topics), **(options or {})}
    return from_kafka(reader.format("kafka").options(**opts).load())


def topic(messages: DataFrame, name: str) -> DataFrame:
    """Messages of one topic."""
    return messages.where(F.col("topic_name") == F.lit(name))
