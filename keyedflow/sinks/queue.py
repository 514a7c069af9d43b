"""Queue sinks: rows become ``(key, value)`` records on a topic.

``publish`` uses Spark's Kafka connector. ``start_publishing`` writes through a producer of your own, each
partition of each micro-batch in one transaction, and leaves out those that were written before a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Kafka-shaped rows: string ``key`` (null when unkeyed) and string ``value``."""
    return df.select((key if key is not None else F.lit(None)).cast("string").alias("key"),
                     value.cast("string").alias("value"))


def csv_value(*cols: str) -> Column:
    """Fields joined by commas, as a CSV record (numbers in Spark's text form)."""
    return F.to_csv(F.struct(*[F.col(c) for c in cols]))


def publish(recs: DataFrame, bootstrap: str, topic: str, checkpoint: str | None = None,
            options: dict | None = None):
    """Write records to ``topic``; needs the Spark Kafka connector on the classpath."""
    opts = {"kafka.bootstrap.servers": bootstrap, "topic": topic, **(options or {})}
    if recs.isStreaming:
        return (recs.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).outputMode("append").start())
    recs.write.format("kafka").options(**opts).save()
    return None


class TopicWriter:
    """Sends the records of a stream's partitions; Spark calls its methods on the executors.

    ``connect()`` returns a producer with ``begin(transaction, epoch)``, which is false when that epoch of the
    transaction has been committed, ``send(topic, key, value)``, ``commit()``, ``abort()`` and ``close()``.
    """

    def __init__(self, connect: Callable, topic: str, name: str):
        self.connect, self.topic, self.name = connect, topic, name

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.producer = self.connect()
        self.begun = self.producer.begin(f"{self.name}-{partition_id}", epoch_id)
        return self.begun

    def process(self, row: Row) -> None:
        self.producer.send(self.topic, row["key"], row["value"])

    def close(self, error: Exception | None) -> None:
        if self.begun:
            self.producer.abort() if error else self.producer.commit()
        self.producer.close()


def start_publishing(recs: DataFrame, connect: Callable, topic: str, name: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Send a stream of ``records`` to ``topic``. ``name`` must stay the same across restarts.

    A micro-batch that Spark runs again deals its rows to the same partitions, as long as the number of
    shuffle partitions and the input files stay the same, so what was committed is recognised.
    """
    return (recs.writeStream.foreach(TopicWriter(connect, topic, name)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
