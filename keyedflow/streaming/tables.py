"""Idempotent micro-batch tables for ``foreachBatch`` sinks.

Each micro-batch writes its rows to its own folder ``<path>/batch_id=<n>`` with
overwrite, so a batch that Spark replays after a failure replaces its own output
instead of adding to it. Readers combine the folders: the latest row per key for
upserts, or the sum per key for additive stores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replayed batch id overwrites its own folder."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All written batches with their ``batch_id`` (from the folder names)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(path)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the highest batch id (an upsert table's state)."""
    cols = [c for c in batches.columns if c not in keys and c != "batch_id"]
    last = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), "batch_id").alias("_row"))
    return last.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def sum_per_key(batches: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The sum of ``value`` per key over all batches (an additive store's increments)."""
    return batches.groupBy(*keys).agg(F.sum(value).alias(value))
