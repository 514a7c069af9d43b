"""Declared tables: schema, computed columns and an event-time watermark set by
arguments, registered under a name for SQL (what a CREATE TABLE with computed
columns and a WATERMARK clause declares)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def declare_table(df: DataFrame, computed: dict[str, Column], event_time: str | None = None,
                  watermark_delay: str | None = None, view: str | None = None) -> DataFrame:
    """Add computed columns, attach the watermark and register ``view``.

    Batch input has no watermark to attach (every row is seen before any result),
    so the watermark applies to streaming input only.
    """
    out = df.withColumns(computed)
    if event_time and watermark_delay and out.isStreaming:
        out = out.withWatermark(event_time, watermark_delay)
    if view:
        out.createOrReplaceTempView(view)
    return out


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str, streaming: bool = False,
             options: dict | None = None) -> DataFrame:
    """Headerless CSV files read with a declared schema (batch or stream)."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).options(header="false", **(options or {})).csv(path)


def scan_text(spark: SparkSession, path: str, streaming: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A file or a whole folder as one ``value`` row per line (batch or stream). Only line feeds end a line."""
    reader = (spark.readStream if streaming else spark.read).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def stream_view(df: DataFrame, view: str, names: list[str] | None = None) -> DataFrame:
    """Expose a (streaming) DataFrame to SQL, optionally renaming its columns."""
    out = df.toDF(*names) if names else df
    out.createOrReplaceTempView(view)
    return out
