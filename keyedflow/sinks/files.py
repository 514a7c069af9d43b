"""File sinks: headerless CSV (append) and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_csv(df: DataFrame, path: str, checkpoint: str | None = None,
              trigger: dict | None = None) -> StreamingQuery | None:
    """Append rows as headerless CSV files under ``path``.

    A stream needs a checkpoint folder; the file sink is exactly-once with it.
    """
    if df.isStreaming:
        writer = (df.writeStream.format("csv").option("header", "false")
                  .option("checkpointLocation", checkpoint).outputMode("append"))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start(path)
    df.write.mode("append").option("header", "false").csv(path)
    return None
