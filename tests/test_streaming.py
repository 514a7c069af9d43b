"""Streaming forms: the same results as the batch jobs, across stops and restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tests.compare import diff
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def _split(spark, table: str, order: str, parts: int, root: str) -> list[str]:
    """Write ``table`` as ``parts`` files cut by ``order`` ranges; returns the files' folders."""
    df = spark.read.parquet(os.path.join(BASE, f"{table}.parquet"))
    qs = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + qs + [None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col(order) >= bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col(order) < bounds[i + 1])
        path = os.path.join(root, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _same_rows(a, b):
    """Equal bags of rows; doubles within a relative 1e-9 (sums depend on batch split)."""
    assert diff(a.toArrow(), b.select(*a.columns).toArrow()) == []


def _run_twice(start, staging: list[str], inbox: str):
    """Deliver the first files, run; deliver the rest, run again from the checkpoint."""
    os.makedirs(inbox, exist_ok=True)
    half = len(staging) // 2
    for i, path in enumerate(staging):
        if i == half:
            start().awaitTermination(600)
        os.rename(path, os.path.join(inbox, os.path.basename(path)))
    start().awaitTermination(600)


def _messages_stream(spark, inbox):
    from keyedflow.sources.tables import FEED_MESSAGES_SCHEMA
    return spark.readStream.schema(FEED_MESSAGES_SCHEMA).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(inbox, "*"))


def _one_row_files(rows: list[tuple], folder: str) -> None:
    """Made-up readings written one row per Parquet file, in arrival order."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder)
    for i, (seq, ts) in enumerate(rows):
        path = os.path.join(folder, f"r{i:04d}.parquet")
        pq.write_table(pa.table({"seq": [seq], "id": ["a"], "ts": [ts], "temp": [1.0]}), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_no_drop_processing_time_timer_fires(spark):
    import time

    from keyedflow.streaming.keyed import no_drop_alert_stream
    root = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(root, "in")
    _one_row_files([(1, 100), (2, 101)], inbox)   # made-up readings, equal temperatures
    stream = spark.readStream.schema("seq long, id string, ts long, temp double").parquet(inbox)
    q = (no_drop_alert_stream(stream, seconds=3).writeStream.format("memory").queryName("no_drop_alerts_test")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("no_drop_alerts_test").count() == 0:
            time.sleep(1)
    finally:
        q.stop()
    rows = spark.table("no_drop_alerts_test").collect()
    assert len(rows) == 1 and rows[0].id == "a" and "sensor a" in rows[0].message
