"""Time windows (tumbling, sliding, gapped hops, offsets), sessions and count windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch (plus an
optional offset). Except for sliding ones on tables (``sliding_panes``), they are plain
grouped aggregations, so Spark aggregates each map partition before the shuffle and a hot
key costs no more than a cold one.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.scan import (DEFAULT_BUCKET_ROWS, Measure, drop_plan, plan_buckets,
                                      replan, running)


def event_time(df: DataFrame, ts_col: str = "ts", out: str = "rt", unit: str = "s") -> DataFrame:
    """Add an event-time timestamp from epoch ``ts_col`` in seconds (``unit="s"``) or ms."""
    conv = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    return df.withColumn(out, conv(F.col(ts_col)))


def with_processing_time(df: DataFrame, out: str = "pt", supplied: str | None = None) -> DataFrame:
    """Add the processing (arrival) time: the micro-batch clock on a stream, or a
    supplied arrival column on a table, where no clock ran."""
    if df.isStreaming and supplied is None:
        return df.withColumn(out, F.current_timestamp())
    if supplied is None:
        raise ValueError("a batch table needs its arrival-time column")
    return df.withColumn(out, F.col(supplied))


def window_aggregate(df: DataFrame, keys: list[str], time_col: str, size: str,
                     aggs: list[Column], slide: str | None = None, offset: str | None = None,
                     watermark: str | None = None) -> DataFrame:
    """Aggregate per key and time window; returns ``keys, window_start, window_end, aggs``.

    On a stream, ``watermark`` bounds the state (``withWatermark(time_col, watermark)``).
    """
    if watermark and df.isStreaming:
        df = df.withWatermark(time_col, watermark)
    if offset and not slide:
        slide = size
    win = F.window(time_col, size, slide, offset) if (slide or offset) else F.window(time_col, size)
    out = df.groupBy(*keys, win.alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in keys and c != "w"])


_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
_PARTIAL = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
# Sliding windows of a key are built for this many window lengths at a time.
BLOCK_WINDOWS = 64
# One task makes the sliding windows of about this many rows.
ROWS_PER_TASK = 1 << 18


def sliding_panes(df: DataFrame, keys: list[str], t_num: Column | str, size: int, slide: int,
                  aggs: dict[str, tuple[str, Column | str]], to_time=F.timestamp_seconds,
                  rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Sliding windows ``[s, s + size)`` for every ``s`` divisible by ``slide``, computed
    from panes. Rows are counted, then dealt by key and block of time to as many tasks as give
    each about ``rows_per_task``, so a task needs no more memory when the table grows. There
    they are aggregated per ``slide``-long pane. The panes of a block are sorted, and every
    pane gives the windows in which it is the first one, merged from the panes that follow it.
    So windows are written as they are found, and a task never holds a table of them.

    ``t_num`` is a numeric time in the unit of ``size`` and ``slide``; ``aggs`` maps an
    output name to (``count`` | ``sum`` | ``min`` | ``max``, column). ``to_time`` turns
    window bounds back into timestamps.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    t = F.col(t_num) if isinstance(t_num, str) else t_num
    rows = df.where(t.isNotNull())
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
    # A block makes the windows that start in it; the last of them reach into the next block.
    length, reach, at = BLOCK_WINDOWS * size, size - slide, F.col("_pane")
    block = at - F.pmod(at, F.lit(length))
    blocks = F.when(at - block < F.lit(reach), F.array(block - F.lit(length), block)).otherwise(F.array(block))
    placed = (rows.withColumn("_pane", t - F.pmod(t, F.lit(slide))).withColumn("_block", F.explode(blocks))
              .repartition(tasks, *keys, "_block").groupBy(*keys, "_block", "_pane")
              .agg(*[_PARTIAL[kind](expr).alias(name) for name, (kind, expr) in aggs.items()]))
    ordered = Window.partitionBy(*keys, "_block").orderBy("_pane")
    first = F.greatest(F.lag("_pane").over(ordered) + F.lit(slide), at - F.lit(reach), F.col("_block"))
    last = F.least(at, F.col("_block") + F.lit(length - slide))
    ahead = F.collect_list(F.struct("_pane", *aggs)).over(ordered.rangeBetween(Window.currentRow, reach))
    found = (placed.select(*keys, first.alias("_first"), last.alias("_last"), ahead.alias("_ahead"))
             .where(F.col("_first") <= F.col("_last"))
             .select(*keys, "_ahead", F.explode(F.sequence("_first", "_last", F.lit(slide))).alias("_s")))
    inside = F.filter("_ahead", lambda p: p["_pane"] < F.col("_s") + F.lit(size))
    types = placed.agg(*[_MERGE[kind](name).alias(name) for name, (kind, _) in aggs.items()]).schema
    return found.select(*keys, to_time(F.col("_s")).alias("window_start"),
                        to_time(F.col("_s") + F.lit(size)).alias("window_end"),
                        *[_merged(kind, inside[name], types[name].dataType).alias(name)
                          for name, (kind, _) in aggs.items()])


def _merged(kind: str, values: Column, to: T.DataType) -> Column:
    """The partial results of several panes as one; nulls count for nothing."""
    if kind in ("min", "max"):
        return F.array_min(values) if kind == "min" else F.array_max(values)
    return F.aggregate(values, F.lit(None).cast(to), lambda so_far, v: F.coalesce(so_far + v, so_far, v).cast(to))


def gapped_hop(df: DataFrame, key: str, ts_col: str, size: int, slide: int,
               aggs: list[Column]) -> DataFrame:
    """Windows ``[s, s + size)`` for every ``s`` divisible by ``slide`` with ``size < slide``.

    Rows in the gaps belong to no window and are dropped.
    """
    if size >= slide:
        raise ValueError("gapped hops need size < slide; use window_aggregate otherwise")
    t = F.col(ts_col)
    start = t - F.pmod(t, F.lit(slide))
    out = (df.where(t.isNotNull() & (F.pmod(t, F.lit(slide)) < F.lit(size)))
           .groupBy(key, start.alias("_s")).agg(*aggs))
    return out.select(key, F.timestamp_seconds("_s").alias("window_start"),
                      F.timestamp_seconds(F.col("_s") + F.lit(size)).alias("window_end"),
                      *[c for c in out.columns if c not in (key, "_s")])


def session_ids(df: DataFrame, key: str, time_num: Column | str, gap: int, order: str = "seq",
                rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``_session`` (the session's first time value) to each row.

    A session ends where the next row of the key (in time order) is more than
    ``gap`` later; a difference exactly equal to ``gap`` joins. Two prefix passes:
    the previous time of the key, then the latest session start so far.
    """
    time_num = F.col(time_num) if isinstance(time_num, str) else time_num
    base = df.withColumn("_t", time_num).where(F.col("_t").isNotNull())
    plan = plan_buckets(base, [key], "_t", rows_per_bucket)
    first = running(plan, ["_t", order], [Measure("_prev_t", "max", F.col("_t"), inclusive=False)],
                    keep_plan=True)
    starts = first.withColumn("_start", F.when(
        F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > F.lit(gap)), F.col("_t")))
    second = running(replan(plan, starts), ["_t", order], [Measure("_session", "max", F.col("_start"))],
                     keep_plan=True)
    return drop_plan(second).drop("_prev_t", "_start")


def sessions(df: DataFrame, key: str, time_num: Column | str, gap: int, aggs: list[Column],
             order: str = "seq", rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Batch session windows: ``key, _session, _last`` plus ``aggs`` per session."""
    rows = session_ids(df, key, time_num, gap, order, rows_per_bucket).repartition(key, "_session")
    # With a struct among the results, Spark aggregates sorted rows, which it can spill bit by bit, and
    # keeps no table of all sessions in memory.
    found = rows.groupBy(key, "_session").agg(F.max(F.struct("_t")).alias("_last"), *aggs)
    return found.withColumn("_last", F.col("_last._t"))


def stream_sessions(df: DataFrame, key: str, time_col: str, gap: str, aggs: list[Column],
                    watermark: str) -> DataFrame:
    """Streaming session windows with Spark's ``session_window`` (append mode)."""
    out = (df.withWatermark(time_col, watermark)
           .groupBy(key, F.session_window(time_col, gap).alias("s")).agg(*aggs))
    return out.select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      *[c for c in out.columns if c not in (key, "s")])


def count_tumble(df: DataFrame, key: str = "id", order: str = "seq", n: int = 10,
                 rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Aggregate each consecutive block of ``n`` rows of a key; a partial tail never fires."""
    plan = plan_buckets(df.select(key, order), [key], order, rows_per_bucket)
    numbered = running(plan, [order], [Measure("_r", "count", F.lit(1))])
    block = (F.floor((F.col("_r") - 1) / F.lit(n)) + 1).cast("long")
    return (numbered.groupBy(key, block.alias("window_no"))
            .agg(F.min(order).alias("first_" + order), F.max(order).alias("last_" + order),
                 F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") == F.lit(n)))


def count_slide(df: DataFrame, key: str = "id", order: str = "seq", n: int = 10, step: int = 2,
                rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """On every ``step``-th row of a key, the window of its last ``n`` rows (or fewer).

    The oldest row of each window is found by an equi-join on (key, row number),
    which spreads a hot key over all tasks.
    """
    plan = plan_buckets(df.select(key, order), [key], order, rows_per_bucket)
    numbered = running(plan, [order], [Measure("_r", "count", F.lit(1))])
    firing = (numbered.where(F.pmod(F.col("_r"), F.lit(step)) == 0)
              .withColumn("_first_r", F.greatest(F.lit(1).cast("long"), F.col("_r") - F.lit(n - 1))))
    oldest = numbered.select(F.col(key).alias("_k"), F.col("_r").alias("_first_r"),
                             F.col(order).alias("first_" + order))
    joined = firing.join(oldest, (firing[key] == oldest["_k"]) & (firing["_first_r"] == oldest["_first_r"]))
    return joined.select(firing[key], firing[order], F.col("first_" + order),
                         F.least(F.col("_r"), F.lit(n)).cast("long").alias("cnt"))


def _staged_windows(df: DataFrame, key: str, time_col: str, size_seconds: int) -> DataFrame:
    t = F.col(time_col)
    secs = F.unix_seconds(t)
    start = F.timestamp_seconds(secs - F.pmod(secs, F.lit(size_seconds)))
    staged = (df.withColumn("window_start", start)
              .withColumn("window_end", start + F.make_dt_interval(secs=F.lit(size_seconds))))
    return staged.repartition(key, "window_start").sortWithinPartitions(key, "window_start")


def window_apply_batches(df: DataFrame, key: str, time_col: str, size_seconds: int,
                         fn: Callable[[pd.DataFrame], pd.DataFrame],
                         out_schema: T.StructType | str) -> DataFrame:
    """Hand complete tumbling windows of each key to ``fn``, many windows per call.

    Rows are hash-partitioned by (key, window) and sorted, so each task streams
    through whole windows: every call gets only complete windows (never part of one),
    with ``key``, ``window_start`` and ``window_end`` columns, and returns a frame
    of ``out_schema``. A task holds one Arrow batch plus one window at a time.
    """
    ordered = _staged_windows(df, key, time_col, size_seconds)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            k = pdf[key].to_numpy()
            w = pdf["window_start"].to_numpy()
            tail = (k == k[-1]) & (w == w[-1])
            cut = int(np.argmax(tail))
            carry = pdf.iloc[cut:]
            if cut:
                yield fn(pdf.iloc[:cut])
        if carry is not None and len(carry):
            yield fn(carry)

    return ordered.mapInPandas(run, out_schema)


def window_apply(df: DataFrame, key: str, time_col: str, size_seconds: int,
                 fn: Callable, out_schema: T.StructType | str) -> DataFrame:
    """Hand all rows of each key's tumbling window to ``fn(key, start, end, rows)``.

    ``rows`` is a pandas frame holding the whole window; ``fn`` returns an iterable
    of output tuples in ``out_schema`` order. For results that merge incrementally
    (counts, sums) prefer ``window_aggregate``, which needs no buffer; for
    vectorized functions prefer ``window_apply_batches``.
    """
    schema = (out_schema if isinstance(out_schema, T.StructType)
              else df.sparkSession.createDataFrame([], out_schema).schema)
    names = [f.name for f in schema.fields]

    def per_window(pdf: pd.DataFrame) -> pd.DataFrame:
        k = pdf[key].to_numpy()
        w = pdf["window_start"].to_numpy()
        change = np.ones(len(pdf), dtype=bool)
        change[1:] = (k[1:] != k[:-1]) | (w[1:] != w[:-1])
        bounds = list(np.flatnonzero(change)) + [len(pdf)]
        out: list = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            g = pdf.iloc[a:b]
            out.extend(fn(k[a], w[a], g["window_end"].iloc[0], g))
        return pd.DataFrame.from_records(out, columns=names)

    return window_apply_batches(df, key, time_col, size_seconds, per_window, schema)
