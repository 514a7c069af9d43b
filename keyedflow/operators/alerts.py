"""Timer-driven alerts: no-drop deadlines, delayed follow-ups and event-time deadlines."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.process import plain_values
from keyedflow.operators.scan import (BUCKET, DEFAULT_BUCKET_ROWS, HOT, Measure, join_carries, plan_buckets,
                                      running_by_key)
from keyedflow.operators.watermark import with_watermark_before

NO_DROP_SCHEMA = "id string, alert_us long"
EXITS_SCHEMA = f"id string, {BUCKET} long, entry_us long, exit_us long, first_v double, last_v double"
PENDING_SCHEMA = f"_k_id string, _k_{BUCKET} long, due_us long, last_v double"
ANY_TIME = np.iinfo(np.int64).max


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows sorted by id and bucket, as NumPy columns for each bucket."""
    parts, place = [], None
    for batch in batches:
        columns = {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}
        ids, buckets = columns["id"], columns[BUCKET]
        changes = np.flatnonzero((ids[1:] != ids[:-1]) | (buckets[1:] != buckets[:-1])) + 1
        for start, end in zip([0, *changes], [*changes, len(ids)]):
            if start == end:
                continue
            if parts and place != (ids[start], buckets[start]):
                yield {n: np.concatenate([p[n] for p in parts]) for n in columns}
                parts = []
            place = ids[start], buckets[start]
            parts.append({n: c[start:end] for n, c in columns.items()})
    if parts:
        yield {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}


def _bucket_exits(delay_us: int):
    """For each row of a bucket that can be the first to set a deadline there, the deadline that is
    pending after the bucket. Each row points to the next one that sets a deadline after it; following
    pointers of pointers leads to the last such row of the bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            clock, v, n = rows["clock_us"], rows["v"], len(rows["v"])
            drops = np.append(np.flatnonzero(v[1:] < v[:-1]) + 1, n)
            after = np.minimum(np.searchsorted(clock, clock + delay_us),
                               drops[np.searchsorted(drops, np.arange(n), side="right").clip(max=len(drops) - 1)])
            last = np.where(after < n, after, np.arange(n))
            while not np.array_equal(last, further := last[last]):
                last = further
            # An earlier deadline is over less than ``delay_us`` after the bucket begins, or at its first drop.
            first = min(int(after[0]) + 1, n)
            entries = clock[:first].copy()
            if after[0] < n:
                entries[-1] = ANY_TIME
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(rows["id"][:first], pa.string()), BUCKET: rows[BUCKET][:first], "entry_us": entries,
                "exit_us": clock[last[:first]] + delay_us, "first_v": np.full(first, v[0], float),
                "last_v": np.full(first, v[-1], float)})

    return run


def _pending_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The deadline pending before each bucket of a key and the value before it, from the exits in order."""
    key, due, value = object(), None, None
    for rows in _slices(batches):
        if rows["id"][0] != key:
            key, due, value = rows["id"][0], None, None
        yield pa.RecordBatch.from_arrays(
            [pa.array([key], pa.string()), pa.array(rows[BUCKET][:1], pa.int64()), pa.array([due], pa.int64()),
             pa.array([value], pa.float64())], names=["_k_id", "_k_" + BUCKET, "due_us", "last_v"])
        sets_at_once = due is None or rows["first_v"][0] < value
        entry = 0 if sets_at_once else int(np.searchsorted(rows["entry_us"], due))
        if entry < len(rows["entry_us"]):
            due = int(rows["exit_us"][entry])
        value = float(rows["last_v"][0])


def _deadlines(delay_us: int, split: bool):
    """Replay of each key's deadline over its rows, or over those of one bucket of a busy key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = part = due = last = None
        ends = False
        for batch in batches:
            out_k, out_t = [], []
            columns = (plain_values(batch.column(c)) for c in ("id", BUCKET, "clock_us", "v"))
            for at, (k, b, now, v) in enumerate(zip(*columns)):
                if b != part or k != key:
                    if ends:
                        out_k.append(key)
                        out_t.append(due)
                    key, part, due, last, ends = k, b, None, None, True
                    if split:
                        due, last, final = (batch.column(c)[at].as_py() for c in ("due_us", "last_v", "final"))
                        ends = final is not False
                if due is None:
                    due = now + delay_us
                elif due <= now:
                    out_k.append(k)
                    out_t.append(due)
                    due = now + delay_us
                elif v < last:
                    due = now + delay_us
                last = v
            yield from alerts(out_k, out_t)
        if ends:
            yield from alerts([key], [due])

    def alerts(keys: list, times: list) -> Iterator[pa.RecordBatch]:
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(times, pa.int64())],
                                             names=["id", "alert_us"])

    return run


def no_drop_alerts(df: DataFrame, key: str = "id", value: str = "temp", clock: str = "pt",
                   order: str = "seq", seconds: int = 10,
                   rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Alert when a key's value has not fallen for ``seconds`` of processing time.

    Rules per key, in ``order`` (the clock never decreases along it): a due deadline
    (``<=`` the row's clock) fires first and clears; with no deadline pending the row
    sets one at clock + seconds; a value strictly lower than the last one moves a
    pending deadline (NaN comparisons never do); the last value is always updated.
    Deadlines still pending at the end fire. Null values are skipped.

    Rows are shuffled once and each key is replayed in order. A busy key is cut into buckets: each
    bucket first tells which deadline it would leave behind for every row that can set the first one
    there, these few rows are followed in order, and then all buckets are replayed at once.
    """
    rows = (df.where(F.col(value).isNotNull())
            .select(F.col(key).alias("id"), F.col(order).alias("seq"),
                    F.unix_micros(F.col(clock)).alias("clock_us"), F.col(value).alias("v")))
    plan = plan_buckets(rows, ["id"], "seq", rows_per_bucket)
    place, delay_us = ["id", BUCKET], seconds * 1_000_000
    rows = plan.df.drop(HOT)
    if plan.split:
        busy = plan.df.where(F.col(HOT)).drop(HOT).withColumn("v", F.col("v").cast("double"))
        exits = (busy.repartition(*place).sortWithinPartitions(*place, "seq")
                 .mapInArrow(_bucket_exits(delay_us), EXITS_SCHEMA))
        pending = (exits.repartition("id").sortWithinPartitions(*place, "entry_us")
                   .mapInArrow(_pending_before, PENDING_SCHEMA))
        final = F.col("_k_" + BUCKET) == F.max("_k_" + BUCKET).over(Window.partitionBy("_k_id"))
        rows = join_carries(plan, rows, pending.select("*", final.alias("final")))
    alerts = (rows.repartition(*place).sortWithinPartitions(*place, "seq")
              .mapInArrow(_deadlines(delay_us, plan.split), NO_DROP_SCHEMA))
    return alerts.select(F.col("id").alias(key), F.timestamp_micros("alert_us").alias("alert_time"))


def delayed_followups(df: DataFrame, key: str = "id", clock: str = "pt", order: str = "seq",
                      seconds: int = 5) -> DataFrame:
    """Each row at once, plus one follow-up per distinct (key, clock + seconds) timer."""
    now = df.select(F.col(key).alias("id"), F.lit("row").alias("kind"), F.col(clock).alias("at"),
                    F.col(order).alias("seq"))
    timers = (df.select(F.col(key).alias("id"),
                        (F.col(clock) + F.make_dt_interval(secs=F.lit(seconds))).alias("at"))
              .distinct()
              .select("id", F.lit("timer").alias("kind"), "at", F.lit(None).cast("long").alias("seq")))
    return now.unionByName(timers)


def event_deadlines(df: DataFrame, key: str = "id", time_col: str = "ts", order: str = "seq",
                    seconds: int = 10, delay: int = 2,
                    rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each reading sets an event-time deadline ``ts + seconds`` for its key and cancels
    the key's pending one. A deadline fires when the global watermark (largest event
    time so far minus ``delay``) reaches it before the key's next reading arrives, or
    at the end of input.

    Returns ``(id, seq, deadline, outcome)`` with outcome ``fired`` or ``cancelled``.
    """
    timed = with_watermark_before(df.select(order, key, time_col), time_col, order, delay, "wm",
                                  rows_per_bucket=rows_per_bucket)
    nxt = running_by_key(timed, [key], [F.col(order).desc()], -F.col(order), [
        Measure("_next", "min", F.struct(F.col(order).alias("s"), F.col("wm").alias("wm")),
                inclusive=False)], rows_per_bucket=rows_per_bucket)
    deadline = F.col(time_col) + F.lit(seconds)
    cancelled = F.col("_next").isNotNull() & (F.col("_next.wm") < deadline)
    return nxt.select(key, order, F.timestamp_seconds(deadline).alias("deadline"),
                      F.when(cancelled, F.lit("cancelled")).otherwise(F.lit("fired")).alias("outcome"))
