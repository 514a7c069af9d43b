"""Event-time counts that wait for the watermark.

A row waits in its key's state until the watermark has passed its time; then rows of equal time
share one result. An event-time timeout flushes a key that gets no further rows. Rows already behind
the watermark when they arrive are dropped, as for any late row. Spark's watermark is the
largest event time of earlier micro-batches minus the delay.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COUNT_OUTPUT = "seq long, id string, ts long, cnt long"
EVENT_COUNT_STATE = "n long, seqs array<long>, tss array<long>"


def _event_count_fn():
    def run(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        k = key[0]
        wm_ms = state.getCurrentWatermarkMs()
        wm = wm_ms // 1000 if wm_ms and wm_ms > 0 else None
        n, seqs, tss = (state.get[0], list(state.get[1]), list(state.get[2])) if state.exists else (0, [], [])
        for pdf in batches:
            seqs += [int(v) for v in pdf["seq"]]
            tss += [int(v) for v in pdf["ts"]]
        ready = sorted((t, s) for s, t in zip(seqs, tss) if wm is not None and t <= wm)
        rest = [(s, t) for s, t in zip(seqs, tss) if wm is None or t > wm]
        out = []
        i = 0
        while i < len(ready):
            j = i
            while j < len(ready) and ready[j][0] == ready[i][0]:
                j += 1
            n += j - i
            out += [(s, k, t, n) for t, s in ready[i:j]]
            i = j
        if rest:
            state.update((n, [s for s, _ in rest], [t for _, t in rest]))
            # Called again once the watermark reaches the earliest waiting time,
            # even if the key gets no new rows.
            state.setTimeoutTimestamp(min(t for _, t in rest) * 1000 - 1)
        else:
            state.update((n, [], []))
        if out:
            yield pd.DataFrame.from_records(out, columns=["seq", "id", "ts", "cnt"])

    return run


def event_time_count_stream(df: DataFrame, delay: int = 0, key: str = "id") -> DataFrame:
    """Cumulative count per key in event-time order, emitted once the watermark has
    passed each row's time (equal times share one result)."""
    timed = (df.where(F.col("ts").isNotNull()).select(key, "seq", "ts")
             .withColumn("rt", F.timestamp_seconds("ts"))
             .withWatermark("rt", f"{delay} seconds"))
    return timed.groupBy(key).applyInPandasWithState(
        _event_count_fn(), EVENT_COUNT_OUTPUT, EVENT_COUNT_STATE, "append", "EventTimeTimeout")
