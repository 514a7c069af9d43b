"""Keyed functions of ``operators.process`` on streams.

State and timers of each key lie in Spark's state store, so a stopped query goes on from its
checkpoint. All rows of a micro-batch see one watermark, that of the batches before. The
watermark's own column is left out before the function, because Spark would drop rows behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from keyedflow.operators.process import EVENT, Context, KeyedFunction, fire_due, handle_row, output_schema


class FunctionProcessor(StatefulProcessor):
    """Runs a keyed function. One timer of Spark's wakes the key when its next own timer can be due."""

    def __init__(self, function: KeyedFunction, names: list[str], order: str, live: bool, poll_ms: int):
        self.function, self.names, self.order, self.live, self.poll_ms = function, names, order, live, poll_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", self.function.state)
        self.timers = handle.getValueState("timers", "clocks array<string>, times array<long>, wake long")

    def _load(self, key: tuple) -> tuple[Context, int | None]:
        state = tuple(self.state.get()) if self.state.exists() else self.function.initial()
        clocks, times, wake = self.timers.get() if self.timers.exists() else ([], [], None)
        return Context(key[0], state, set(zip(clocks, times))), wake

    def _save(self, context: Context, wake: int | None, clock: int) -> Iterator[Row]:
        """Keep what the key needs later, and nothing for a key that stands as before its first row."""
        if context.timers or context.state != self.function.initial():
            self.state.update(context.state)
        else:
            self.state.clear()
        # Spark fires a timer once its clock is past it, so one for t - 1 fires as soon as t is reached.
        due = [at - 1 for name, at in context.timers if (name == EVENT) != self.live]
        if self.live and any(name == EVENT for name, _ in context.timers):
            due.append(clock + self.poll_ms)  # no timer of this mode tells when the watermark moves
        after = min(due, default=None)
        if wake is not None and wake != after:
            self.handle.deleteTimer(wake)
        if after is not None and wake != after:
            self.handle.registerTimer(after)
        if context.timers:
            self.timers.update((*map(list, zip(*sorted(context.timers))), after))
        else:
            self.timers.clear()
        return (Row(**dict(zip(self.names, row))) for row in context.rows)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        context, wake = self._load(key)
        watermark, clock = timerValues.getCurrentWatermarkInMs(), timerValues.getCurrentProcessingTimeInMs()
        for row in sorted(rows, key=lambda r: r[self.order]):
            handle_row(self.function, context, row, watermark or None, clock if self.live else row.now_ms)
        return self._save(context, wake, clock)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        context, wake = self._load(key)
        clock = timerValues.getCurrentProcessingTimeInMs()
        context.watermark, context.now = timerValues.getCurrentWatermarkInMs() or None, clock if self.live else None
        fire_due(self.function, context)
        return self._save(context, wake, clock)

    def close(self) -> None:
        pass


def process_stream(df: DataFrame, key: str, function: KeyedFunction, order: str, event_ms: Column,
                   now_ms: Column | None = None, delay_ms: int = 2000, poll_ms: int = 1000) -> DataFrame:
    """Run ``function`` over the rows of every key as they arrive; within a micro-batch by ``order``.

    With ``now_ms``, the processing clock is read from the rows: a replayed stream gives the rows of
    ``process_table``, and the processing timers of a silent key wait for its next row. Without it,
    the clock is the wall clock and all timers fire on time. Such a query needs a
    ``processingTime`` trigger, and keys with event timers are looked at every ``poll_ms``.
    """
    schema, live = output_schema(function, df.schema[key]), now_ms is None
    rows = df.withColumns({"event_ms": event_ms.cast("long"), "now_ms": (F.lit(None) if live else now_ms).cast("long")})
    names = rows.columns
    timed = rows.withColumn("_event", F.timestamp_millis("event_ms")).withWatermark("_event", f"{delay_ms} milliseconds")
    return timed.select(names).groupBy(key).transformWithState(
        FunctionProcessor(function, schema.names, order, live, poll_ms), schema, "Append",
        "ProcessingTime" if live else "EventTime")
