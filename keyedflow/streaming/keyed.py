"""Keyed state for streams: folds, timers and the runner that drives them.

``keyed_fold`` runs a ``Fold`` with ``transformWithState``: the state of each key
lives in Spark's state store (RocksDB), survives restarts through the query's
checkpoint, and is updated once per key and micro-batch. Within a micro-batch a
key's rows are sorted by the order columns before they are folded; across
micro-batches, order is the source's delivery order.
"""

from __future__ import annotations

from typing import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from keyedflow.streaming.folds import Fold


class FoldProcessor(StatefulProcessor):
    """Applies a ``Fold`` to each key's rows in order, keeping its state tuple."""

    def __init__(self, fold: Fold, order: list[str]):
        self.fold = fold
        self.order = order
        self.names = [f.name for f in fold.output_schema.fields]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("acc", self.fold.state_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        k = key[0] if isinstance(key, tuple) and len(key) == 1 else key
        batch = sorted(rows, key=lambda r: tuple(r[c] for c in self.order))
        st = tuple(self.state.get()) if self.state.exists() else self.fold.initial()
        out = []
        for r in batch:
            st, emitted = self.fold.step(k, st, r)
            out.extend(emitted)
        self.state.update(st)
        for o in out:
            yield Row(**dict(zip(self.names, o)))

    def close(self) -> None:
        pass


class SeededFoldProcessor(FoldProcessor):
    """A fold whose first run starts from stored states, given as columns named like the state's."""

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.state.update(tuple(initialState[name] for name in self.fold.state_schema.names))


def keyed_fold(df: DataFrame, key: str | list[str], order: list[str], fold: Fold,
               stored: DataFrame | None = None) -> DataFrame:
    """Run ``fold`` per ``key`` (a column or a list of columns; the fold then gets a
    tuple) on a batch or streaming DataFrame (append output).

    ``stored`` has the key columns and the columns of the fold's state, one row per key. It is
    read only when the query starts without a checkpoint.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if stored is not None:
        return df.groupBy(*keys).transformWithState(
            SeededFoldProcessor(fold, order), fold.output_schema, "Append", "None", stored.groupBy(*keys))
    return (df.groupBy(*keys).transformWithState(
        FoldProcessor(fold, order), fold.output_schema, "Append", "None"))


class NoDropProcessor(StatefulProcessor):
    """Processing-time alert when a key's value has not fallen for ``seconds``.

    State: the last value and the pending deadline. A row with no deadline pending
    registers a timer at now + seconds; a strictly lower value moves it; the timer
    emits ``(id, alert_time)`` and clears only the deadline.
    """

    def __init__(self, seconds: int = 10, value: str = "temp"):
        self.ms = seconds * 1000
        self.value = value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "v double")
        self.deadline = handle.getValueState("deadline", "t long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        for r in sorted(rows, key=lambda r: r["seq"]):
            v = r[self.value]
            if self.deadline.exists() and self.deadline.get()[0] <= now:
                # Due, but its timer would only run after these rows, which may move it.
                due = self.deadline.get()[0]
                self.handle.deleteTimer(due)
                yield self._alert(key, due)
            if v is None:
                continue
            if not self.deadline.exists():
                self.deadline.update((now + self.ms,))
                self.handle.registerTimer(now + self.ms)
            elif self.last.exists() and v < self.last.get()[0]:
                self.handle.deleteTimer(self.deadline.get()[0])
                self.deadline.update((now + self.ms,))
                self.handle.registerTimer(now + self.ms)
            self.last.update((v,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self._alert(key, expiredTimerInfo.getExpiryTimeInMs())

    def _alert(self, key, at: int) -> Row:
        import datetime as dt
        self.deadline.clear()
        k = key[0] if isinstance(key, tuple) else key
        when = dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc)
        return Row(id=k, alert_time=when,
                   message=f"sensor {k}: temperature has not fallen for {self.ms // 1000} s "
                           f"(deadline {when.isoformat()})")

    def close(self) -> None:
        pass


def no_drop_alert_stream(df: DataFrame, key: str = "id", seconds: int = 10) -> DataFrame:
    """Streaming no-drop alerts with processing-time timers (one timer per key)."""
    return df.groupBy(key).transformWithState(
        NoDropProcessor(seconds), "id string, alert_time timestamp, message string",
        "Append", "ProcessingTime")


class DeadlineProcessor(StatefulProcessor):
    """Event-time deadline ``ts + seconds`` per key: each reading cancels the pending
    deadline and sets a new one; a deadline the watermark passes fires."""

    def __init__(self, seconds: int = 10):
        self.ms = seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", "t long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        for r in sorted(rows, key=lambda r: r["seq"]):
            if self.pending.exists():
                before = self.pending.get()[0]
                self.handle.deleteTimer(before)
                if before <= watermark:  # already due: this reading comes too late to cancel it
                    yield self._fired(key, before)
            due = int(r["rt"].timestamp() * 1000) + self.ms
            self.pending.update((due,))
            self.handle.registerTimer(due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.pending.clear()
        yield self._fired(key, expiredTimerInfo.getExpiryTimeInMs())

    @staticmethod
    def _fired(key, at: int) -> Row:
        import datetime as dt
        return Row(id=key[0] if isinstance(key, tuple) else key,
                   deadline=dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc))

    def close(self) -> None:
        pass


def event_deadline_stream(df: DataFrame, key: str = "id", seconds: int = 10,
                          delay: str = "2 seconds") -> DataFrame:
    """Streaming event-time deadlines; needs an ``rt`` event-time column."""
    return (df.withWatermark("rt", delay).groupBy(key).transformWithState(
        DeadlineProcessor(seconds), "id string, deadline timestamp", "Append", "EventTime"))


class FollowupProcessor(StatefulProcessor):
    """Emits each row at once and, per key, one follow-up when a processing-time
    timer set ``seconds`` after the row's arrival fires (equal instants share a timer)."""

    def __init__(self, seconds: int = 5):
        self.ms = seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        import datetime as dt
        now = timerValues.getCurrentProcessingTimeInMs()
        k = key[0] if isinstance(key, tuple) else key
        self.handle.registerTimer(now + self.ms)
        for r in rows:
            yield Row(id=k, kind="row", at=dt.datetime.fromtimestamp(now / 1000, dt.timezone.utc),
                      seq=r["seq"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        import datetime as dt
        k = key[0] if isinstance(key, tuple) else key
        at = expiredTimerInfo.getExpiryTimeInMs()
        yield Row(id=k, kind="timer", at=dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc), seq=None)

    def close(self) -> None:
        pass


def delayed_followup_stream(df: DataFrame, key: str = "id", seconds: int = 5) -> DataFrame:
    """Streaming follow-ups with processing-time timers."""
    return df.groupBy(key).transformWithState(
        FollowupProcessor(seconds), "id string, kind string, at timestamp, seq long",
        "Append", "ProcessingTime")
