"""Keyed functions over sensor readings, for tables and streams alike."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyedflow.operators.process import EVENT, PROCESSING, KeyedFunction
from keyedflow.operators.scan import Measure


class SensorWatch(KeyedFunction):
    """Counts the readings of a sensor and watches whether the next one comes in time.

    Every reading goes to the main output with the number of readings so far, and readings that are
    not above ``limit`` also to the side output ``low``. Each reading expects the next one within
    ``seconds``, by its own time and by arrival time. The next reading takes both deadlines
    back; a deadline that is reached first gives a row in the side output ``overdue`` (event
    clock) or ``silent`` (processing clock).
    """

    state = "n long, overdue long, silent long"
    output = "seq long, temp double, cnt long, at_ms long"

    def __init__(self, limit: float = 30.0, seconds: int = 10):
        self.limit, self.ms = limit, seconds * 1000

    def initial(self):
        return (0, None, None)

    def _expect(self, event_ms, now_ms):
        return None if event_ms is None else event_ms + self.ms, now_ms + self.ms

    def on_row(self, row, context):
        seq, temp, event_ms = row.seq, row.temp, row.event_ms
        n, overdue, silent = context.state
        if overdue is not None:
            context.delete_timer(EVENT, overdue)
        if silent is not None:
            context.delete_timer(PROCESSING, silent)
        overdue, silent = self._expect(event_ms, context.now)
        if overdue is not None:
            context.set_timer(EVENT, overdue)
        context.set_timer(PROCESSING, silent)
        context.state = (n + 1, overdue, silent)
        context.emit(seq, temp, n + 1, event_ms)
        if temp is None or not temp > self.limit:  # NaN is not above the limit
            context.emit(seq, temp, n + 1, event_ms, to="low")

    def on_timer(self, clock, at, context):
        context.emit(None, None, context.state[0], at, to="overdue" if clock == EVENT else "silent")

    def carries(self):
        return [Measure("n_before", "count", F.lit(1), inclusive=False),
                Measure("last_before", "max", F.struct("seq", "event_ms", "now_ms"), inclusive=False)]

    def resume(self, carried):
        following = self._expect(carried.last_before["event_ms"], carried.last_before["now_ms"])
        timers = {(clock, at) for clock, at in zip((EVENT, PROCESSING), following) if at is not None}
        return (carried.n_before, *following), timers


class LateWindows(KeyedFunction):
    """Counts rows per event-time window, and corrects a window for every late row.

    A window is emitted when the watermark reaches its end, and again with each row that comes
    within ``lateness`` seconds of the watermark after that; then it is forgotten. Rows too late for
    all of their windows go to the side output ``late``. Windows are ``size`` seconds long and start
    every ``slide`` seconds (by default one after the other).
    """

    state = "starts array<long>, counts array<long>"
    output = "window_start_ms long, cnt long, seq long, event_ms long"

    def __init__(self, size: int = 5, slide: int | None = None, lateness: int = 2):
        self.size, self.slide, self.lateness = size * 1000, (slide or size) * 1000, lateness * 1000

    def initial(self):
        return ([], [])

    def on_row(self, row, context):
        if row.event_ms is None:
            return
        windows, accepted = dict(zip(*context.state)), False
        last = row.event_ms - row.event_ms % self.slide
        for start in range(last, row.event_ms - self.size, -self.slide):
            end = start + self.size
            if context.watermark is not None and context.watermark >= end + self.lateness:
                break  # older windows are gone as well
            accepted = True
            windows[start] = windows.get(start, 0) + 1
            if context.watermark is not None and context.watermark >= end:
                context.emit(start, windows[start], row.seq, row.event_ms)
                context.set_timer(EVENT, end + self.lateness)
            else:
                context.set_timer(EVENT, end)
        if not accepted:
            context.emit(last, None, row.seq, row.event_ms, to="late")
        context.state = ([*windows], [*windows.values()])

    def on_timer(self, clock, at, context):
        windows = dict(zip(*context.state))
        if at - self.size in windows:
            context.emit(at - self.size, windows[at - self.size], None, None)
            context.set_timer(EVENT, at + self.lateness)
        windows.pop(at - self.size - self.lateness, None)
        context.state = ([*windows], [*windows.values()])
