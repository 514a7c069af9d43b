"""Keyed functions with state, timers on two clocks and side outputs.

A ``KeyedFunction`` sees the rows of one key in order. It may keep a state, set and delete
timers on the event clock (the watermark) and on the processing clock (arrival time), and send
rows to a main and to side outputs. Before each row, the timers that are due by then fire:
those of the event clock first, then by time. ``process_table`` runs a function over a table,
``streaming.process.process_stream`` runs the same function over a stream.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyedflow.operators.scan import (BUCKET, DEFAULT_BUCKET_ROWS, HOT, Measure, bucket_carries, join_carries,
                                      plan_buckets, replan, running_by_key)

EVENT, PROCESSING = "event", "processing"
MAIN = "main"


class KeyedFunction:
    """Base class of keyed functions; subclasses name their schemas and override the methods.

    ``state`` and ``output`` are schemas in SQL notation. All times are milliseconds since 1970.
    """

    state: str
    output: str

    def initial(self) -> tuple:
        """The state of a key before its first row."""
        raise NotImplementedError

    def on_row(self, row: Any, context: Context) -> None:
        """Handle one row, whose columns are attributes."""
        raise NotImplementedError

    def on_timer(self, clock: str, at: int, context: Context) -> None:
        """Handle a timer that was set for ``at`` on ``clock``."""

    def carries(self) -> list[Measure]:
        """Aggregates over a key's earlier rows from which ``resume`` can rebuild where it stands.

        A function that has them can start in the middle of a key, so that a busy key of a table
        is spread over tasks.
        """
        return []

    def resume(self, carried: Any) -> tuple[tuple, set[tuple[str, int]]]:
        """State and pending timers after the rows that ``carried`` (attributes by name) sums up."""
        raise NotImplementedError


@dataclass(slots=True)
class Context:
    """What a keyed function can see and do for the key at hand."""

    key: Any
    state: tuple
    timers: set[tuple[str, int]] = field(default_factory=set)
    watermark: float | None = None  # the event clock; None before the first event time
    now: float | None = None  # the processing clock
    timestamp: int | None = None  # event time of the row, or the time of the timer
    rows: list[tuple] = field(default_factory=list)

    def set_timer(self, clock: str, at: int) -> None:
        """Set a timer; setting one twice for the same time makes no difference."""
        self.timers.add((clock, at))

    def delete_timer(self, clock: str, at: int) -> None:
        self.timers.discard((clock, at))

    def emit(self, *values: Any, to: str = MAIN) -> None:
        """Send a row of ``output`` values to the main output or to the side output ``to``."""
        self.rows.append((to, self.key, *values))

    def next_due(self) -> tuple[str, int] | None:
        due = None
        for timer in self.timers:
            reached = self.watermark if timer[0] == EVENT else self.now
            if reached is not None and timer[1] <= reached and (due is None or timer < due):
                due = timer
        return due


def fire_due(function: KeyedFunction, context: Context) -> None:
    """Fire all timers that are due, also those that fired timers set for times already reached."""
    while context.timers and (due := context.next_due()):
        context.timers.discard(due)
        context.timestamp = due[1]
        function.on_timer(*due, context)


def handle_row(function: KeyedFunction, context: Context, row: Any, watermark: float | None,
               now: float | None) -> None:
    """Advance the clocks to a row, fire what is due, then hand over the row."""
    context.watermark, context.now = watermark, now
    fire_due(function, context)
    context.timestamp = row.event_ms
    function.on_row(row, context)


def output_schema(function: KeyedFunction, key: T.StructField) -> T.StructType:
    """``tag`` (the output's name), the key, and the function's own columns."""
    return T.StructType([T.StructField("tag", T.StringType()), key, *T.StructType.fromDDL(function.output).fields])


def plain_values(column: pa.Array) -> list:
    """``column.to_pylist()``, many times faster for numbers, texts and UTC times."""
    kind = column.type
    if pa.types.is_string(kind):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(kind) or pa.types.is_floating(kind):
        if not column.null_count:
            return column.to_numpy().tolist()
        values = column.fill_null(0).to_numpy().tolist()
        for at in column.is_null().to_numpy(zero_copy_only=False).nonzero()[0].tolist():
            values[at] = None
        return values
    if kind == pa.timestamp("us", tz="UTC"):
        zone = pa.scalar(0, kind).as_py().tzinfo
        return [v and v.replace(tzinfo=zone) for v in column.to_numpy(zero_copy_only=False).tolist()]
    return column.to_pylist()


def process_table(df: DataFrame, key: str, function: KeyedFunction, order: str, event_ms: Column, now_ms: Column,
                  delay_ms: int = 2000, fire_pending: bool = True,
                  rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Run ``function`` over the rows of every key in ``order``, which must be a number.

    The watermark before a row is the largest event time of all earlier rows, of any key, minus
    ``delay_ms``. Timers still pending after a key's last row fire in the end, but not those that
    they set; without ``fire_pending`` they stay silent, as on a stream that may go on. A row without
    event time is handled like the others and leaves the watermark alone. Null is a key of its own.
    Rows of one key run in one task unless the function ``carries``.
    """
    schema = output_schema(function, df.schema[key])
    rows = df.withColumns({"event_ms": event_ms.cast("long"), "now_ms": now_ms.cast("long")})
    group, carried = [key], function.carries()
    # Busy keys are found before the watermark, whose pass over the table is then made once.
    plan = plan_buckets(rows, [key], order, rows_per_bucket) if carried else None
    split = plan is not None and plan.split
    if split:
        rows = plan.df.withColumnsRenamed({BUCKET: "_part", HOT: "_busy"})
    rows = running_by_key(rows, [], [order], order,
                          [Measure("_seen", "max", F.col("event_ms"), inclusive=False)], rows_per_bucket=rows_per_bucket)
    rows = rows.withColumn("watermark_ms", F.col("_seen") - F.lit(delay_ms)).drop("_seen")
    if split:
        plan = replan(plan, rows.withColumnsRenamed({"_part": BUCKET, "_busy": HOT}))
        carries = bucket_carries(plan, carried)
        last = F.max("_k_" + BUCKET).over(Window.partitionBy("_k_" + key)).alias("_last")
        rows = join_carries(plan, plan.df.drop(HOT), carries.select("*", last))
        group = [key, BUCKET]
    carry_names = ["_c_" + m.name for m in carried] if split else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, current, context, ends = to_arrow_schema(schema), object(), None, True
        carried_over = namedtuple("Carried", [n[3:] for n in carry_names])
        for batch in batches:
            names = [n for n in batch.schema.names if n not in carry_names]
            columns = [plain_values(batch.column(n)) for n in names]
            places = zip(*(columns[names.index(c)] for c in group))
            done = []
            for at, (place, row) in enumerate(zip(places, map(namedtuple("Row", names, rename=True)._make, zip(*columns)))):
                if place != current:
                    done += finish(context, ends)
                    if split and place[1]:
                        state, timers = function.resume(carried_over(*(batch.column(n)[at].as_py() for n in carry_names)))
                    else:
                        state, timers = function.initial(), set()
                    current, context = place, Context(place[0], state, timers)
                    ends = not split or row[-1] is None or row[-1] == place[1]
                handle_row(function, context, row, row.watermark_ms, row.now_ms)
            if context:
                done += context.rows
                context.rows = []
            yield from as_batches(done, arrow)
        yield from as_batches(finish(context, ends), arrow)

    def finish(context: Context | None, ends: bool) -> list[tuple]:
        if context and ends and fire_pending:
            context.watermark = context.now = float("inf")
            for timer in sorted(context.timers):
                if timer in context.timers:
                    context.delete_timer(*timer)
                    context.timestamp = timer[1]
                    function.on_timer(*timer, context)
        return context.rows if context else []

    def as_batches(rows: list[tuple], arrow: pa.Schema) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return rows.repartition(*group).sortWithinPartitions(*group, order).mapInArrow(run, schema)
