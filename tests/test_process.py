"""Keyed functions with timers: tables, streams and restarts give the same rows."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyedflow.operators import watermark as WM
from keyedflow.operators.functions import LateWindows, SensorWatch
from keyedflow.operators.process import EVENT, PROCESSING, KeyedFunction, process_table
from keyedflow.sources.tables import readings
from tests.conftest import data_dir

SCHEMA = "seq long, id string, ts long, temp double, pt long"
# Made-up readings: sensor a is late twice and falls silent, b moves the watermark on meanwhile.
ROWS = [(1, "a", 100, 31.0, 1000), (2, "b", 101, 20.0, 1001), (3, "a", 109, None, 1004), (4, "b", 112, 33.0, 1009),
        (5, "a", 105, 40.0, 1030), (6, "b", 124, float("nan"), 1031), (7, "a", 113, 12.0, 1032), (8, "b", 124, 31.0, 1050)]


def write_files(rows, folder, first=0):
    """One file, and so one micro-batch, for each row or list of rows."""
    os.makedirs(folder, exist_ok=True)
    for i, group in enumerate(rows, first):
        group = group if isinstance(group, list) else [group]
        path = os.path.join(folder, f"r{i:04d}.parquet")
        pq.write_table(pa.table(dict(zip(("seq", "id", "ts", "temp", "pt"), zip(*group)))), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def bag(df):
    return sorted(map(repr, df.collect()))


class TwoTimers(KeyedFunction):
    """Sets a timer on each clock for every reading above 30, and deletes both at the next other one."""

    state = "event long, arrival long"
    output = "what string, at_ms long"

    def initial(self):
        return (None, None)

    def on_row(self, row, context):
        if row.temp is not None and row.temp > 30:
            context.state = (row.event_ms + 10_000, int(context.now) + 20_000)
            context.set_timer(EVENT, context.state[0])
            context.set_timer(PROCESSING, context.state[1])
        elif context.state[0] is not None:
            context.delete_timer(EVENT, context.state[0])
            context.delete_timer(PROCESSING, context.state[1])
            context.emit("deleted", row.event_ms, to="cold")

    def on_timer(self, clock, at, context):
        context.emit(clock, at)


def test_each_clock_fires_and_deletes(spark):
    rows = process_table(spark.createDataFrame(ROWS, SCHEMA), "id", TwoTimers(), "seq", F.col("ts") * 1000,
                         F.col("pt") * 1000, fire_pending=False).collect()
    # Seq 6 deletes the event timer of seq 4 (due at 122), but comes after its processing timer (at 1029).
    # Of seq 5's timers, the event clock reaches one before seq 7, which deletes the other.
    assert sorted((r.tag, r.id, r.what, r.at_ms) for r in rows) == [
        ("cold", "a", "deleted", 109_000), ("cold", "a", "deleted", 113_000), ("cold", "b", "deleted", 124_000),
        ("main", "a", "event", 115_000), ("main", "b", "processing", 1_029_000)]


def test_windows_equal_their_table_form(spark):
    df = readings(spark, data_dir("sf0.001")).select("seq", "id", "ts", "pt")
    found = process_table(df.where("ts is not null"), "id", LateWindows(), "seq", F.col("ts") * 1000, F.unix_millis("pt"))
    windows = (found.where("tag = 'main'").groupBy("id", F.timestamp_millis("window_start_ms").alias("window_start"))
               .agg(F.max("cnt").alias("cnt"), F.count(F.lit(1)).alias("emits")))
    assert bag(windows) == bag(WM.tumbling_late_counts(df).select("id", "window_start", "cnt", "emits"))
    late = found.where("tag = 'late'").select("seq")
    assert bag(late) == bag(WM.tumbling_dropped(df).select("seq"))


@pytest.mark.parametrize("rows_per_bucket", [7, 60])
def test_a_busy_key_can_be_split(spark, rows_per_bucket):
    df = readings(spark, data_dir("sf0.001")).select("seq", "id", "ts", "temp", "pt").where("seq % 7 = 0")
    whole, split = (bag(process_table(df, "id", SensorWatch(), "seq", F.col("ts") * 1000, F.unix_millis("pt"),
                                      rows_per_bucket=n)) for n in (10**9, rows_per_bucket))
    assert whole == split
