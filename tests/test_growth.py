"""What a job keeps in memory or shuffles must not grow faster than its table. All rows are made up."""

import datetime
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyedflow.operators import windows as W
from keyedflow.operators.alerts import no_drop_alerts
from keyedflow.operators.process import plain_values
from tests import models


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def timed(spark):
    return spark.range(100).select(F.lit("a").alias("id"), F.col("id").alias("seq"), F.col("id").alias("ts"))


def test_column_values_equal_those_of_arrow():
    zone = pa.timestamp("us", tz="UTC")
    columns = [pa.array([1, None, -3]), pa.array([2, 3], pa.int32()), pa.array([1.5, None]), pa.array(["a", None, ""]),
               pa.array([[1], None]), pa.array([0, None, -1, 1_750_000_000_123_456], zone), pa.array([], pa.int64()),
               pa.array([5, None], pa.timestamp("us", tz="Asia/Tokyo")), pa.array([True, None])]
    for column in columns:
        got = plain_values(column)
        assert got == column.to_pylist() and list(map(type, got)) == list(map(type, column.to_pylist()))
    assert plain_values(columns[5])[0].utcoffset() == datetime.timedelta(0)


def test_alerts_shuffle_the_readings_once(spark):
    df = timed(spark).select("id", "seq", F.col("ts").cast("double").alias("temp"), F.timestamp_seconds("ts").alias("pt"))
    assert plan_of(no_drop_alerts(df)).count("Exchange") == 1


@pytest.mark.parametrize("rows_per_bucket", [4, 50])
def test_alerts_across_the_buckets_of_busy_sensors(spark, rows_per_bucket):
    rng, clock, rows = random.Random(8), 0, []
    for i in range(400):
        clock += rng.choice([0, 900_000, 4_000_000, 10_000_000])
        rows.append({"seq": i, "id": rng.choice("aab"), "temp": rng.choice([1.0, 2.0, 2.0, 3.0, float("nan")]), "pt_us": clock})
    df = spark.createDataFrame([(r["seq"], r["id"], r["temp"], r["pt_us"]) for r in rows],
                               "seq long, id string, temp double, pt_us long").withColumn("pt", F.timestamp_micros("pt_us"))
    found = no_drop_alerts(df, rows_per_bucket=rows_per_bucket).select("id", F.unix_micros("alert_time"))
    assert sorted(map(tuple, found.collect())) == sorted(models.no_drop_alerts(rows))


def test_sliding_windows_are_written_as_they_are_found(spark):
    # Above the step that makes several windows of a pane, nothing gathers them again.
    windows = W.sliding_panes(timed(spark), ["id"], "ts", 30, 5, {"cnt": ("count", F.lit(1))})
    above, expansion, _ = plan_of(windows).partition("Generate explode")
    assert expansion and "Aggregate" not in above and "Exchange" not in above


def test_more_tasks_make_the_sliding_windows_of_more_rows(spark):
    df, aggs = spark.range(3000).select((F.col("id") % 7).alias("id"), F.col("id").alias("ts")), {"cnt": ("count", F.lit(1))}
    few, many = (W.sliding_panes(df, ["id"], "ts", 30, 5, aggs, rows_per_task=n) for n in (3000, 100))
    # Rows move once, and nothing aggregates them before.
    below = plan_of(many).partition("Exchange hashpartitioning(id")[2]
    assert "_block" in below and ", 30), REPARTITION_BY_NUM" in below and "Aggregate" not in below and "Exchange" not in below
    assert sorted(few.collect()) == sorted(many.collect())


def test_sliding_windows_equal_those_of_spark_across_blocks_and_gaps(spark):
    rng, block = random.Random(3), 30 * W.BLOCK_WINDOWS
    times = [block * b + rng.choice([-31, -30, -26, -5, -1, 0, 4, 24, 25, 29, 30]) for b in (-1, 0, 1, 5) for _ in range(9)]
    df = spark.createDataFrame([(rng.choice(["a", "b", None]), t, rng.choice([None, 1.0, 2.5])) for t in times],
                               "id string, ts long, temp double")
    aggs = {"cnt": ("count", F.lit(1)), "total": ("sum", "temp"), "low": ("min", "temp"), "high": ("max", "temp")}
    want = W.window_aggregate(W.event_time(df), ["id"], "rt", "30 seconds", slide="5 seconds", aggs=[
        F.count(F.lit(1)).alias("cnt"), F.sum("temp").alias("total"), F.min("temp").alias("low"), F.max("temp").alias("high")])
    got = W.sliding_panes(df, ["id"], "ts", 30, 5, aggs)
    assert got.dtypes == want.dtypes and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_sessions_keep_no_table_in_memory(spark):
    plan = plan_of(W.sessions(timed(spark), "id", "ts", 5, [F.count(F.lit(1)).alias("cnt")]))
    assert "SortAggregate" in plan and "HashAggregate" not in plan
