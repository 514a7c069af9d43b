"""Window jobs over sensor readings: event-time and arrival-time windows, sessions,
count windows and the buffered window function.

Each job takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir``
and returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import windows as W
from keyedflow.sources.tables import readings


def _timed(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Readings with an event time, restricted to ``cols``."""
    return readings(spark, base_dir).where(F.col("ts").isNotNull()).select(*cols)


def daily_sensor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and UTC day of event time, with their total temperature.

    The same function serves a file stream: it only uses a grouped window
    aggregate, which Structured Streaming runs with a watermark.
    """
    return daily_summary(_timed(spark, base_dir, "id", "ts", "temp"))


def daily_summary(df: DataFrame, watermark: str | None = None) -> DataFrame:
    rt = W.event_time(df)
    return W.window_aggregate(rt, ["id"], "rt", "1 day",
                              [F.count(F.lit(1)).alias("cnt"), F.sum("temp").alias("temp_sum")],
                              watermark=watermark)


DAILY_SENSOR_SUMMARY_SQL = """
SELECT id, to_timestamp(d * 86400) AS window_start, to_timestamp(d * 86400 + 86400) AS window_end,
       count(*) AS cnt, sum(temp) AS temp_sum
FROM (SELECT id, temp, CAST(floor(ts / 86400) AS BIGINT) AS d FROM readings WHERE ts IS NOT NULL)
GROUP BY id, d
"""


def event_tumble_counts(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Readings per sensor in ``size``-second tumbling windows of event time."""
    rt = W.event_time(_timed(spark, base_dir, "id", "ts"))
    return W.window_aggregate(rt, ["id"], "rt", f"{size} seconds", [F.count(F.lit(1)).alias("cnt")])


EVENT_TUMBLE_COUNTS_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, count(*) AS cnt
FROM (SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS s FROM readings WHERE ts IS NOT NULL)
GROUP BY id, s
"""


def event_tumble_sums(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Temperature sum per sensor and 5 s event-time window, with the ``ts`` of the
    window's first arrived reading (smallest ``seq``)."""
    rt = W.event_time(_timed(spark, base_dir, "seq", "id", "ts", "temp"))
    out = W.window_aggregate(rt, ["id"], "rt", f"{size} seconds", [
        F.min_by("ts", "seq").alias("ts"), F.sum("temp").alias("temp_sum"),
        F.count(F.lit(1)).alias("cnt")])
    return out.select("id", "window_start", "ts", "temp_sum", "cnt")


EVENT_TUMBLE_SUMS_SQL = """
SELECT id, to_timestamp(s) AS window_start, arg_min(ts, seq) AS ts, sum(temp) AS temp_sum,
       count(*) AS cnt
FROM (SELECT seq, id, ts, temp, CAST(floor(ts / 5) * 5 AS BIGINT) AS s FROM readings
      WHERE ts IS NOT NULL)
GROUP BY id, s
"""


def event_slide_counts(spark: SparkSession, base_dir: str, size: int = 30, slide: int = 5) -> DataFrame:
    """Readings per sensor in sliding event-time windows (30 s every 5 s), from 5 s panes."""
    return W.sliding_panes(_timed(spark, base_dir, "id", "ts"), ["id"], "ts", size, slide,
                           {"cnt": ("count", F.lit(1))})


EVENT_SLIDE_COUNTS_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count(*) AS cnt
FROM (SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) - 5 * k AS s
      FROM readings, range(0, 6) AS r(k) WHERE ts IS NOT NULL)
GROUP BY id, s
"""


def gapped_hop_counts(spark: SparkSession, base_dir: str, size: int = 2, slide: int = 6) -> DataFrame:
    """Readings per sensor in 2 s windows starting every 6 s; rows between windows drop."""
    return W.gapped_hop(_timed(spark, base_dir, "id", "ts"), "id", "ts", size, slide,
                        [F.count(F.lit(1)).alias("cnt")])


GAPPED_HOP_COUNTS_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 2) AS window_end, count(*) AS cnt
FROM (SELECT id, ts - (ts % 6) AS s FROM readings WHERE ts IS NOT NULL AND ts % 6 < 2)
GROUP BY id, s
"""


def event_session_counts(spark: SparkSession, base_dir: str, gap: int = 5) -> DataFrame:
    """Event-time sessions per sensor (a gap of more than ``gap`` seconds splits)."""
    s = W.sessions(_timed(spark, base_dir, "seq", "id", "ts"), "id", "ts", gap,
                   [F.count(F.lit(1)).alias("cnt")])
    return s.select("id", F.timestamp_seconds("_session").alias("session_start"),
                    F.timestamp_seconds(F.col("_last") + F.lit(gap)).alias("session_end"), "cnt")


def _session_sql(time_expr: str, gap: int, extra: str, where: str) -> str:
    return f"""
WITH t AS (SELECT id, temp, {time_expr} AS t FROM readings WHERE {where}),
m AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY id ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY id ORDER BY t) > {gap} THEN 1 ELSE 0 END AS b
      FROM t),
g AS (SELECT *, sum(b) OVER (PARTITION BY id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM m)
SELECT id, min(t) AS s0, max(t) AS s1, count(*) AS cnt{extra} FROM g GROUP BY id, sid
"""


EVENT_SESSION_COUNTS_SQL = f"""
SELECT id, to_timestamp(s0) AS session_start, to_timestamp(s1 + 5) AS session_end, cnt
FROM ({_session_sql("ts", 5, "", "ts IS NOT NULL")})
"""


def sensor_session_stats(spark: SparkSession, base_dir: str, gap: int = 10) -> DataFrame:
    """Event-time activity sessions (10 s gap) with count and temperature min/max/mean
    over values that are neither null nor NaN."""
    good = F.when(~F.isnan("temp"), F.col("temp"))
    s = W.sessions(_timed(spark, base_dir, "seq", "id", "ts", "temp"), "id", "ts", gap, [
        F.count(F.lit(1)).alias("cnt"), F.min(good).alias("temp_min"),
        F.max(good).alias("temp_max"), F.avg(good).alias("temp_avg")])
    return s.select("id", F.timestamp_seconds("_session").alias("session_start"),
                    F.timestamp_seconds(F.col("_last") + F.lit(gap)).alias("session_end"),
                    "cnt", "temp_min", "temp_max", "temp_avg")


SENSOR_SESSION_STATS_SQL = f"""
SELECT id, to_timestamp(s0) AS session_start, to_timestamp(s1 + 10) AS session_end, cnt,
       temp_min, temp_max, temp_avg
FROM ({_session_sql("ts", 10, ", min(CASE WHEN NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN temp END) AS temp_min"
                    ", max(CASE WHEN NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN temp END) AS temp_max"
                    ", avg(CASE WHEN NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN temp END) AS temp_avg", "ts IS NOT NULL")})
"""


def offset_daily_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor per day of arrival time, days starting at midnight UTC+8."""
    df = readings(spark, base_dir).select("id", "pt")
    return W.window_aggregate(df, ["id"], "pt", "1 day", [F.count(F.lit(1)).alias("cnt")],
                              offset="-8 hours")


OFFSET_DAILY_WINDOWS_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 86400) AS window_end, count(*) AS cnt
FROM (SELECT id, CAST(floor((epoch(pt) - 57600) / 86400) * 86400 + 57600 AS BIGINT) AS s FROM readings)
GROUP BY id, s
"""


def arrival_tumble_counts(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Readings per sensor in 5 s tumbling windows of arrival time."""
    df = readings(spark, base_dir).select("id", "pt")
    return W.window_aggregate(df, ["id"], "pt", f"{size} seconds", [F.count(F.lit(1)).alias("cnt")])


ARRIVAL_TUMBLE_COUNTS_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, count(*) AS cnt
FROM (SELECT id, CAST(floor(epoch(pt) / 5) * 5 AS BIGINT) AS s FROM readings) GROUP BY id, s
"""


def arrival_slide_counts(spark: SparkSession, base_dir: str, size: int = 30, slide: int = 5) -> DataFrame:
    """Readings per sensor in sliding arrival-time windows (30 s every 5 s), from 5 s panes
    of arrival time in microseconds."""
    df = readings(spark, base_dir).select("id", F.unix_micros("pt").alias("pt_us"))
    us = 1_000_000
    return W.sliding_panes(df, ["id"], "pt_us", size * us, slide * us, {"cnt": ("count", F.lit(1))},
                           to_time=F.timestamp_micros)


ARRIVAL_SLIDE_COUNTS_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count(*) AS cnt
FROM (SELECT id, CAST(floor(epoch(pt) / 5) * 5 AS BIGINT) - 5 * k AS s
      FROM readings, range(0, 6) AS r(k))
GROUP BY id, s
"""


def arrival_sessions(spark: SparkSession, base_dir: str, gap: int = 5) -> DataFrame:
    """Bursts of arrivals per sensor separated by more than ``gap`` seconds."""
    gap_us = gap * 1_000_000
    s = W.sessions(readings(spark, base_dir).select("seq", "id", "pt"), "id",
                   F.unix_micros("pt"), gap_us, [F.count(F.lit(1)).alias("cnt")])
    return s.select("id", F.timestamp_micros("_session").alias("session_start"),
                    F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"), "cnt")


ARRIVAL_SESSIONS_SQL = f"""
SELECT id, to_timestamp(0) + to_microseconds(s0) AS session_start,
       to_timestamp(0) + to_microseconds(s1 + 5000000) AS session_end, cnt
FROM ({_session_sql("epoch_us(pt)", 5000000, "", "true")})
"""


def window_row_apply(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Each sensor's 10 s arrival-time windows handed whole to a function; the example
    function counts the rows of every window it receives."""
    df = readings(spark, base_dir).select("id", "pt", "seq", "temp")

    def count_rows(windows: pd.DataFrame) -> pd.DataFrame:
        return (windows.groupby(["id", "window_start", "window_end"], sort=False)
                .size().rename("cnt").reset_index())

    return W.window_apply_batches(df, "id", "pt", size, count_rows,
                                  "id string, window_start timestamp, window_end timestamp, cnt long")


WINDOW_ROW_APPLY_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS cnt
FROM (SELECT id, CAST(floor(epoch(pt) / 10) * 10 AS BIGINT) AS s FROM readings) GROUP BY id, s
"""


def count_tumble_windows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each full block of 10 consecutive readings of a sensor; a partial tail never fires."""
    return W.count_tumble(readings(spark, base_dir), "id", "seq", n)


COUNT_TUMBLE_WINDOWS_SQL = """
SELECT id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS cnt
FROM (SELECT id, seq, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 10 + 1 AS window_no
      FROM readings)
GROUP BY id, window_no HAVING count(*) = 10
"""


def count_slide_windows(spark: SparkSession, base_dir: str, n: int = 10, step: int = 2) -> DataFrame:
    """On every second reading of a sensor, its last 10 readings (or fewer)."""
    return W.count_slide(readings(spark, base_dir), "id", "seq", n, step)


COUNT_SLIDE_WINDOWS_SQL = """
SELECT id, seq, first_seq, cnt FROM (
  SELECT id, seq, row_number() OVER w AS r,
         first_value(seq) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
           AS first_seq,
         least(row_number() OVER w, 10) AS cnt
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE r % 2 = 0
"""


def hourly_count_frame(df: DataFrame, watermark: str | None = None) -> DataFrame:
    """Readings per sensor and UTC hour of event time (batch or stream)."""
    rt = W.event_time(df.where(F.col("ts").isNotNull()))
    return W.window_aggregate(rt, ["id"], "rt", "1 hour", [F.count(F.lit(1)).alias("cnt")],
                              watermark=watermark)


def hourly_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result a restartable streaming hourly count must reach: the batch count."""
    return hourly_count_frame(readings(spark, base_dir).select("id", "ts"))


HOURLY_COUNTS_SQL = """
SELECT id, to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       count(*) AS cnt
FROM (SELECT id, CAST(floor(ts / 3600) AS BIGINT) AS h FROM readings WHERE ts IS NOT NULL)
GROUP BY id, h
"""
