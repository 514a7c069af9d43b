"""Arrival-ordered jobs over sensor readings: running aggregates, OVER counts,
retract changelogs, top-k, alerts, timers, watermarks and late data.

Arrival order is ``seq``. Every job takes ``(spark, base_dir)`` and returns a
DataFrame; the ``*_SQL`` constants give the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import alerts as A
from keyedflow.operators import changelog as C
from keyedflow.operators import running as R
from keyedflow.operators import watermark as WM
from keyedflow.operators.topk import top_k
from keyedflow.sources.tables import readings


def _kept(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Readings with a temperature, restricted to ``cols``."""
    return readings(spark, base_dir).where(F.col("temp").isNotNull()).select(*cols)


def running_max_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling maximum temperature per sensor; ``ts`` stays that of its first reading."""
    return R.running_max_keep_first(_kept(spark, base_dir, "seq", "id", "ts", "temp"))


RUNNING_MAX_TEMP_SQL = """
SELECT seq, id, first_value(ts) OVER w AS ts, max(temp) OVER w AS temp
FROM readings WHERE temp IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_max_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each reading, the sensor's earlier-or-current reading with the highest
    temperature (earliest on ties)."""
    return R.running_max_row(_kept(spark, base_dir, "seq", "id", "ts", "temp"))


RUNNING_MAX_ROW_SQL = """
SELECT seq, id, b.s AS max_seq, b.t AS ts, b.v AS temp FROM (
  SELECT seq, id, max({'v': temp, 'n': -seq, 's': seq, 't': ts}) OVER
    (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM readings WHERE temp IS NOT NULL)
"""


def running_reduce_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling reduce per sensor: the largest temperature so far with the current ``ts``."""
    return R.running_reduce_max(_kept(spark, base_dir, "seq", "id", "ts", "temp"))


RUNNING_REDUCE_MAX_SQL = """
SELECT seq, id, ts, max(temp) OVER (PARTITION BY id ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp
FROM readings WHERE temp IS NOT NULL
"""


def arrival_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``count(id) OVER (PARTITION BY id ORDER BY arrival)`` for every reading."""
    return R.running_count(readings(spark, base_dir).select("seq", "id"))


ARRIVAL_RUNNING_COUNT_SQL = """
SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM readings
"""


def event_time_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative count per sensor in event-time order; equal times share one result."""
    df = readings(spark, base_dir).where(F.col("ts").isNotNull()).select("seq", "id", "ts")
    return R.running_count_range(df, "id", "ts").select("seq", "id", "ts", "cnt")


EVENT_TIME_RUNNING_COUNT_SQL = """
SELECT seq, id, ts, count(*) OVER (PARTITION BY id ORDER BY ts
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM readings WHERE ts IS NOT NULL
"""


def count_retract_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-sensor count as a retract changelog: retract the old count, add the new."""
    return C.count_changelog(readings(spark, base_dir).select("seq", "id"))


COUNT_RETRACT_CHANGELOG_SQL = """
WITH n AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS c FROM readings)
SELECT seq, true AS is_add, id, c AS cnt FROM n
UNION ALL
SELECT seq, false AS is_add, id, c - 1 AS cnt FROM n WHERE c > 1
"""


def avg_temp_retract_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor mean temperature as a retract changelog, emitted when it changes."""
    return C.mean_changelog(_kept(spark, base_dir, "seq", "id", "temp"))


def top2_retract_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor top-2 temperatures as the retract changelog of a table aggregate."""
    return C.top2_changelog(readings(spark, base_dir).select("seq", "id", "temp"))


def top2_temps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two highest temperatures of each sensor with their rank."""
    df = readings(spark, base_dir).where(F.col("temp").isNotNull() & ~F.isnan("temp"))
    return top_k(df.select("id", "temp"), ["id"], "temp", 2)


TOP2_TEMPS_SQL = """
SELECT id, temp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, temp, row_number() OVER (PARTITION BY id ORDER BY temp DESC) AS rank
  FROM readings WHERE temp IS NOT NULL AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan'))
WHERE rank <= 2
"""


def hourly_top2_temps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two highest temperatures of each sensor in each UTC hour of event time."""
    df = (readings(spark, base_dir)
          .where(F.col("ts").isNotNull() & F.col("temp").isNotNull() & ~F.isnan("temp"))
          .select("id", F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("window_start"),
                  "temp"))
    return top_k(df, ["id", "window_start"], "temp", 2)


HOURLY_TOP2_TEMPS_SQL = """
SELECT id, to_timestamp(h * 3600) AS window_start, temp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, CAST(floor(ts / 3600) AS BIGINT) AS h, temp,
         row_number() OVER (PARTITION BY id, CAST(floor(ts / 3600) AS BIGINT) ORDER BY temp DESC) AS rank
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan'))
WHERE rank <= 2
"""


def temp_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous one by more than 10."""
    return R.jump_alerts(readings(spark, base_dir).select("seq", "id", "temp"))


TEMP_JUMP_ALERTS_SQL = """
SELECT seq, id, prev_temp, temp FROM (
  SELECT seq, id, temp, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS prev_temp
  FROM readings WHERE temp IS NOT NULL)
WHERE prev_temp IS NOT NULL AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan') AND NOT (lower(CAST(prev_temp AS VARCHAR)) = 'nan')
  AND abs(temp - prev_temp) > 10
"""


def no_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature has not fallen for 10 s of arrival time."""
    return A.no_drop_alerts(readings(spark, base_dir).select("seq", "id", "temp", "pt"))


def sensor_silence_gaps(spark: SparkSession, base_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Per sensor, the silences between consecutive arrivals longer than ``gap_seconds``:
    ``(id, seq, gap_start, gap_end, gap_seconds)``, where ``seq`` is the reading that
    ended the silence. Consecutive means adjacent in arrival order (``seq``)."""
    df = readings(spark, base_dir).select("seq", "id", "pt")
    with_prev = R.previous_value(df, "id", "pt", "seq", "gap_start")
    gap = (F.unix_micros("pt") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return (with_prev.where(gap > F.lit(gap_seconds))
            .select("id", "seq", "gap_start", F.col("pt").alias("gap_end"), gap.alias("gap_seconds")))


SENSOR_SILENCE_GAPS_SQL = """
SELECT id, seq, gap_start, pt AS gap_end,
       (epoch_us(pt) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM (SELECT seq, id, pt, lag(pt) OVER (PARTITION BY id ORDER BY seq) AS gap_start FROM readings)
WHERE (epoch_us(pt) - epoch_us(gap_start)) / 1000000.0 > 60
"""


def delayed_followups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading at once and a follow-up from a timer 5 s after its arrival."""
    return A.delayed_followups(readings(spark, base_dir).select("seq", "id", "pt"))


DELAYED_FOLLOWUPS_SQL = """
SELECT id, 'row' AS kind, pt AS at, seq FROM readings
UNION ALL
SELECT DISTINCT id, 'timer' AS kind, pt + INTERVAL 5 SECOND AS at, CAST(NULL AS BIGINT) AS seq FROM readings
"""


def event_deadline_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the event-time deadline 10 s later and whether it fired or was
    cancelled by the sensor's next reading."""
    return A.event_deadlines(readings(spark, base_dir).select("seq", "id", "ts"))


def watermark_trace(spark: SparkSession, base_dir: str, delay: int = 2) -> DataFrame:
    """The bounded-out-of-orderness watermark before and after every reading."""
    return WM.watermark_trace(readings(spark, base_dir), delay=delay)


WATERMARK_TRACE_SQL = """
SELECT seq, ts,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm_before,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2 AS wm_after
FROM readings WHERE ts IS NOT NULL
"""


def partition_watermark_lag(spark: SparkSession, base_dir: str, delay: int = 2) -> DataFrame:
    """Event-time progress per source partition and its lead over the slowest one."""
    return WM.partition_lag(readings(spark, base_dir).select("src_part", "ts"), delay=delay)


PARTITION_WATERMARK_LAG_SQL = """
SELECT src_part, to_timestamp(m) AS max_event_time, to_timestamp(m - 2) AS part_watermark,
       to_timestamp(min(m - 2) OVER ()) AS global_watermark,
       CAST((m - 2) - min(m - 2) OVER () AS BIGINT) AS lead_seconds
FROM (SELECT src_part, max(ts) AS m FROM readings WHERE ts IS NOT NULL GROUP BY src_part)
"""


def _classified_sql(size: int = 5, lateness: int = 2) -> str:
    return f"""
WITH w AS (
  SELECT seq, id, ts, src_part,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         CAST(floor(ts / {size}) * {size} AS BIGINT) AS ws
  FROM readings WHERE ts IS NOT NULL)
SELECT *, CASE WHEN wm IS NULL OR wm < ws + {size} THEN 'on_time'
               WHEN wm < ws + {size} + {lateness} THEN 'late_ok' ELSE 'dropped' END AS cls
FROM w
"""


def tumbling_late_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s event-time windows with 2 s delay and 2 s lateness: accepted rows and emits."""
    return WM.tumbling_late_counts(readings(spark, base_dir).select("seq", "id", "ts"))


TUMBLING_LATE_SIDE_OUTPUT_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, count(*) AS cnt,
       max(CASE WHEN cls = 'on_time' THEN 1 ELSE 0 END) + sum(CASE WHEN cls = 'late_ok' THEN 1 ELSE 0 END)
         AS emits
FROM ({_classified_sql()}) WHERE cls <> 'dropped' GROUP BY id, ws
"""


def late_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The late side output of the tumbling window job."""
    return WM.tumbling_dropped(readings(spark, base_dir).select("seq", "id", "ts"))


LATE_DROPPED_ROWS_SQL = f"""
SELECT seq, id, ts, to_timestamp(ws) AS window_start, to_timestamp(wm) AS watermark
FROM ({_classified_sql()}) WHERE cls = 'dropped'
"""


def late_class_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time, late-but-accepted and dropped readings per source partition."""
    return WM.late_class_counts(readings(spark, base_dir).select("seq", "ts", "src_part"))


LATE_CLASS_BY_PARTITION_SQL = f"""
SELECT src_part, count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'late_ok') AS late_ok,
       count(*) FILTER (WHERE cls = 'dropped') AS dropped
FROM ({_classified_sql()}) GROUP BY src_part
"""


def sliding_late_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 s windows every 5 s with 2 s delay and lateness: accepted rows per window."""
    return WM.sliding_late_counts(readings(spark, base_dir).select("seq", "id", "ts"))


_SLIDING_PAIRS_SQL = """
WITH w AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings WHERE ts IS NOT NULL),
p AS (SELECT seq, id, ts, wm, CAST(floor(ts / 5) * 5 AS BIGINT) - 5 * k AS ws
      FROM w, range(0, 6) AS r(k))
SELECT *, CASE WHEN wm IS NULL OR wm < ws + 30 THEN 'on_time'
               WHEN wm < ws + 32 THEN 'late_ok' ELSE 'dropped' END AS cls
FROM p
"""

SLIDING_LATE_WINDOWS_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, count(*) AS cnt
FROM ({_SLIDING_PAIRS_SQL}) WHERE cls <> 'dropped' GROUP BY id, ws
"""


def sliding_late_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that none of their six sliding windows accepted."""
    return WM.sliding_dropped(readings(spark, base_dir).select("seq", "id", "ts"))


SLIDING_LATE_DROPPED_ROWS_SQL = f"""
SELECT seq, id, ts FROM ({_SLIDING_PAIRS_SQL}) GROUP BY seq, id, ts
HAVING bool_and(cls = 'dropped')
"""


def watermark_delay_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long the watermark delay must be for a share of readings to reach their 5 s
    window in time, for shares from half to all."""
    return WM.delay_choice(readings(spark, base_dir), [500, 900, 950, 990, 999, 1000])


WATERMARK_DELAY_CHOICE_SQL = """
WITH n AS (SELECT greatest(0, coalesce(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                       - CAST(floor(ts / 5) * 5 AS BIGINT) - 4, 0)) AS d
           FROM readings WHERE ts IS NOT NULL),
c AS (SELECT DISTINCT d, count(*) OVER (ORDER BY d) AS reached, count(*) OVER () AS total FROM n)
SELECT CAST(p AS INTEGER) AS per_mille, CAST(min(d) AS BIGINT) AS delay_seconds, min(reached) AS on_time
FROM c, (SELECT unnest([500, 900, 950, 990, 999, 1000]) AS p) WHERE reached * 1000 >= total * p GROUP BY p
"""


def late_windows_stream(spark: SparkSession, base_dir: str, batch_ms: int = 200) -> DataFrame:
    """What a stream of readings emits per micro-batch: updates of 5 s windows and late rows,
    with 2 s watermark delay and 2 s allowed lateness."""
    return WM.micro_batch_windows(readings(spark, base_dir).select("seq", "id", "ts", "pt"), batch_ms)
