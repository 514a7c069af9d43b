"""Event-time watermarks and late-data classification over a replayed stream.

The watermark before a row is the largest event time of all earlier rows (in
arrival order ``seq``, across every key and partition) minus a fixed delay, and it
is absent for the first row. It is a global prefix maximum, computed with the
bucketed scan so no single task sees the whole table.

For a window ending at ``end`` and an allowed lateness ``L`` a (row, window) pair is

* ``on_time``  when there is no watermark yet or ``watermark < end``;
* ``late_ok``  when ``end <= watermark < end + L`` (the window is updated and fires again);
* ``dropped``  when ``watermark >= end + L``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.scan import DEFAULT_BUCKET_ROWS, Measure, running_by_key

ON_TIME, LATE_OK, DROPPED = "on_time", "late_ok", "dropped"


def with_watermark_before(df: DataFrame, time_col: str = "ts", order: str = "seq",
                          delay: int = 2, out: str = "wm_before", after: str | None = None,
                          rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add the global watermark before each row (and after it, if ``after`` is named).

    Rows with a null ``time_col`` are dropped: they carry no event time.
    """
    timed = df.where(F.col(time_col).isNotNull())
    measures = [Measure("_wm_b", "max", F.col(time_col), inclusive=False)]
    if after:
        measures.append(Measure("_wm_a", "max", F.col(time_col)))
    res = running_by_key(timed, [], [order], order, measures, rows_per_bucket=rows_per_bucket)
    res = res.withColumn(out, F.col("_wm_b") - F.lit(delay)).drop("_wm_b")
    if after:
        res = res.withColumn(after, F.col("_wm_a") - F.lit(delay)).drop("_wm_a")
    return res


def watermark_trace(df: DataFrame, time_col: str = "ts", order: str = "seq", delay: int = 2,
                    rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``(seq, ts, wm_before, wm_after)`` of a bounded-out-of-orderness watermark.

    ``delay=0`` is the watermark of input with ascending times.
    """
    res = with_watermark_before(df.select(order, time_col), time_col, order, delay,
                                "wm_before", "wm_after", rows_per_bucket)
    return res.select(order, time_col, "wm_before", "wm_after")


def late_class(wm: Column, end: Column, lateness: int) -> Column:
    return (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
            .when(wm < end + F.lit(lateness), F.lit(LATE_OK))
            .otherwise(F.lit(DROPPED)))


def classify_tumbling(df: DataFrame, size: int = 5, delay: int = 2, lateness: int = 2,
                      time_col: str = "ts", order: str = "seq",
                      rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each row with its tumbling window start/end (epoch seconds), watermark and class."""
    res = with_watermark_before(df, time_col, order, delay, "wm", rows_per_bucket=rows_per_bucket)
    t = F.col(time_col)
    start = t - F.pmod(t, F.lit(size))
    res = res.withColumn("w_start", start).withColumn("w_end", start + F.lit(size))
    return res.withColumn("late_class", late_class(F.col("wm"), F.col("w_end"), lateness))


def tumbling_late_counts(df: DataFrame, key: str = "id", size: int = 5, delay: int = 2,
                         lateness: int = 2, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per (key, window): accepted rows and how many times the window was emitted
    (once if any row was on time, plus once per late-but-accepted row)."""
    cls = classify_tumbling(df, size, delay, lateness, rows_per_bucket=rows_per_bucket)
    acc = cls.where(F.col("late_class") != F.lit(DROPPED))
    on_time = F.col("late_class") == F.lit(ON_TIME)
    return (acc.groupBy(key, "w_start")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.max(on_time.cast("int")).alias("_any_on_time"),
                 F.count(F.when(~on_time, F.lit(1))).alias("_late"))
            .select(key, F.timestamp_seconds("w_start").alias("window_start"),
                    F.timestamp_seconds(F.col("w_start") + F.lit(size)).alias("window_end"),
                    "cnt", (F.col("_any_on_time") + F.col("_late")).cast("long").alias("emits")))


def tumbling_dropped(df: DataFrame, key: str = "id", size: int = 5, delay: int = 2,
                     lateness: int = 2, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The late side output: rows too late even for the allowed lateness."""
    cls = classify_tumbling(df, size, delay, lateness, rows_per_bucket=rows_per_bucket)
    return (cls.where(F.col("late_class") == F.lit(DROPPED))
            .select("seq", key, "ts", F.timestamp_seconds("w_start").alias("window_start"),
                    F.timestamp_seconds("wm").alias("watermark")))


def late_class_counts(df: DataFrame, by: str = "src_part", size: int = 5, delay: int = 2,
                      lateness: int = 2, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per ``by`` value: numbers of on-time, late-but-accepted and dropped rows."""
    cls = classify_tumbling(df, size, delay, lateness, rows_per_bucket=rows_per_bucket)
    c = F.col("late_class")
    return cls.groupBy(by).agg(
        F.count(F.when(c == ON_TIME, 1)).alias(ON_TIME),
        F.count(F.when(c == LATE_OK, 1)).alias(LATE_OK),
        F.count(F.when(c == DROPPED, 1)).alias(DROPPED))


def sliding_late_counts(df: DataFrame, key: str = "id", size: int = 30, slide: int = 5,
                        delay: int = 2, lateness: int = 2,
                        rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per (key, sliding window): accepted (on time or late-but-accepted) rows.

    A row's windows start at ``p - size + slide, ..., p`` (``p`` its pane); the ones
    that drop it are the oldest ``j`` of them, those with start <= wm - size - L.
    Rows are counted per (key, pane, j) first, and only those counts are expanded to
    the accepted windows, so the expansion follows a map-side aggregation.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    n = size // slide
    res = with_watermark_before(df, "ts", "seq", delay, "wm", rows_per_bucket=rows_per_bucket)
    t = F.col("ts")
    pane = t - F.pmod(t, F.lit(slide))
    oldest = pane - F.lit(size - slide)
    dropped = F.when(F.col("wm").isNull(), F.lit(0)).otherwise(
        F.least(F.lit(n), F.greatest(F.lit(0), F.floor(
            (F.col("wm") - F.lit(size + lateness) - oldest) / F.lit(slide)) + 1))).cast("int")
    grouped = (res.select(key, pane.alias("_p"), dropped.alias("_j"))
               .where(F.col("_j") < F.lit(n))
               .groupBy(key, "_p", "_j").agg(F.count(F.lit(1)).alias("_c")))
    starts = F.sequence(F.col("_p") - F.lit(size - slide) + F.col("_j") * F.lit(slide), F.col("_p"),
                        F.lit(slide))
    per_window = (grouped.select(key, F.explode(starts).alias("w_start"), "_c")
                  .groupBy(key, "w_start").agg(F.sum("_c").alias("cnt")))
    return per_window.select(key, F.timestamp_seconds("w_start").alias("window_start"),
                             F.timestamp_seconds(F.col("w_start") + F.lit(size)).alias("window_end"), "cnt")


def sliding_dropped(df: DataFrame, key: str = "id", size: int = 30, slide: int = 5,
                    delay: int = 2, lateness: int = 2,
                    rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Rows that every one of their sliding windows dropped.

    A row is accepted by its latest window first, since that window ends last; so
    the row is dropped from all windows exactly when that last window drops it.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    res = with_watermark_before(df, "ts", "seq", delay, "wm", rows_per_bucket=rows_per_bucket)
    t = F.col("ts")
    last_end = t - F.pmod(t, F.lit(slide)) + F.lit(size)
    return (res.where(late_class(F.col("wm"), last_end, lateness) == F.lit(DROPPED))
            .select("seq", key, "ts"))


def delay_choice(df: DataFrame, per_mille: list[int], size: int = 5) -> DataFrame:
    """The smallest whole watermark delay with which each share of rows is on time.

    A row needs a delay that keeps the watermark before it below its window's end. Rows
    are counted per needed delay, and the running total over these counts gives the share.
    """
    t = F.col("ts")
    needed = F.greatest(F.lit(0), F.coalesce(F.col("seen") - (t - F.pmod(t, F.lit(size)) + F.lit(size)) + 1,
                                             F.lit(0)))
    counts = (with_watermark_before(df.select("seq", "ts"), delay=0, out="seen")
              .groupBy(needed.cast("long").alias("delay_seconds")).agg(F.count(F.lit(1)).alias("n")))
    reached = running_by_key(counts, [], ["delay_seconds"], "delay_seconds",
                             [Measure("on_time", "sum", F.col("n"))])
    rows = df.where(t.isNotNull()).agg(F.count(F.lit(1))).scalar()
    return (reached.withColumn("total", rows)
            .withColumn("per_mille", F.explode(F.array(*map(F.lit, per_mille))))
            .where(F.col("on_time") * 1000 >= F.col("total") * F.col("per_mille"))
            .groupBy("per_mille").agg(F.min(F.struct("delay_seconds", "on_time")).alias("_d"))
            .select("per_mille", "_d.delay_seconds", "_d.on_time"))


def micro_batch_windows(df: DataFrame, batch_ms: int = 200, size: int = 5, delay: int = 2,
                        lateness: int = 2) -> DataFrame:
    """Window updates and late rows of a stream that is read in batches of ``batch_ms``.

    Rows arriving (``pt``) in one slot form a batch, whose watermark is the largest ``ts`` of
    earlier batches minus ``delay``. A window fires in the first batch whose watermark has
    reached its end, then in each batch that adds rows to it. Windows that never fire come
    last, without a batch. Columns: batch_start, kind (``window`` or ``late``), id,
    window_start, cnt, seq.
    """
    width, never = batch_ms * 1000, (1 << 63) - 1
    t, at = F.col("ts"), F.unix_micros("pt")
    rows = df.where(t.isNotNull()).select(
        "seq", "id", "ts", (at - F.pmod(at, F.lit(width))).alias("slot"),
        (t - F.pmod(t, F.lit(size)) + F.lit(size)).alias("end"))
    slots = running_by_key(rows.groupBy("slot").agg(F.max("ts").alias("top")), [], ["slot"], "slot",
                           [Measure("wm", "max", F.col("top") - F.lit(delay), inclusive=False)]).select("slot", "wm")
    judged = rows.join(slots, "slot")
    is_late = F.coalesce(F.col("wm") >= F.col("end") + F.lit(lateness), F.lit(False))

    # The first batch that fires a window: the earliest of those whose watermark is at its end or beyond.
    gained = judged.where(~is_late).groupBy("id", "end", "slot").agg(F.count(F.lit(1)).alias("n"))
    marks = (slots.where("wm is not null").select((-F.col("wm")).alias("v"), F.lit(0).alias("ask"), "slot")
             .union(gained.select(-F.col("end"), F.lit(1), F.lit(None).cast("long")).distinct()))
    due = (running_by_key(marks, [], ["v", "ask"], "v", [Measure("first", "min", F.col("slot"))])
           .where("ask = 1").select((-F.col("v")).alias("end"), F.coalesce("first", F.lit(never)).alias("first")))
    windows = gained.select("id", "end").distinct().join(due, "end")
    steps = (gained.join(due, "end").select("id", "end", "first", "slot", "n")
             .union(windows.select("id", "end", "first", F.col("first"), F.lit(0).cast("long")))
             .groupBy("id", "end", "first", "slot").agg(F.sum("n").alias("n")))
    so_far = Window.partitionBy("id", "end").orderBy("slot")
    fired = (steps.withColumn("cnt", F.sum("n").over(so_far)).where("slot >= first and cnt > 0")
             .select(F.when(F.col("slot") < never, F.timestamp_micros("slot")).alias("batch_start"),
                     F.lit("window").alias("kind"), "id", "end", "cnt", F.lit(None).cast("long").alias("seq")))
    late = judged.where(is_late).select(F.timestamp_micros("slot"), F.lit("late"), "id", "end",
                                        F.lit(None).cast("long"), "seq")
    return fired.union(late).select("batch_start", "kind", "id",
                                    F.timestamp_seconds(F.col("end") - F.lit(size)).alias("window_start"),
                                    "cnt", "seq")


def partition_lag(df: DataFrame, part: str = "src_part", time_col: str = "ts",
                  delay: int = 2) -> DataFrame:
    """Event-time progress per source partition and its lead over the slowest one.

    The per-partition table has one row per source partition, so the global
    minimum is a window over that small table.
    """
    per = (df.where(F.col(time_col).isNotNull()).groupBy(part)
           .agg(F.max(time_col).alias("_max")))
    everyone = Window.partitionBy()
    return per.select(
        part,
        F.timestamp_seconds("_max").alias("max_event_time"),
        F.timestamp_seconds(F.col("_max") - F.lit(delay)).alias("part_watermark"),
        F.timestamp_seconds(F.min(F.col("_max") - F.lit(delay)).over(everyone)).alias("global_watermark"),
        ((F.col("_max") - F.lit(delay)) - F.min(F.col("_max") - F.lit(delay)).over(everyone))
        .cast("long").alias("lead_seconds"))
