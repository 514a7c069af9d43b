"""Per-key running results in arrival order: one output row per input row.

All of them are prefix aggregates over ``seq`` (or event time) computed with
``operators.scan``, so a hot key is split across tasks instead of serialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import DEFAULT_BUCKET_ROWS, Measure, running_by_key


def running_count(df: DataFrame, key: str = "id", order: str = "seq", out: str = "cnt",
                  rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Number of rows of the key at or before each row (a ROWS ``OVER`` count)."""
    return running_by_key(df, [key], [order], order, [Measure(out, "count", F.lit(1))],
                          rows_per_bucket=rows_per_bucket)


def running_count_range(df: DataFrame, key: str = "id", order: str = "ts", out: str = "cnt",
                        rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Rows of the key whose order value is at most this row's: equal values share a result."""
    return running_by_key(df, [key], [order], order, [Measure(out, "count", F.lit(1))],
                          frame="range", rows_per_bucket=rows_per_bucket)


def running_max_keep_first(df: DataFrame, key: str = "id", value: str = "temp",
                           carry: str = "ts", order: str = "seq",
                           rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running maximum of ``value``; ``carry`` stays that of the key's first row.

    NaN is larger than every number (Spark's ordering), so once seen it stays.
    """
    out = running_by_key(df, [key], [order], order, [
        Measure("_mx", "max", F.col(value)),
        Measure("_first", "min", F.struct(F.col(order), F.col(carry))),
    ], rows_per_bucket=rows_per_bucket)
    return out.select(order, key, F.col("_first")[carry].alias(carry), F.col("_mx").alias(value))


def running_max_row(df: DataFrame, key: str = "id", value: str = "temp", order: str = "seq",
                    carry: str = "ts", rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole earlier-or-current row holding the largest ``value``; earliest wins ties."""
    best = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("neg"), F.col(carry).alias("c"))
    out = running_by_key(df, [key], [order], order, [Measure("_best", "max", best)],
                         rows_per_bucket=rows_per_bucket)
    return out.select(order, key, (-F.col("_best.neg")).alias("max_" + order),
                      F.col("_best.c").alias(carry), F.col("_best.v").alias(value))


def running_reduce_max(df: DataFrame, key: str = "id", value: str = "temp", order: str = "seq",
                       own: str = "ts", rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running maximum of ``value`` next to the current row's own ``own`` column."""
    out = running_by_key(df, [key], [order], order, [Measure("_mx", "max", F.col(value))],
                         rows_per_bucket=rows_per_bucket)
    return out.select(order, key, own, F.col("_mx").alias(value))


def previous_value(df: DataFrame, key: str = "id", value: str = "temp", order: str = "seq",
                   out: str = "prev", rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The key's previous row's ``value`` in ``order`` (null for its first row)."""
    res = running_by_key(df, [key], [order], order, [
        Measure("_last", "max", F.struct(F.col(order).alias("o"), F.col(value).alias("v")),
                inclusive=False)], rows_per_bucket=rows_per_bucket)
    return res.withColumn(out, F.col("_last.v")).drop("_last")


def jump_alerts(df: DataFrame, key: str = "id", value: str = "temp", order: str = "seq",
                threshold: float = 10.0, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``(seq, id, prev_temp, temp)`` where consecutive kept values differ by more than
    ``threshold``. Null values are skipped; a NaN never alerts but is remembered."""
    kept = df.where(F.col(value).isNotNull()).select(order, key, value)
    with_prev = previous_value(kept, key, value, order, "prev_" + value, rows_per_bucket)
    cur, prev = F.col(value), F.col("prev_" + value)
    jump = prev.isNotNull() & ~F.isnan(cur) & ~F.isnan(prev) & (F.abs(cur - prev) > F.lit(threshold))
    return with_prev.where(jump).select(order, key, "prev_" + value, value)
