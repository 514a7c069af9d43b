"""Running (prefix) aggregates per key in a total order, safe for hot keys.

Many results here are "the value so far" for every row: a running count, the
largest temperature up to this reading, the watermark before a row. A plain
``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so
a key holding a third of the data would run on one core, and a global order (no
key) would run the whole table on one core.

This module splits the work instead:

1. ``plan_buckets`` counts rows per key. Keys with more rows than
   ``rows_per_bucket`` are cut at quantiles of a numeric order column into ranges
   (buckets), each holding about ``rows_per_bucket`` rows. Other keys keep one bucket. The
   table of split keys has at most ``rows / rows_per_bucket`` rows; up to
   ``broadcast_rows`` of them are fetched in the same job and broadcast, and a
   larger table is shuffle-joined instead.
2. ``running`` evaluates each measure with a window over ``(key, bucket)``, then
   adds the carry: the same aggregate over all earlier buckets of the key, taken
   from a small table of bucket totals (one row per split bucket).

Measures must be associative: count, sum, max and min, including max and min of
structs, which give "the value of the latest row" or "the row holding the maximum".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import checkpoint_root

DEFAULT_BUCKET_ROWS = 1 << 20
# Session setting that overrides the default bucket size (rows), e.g. for tuning.
BUCKET_ROWS_CONF = "keyedflow.rowsPerBucket"
# A keyless order is cut into at least as many buckets as the cluster runs tasks at
# once, but buckets are kept above this many rows.
MIN_GLOBAL_BUCKET_ROWS = 16_384
# Largest split-key or carry table that is broadcast (rows); beyond it, shuffle joins.
BROADCAST_ROWS = 200_000
# A key is cut in at most this many places.
MAX_CUTS = 4095
BUCKET = "_bkt"
HOT = "_hot"


@dataclass
class BucketPlan:
    """Input rows with a bucket column, and what the split looks like."""

    df: DataFrame
    keys: list[str]
    split: bool
    n_buckets: int = 1


@dataclass
class Measure:
    """One running aggregate: ``agg`` is count, sum, max or min of ``expr``.

    ``inclusive=False`` aggregates the rows strictly before the current one.
    """

    name: str
    agg: str
    expr: Column
    inclusive: bool = True


_AGGS = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], right_prefix: str):
    return [left[c].eqNullSafe(right[right_prefix + c]) for c in cols]


def _cuts_reached(cuts: Column, order_num: Column, most: int) -> Column:
    """The number of sorted cuts (at most ``most``) at or below the order value, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(cuts, at + step - 1) <= order_num, at + step).otherwise(at)).cast("long")


def plan_buckets(df: DataFrame, keys: list[str], order_num: Column | str,
                 rows_per_bucket: int = DEFAULT_BUCKET_ROWS,
                 broadcast_rows: int = BROADCAST_ROWS) -> BucketPlan:
    """Assign every row a bucket so that no (key, bucket) holds much more than
    ``rows_per_bucket`` rows. ``order_num`` must be numeric and non-decreasing in the
    order that later windows use, so ties of that order share a bucket.

    With no keys the whole table is one ordered sequence (a global prefix), cut into
    at least ``defaultParallelism`` buckets once it is large enough. When
    ``rows_per_bucket`` is left at its default, the session setting
    ``keyedflow.rowsPerBucket`` overrides it if present.
    """
    if rows_per_bucket == DEFAULT_BUCKET_ROWS:
        rows_per_bucket = int(df.sparkSession.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS)))
    order_num = F.col(order_num) if isinstance(order_num, str) else order_num
    if not keys:
        n = df.agg(F.count(order_num)).first()[0]
        parallel = df.sparkSession.sparkContext.defaultParallelism
        target = min(max(-(-n // rows_per_bucket), min(parallel, n // MIN_GLOBAL_BUCKET_ROWS)), MAX_CUTS + 1)
        if target <= 1:
            return BucketPlan(df.withColumn(BUCKET, F.lit(0).cast("long")), [], False)
        shares = [i / target for i in range(1, target)]
        cuts = sorted(set(df.agg(F.percentile_approx(order_num, shares, 20 * target + 10_000)).first()[0]))
        return BucketPlan(df.withColumn(BUCKET, _cuts_reached(F.lit(cuts), order_num, len(cuts))), [], True, len(cuts) + 1)

    n_buckets = F.ceil(F.count(F.lit(1)) / F.lit(rows_per_bucket)).cast("int")
    crowded = df.groupBy(*keys).agg(n_buckets.alias("_nb")).where("_nb > 1").select(
        *[F.col(k).alias("_k_" + k) for k in keys], F.least("_nb", F.lit(MAX_CUTS + 1)).alias("_nb"))
    # One job: at most broadcast_rows + 1 split keys come back to the driver.
    hot = crowded.limit(broadcast_rows + 1).collect()
    if not hot:
        return BucketPlan(df.withColumn(BUCKET, F.lit(0).cast("long")).withColumn(HOT, F.lit(False)),
                          keys, False)
    few = len(hot) <= broadcast_rows
    side = F.broadcast(df.sparkSession.createDataFrame(hot, crowded.schema)) if few else crowded
    # Quantiles of the order column give buckets of near-equal size whatever its spread.
    points = max(r["_nb"] for r in hot) if few else MAX_CUTS + 1
    shares = [i / points for i in range(1, points)]
    ranks = F.expr(f"transform(sequence(1, _nb - 1), j -> cast(ceil(j * {points} / _nb) as int))")
    cuts = (df.withColumn("_o", order_num).join(side, _null_safe_on(df, side, keys, "_k_"))
            .groupBy(*["_k_" + k for k in keys], "_nb")
            .agg(F.percentile_approx("_o", shares, 20 * points + 10_000).alias("_q"))
            .withColumn("_r", ranks)
            .select(*["_k_" + k for k in keys],
                    F.expr(f"array_distinct(transform(_r, r -> _q[least(r, {points - 1}) - 1]))").alias("_cuts")))
    total = sum(r["_nb"] for r in hot)
    # Computed once, so that every later use of the plan cuts at the same places.
    if total <= broadcast_rows:
        cuts = F.broadcast(df.sparkSession.createDataFrame(cuts.collect(), cuts.schema))
    else:
        checkpoint_root(df.sparkSession)
        cuts = cuts.checkpoint()
    joined = df.join(cuts, _null_safe_on(df, cuts, keys, "_k_"), "left")
    bucket = _cuts_reached(F.col("_cuts"), order_num, points)
    out = (joined.withColumn(BUCKET, F.when(F.col("_cuts").isNull(), 0).otherwise(bucket).cast("long"))
           .withColumn(HOT, F.col("_cuts").isNotNull()).drop(*["_k_" + k for k in keys], "_cuts"))
    return BucketPlan(out, keys, True, total if few else broadcast_rows + 1)


def _combine(agg: str, carry: Column, within: Column) -> Column:
    if agg == "count":
        return F.coalesce(carry, F.lit(0)) + within
    if agg == "sum":
        return (F.when(carry.isNull(), within).when(within.isNull(), carry)
                .otherwise(carry + within))
    if agg == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def bucket_carries(plan: BucketPlan, measures: list[Measure]) -> DataFrame:
    """Per split bucket, each measure (as ``_c_<name>``) over all earlier buckets of the key.

    The key and bucket columns are prefixed with ``_k_``.
    """
    keys, part = plan.keys, plan.keys + [BUCKET]
    hot_rows = plan.df.where(F.col(HOT)) if keys else plan.df
    totals = hot_rows.groupBy(*part).agg(
        *[(F.count(m.expr) if m.agg == "count" else _AGGS[m.agg](m.expr)).alias("_t_" + m.name)
          for m in measures])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_agg = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
    return totals.select(*[F.col(k).alias("_k_" + k) for k in keys],
                         F.col(BUCKET).alias("_k_" + BUCKET),
                         *[carry_agg[m.agg]("_t_" + m.name).over(before).alias("_c_" + m.name)
                           for m in measures])


def join_carries(plan: BucketPlan, df: DataFrame, carries: DataFrame,
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add the columns of ``carries`` to the rows of each bucket; rows of other keys get nulls."""
    part = plan.keys + [BUCKET]
    side = F.broadcast(carries) if plan.n_buckets <= broadcast_rows else carries
    return (df.join(side, _null_safe_on(df, carries, part, "_k_"), "left")
            .drop(*["_k_" + c for c in part]))


def running(plan: BucketPlan, order_cols: list[Column | str], measures: list[Measure],
            frame: str = "rows", broadcast_rows: int = BROADCAST_ROWS,
            keep_plan: bool = False) -> DataFrame:
    """Add one column per measure holding its running value in ``order_cols`` order.

    ``frame="range"`` makes rows with an equal (single) order value share a result.
    ``keep_plan`` keeps the bucket columns so a second pass can reuse the plan (and
    its partitioning) through ``replan``.
    """
    keys = plan.keys
    part = keys + [BUCKET]
    ordered = Window.partitionBy(*part).orderBy(*order_cols)
    if frame == "range":
        incl = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        incl = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = ordered.rowsBetween(Window.unboundedPreceding, -1)

    df = plan.df
    within = {m.name: _AGGS[m.agg](m.expr).over(incl if m.inclusive else excl) for m in measures}
    if not plan.split:
        out = df.select("*", *[within[m.name].alias(m.name) for m in measures])
        return out if keep_plan else _drop_plan(out)

    df = df.select("*", *[within[m.name].alias("_in_" + m.name) for m in measures])
    joined = join_carries(plan, df, bucket_carries(plan, measures), broadcast_rows)
    out = joined.select(
        *[F.col(c) for c in df.columns if not c.startswith("_in_")],
        *[_combine(m.agg, F.col("_c_" + m.name), F.col("_in_" + m.name)).alias(m.name)
          for m in measures])
    return out if keep_plan else _drop_plan(out)


def _drop_plan(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET, HOT) if HOT in df.columns else df.drop(BUCKET)


def replan(plan: BucketPlan, df: DataFrame) -> BucketPlan:
    """The same bucket plan over ``df``, the output of ``running(..., keep_plan=True)``."""
    return BucketPlan(df, plan.keys, plan.split, plan.n_buckets)


def drop_plan(df: DataFrame) -> DataFrame:
    """Remove the bucket columns kept by ``keep_plan``."""
    return _drop_plan(df)


def running_by_key(df: DataFrame, keys: list[str], order_cols: list[Column | str],
                   order_num: Column | str, measures: list[Measure], frame: str = "rows",
                   rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``plan_buckets`` followed by ``running``."""
    plan = plan_buckets(df, keys, order_num, rows_per_bucket)
    return running(plan, order_cols, measures, frame)
