"""Approximate distinct counts and quantiles, and heavy hitters.

Sketches (HyperLogLog++ and Greenwald-Khanna) merge partially before the shuffle,
so their cost per group stays bounded however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (the default is 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, groups: list[Column | str], col: str, out: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*groups).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, groups: list[Column | str], col: str,
                     probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Values of ``col`` at the given ranks; every returned value is one of the inputs."""
    names = list(probs)
    q = F.percentile_approx(col, [probs[n] for n in names], accuracy)
    out = df.groupBy(*groups).agg(F.count(col).alias("n"), q.alias("_q"))
    return out.select(*[c for c in out.columns if c != "_q"],
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(items: DataFrame, col: str, min_share: float, out: str = "est_count") -> DataFrame:
    """Items making up at least ``min_share`` of all rows, with their counts.

    Counts are exact (map-side combined); the total is a scalar subquery, so nothing
    passes through the driver.
    """
    counts = items.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    total = items.select(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("_c") >= F.lit(min_share) * total)
            .select(col, F.col("_c").cast("double").alias(out)))
