"""Top-k per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], value: str, k: int = 2, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest values per group, ranked 1..k; equal values take distinct ranks.

    ``row_number() <= k`` is planned as a WindowGroupLimit: each map partition keeps
    only its own top k per group before the shuffle, so a hot group ships k rows
    per partition, not all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .select(*keys, value, rank_col))
