"""Removal of re-sent readings and replayed queue messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copies(df: DataFrame, cols: list[str], order: str = "seq") -> DataFrame:
    """Keep the first arrival (smallest ``order``) of each group of copies.

    Copies agree on ``cols``; grouping treats null as equal to null and NaN as
    equal to NaN. On a stream, the first arrival is that of the first micro-batch which
    holds a copy, and one flag per group of copies is kept as state.
    """
    if df.isStreaming:
        from keyedflow.streaming.folds import FirstCopy
        from keyedflow.streaming.keyed import keyed_fold
        df = df.select(order, *cols)
        return keyed_fold(df, cols, [order], FirstCopy(df.schema))
    return df.groupBy(*cols).agg(F.min(order).alias(order)).select(order, *cols)


def distinct_messages(df: DataFrame, identity: tuple[str, ...] = ("topic_name", "part_no", "msg_offset")) -> DataFrame:
    """One row per queue message.

    Replayed copies are equal in every column, so on a table a plain ``distinct``
    over the projected columns is exact; it runs as a hash aggregate with map-side
    de-duplication. On a stream, the state is the ranges of offsets seen per
    partition, so neither a lagging partition nor files out of offset order lose messages.
    """
    if df.isStreaming:
        from keyedflow.streaming.folds import NewOffsets
        from keyedflow.streaming.keyed import keyed_fold
        topic, part, offset = identity
        return keyed_fold(df, [topic, part], [offset], NewOffsets(df.schema, offset))
    return df.distinct()
