"""Projections, threshold filters, tag routing, side outputs and unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above(col: Column | str, limit: float) -> Column:
    """``col > limit`` with IEEE semantics: NaN and null are never above.

    Spark orders NaN above every number, so the NaN guard is explicit.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce((col > F.lit(limit)) & ~F.isnan(col), F.lit(False))


def filter_threshold(df: DataFrame, col: str = "temp", limit: float = 30.0) -> DataFrame:
    """Keep rows whose ``col`` is strictly above ``limit``."""
    return df.where(above(col, limit))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose ``col`` equals ``value`` exactly (pushed down to the scan)."""
    return df.where(F.col(col) == F.lit(value))


def tag_high_low(df: DataFrame, col: str = "temp", limit: float = 30.0,
                 tag_col: str = "route", high: str = "high", low: str = "low") -> DataFrame:
    """Add a route tag: ``high`` when strictly above the limit, else ``low``."""
    return df.withColumn(tag_col, F.when(above(col, limit), F.lit(high)).otherwise(F.lit(low)))


def split_tags(df: DataFrame, col: str = "temp", limit: float = 30.0, tags_col: str = "tags") -> DataFrame:
    """Attach an array of route names to each row (a split stream)."""
    return df.withColumn(tags_col, F.array(F.when(above(col, limit), F.lit("high")).otherwise(F.lit("low"))))


def select_tags(df: DataFrame, names: list[str], tags_col: str = "tags") -> DataFrame:
    """Rows carrying any of ``names`` (the select of a split stream)."""
    wanted = F.array(*[F.lit(n) for n in names])
    return df.where(F.arrays_overlap(F.col(tags_col), wanted))


def tagged_streams(df: DataFrame, selections: dict[str, list[str]], tags_col: str = "tags",
                   out: str = "stream") -> DataFrame:
    """Each row once per stream that takes at least one of its tags, with the stream's name.

    ``selections`` maps a stream's name to the tags that it takes. Rows that no stream
    takes are left out.
    """
    streams = [F.when(F.arrays_overlap(tags_col, F.array(*map(F.lit, tags))), F.lit(name))
               for name, tags in selections.items()]
    return df.select(F.explode(F.array_compact(F.array(*streams))).alias(out),
                     *[c for c in df.columns if c != tags_col])


def side_output(df: DataFrame, col: str = "temp", limit: float = 30.0,
                main_cols: tuple[str, ...] = ("id", "ts", "temp"),
                side_cols: tuple[str, ...] = ("id", "temp"), keep: tuple[str, ...] = ("seq",),
                side_name: str = "low") -> DataFrame:
    """One row per input row, tagged ``main`` or ``side_name``.

    Main rows keep ``main_cols``; side rows keep only ``side_cols`` and null the
    rest, so both outputs share one schema. Project per tag to get each output.
    """
    is_main = above(col, limit)
    cols = [F.col(k) for k in keep]
    cols.append(F.when(is_main, F.lit("main")).otherwise(F.lit(side_name)).alias("tag"))
    for c in main_cols:
        cols.append(F.col(c).alias(c) if c in side_cols else F.when(is_main, F.col(c)).alias(c))
    return df.select(*cols)


def output_of(tagged: DataFrame, tag: str, tag_col: str = "tag") -> DataFrame:
    """Project one named output of a tagged stream."""
    return tagged.where(F.col(tag_col) == F.lit(tag)).drop(tag_col)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def connect_map(first: DataFrame, second: DataFrame, map_first, map_second) -> DataFrame:
    """Map two differently shaped inputs into one widened schema.

    ``map_first`` and ``map_second`` turn each side into columns; names missing on a
    side become nulls.
    """
    return map_first(first).unionByName(map_second(second), allowMissingColumns=True)
