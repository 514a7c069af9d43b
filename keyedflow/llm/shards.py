"""Contiguous shards of near-equal size, cut on global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import saved, text_or_empty


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut ``docs``, in id order, into ``shards`` contiguous shards of near-equal bytes.

    Rows are ranged by id over partitions. The totals of the partitions (one small row
    each) give every partition its global start, and a running sum inside the partition
    gives each row its own. A row goes to the shard that its middle byte falls into, so a
    shard is off its equal share by at most the size of one row.

    Columns: the id, ``size`` (UTF-8 bytes of the text, none for null, plus 1), ``text_crc32``,
    ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0). Null ids
    come first, rows with equal ids stay neighbours, and an empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    # Written with its partition number, so that totals and rows speak of the same partitions.
    ranged = saved(rows.repartitionByRange(F.col(id_col), F.col("text_crc32"))
                   .withColumn("_part", F.spark_partition_id()))

    totals = ranged.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select(  # one row per partition
        "_part", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_start"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"),
        F.sum("_bytes").over(everything).alias("_total"))

    inside = Window.partitionBy("_part").orderBy(id_col, "text_crc32", "size")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.withColumn("_upto", F.sum("size").over(running))
              .withColumn("_row", F.row_number().over(inside) - 1)
              .join(F.broadcast(starts), "_part")
              .withColumn("_middle", 2 * (F.col("_start") + F.col("_upto")) - F.col("size"))
              .withColumn("shard", F.expr(f"cast((_middle * {shards}) div (2 * _total) as int)"))
              .withColumn("_index", F.col("_first") + F.col("_row")))
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_shard_first"))  # at most ``shards`` rows
    return (placed.join(F.broadcast(firsts), "shard")
            .select(id_col, "size", "text_crc32", "shard",
                    (F.col("_index") - F.col("_shard_first")).alias("slot")))
