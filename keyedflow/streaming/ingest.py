"""Text files of readings, loaded as they arrive, with an account of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.parse import parse_csv, rejected_messages, valid_readings
from keyedflow.sources.declared import scan_text
from keyedflow.streaming.tables import read_batches, write_batch

ACCEPTED = "file string, line_no long, id string, ts long, temp double"
REJECTED = "file string, line_no long, payload string, reason string"


def numbered_lines(placed: DataFrame) -> DataFrame:
    """Lines (``payload, file, block, at``) with their number in the file, from 1.

    ``at`` rises from line to line of a block. A large file is read in blocks: lines are numbered
    inside their block, after the lines of the blocks before it.
    """
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file", "block").count().select(
        "file", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("file", "block").orderBy("at"))
    return (placed.withColumn("_inside", inside).join(blocks, ["file", "block"])
            .select("file", (F.col("_before") + F.col("_inside")).alias("line_no"), "payload"))


def start_file_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None,
                      max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Load headerless CSV files of readings (``id,ts,temp``) from the folders that ``source`` matches.

    Each file is read once, also across restarts. Readings go to ``<out>/accepted``, all other lines with the
    reason to ``<out>/rejected``, both with file and line number and under the micro-batch's id.
    """
    lines = scan_text(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger).select(
        F.col("value").alias("payload"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("at", F.monotonically_increasing_id()).persist()
        parsed = parse_csv(numbered_lines(placed)).persist()
        try:
            write_batch(valid_readings(parsed, ["file", "line_no"]), f"{out}/accepted", batch_id)
            write_batch(rejected_messages(parsed, ["file", "line_no", "payload"]), f"{out}/rejected", batch_id)
        finally:
            parsed.unpersist()
            placed.unpersist()

    return (lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def file_accounts(spark: SparkSession, out: str) -> DataFrame:
    """Per loaded file its lines, accepted and rejected ones, and the number of the first rejected one."""
    accepted = read_batches(spark, f"{out}/accepted", ACCEPTED).select("file", F.lit(None).cast("long").alias("bad"))
    rejected = read_batches(spark, f"{out}/rejected", REJECTED).select("file", F.col("line_no").alias("bad"))
    return accepted.unionByName(rejected).groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("bad").isNull(), 1)).alias("accepted"),
        F.count("bad").alias("rejected"), F.min("bad").alias("first_bad_line"))
