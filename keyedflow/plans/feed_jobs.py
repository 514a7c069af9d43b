"""Queue-message jobs: replay de-duplication, typed parsing with quarantine,
routing, topic-to-topic ETL, raw-text documents and merged sources.

A message is identified by (topic_name, part_no, msg_offset); consumer restarts
replay short ranges as whole equal rows, so each identity is read once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.parse import parse_by_topic, parse_csv, parse_json, rejected_messages, valid_readings
from keyedflow.functions.text import split_keep_inner
from keyedflow.operators import routing as RT
from keyedflow.operators.dedup import distinct_messages
from keyedflow.operators.scan import Measure, running_by_key
from keyedflow.sources.tables import feed_messages, readings

CSV_TOPIC = "plant.readings.csv"
JSON_TOPIC = "plant.readings.json"
HOT_SENSOR = "th_ctr_000000"


def _topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    msgs = feed_messages(spark, base_dir).where(F.col("topic_name") == F.lit(topic))
    return distinct_messages(msgs.select("topic_name", "part_no", "msg_offset", "payload"))


def feed_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per queue message, whatever number of times it was read."""
    return distinct_messages(feed_messages(spark, base_dir))


FEED_REPLAY_DEDUP_SQL = "SELECT DISTINCT * FROM feed_messages"


def parsed_csv(msgs: DataFrame) -> DataFrame:
    """CSV messages with their parse result ``r`` (id, ts, temp, reason)."""
    return parse_csv(msgs, "payload", "r")


def accepted_csv(spark: SparkSession, base_dir: str, sensor: str | None = None) -> DataFrame:
    """Valid CSV readings; with ``sensor``, only that sensor's, selected before parsing
    (the first field equals the sensor exactly when the payload starts with it and a
    comma)."""
    msgs = _topic(spark, base_dir, CSV_TOPIC)
    if sensor is not None:
        msgs = msgs.where(F.col("payload").startswith(sensor + ","))
    return valid_readings(parsed_csv(msgs), ["part_no", "msg_offset"])


def feed_route_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed CSV readings from the queue routed to ``high`` (above 30) or ``low``."""
    return RT.tag_high_low(accepted_csv(spark, base_dir), "temp", 30.0, "route")


# Parsing rules in SQL: split with trailing empty fields dropped, ts as -?digits,
# temp as a decimal / exponent / NaN with spaces around allowed.
_CSV_PARSED_SQL = """
WITH m AS (SELECT DISTINCT ON (part_no, msg_offset) part_no, msg_offset, payload
           FROM feed_messages WHERE topic_name = 'plant.readings.csv'),
f AS (SELECT part_no, msg_offset, payload,
             CASE WHEN payload = '' THEN ['']
                  WHEN regexp_replace(payload, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(payload, ',+$', ''), ',') END AS fl
      FROM m WHERE payload IS NOT NULL),
p AS (SELECT part_no, msg_offset, fl[1] AS id, fl[2] AS ts_t, trim(fl[3], ' ') AS temp_t
      FROM f WHERE len(fl) >= 3)
SELECT part_no, msg_offset, id, CAST(ts_t AS BIGINT) AS ts, CAST(temp_t AS DOUBLE) AS temp FROM p
WHERE regexp_full_match(ts_t, '-?[0-9]+') AND TRY_CAST(ts_t AS BIGINT) IS NOT NULL
  AND regexp_full_match(temp_t, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?|NaN')
"""

FEED_ROUTE_HIGH_LOW_SQL = f"""
SELECT part_no, msg_offset, id, ts, temp,
       CASE WHEN temp > 30 AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN 'high' ELSE 'low' END AS route
FROM ({_CSV_PARSED_SQL})
"""


def csv_topic_republish(spark: SparkSession, base_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """CSV readings of one sensor, as republished (id, temp) messages."""
    return accepted_csv(spark, base_dir, sensor).select("part_no", "msg_offset", "id", "temp")


CSV_TOPIC_REPUBLISH_SQL = f"""
SELECT part_no, msg_offset, id, temp FROM ({_CSV_PARSED_SQL}) WHERE id = '{HOT_SENSOR}'
"""


def json_topic_sensor_filter(spark: SparkSession, base_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """JSON readings (numbers may be quoted) of one sensor, typed after reading as text."""
    p = parse_json(_topic(spark, base_dir, JSON_TOPIC), "payload", "r")
    ok = valid_readings(p, ["part_no", "msg_offset"])
    return ok.where(F.col("id") == F.lit(sensor)).select("part_no", "msg_offset", "id", "temp")


def reading_string_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV messages as raw-text documents: the first three fields, untouched."""
    msgs = _topic(spark, base_dir, CSV_TOPIC).where(F.col("payload").isNotNull())
    fields = msgs.select("part_no", "msg_offset", split_keep_inner("payload", ",").alias("f"))
    doc = F.struct(F.get(F.col("f"), 0).alias("id"), F.get(F.col("f"), 1).alias("ts"),
                   F.get(F.col("f"), 2).alias("temp"), F.size("f").alias("n"))
    # The split runs once: the field-count test sits in a generator, not in a filter
    # that would be pushed below the projection.
    docs = fields.select("part_no", "msg_offset", F.inline(F.filter(F.array(doc), lambda d: d["n"] >= 3)))
    return docs.drop("n")


READING_STRING_DOCS_SQL = """
WITH m AS (SELECT DISTINCT ON (part_no, msg_offset) part_no, msg_offset, payload
           FROM feed_messages WHERE topic_name = 'plant.readings.csv' AND payload IS NOT NULL),
f AS (SELECT part_no, msg_offset,
             CASE WHEN payload = '' THEN ['']
                  WHEN regexp_replace(payload, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(payload, ',+$', ''), ',') END AS fl FROM m)
SELECT part_no, msg_offset, fl[1] AS id, fl[2] AS ts, fl[3] AS temp FROM f WHERE len(fl) >= 3
"""


def merged_reading_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from the file source and from the CSV topic in one bag union."""
    files = readings(spark, base_dir).select(
        F.lit("file").alias("origin"), F.col("src_part").alias("part_no"), F.col("seq").alias("pos"),
        "id", "ts", "temp")
    topic = accepted_csv(spark, base_dir).select(
        F.lit("topic").alias("origin"), "part_no", F.col("msg_offset").alias("pos"), "id", "ts", "temp")
    return RT.union_all(files, topic)


MERGED_READING_SOURCES_SQL = f"""
SELECT 'file' AS origin, src_part AS part_no, seq AS pos, id, ts, temp FROM readings
UNION ALL
SELECT 'topic' AS origin, part_no, msg_offset AS pos, id, ts, temp FROM ({_CSV_PARSED_SQL})
"""


def parsed_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message of both topics once, with its parse result ``r``."""
    msgs = distinct_messages(feed_messages(spark, base_dir).select(
        "topic_name", "part_no", "msg_offset", "payload"))
    return parse_by_topic(msgs, {CSV_TOPIC: "csv", JSON_TOPIC: "json"})


def parse_feed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message of both topics validated and typed, with a reason for rejects."""
    p = parsed_topics(spark, base_dir)
    return p.select("topic_name", "part_no", "msg_offset", F.col("r.reason").isNull().alias("valid"),
                    "r.id", "r.ts", "r.temp", "r.reason")


def quarantine(parsed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Rejected messages with their payload and reason, for inspection."""
    bad = parsed.where(~F.col("valid")).select("topic_name", "part_no", "msg_offset", "reason")
    return bad.join(distinct_messages(msgs).select("topic_name", "part_no", "msg_offset", "payload"),
                    ["topic_name", "part_no", "msg_offset"])


class BadRowsError(ValueError):
    """Raised in strict mode when some messages do not parse."""


def require_valid(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail the run when any message was rejected."""
    n_bad = parsed.where(~F.col("valid")).limit(1).count()
    if n_bad:
        raise BadRowsError("some messages failed validation; see the quarantine table")
    return parsed


def clean_reading_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct reading of the file source and both topics, with its number of records."""
    files = readings(spark, base_dir).select("id", "ts", "temp").dropna(subset=["id", "ts"])
    files = files.where(F.col("temp").isNotNull())  # dropna would drop NaN as well
    topics = valid_readings(parsed_topics(spark, base_dir), [])
    return RT.union_all(files, topics).groupBy("id", "ts", "temp").agg(F.count(F.lit(1)).alias("copies"))


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that the archive leaves out: source, position there, payload and reason."""
    missing = F.when(F.col("id").isNull(), "no id").when(F.col("ts").isNull(), "no ts").when(
        F.col("temp").isNull(), "no temp")
    files = readings(spark, base_dir).where("id is null or ts is null or temp is null").select(
        F.lit("file").alias("source"), F.col("src_part").alias("part_no"), F.col("seq").alias("pos"),
        F.to_json(F.struct("id", "ts", "temp")).alias("payload"), missing.alias("reason"))
    topics = rejected_messages(parsed_topics(spark, base_dir), ["topic_name", "part_no", "msg_offset", "payload"])
    return RT.union_all(files, topics.withColumnsRenamed({"topic_name": "source", "msg_offset": "pos"}))


def write_reading_archive(spark: SparkSession, base_dir: str, out: str) -> None:
    """Write the archive and its rejects as a new version under ``out``.

    The version counts once both tables are complete, which a row in ``<out>/versions`` says. A run that
    fails leaves the last complete version in force, and the next run starts afresh.
    """
    version = uuid.uuid4().hex
    clean_reading_archive(spark, base_dir).write.parquet(f"{out}/{version}/archive")
    rejected_records(spark, base_dir).write.parquet(f"{out}/{version}/quarantine")
    done = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("written_at"))
    done.write.mode("append").parquet(f"{out}/versions")


def read_reading_archive(spark: SparkSession, out: str, table: str = "archive") -> DataFrame:
    """The last complete version of ``archive`` or ``quarantine``."""
    last = spark.read.parquet(f"{out}/versions").agg(F.max_by("version", "written_at")).first()[0]
    return spark.read.parquet(f"{out}/{last}/{table}")


def topic_file_crosscheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic reading beside the same sensor's latest file reading at that time.

    Both sources are put in one time order per sensor, file readings first at equal times,
    and the latest file reading so far is a running maximum. A busy sensor is split by time.
    """
    keep = ["topic_name", "part_no", "msg_offset"]
    topics = valid_readings(parsed_topics(spark, base_dir), keep).withColumn("from_topic", F.lit(1))
    files = (readings(spark, base_dir).where("ts is not null and temp is not null")
             .select("id", "ts", F.lit(0).alias("from_topic"), F.struct("ts", "seq", "temp").alias("file")))
    both = topics.unionByName(files, allowMissingColumns=True)
    found = running_by_key(both, ["id"], ["ts", "from_topic"], "ts", [Measure("latest", "max", F.col("file"))])
    return found.where("from_topic = 1").select(
        *keep, "id", "ts", "temp", F.col("latest.seq").alias("file_seq"), F.col("latest.ts").alias("file_ts"),
        F.col("latest.temp").alias("file_temp"), (F.col("temp") - F.col("latest.temp")).alias("diff"))
