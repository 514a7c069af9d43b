"""Row-level and keyed-store jobs over sensor readings: routing, side outputs,
de-duplication, user functions, declared tables, exports and store merges.

Every job takes ``(spark, base_dir)`` and returns a DataFrame; ``*_SQL`` constants
give the same result in plain SQL over views named after the tables.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import udfs
from keyedflow.functions.text import explode_pieces
from keyedflow.operators import approx as AP
from keyedflow.operators import routing as RT
from keyedflow.operators.dedup import first_copies
from keyedflow.operators.functions import SensorWatch
from keyedflow.operators.process import process_table
from keyedflow.sinks import stores
from keyedflow.sources.tables import read_table, readings

HOT_SENSOR = "th_ctr_000000"


def dedup_resent_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the first arrival of each identical (id, ts, temp) reading."""
    return first_copies(readings(spark, base_dir).select("seq", "id", "ts", "temp"),
                        ["id", "ts", "temp"], "seq")


DEDUP_RESENT_READINGS_SQL = """
SELECT min(seq) AS seq, id, ts, temp FROM readings GROUP BY id, ts, temp
"""


def high_low_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings above 30 to the main output; the rest, as (id, temp), to side output ``low``."""
    return RT.side_output(readings(spark, base_dir), "temp", 30.0)


HIGH_LOW_SIDE_OUTPUT_SQL = """
SELECT seq, CASE WHEN temp > 30 AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN 'main' ELSE 'low' END AS tag, id,
       CASE WHEN temp > 30 AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN ts END AS ts, temp
FROM readings
"""


# Which tags each delivered stream takes.
TAG_STREAMS = {"high": ["high"], "low": ["low"], "all": ["high", "low"]}


def reading_tag_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings tagged high (above 30) or low, once per stream that takes their tag."""
    tagged = RT.split_tags(readings(spark, base_dir).select("seq", "id", "ts", "temp"))
    return RT.tagged_streams(tagged, TAG_STREAMS)


READING_TAG_STREAMS_SQL = """
WITH t AS (SELECT seq, id, ts, temp, CASE WHEN temp > 30 AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan')
                                          THEN 'high' ELSE 'low' END AS tag FROM readings)
SELECT tag AS stream, seq, id, ts, temp FROM t UNION ALL SELECT 'all', seq, id, ts, temp FROM t
"""


def connect_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high stream (id, temp) and a low stream of whole readings mapped into one shape."""
    df = readings(spark, base_dir).where(F.col("temp").isNotNull())
    high = RT.filter_threshold(df, "temp", 30.0).select("seq", "id", "temp")
    low = df.where(~RT.above("temp", 30.0))

    def map_high(h: DataFrame) -> DataFrame:
        return h.select("seq", "id", "temp", F.lit("high").alias("label"), F.lit("warn").alias("note"))

    def map_low(lo: DataFrame) -> DataFrame:
        return lo.select("seq", "id", "temp", F.lit("low").alias("label"))

    return RT.connect_map(high, low, map_high, map_low).select("seq", "id", "temp", "label", "note")


CONNECT_HIGH_LOW_SQL = """
SELECT seq, id, temp,
       CASE WHEN temp > 30 AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN 'high' ELSE 'low' END AS label,
       CASE WHEN temp > 30 AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan') THEN 'warn' END AS note
FROM readings WHERE temp IS NOT NULL
"""


def id_token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateral join of each reading with the pieces of its id split on underscores."""
    df = readings(spark, base_dir).select("seq", "id")
    pieces = explode_pieces(df.withColumn("_text", F.col("id")), "_text", "_", "word", "pos",
                            keep=["seq", "id"])
    return pieces.select("seq", "pos", "id", "word", F.char_length("word").alias("length"))


ID_TOKEN_LENGTHS_SQL = """
WITH s AS (SELECT seq, id,
                  CASE WHEN id = '' THEN ['']
                       WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS parts
           FROM readings)
SELECT seq, CAST(p.pos - 1 AS INTEGER) AS pos, id, p.word, CAST(length(p.word) AS INTEGER) AS length
FROM s, LATERAL (SELECT unnest(parts) AS word, generate_subscripts(parts, 1) AS pos) p
"""


def scalar_udf_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of each sensor id through a named SQL function (also callable from SQL)."""
    name = udfs.register_id_length(spark)
    return readings(spark, base_dir).select("seq", "id", F.call_function(name, F.col("id")).alias("id_len"))


SCALAR_UDF_LENGTH_SQL = "SELECT seq, id, CAST(length(id) AS INTEGER) AS id_len FROM readings"


def udaf_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor from a mergeable (sum, count) user aggregate."""
    return udfs.MEAN.apply(readings(spark, base_dir).select("id", "temp"), ["id"], "temp", "temp_avg")


UDAF_MEAN_SQL = "SELECT id, avg(temp) AS temp_avg FROM readings GROUP BY id"


def table_aggregate_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-2 temperatures per sensor through the pandas table-aggregate extension point."""
    df = readings(spark, base_dir).where(F.col("temp").isNotNull() & ~F.isnan("temp")).select("seq", "id", "temp")
    top2, schema = udfs.top2_table_aggregate, "id string, temp double, rank int"
    return udfs.table_aggregate(df, ["id"], top2, schema, top2, schema, order_num="seq")


TABLE_AGGREGATE_UDF_SQL = """
SELECT id, temp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, temp, row_number() OVER (PARTITION BY id ORDER BY temp DESC) AS rank
  FROM readings WHERE temp IS NOT NULL AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan'))
WHERE rank <= 2
"""


def keyed_process_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """A general keyed function over readings in arrival order: a count in keyed state, a ``low`` side
    output, and deadlines for the next reading on the event clock and on the processing clock.

    ``streaming.process.process_stream`` runs the same function on a stream.
    """
    df = readings(spark, base_dir).select("seq", "id", "ts", "temp", "pt")
    return process_table(df, "id", SensorWatch(), "seq", F.col("ts") * 1000, F.unix_millis("pt"))


KEYED_PROCESS_FUNCTION_SQL = """
WITH w AS (SELECT seq, id, ts, temp, epoch_us(pt) // 1000 AS now, row_number() OVER (PARTITION BY id ORDER BY seq) AS cnt,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM readings),
n AS (SELECT *, lead(seq) OVER k AS next_seq, lead(wm) OVER k AS next_wm, lead(now) OVER k AS next_now
      FROM w WINDOW k AS (PARTITION BY id ORDER BY seq))
SELECT 'main' AS tag, id, seq, temp, cnt, ts * 1000 AS at_ms FROM n
UNION ALL
SELECT 'low', id, seq, temp, cnt, ts * 1000 FROM n
WHERE temp IS NULL OR lower(CAST(temp AS VARCHAR)) = 'nan' OR NOT temp > 30
UNION ALL
SELECT 'overdue', id, NULL, NULL, cnt, (ts + 10) * 1000 FROM n
WHERE ts IS NOT NULL AND (next_seq IS NULL OR next_wm >= ts + 10)
UNION ALL
SELECT 'silent', id, NULL, NULL, cnt, now + 10000 FROM n WHERE next_seq IS NULL OR next_now >= now + 10000
"""


SITE_PATTERN = r"^th_([a-z]+)_"


def map_with_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-task setup and teardown around a row function.

    The example's setup compiles the id pattern once per task; the function tags
    each reading with its site code and whether it is above 30 degrees. (Values
    are passed through pandas, where null and NaN look alike, so the function
    returns derived columns only.)
    """
    def setup():
        return re.compile(SITE_PATTERN)

    def tag(pattern, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": pdf["seq"], "id": pdf["id"], "site": pdf["id"].str.extract(pattern, expand=False),
                             "high": (pdf["temp"] > 30).fillna(False)})

    df = readings(spark, base_dir).select("seq", "id", "temp")
    return udfs.map_with_setup(df, setup, tag, lambda _p: None,
                               "seq long, id string, site string, high boolean")


MAP_WITH_SETUP_SQL = """
SELECT seq, id, CASE WHEN regexp_matches(id, '^th_[a-z]+_') THEN regexp_extract(id, '^th_([a-z]+)_', 1) END
         AS site,
       coalesce(temp > 30 AND NOT (lower(CAST(temp AS VARCHAR)) = 'nan'), false) AS high
FROM readings
"""


def declared_event_table(spark: SparkSession, base_dir: str, view: str = "readings_rt") -> DataFrame:
    """Readings declared with a computed event-time column ``rt`` and a 1 s watermark,
    registered as a view for SQL."""
    from keyedflow.sources.declared import declare_table
    return declare_table(readings(spark, base_dir).select("seq", "id", "ts", "temp"),
                         {"rt": F.timestamp_seconds("ts")}, "rt", "1 second", view)


DECLARED_EVENT_TABLE_SQL = "SELECT seq, id, ts, temp, to_timestamp(ts) AS rt FROM readings"


def readings_csv_export(spark: SparkSession, base_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """Rows of one sensor as (id, temp): what the CSV file export writes."""
    return RT.filter_equals(readings(spark, base_dir), "id", sensor).select("id", "temp")


def export_readings_csv(spark: SparkSession, base_dir: str, out: str, sensor: str = HOT_SENSOR) -> None:
    """Append one sensor's (id, temp) rows as headerless CSV files under ``out``."""
    from keyedflow.sinks.files import write_csv
    write_csv(readings_csv_export(spark, base_dir, sensor), out)


READINGS_CSV_EXPORT_SQL = f"SELECT id, temp FROM readings WHERE id = '{HOT_SENSOR}'"


def reading_docs_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading as a document keyed by ``seq``."""
    return readings(spark, base_dir).select("seq", "id", "ts", "temp")


READING_DOCS_APPEND_SQL = "SELECT seq, id, ts, temp FROM readings"


def sensor_count_avg_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor count and mean temperature: the final state of the upserted documents."""
    return (readings(spark, base_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("temp_avg")))


SENSOR_COUNT_AVG_DOCS_SQL = "SELECT id, count(*) AS cnt, avg(temp) AS temp_avg FROM readings GROUP BY id"


def sensor_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor reading count: the final state of the table keyed by sensor id."""
    return readings(spark, base_dir).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


SENSOR_COUNT_TABLE_SQL = "SELECT id, count(*) AS cnt FROM readings GROUP BY id"


def latest_temp_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's last temperature as text: the final contents of the ``sensor`` hash."""
    latest = stores.latest_by_key(readings(spark, base_dir).select("seq", "id", "temp"))
    return stores.hash_fields(latest, "sensor")


_LATEST_TEXT_SQL = """
SELECT id, CASE WHEN lower(CAST(t AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(t AS VARCHAR) END AS temp
FROM (SELECT id, arg_max(temp, seq) AS t FROM readings WHERE temp IS NOT NULL GROUP BY id)
"""

LATEST_TEMP_HASH_SQL = f"""
SELECT 'sensor' AS hash_key, id AS field, temp AS value FROM ({_LATEST_TEXT_SQL})
"""


def latest_temp_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-value store after merging each sensor's last temperature as text."""
    latest = stores.latest_by_key(readings(spark, base_dir).select("seq", "id", "temp"))
    prior = read_table(spark, base_dir, "latest_temps").select("id", "temp")
    return stores.merge_latest(prior, latest)


LATEST_TEMP_UPSERT_SQL = f"""
SELECT coalesce(n.id, s.id) AS id, coalesce(n.temp, s.temp) AS temp
FROM latest_temps s FULL OUTER JOIN ({_LATEST_TEXT_SQL}) n ON s.id = n.id
"""


def approx_distinct_sensors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct reporting sensors per UTC hour of event time."""
    df = readings(spark, base_dir).where(F.col("ts").isNotNull())
    hour = F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("window_start")
    return AP.approx_distinct(df, [hour], "id", "distinct_ids")


def approx_temp_quantiles_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per sensor and UTC day."""
    df = (readings(spark, base_dir)
          .where(F.col("ts").isNotNull() & F.col("temp").isNotNull() & ~F.isnan("temp")))
    day = F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(86400))).alias("window_start")
    return AP.approx_quantiles(df, ["id", day], "temp", {"p50": 0.5, "p95": 0.95})
