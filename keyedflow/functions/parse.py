"""Validation and typing of reading messages that arrive as CSV or JSON text.

``parse_csv`` and ``parse_json`` add a struct column ``(id, ts, temp, reason)``;
``reason`` is null exactly when the payload is a valid reading. Rules shared by
both formats:

* ``ts`` is an optional minus sign followed by ASCII digits and must fit in 64 bits;
* ``temp`` is a decimal number, optionally in exponent form, or ``NaN``.

All checks are native column expressions. Parsing runs in stages (split or JSON
parse once, then typing, then the verdict) so no regular expression or JSON parse
is evaluated more than once per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import split_keep_inner

TS_PATTERN = r"^-?[0-9]+\z"
TEMP_PATTERN = r"^(?:[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN)\z"
SPACES = r"^ +| +\z"

JSON_READINGS_SCHEMA = "array<struct<id: variant, ts: string, temp: string>>"


def to_ts(text: Column, allow_spaces: bool = False) -> Column:
    """Text to bigint when it is ``-?digits`` within 64 bits, else null."""
    text = F.regexp_replace(text, SPACES, "") if allow_spaces else text
    return F.when(text.rlike(TS_PATTERN), text.try_cast("bigint"))


def to_temp(text: Column) -> Column:
    """Text to double when it is a decimal, exponent form or NaN (spaces around allowed)."""
    text = F.regexp_replace(text, SPACES, "")
    return F.when(text.rlike(TEMP_PATTERN), text.try_cast("double"))


def _verdict(df: DataFrame, out: str, id_col: Column, reason: Column) -> DataFrame:
    ok = reason.isNull()
    return df.withColumn(out, F.struct(
        F.when(ok, id_col).alias("id"), F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_temp")).alias("temp"), reason.alias("reason")))


def parse_csv(df: DataFrame, payload: str = "payload", out: str = "r") -> DataFrame:
    """Parse ``id,ts,temp[,extra...]`` text; extra fields are ignored."""
    staged = (df.withColumn("_f", split_keep_inner(payload, ","))
              .withColumn("_ts", to_ts(F.get(F.col("_f"), 1)))
              .withColumn("_temp", to_temp(F.get(F.col("_f"), 2))))
    reason = (F.when(F.col(payload).isNull(), F.lit("null payload"))
              .when(F.size("_f") < 3, F.lit("fewer than three fields"))
              .when(F.col("_ts").isNull(), F.lit("bad ts"))
              .when(F.col("_temp").isNull(), F.lit("bad temp")))
    return _verdict(staged, out, F.get(F.col("_f"), 0), reason).drop("_f", "_ts", "_temp")


def parse_json(df: DataFrame, payload: str = "payload", out: str = "r",
               require_all: bool = False) -> DataFrame:
    """Parse a JSON object with ``id``, ``ts`` and ``temp`` given as strings or numbers.

    Values are read as text and converted afterwards, so quoted numbers work. With
    ``require_all`` a missing field or an ``id`` that is not a string rejects the message;
    otherwise a missing field stays null and numbers are ids too. The payload is read as
    the only element of a list, which rules out further text after the object.
    """
    p = F.col(payload)
    staged = df.withColumn("_a", F.from_json(F.concat(F.lit("["), p, F.lit("]")), JSON_READINGS_SCHEMA,
                                             {"allowSingleQuotes": "false"}))
    j = F.get("_a", F.lit(0))
    staged = (staged.withColumn("_id", F.try_variant_get(j["id"], "$", "string"))
              .withColumn("_kind", F.schema_of_variant(j["id"]))
              .withColumn("_ts", to_ts(j["ts"], allow_spaces=True))
              .withColumn("_temp", to_temp(j["temp"])))
    is_object = F.coalesce((F.size("_a") == 1) & j.isNotNull(), F.lit(False))
    id_kinds = r"^(STRING|VOID)\z" if require_all else r"^(STRING|VOID|BIGINT|DOUBLE|DECIMAL.*)\z"
    missing = F.col("_id").isNull() | j["ts"].isNull() | j["temp"].isNull()
    reason = (F.when(p.isNull(), F.lit("null payload"))
              .when(~is_object, F.lit("not a JSON object"))
              .when(~F.col("_kind").rlike(id_kinds), F.lit("bad id"))
              .when(F.lit(require_all) & missing, F.lit("missing field"))
              .when(j["ts"].isNotNull() & F.col("_ts").isNull(), F.lit("bad ts"))
              .when(j["temp"].isNotNull() & F.col("_temp").isNull(), F.lit("bad temp")))
    return _verdict(staged, out, F.col("_id"), reason).drop("_a", "_id", "_kind", "_ts", "_temp")


def parse_by_topic(df: DataFrame, formats: dict[str, str], topic: str = "topic_name",
                   payload: str = "payload", out: str = "r") -> DataFrame:
    """Parse each message by its topic's format (``"csv"`` or ``"json"``, all fields
    required); messages of other topics are rejected as ``unknown topic``."""
    csv_topics = [t for t, f in formats.items() if f == "csv"]
    json_topics = [t for t, f in formats.items() if f == "json"]
    a = parse_csv(df, payload, "_rc")
    b = parse_json(a, payload, "_rj", require_all=True)
    unknown = F.struct(F.lit(None).cast("string").alias("id"), F.lit(None).cast("long").alias("ts"),
                       F.lit(None).cast("double").alias("temp"), F.lit("unknown topic").alias("reason"))
    t = F.col(topic)
    r = (F.when(t.isin(csv_topics), F.col("_rc")).when(t.isin(json_topics), F.col("_rj"))
         .otherwise(unknown))
    return b.withColumn(out, r).drop("_rc", "_rj")


def _split_by_verdict(parsed: DataFrame, keep: list[str], valid: bool, out: str) -> DataFrame:
    cond = (lambda x: x["reason"].isNull()) if valid else (lambda x: x["reason"].isNotNull())
    # A generator over a filtered one-element array: the parse above it runs once per
    # row. A plain filter on the parse result would be pushed below the projection
    # and evaluate every regular expression twice.
    return parsed.select(*keep, F.inline(F.filter(F.array(F.col(out)), cond)))


def valid_readings(parsed: DataFrame, keep: list[str], out: str = "r") -> DataFrame:
    """Accepted messages as ``keep`` columns plus ``id, ts, temp`` (and a null ``reason``)."""
    return _split_by_verdict(parsed, keep, True, out).drop("reason")


def rejected_messages(parsed: DataFrame, keep: list[str], out: str = "r") -> DataFrame:
    """Rejected messages as ``keep`` columns plus the parse ``reason``."""
    return _split_by_verdict(parsed, keep, False, out).drop("id", "ts", "temp")
