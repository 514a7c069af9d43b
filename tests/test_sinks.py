"""Writers and registered functions: round trips through files, an injected client
and SQL."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from keyedflow.functions import udfs
from keyedflow.plans import reading_jobs
from keyedflow.sinks import documents as D
from keyedflow.sinks import hash as H
from tests.compare import diff
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


class FileClient:
    """Stand-in for a store client, made up for the test: appends each call as a JSON
    line to a file in a shared folder (executors run in other processes)."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")
        self.f = open(self.path, "a")

    def hset(self, key, mapping):
        self.f.write(json.dumps({"hash": key, "mapping": mapping}) + "\n")

    def bulk(self, docs):
        for doc_id, doc in docs:
            self.f.write(json.dumps({"id": doc_id, "doc": doc}) + "\n")

    def close(self):
        self.f.close()


def _calls(folder):
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            out += [json.loads(line) for line in f]
    return out


def test_csv_export_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    reading_jobs.export_readings_csv(spark, BASE, out)
    back = spark.read.schema("id string, temp double").csv(out)
    assert diff(back.toArrow(), reading_jobs.readings_csv_export(spark, BASE).toArrow()) == []


def test_hash_sink_one_field_per_sensor(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    fields = reading_jobs.latest_temp_hash(spark, BASE)
    H.write_hash(fields, lambda: FileClient(folder))
    written = {}
    for call in _calls(folder):
        assert call["hash"] == "sensor"
        written.update(call["mapping"])
    assert written == {r.field: r.value for r in fields.collect()}


def test_document_ids_are_stable(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    docs = D.documents(reading_jobs.reading_docs_append(spark, BASE), F.col("seq"))
    D.bulk_index(docs, lambda: FileClient(folder))
    D.bulk_index(docs, lambda: FileClient(folder))  # a retried batch
    calls = _calls(folder)
    by_id = {c["id"]: json.loads(c["doc"]) for c in calls}
    assert len(by_id) == spark.read.parquet(os.path.join(BASE, "readings.parquet")).count()
    assert all(str(d["seq"]) == i for i, d in by_id.items())


def test_string_documents_keep_text(spark):
    from keyedflow.plans import feed_jobs
    msgs = feed_jobs.reading_string_docs(spark, BASE).withColumn("topic_name", F.lit(feed_jobs.CSV_TOPIC))
    docs = D.documents(msgs, D.message_doc_id(), as_strings=True,
                       fields=["part_no", "msg_offset", "id", "ts", "temp"])
    row = docs.first()
    body = json.loads(row.doc)
    assert set(body) == {"part_no", "msg_offset", "id", "ts", "temp"} and all(isinstance(v, str) for v in body.values())


def test_registered_functions_match_api(spark):
    name = udfs.register_id_length(spark)
    readings = spark.read.parquet(os.path.join(BASE, "readings.parquet"))
    readings.createOrReplaceTempView("readings_for_udf")
    via_sql = spark.sql(f"SELECT seq, {name}(id) AS n FROM readings_for_udf")
    via_py = readings.select("seq", udfs.id_length_py("id").alias("n"))
    assert via_sql.exceptAll(via_py).count() == 0
    mean = udfs.register_mean(spark)
    sql_mean = spark.sql(f"SELECT id, {mean}(temp) AS m FROM readings_for_udf GROUP BY id")
    native = udfs.MEAN.apply(readings, ["id"], "temp", "m")
    assert diff(sql_mean.toArrow(), native.toArrow()) == []
    split = udfs.register_split_words(spark)
    spark.udtf.register("split_words_py", udfs.SplitWordsPy)
    lines = spark.read.parquet(os.path.join(BASE, "word_lines.parquet")).where("line IS NOT NULL")
    lines.createOrReplaceTempView("lines_for_udtf")
    a = spark.sql(f"SELECT line_id, t.* FROM lines_for_udtf, LATERAL {split}(line, ' ') t")
    b = spark.sql("SELECT line_id, t.* FROM lines_for_udtf, LATERAL split_words_py(line, ' ') t")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
