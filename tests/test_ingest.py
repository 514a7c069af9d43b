"""Raw files as streams: text and CSV, across restarts. All lines are made up."""

import ast
import os
import tempfile

import pytest

from keyedflow.sinks.queue import TopicWriter, csv_value, records, start_publishing
from keyedflow.sources.declared import scan_csv, scan_text
from keyedflow.streaming.ingest import file_accounts, start_file_ingest
from keyedflow.streaming.tables import read_batches

FILES = {"a": ["th_1,100,20.5", "", "th_2,x,1", 'th "3",101, -4 ,more', "th_1,102"], "b": ["th_4,7,NaN", "th_4,8,1e3"],
         "c": ["", ",1,2", "only text"], "d": [f"th_{i},{i},{i}" if i % 10 else "bad" for i in range(1, 200)]}


def write(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(FILES[name]) + "\n")


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 300 bytes, as large ones are on a cluster."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_line_is_accounted_for(spark, small_blocks):
    root = tempfile.mkdtemp(prefix="run-")
    inbox, out = os.path.join(root, "in"), os.path.join(root, "out")
    for names in ("ab", "cd"):
        write(inbox, names)
        start_file_ingest(spark, inbox, out, os.path.join(root, "ckpt")).awaitTermination(600)
    got = {os.path.basename(r["file"]): tuple(r)[1:] for r in file_accounts(spark, out).collect()}
    assert got == {"a": (5, 2, 3, 2), "b": (2, 2, 0, None), "c": (3, 1, 2, 1), "d": (199, 180, 19, 10)}
    rejected = read_batches(spark, f"{out}/rejected").collect()
    assert {(os.path.basename(r.file), r.line_no, r.payload) for r in rejected} == {
        ("a", 2, ""), ("a", 3, "th_2,x,1"), ("a", 5, "th_1,102"), ("c", 1, ""), ("c", 3, "only text"),
        *[("d", n, "bad") for n in range(10, 200, 10)]}


class FileProducer:
    """Stand-in for a queue client, made up for the test: a transaction's epoch is a file in a folder."""

    def __init__(self, folder):
        self.folder, self.sent = folder, []

    def begin(self, transaction, epoch):
        self.path = os.path.join(self.folder, f"{transaction}-{epoch}")
        return not os.path.exists(self.path)

    def send(self, topic, key, value):
        self.sent.append((topic, key, value))

    def commit(self):
        with open(self.path, "w") as f:
            f.write("".join(f"{record!r}\n" for record in self.sent))

    def abort(self):
        self.sent = []

    def close(self):
        pass


def test_lines_and_csv_rows_are_published_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    inbox, topic = os.path.join(root, "in"), os.path.join(root, "topic")
    os.makedirs(topic)
    for names in ("ab", "c"):
        write(inbox, names)
        lines, rows = scan_text(spark, inbox, streaming=True), scan_csv(spark, inbox, "id string, ts string", streaming=True)
        start_publishing(records(lines, lines["value"]), lambda: FileProducer(topic), "lines", "lines",
                         os.path.join(root, "c1")).awaitTermination(600)
        start_publishing(records(rows, csv_value("id", "ts"), rows["id"]), lambda: FileProducer(topic), "rows", "rows",
                         os.path.join(root, "c2")).awaitTermination(600)
    sent = []
    for name in os.listdir(topic):
        with open(os.path.join(topic, name)) as f:
            sent += map(ast.literal_eval, f)
    assert sorted(v for t, k, v in sent if t == "lines" and k is None) == sorted(x for n in "abc" for x in FILES[n])
    assert ("rows", "th_4", "th_4,8") in sent and len([1 for t, *_ in sent if t == "rows"]) == 8  # CSV skips empty lines
    again = TopicWriter(lambda: FileProducer(topic), "lines", "lines")
    assert not again.open(0, 0)
    again.close(None)
