"""Jobs over several sources or micro-batches, against row-by-row Python models."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import feed_jobs, running_jobs
from keyedflow.sources.tables import readings
from tests.conftest import data_dir


def _same(temp):
    return "NaN" if temp is not None and math.isnan(temp) else temp


def _valid_messages(spark, base):
    return [r for r in feed_jobs.parse_feed_readings(spark, base).collect() if r.valid]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_archive_counts_every_accepted_record(spark, dataset):
    base = data_dir(dataset)
    records = [r for r in readings(spark, base).collect() if None not in (r.id, r.ts, r.temp)]
    want = Counter((r.id, r.ts, _same(r.temp)) for r in records + _valid_messages(spark, base))
    got = feed_jobs.clean_reading_archive(spark, base).collect()
    assert len(got) == len(want)
    assert {(r.id, r.ts, _same(r.temp)): r.copies for r in got} == want


def test_archive_after_a_failed_and_a_repeated_write(spark, tmp_path, monkeypatch):
    base, out = data_dir("odd"), str(tmp_path)
    feed_jobs.write_reading_archive(spark, data_dir("sf0.001"), out)
    with monkeypatch.context() as patch:
        patch.setattr(feed_jobs, "rejected_records", lambda *_: spark.range(1).select(F.raise_error(F.lit("made up"))))
        with pytest.raises(Exception, match="made up"):
            feed_jobs.write_reading_archive(spark, base, out)
    assert feed_jobs.read_reading_archive(spark, out).count() == (
        feed_jobs.clean_reading_archive(spark, data_dir("sf0.001")).count())
    for _ in range(2):
        feed_jobs.write_reading_archive(spark, base, out)
        accepted = feed_jobs.read_reading_archive(spark, out).groupBy().sum("copies").first()[0]
        rejected = feed_jobs.read_reading_archive(spark, out, "quarantine")
        assert rejected.where("source is null or reason is null").count() == 0
        assert accepted + rejected.count() == (
            readings(spark, base).count() + feed_jobs.parse_feed_readings(spark, base).count())


@pytest.mark.parametrize("dataset,bucket", [("sf0.001", None), ("sf0.001", "300"), ("odd", None)])
def test_topic_readings_meet_the_latest_file_reading(spark, dataset, bucket):
    base = data_dir(dataset)
    by_id = defaultdict(list)
    for r in readings(spark, base).where("ts is not null and temp is not null").collect():
        by_id[r.id].append((r.ts, r.seq, r.temp))
    want = {}
    for m in _valid_messages(spark, base):
        best = max((x for x in by_id[m.id] if x[0] <= m.ts), key=lambda x: x[:2], default=(None,) * 3)
        diff = None if best[0] is None else m.temp - best[2]
        want[m.topic_name, m.part_no, m.msg_offset] = (best[1], best[0], _same(best[2]), _same(diff))
    if bucket:
        spark.conf.set("keyedflow.rowsPerBucket", bucket)
    try:
        got = feed_jobs.topic_file_crosscheck(spark, base).collect()
    finally:
        spark.conf.unset("keyedflow.rowsPerBucket")
    assert len(got) == len(want)
    assert {(r.topic_name, r.part_no, r.msg_offset):
            (r.file_seq, r.file_ts, _same(r.file_temp), _same(r.diff)) for r in got} == want


def _replay(rows, width=200_000):
    """Window updates and late rows, one micro-batch after the other."""
    batches = defaultdict(list)
    for r in rows:
        batches[r.us // width * width].append(r)
    counts, pending, top, out = Counter(), set(), None, []
    for slot in sorted(batches):
        wm, gained = None if top is None else top - 2, set()
        for r in batches[slot]:
            start = r.ts // 5 * 5
            if wm is not None and wm >= start + 7:
                out.append((slot, "late", r.id, start, None, r.seq))
            else:
                counts[r.id, start] += 1
                gained.add((r.id, start))
        pending |= gained
        fired = {w for w in pending if wm is not None and w[1] + 5 <= wm}
        out += [(slot, "window", *w, counts[w], None) for w in fired]
        pending -= fired
        top = max([r.ts for r in batches[slot]] + ([] if top is None else [top]))
    return Counter(out + [(None, "window", *w, n, None) for w in pending for n in [counts[w]]])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_micro_batch_windows_equal_a_replay(spark, dataset):
    base = data_dir(dataset)
    rows = readings(spark, base).where("ts is not null").selectExpr("seq", "id", "ts", "unix_micros(pt) as us")
    got = running_jobs.late_windows_stream(spark, base).selectExpr(
        "unix_micros(batch_start)", "kind", "id", "unix_seconds(window_start)", "cnt", "seq")
    assert Counter(map(tuple, got.collect())) == _replay(rows.collect())
