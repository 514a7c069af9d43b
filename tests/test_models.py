"""Jobs without a SQL statement, checked against row-by-row Python models."""

import math
import os
from collections import defaultdict

import pytest

from keyedflow.plans import feed_jobs, reading_jobs, running_jobs
from tests import models as M
from tests.compare import rows as sorted_rows, same
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


def _assert_rows(got: list[tuple], want: list[tuple]):
    got, want = sorted_rows_from(got), sorted_rows_from(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(same(x, y) for x, y in zip(a, b)), (a, b)


def sorted_rows_from(tuples: list[tuple]) -> list[tuple]:
    import pyarrow as pa
    if not tuples:
        return []
    cols = list(zip(*tuples))
    return sorted_rows(pa.table({f"c{i}": pa.array(list(c)) for i, c in enumerate(cols)}))


def _tuples(df) -> list[tuple]:
    t = df.toArrow()
    return list(zip(*[t.column(i).to_pylist() for i in range(t.num_columns)]))


@pytest.mark.parametrize("dataset", DATASETS)
def test_mean_changelog(spark, dataset):
    base = data_dir(dataset)
    want = M.mean_changelog(M.load(base, "readings", ["seq", "id", "temp"]))
    _assert_rows(_tuples(running_jobs.avg_temp_retract_changelog(spark, base)), want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_top2_changelog(spark, dataset):
    base = data_dir(dataset)
    want = M.top2_changelog(M.load(base, "readings", ["seq", "id", "temp"]))
    _assert_rows(_tuples(running_jobs.top2_retract_changelog(spark, base)), want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_no_drop_alerts(spark, dataset):
    base = data_dir(dataset)
    rows = M.load(base, "readings", ["seq", "id", "temp", "pt"])
    for r in rows:
        r["pt_us"] = int(r["pt"].timestamp()) * 1_000_000 + r["pt"].microsecond
    want = [(k, ("ts", us)) for k, us in M.no_drop_alerts(rows)]
    got = [(k, t) for k, t in sorted_rows(running_jobs.no_drop_alerts(spark, base).toArrow())]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_event_deadlines(spark, dataset):
    base = data_dir(dataset)
    want = {(k, s, ("ts", d * 1_000_000), o) for k, s, d, o in
            M.event_deadlines(M.load(base, "readings", ["seq", "id", "ts"]))}
    got = set(sorted_rows(running_jobs.event_deadline_timer(spark, base).toArrow()))
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_latest_temp_hash_and_upsert(spark, dataset):
    base = data_dir(dataset)
    latest = M.latest_text(M.load(base, "readings", ["seq", "id", "temp"]))
    got = {f: v for h, f, v in _tuples(reading_jobs.latest_temp_hash(spark, base))}
    assert got == latest
    store = {r["id"]: r["temp"] for r in M.load(base, "latest_temps", ["id", "temp"])}
    store.update(latest)
    assert dict(_tuples(reading_jobs.latest_temp_upsert(spark, base))) == store


@pytest.mark.parametrize("dataset", DATASETS)
def test_id_token_lengths(spark, dataset):
    base = data_dir(dataset)
    want = [(r["seq"], i, r["id"], p, len(p))
            for r in M.load(base, "readings", ["seq", "id"]) for i, p in enumerate(M.java_split(r["id"], "_"))]
    _assert_rows(_tuples(reading_jobs.id_token_lengths(spark, base)), want)


def _distinct_messages(base: str, topic: str | None = None) -> list[dict]:
    seen = {}
    for m in M.load(base, "feed_messages", ["topic_name", "part_no", "msg_offset", "payload"]):
        if topic is None or m["topic_name"] == topic:
            seen[(m["topic_name"], m["part_no"], m["msg_offset"])] = m
    return list(seen.values())


@pytest.mark.parametrize("dataset", DATASETS)
def test_json_topic_sensor_filter(spark, dataset):
    base = data_dir(dataset)
    want = []
    for m in _distinct_messages(base, feed_jobs.JSON_TOPIC):
        p = M.parse_json(m["payload"], require_all=False)
        if p is not None and p[0] == feed_jobs.HOT_SENSOR:
            want.append((m["part_no"], m["msg_offset"], p[0], p[2]))
    _assert_rows(_tuples(feed_jobs.json_topic_sensor_filter(spark, base)), want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_parse_feed_readings(spark, dataset):
    base = data_dir(dataset)
    want = []
    for m in _distinct_messages(base):
        if m["topic_name"] == feed_jobs.CSV_TOPIC:
            p = M.parse_csv(m["payload"])
        else:
            p = M.parse_json(m["payload"], require_all=True)
        valid = p is not None
        want.append((m["topic_name"], m["part_no"], m["msg_offset"], valid) + (p if valid else (None, None, None)))
    got = [r[:7] for r in _tuples(feed_jobs.parse_feed_readings(spark, base))]
    _assert_rows(got, want)
    reasons = _tuples(feed_jobs.parse_feed_readings(spark, base).select("valid", "reason"))
    assert all((v and r is None) or (not v and r) for v, r in reasons)


def _space_tokens(base: str) -> list[tuple]:
    lines = {}
    for r in M.load(base, "word_lines", ["line_id", "source_name", "arrival_time", "line"]):
        if r["source_name"] != "tags.csv" and r["line"] is not None:
            lines[r["line_id"]] = r
    return [(r["line_id"], r["arrival_time"], w) for r in lines.values() for w in M.java_split(r["line"], " ")]


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_sensors_hourly(spark, dataset):
    base = data_dir(dataset)
    per_hour = defaultdict(set)
    for r in M.load(base, "readings", ["id", "ts"]):
        if r["ts"] is not None:
            per_hour[r["ts"] // 3600 * 3600].add(r["id"])
    got = {int(ws.timestamp()): v for ws, v in _tuples(reading_jobs.approx_distinct_sensors_hourly(spark, base))}
    assert set(got) == set(per_hour)
    for h, ids in per_hour.items():
        assert abs(got[h] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_temp_quantiles(spark, dataset):
    base = data_dir(dataset)
    groups = defaultdict(list)
    for r in M.load(base, "readings", ["id", "ts", "temp"]):
        if r["ts"] is not None and r["temp"] is not None and not M.is_nan(r["temp"]):
            groups[(r["id"], r["ts"] // 86400 * 86400)].append(r["temp"])
    got = {(i, int(ws.timestamp())): (n, p50, p95)
           for i, ws, n, p50, p95 in _tuples(reading_jobs.approx_temp_quantiles_daily(spark, base))}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n, p50, p95 = got[g]
        assert n == len(vals) and p50 <= p95
        tol = max(1, 0.01 * n)
        for v, q in ((p50, 0.5), (p95, 0.95)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= tol + 1
