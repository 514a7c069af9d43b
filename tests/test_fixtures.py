"""Small hand-built inputs with boundary cases, and their expected results.

The readings are made up for these tests: times are seconds after ``T0`` (a multiple of 30)
and ``seq`` is the arrival order.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.numbers import double_text
from keyedflow.functions.parse import parse_csv
from keyedflow.functions.text import split_keep_inner
from keyedflow.operators import alerts as A
from keyedflow.operators import routing as RT
from keyedflow.operators import running as R
from keyedflow.operators import watermark as WM
from keyedflow.operators import windows as W
from keyedflow.operators.scan import Measure, running_by_key
from keyedflow.operators.topk import top_k

T0 = 1600000020
SAMPLE = [(1, "attic", 3, 21.5), (2, "boiler", 4, 40.0), (3, "boiler", 9, 44.5), (4, "pier", 11, -2.0),
          (5, "boiler", 8, 43.0), (6, "vault", 12, 12.25), (7, "boiler", 31, 44.5), (8, "attic", 33, 33.0)]
SCHEMA = "seq long, id string, ts long, temp double"


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame([(s, i, T0 + t, v) for s, i, t, v in SAMPLE], SCHEMA)


def _rows(df, order="seq"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_threshold_routes(sample):
    tagged = RT.side_output(sample, "temp", 30.0)
    assert [r.seq for r in tagged.where("tag = 'main'").orderBy("seq").collect()] == [2, 3, 5, 7, 8]
    low = tagged.where("tag = 'low'").orderBy("seq").collect()
    assert [r.seq for r in low] == [1, 4, 6] and all(r.ts is None for r in low)


def test_threshold_nan_and_equal_are_low(spark):
    df = spark.createDataFrame([(1, "a", 1, 30.0), (2, "a", 1, float("nan")), (3, "a", 1, None)], SCHEMA)
    assert [r.route for r in RT.tag_high_low(df).orderBy("seq").collect()] == ["low", "low", "low"]


def test_running_max_keep_first(sample):
    got = _rows(R.running_max_keep_first(sample).where("id = 'boiler'"))
    assert [(ts - T0, t) for _, _, ts, t in got] == [(4, 40.0), (4, 44.5), (4, 44.5), (4, 44.5)]


def test_running_max_row_earliest_wins(spark, sample):
    got = _rows(R.running_max_row(sample).where("id = 'boiler'"))
    assert [(ts - T0, t) for _, _, _, ts, t in got] == [(4, 40.0), (9, 44.5), (9, 44.5), (9, 44.5)]
    tie = spark.createDataFrame([(1, "a", 10, 5.0), (2, "a", 20, 5.0)], SCHEMA)
    assert [r.max_seq for r in R.running_max_row(tie).orderBy("seq").collect()] == [1, 1]


def test_running_reduce(sample):
    got = _rows(R.running_reduce_max(sample).where("id = 'boiler'"))
    assert [(ts - T0, t) for _, _, ts, t in got] == [(4, 40.0), (9, 44.5), (8, 44.5), (31, 44.5)]


def test_nan_is_largest_and_stays(spark):
    df = spark.createDataFrame([(1, "a", 1, 5.0), (2, "a", 2, float("nan")), (3, "a", 3, 9.0)], SCHEMA)
    got = [r.temp for r in R.running_reduce_max(df).orderBy("seq").collect()]
    assert got[0] == 5.0 and math.isnan(got[1]) and math.isnan(got[2])


def test_top2(spark, sample):
    got = {(r.id, r.rank): r.temp for r in top_k(sample, ["id"], "temp", 2).collect()}
    assert got[("boiler", 1)] == 44.5 and got[("attic", 2)] == 21.5
    assert len(got) == 6
    edge = spark.createDataFrame([(1, "a", 1, 5.0), (2, "a", 1, 5.0), (3, "b", 1, -1.0), (4, "b", 1, 0.0)],
                                 SCHEMA)
    got = sorted((r.id, r.temp, r.rank) for r in top_k(edge, ["id"], "temp", 2).collect())
    assert got == [("a", 5.0, 1), ("a", 5.0, 2), ("b", -1.0, 2), ("b", 0.0, 1)]


def test_tumbling_count_and_sum(sample):
    rt = W.event_time(sample)
    out = W.window_aggregate(rt.where("id = 'boiler'"), ["id"], "rt", "5 seconds",
                             [F.count(F.lit(1)).alias("cnt"), F.sum("temp").alias("s")])
    got = sorted((int(r.window_start.timestamp()) - T0, r.cnt, round(r.s, 6)) for r in out.collect())
    assert got == [(0, 1, 40.0), (5, 2, 87.5), (30, 1, 44.5)]


def test_gapped_hop(sample):
    out = W.gapped_hop(sample, "id", "ts", 2, 6, [F.collect_list("seq").alias("seqs")])
    got = sorted((int(r.window_start.timestamp()) - T0, r.seqs) for r in out.collect())
    assert got == [(12, [6]), (30, [7])]


def test_sessions_gap_rule(spark, sample):
    s = W.sessions(sample.where("id = 'boiler'"), "id", "ts", 5, [F.count(F.lit(1)).alias("cnt")])
    got = sorted((r._session - T0, r._last + 5 - T0, r.cnt) for r in s.collect())
    assert got == [(4, 14, 3), (31, 36, 1)]
    edge = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 5, 1.0), (3, "a", 11, 1.0)], SCHEMA)
    s = W.sessions(edge, "id", "ts", 5, [F.count(F.lit(1)).alias("cnt")])
    assert sorted((r._session, r._last + 5, r.cnt) for r in s.collect()) == [(0, 10, 2), (11, 16, 1)]


def test_offset_day_starts_at_16_utc(spark):
    df = spark.createDataFrame([("a", dt.datetime.fromtimestamp(T0, dt.timezone.utc))], "id string, pt timestamp")
    out = W.window_aggregate(df, ["id"], "pt", "1 day", [F.count(F.lit(1)).alias("cnt")], offset="-8 hours")
    start = out.first().window_start.replace(tzinfo=dt.timezone.utc)
    assert start == dt.datetime(2020, 9, 12, 16, 0, tzinfo=dt.timezone.utc)


def test_count_windows(spark):
    ones = spark.createDataFrame([(i, "a", i, 1.0) for i in range(1, 26)], SCHEMA)
    assert [r.cnt for r in W.count_tumble(ones, n=10).collect()] == [10, 10]
    thirteen = ones.where("seq <= 13")
    got = [r.cnt for r in W.count_slide(thirteen, n=10, step=2).orderBy("seq").collect()]
    assert got == [2, 4, 6, 8, 10, 10]


def test_running_sum_range_ties(spark):
    vals = [1, 2, 2, 3, 4, 5]
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(vals)], "seq long, id string, t long")
    out = running_by_key(df, ["id"], ["t"], "t", [Measure("s", "sum", F.col("t"))], frame="range")
    assert [r.s for r in out.orderBy("seq").collect()] == [1, 5, 5, 8, 12, 17]


def test_tumbling_lateness(spark):
    times = [100, 104, 107, 103, 109, 102, 106]
    df = spark.createDataFrame([(i + 1, "a", t, 1.0) for i, t in enumerate(times)], SCHEMA)
    counts = {r.window_start.replace(tzinfo=dt.timezone.utc).timestamp(): (r.cnt, r.emits)
              for r in WM.tumbling_late_counts(df).collect()}
    assert counts == {100: (3, 2), 105: (3, 1)}
    assert [r.ts for r in WM.tumbling_dropped(df).collect()] == [102]


def test_sliding_lateness(spark):
    times = [100, 109, 102, 114, 103]
    df = spark.createDataFrame([(i + 1, "a", t, 1.0) for i, t in enumerate(times)], SCHEMA)
    dropped = [r.ts for r in WM.sliding_dropped(df, size=10, slide=5).collect()]
    assert dropped == [103]
    wins = {int(r.window_start.timestamp()): r.cnt for r in WM.sliding_late_counts(df, size=10, slide=5).collect()}
    assert wins[95] == 1 and wins[100] == 3


def test_jump_alerts(spark, sample):
    got = [(r.id, r.prev_temp, r.temp) for r in R.jump_alerts(sample).collect()]
    assert got == [("attic", 21.5, 33.0)]
    edge = spark.createDataFrame([(1, "a", 1, 20.0), (2, "a", 2, 30.0), (3, "a", 3, 40.5)], SCHEMA)
    assert [(r.prev_temp, r.temp) for r in R.jump_alerts(edge).collect()] == [(30.0, 40.5)]


def test_no_drop_timer_rules(spark):
    rows = [(1, "a", 0, 20.0), (2, "a", 4, 20.0), (3, "a", 6, 19.0), (4, "a", 12, 25.0), (5, "a", 30, 10.0)]
    df = spark.createDataFrame(
        [(s, k, dt.datetime.fromtimestamp(t, dt.timezone.utc), v) for s, k, t, v in rows],
        "seq long, id string, pt timestamp, temp double")
    got = sorted(int(r.alert_time.replace(tzinfo=dt.timezone.utc).timestamp())
                 for r in A.no_drop_alerts(df).collect())
    assert got == [16, 40]


def test_number_text_has_no_exponent(spark):
    values = [10_000_000.0, -12345678.9, 1e20, 0.00012, -1.25e-5, 36.0, 0.0, 31.27, 1e-3, float("nan")]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(double_text("v")).collect()
    assert [r[0] for r in rows] == ["10000000.0", "-12345678.9", "100000000000000000000.0", "0.00012",
                                    "-0.0000125", "36.0", "0.0", "31.27", "0.001", "NaN"]


def test_csv_parse_cases(spark):
    # Made-up payloads covering an extra field, a bad number and a missing field.
    df = spark.createDataFrame([("a,1,1.5,z",), ("a,x,1.5",), ("a,1",), (" a ,2, 3e1 ",), (None,), ("a,12\n,1.5",)], "payload string")
    got = [(r.r.id, r.r.ts, r.r.temp, r.r.reason is None) for r in parse_csv(df).collect()]
    assert got[0] == ("a", 1, 1.5, True)
    assert not got[1][3] and not got[2][3] and not got[4][3]
    assert not got[5][3]  # a line break is not a digit
    assert got[3] == (" a ", 2, 30.0, True)


def test_split_cases(spark):
    df = spark.createDataFrame([("a,,b,",), (",a",), ("",), (",,",)], "s string")
    got = [r.p for r in df.select(split_keep_inner("s", ",").alias("p")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], []]
