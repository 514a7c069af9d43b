"""Property tests: the bucketed prefix scans (batch) equal the row-by-row folds (the
streaming state logic), on random inputs and random bucket sizes that force hot
keys to be split."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F
from keyedflow.operators import windows as W
from keyedflow.streaming import folds
from tests.compare import diff

SCHEMA = "seq long, id string, ts long, temp double"
temps = st.one_of(st.sampled_from([0.0, -1.5, 2.25, 30.0, float("nan")]),
                  st.integers(-40, 50).map(lambda v: v / 4))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 40), temps),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, data):
    # Made-up readings; seq is the list position, so arrival order is known.
    return spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(data)], SCHEMA)


def _same(a, b):
    assert diff(a.toArrow(), b.select(*a.columns).toArrow()) == []


@SETTINGS
@given(data=rows, bucket=st.integers(1, 12), gap=st.integers(0, 6))
def test_sessions_match_sorted_gaps(spark, data, bucket, gap):
    df = _frame(spark, data)
    got = sorted((r.id, r._session, r._last, r.cnt) for r in
                 W.sessions(df, "id", "ts", gap, [F.count("seq").alias("cnt")],
                            rows_per_bucket=bucket).collect())
    want = []
    by_key = {}
    for k, t, _ in data:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, last, cnt = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                want.append((k, start, last, cnt))
                start, cnt = t, 0
            last = t
            cnt += 1
        want.append((k, start, last, cnt))
    assert got == sorted(want)


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["a", "hot"]), st.integers(0, 6), temps), min_size=1, max_size=60),
       bucket=st.integers(1, 12))
def test_no_drop_alerts_equal_replay_model(spark, data, bucket):
    import datetime as dt

    from keyedflow.operators.alerts import no_drop_alerts
    from tests.models import no_drop_alerts as model
    # Made-up arrivals: the clock rises by 0-6 s per row, never decreasing with seq.
    rows, clock = [], 0
    for i, (k, step, v) in enumerate(data):
        clock += step
        rows.append({"seq": i, "id": k, "temp": v, "pt_us": clock * 1_000_000})
    df = spark.createDataFrame(
        [(r["seq"], r["id"], dt.datetime.fromtimestamp(r["pt_us"] / 1e6, dt.timezone.utc), r["temp"]) for r in rows],
        "seq long, id string, pt timestamp, temp double")
    got = sorted((r.id, int(r.alert_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
                 for r in no_drop_alerts(df, rows_per_bucket=bucket).collect())
    assert got == sorted(model(rows))
