"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest

from keyedflow.plans import feed_jobs, reading_jobs, running_jobs, windows_jobs
from tests.conftest import data_dir

BASE = data_dir("sf0.01")
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "TransformWithState")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_is_limited_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan(running_jobs.top2_temps(spark, BASE))


def test_filters_and_columns_reach_the_scan(spark):
    p = plan(windows_jobs.daily_sensor_summary(spark, BASE))
    assert "PushedFilters: [IsNotNull(ts)]" in p
    assert "ReadSchema: struct<id:string,ts:bigint,temp:double>" in p


@pytest.mark.parametrize("job", [running_jobs.running_max_row, running_jobs.avg_temp_retract_changelog,
                                 running_jobs.watermark_trace, windows_jobs.event_session_counts,
                                 windows_jobs.event_slide_counts,
                                 feed_jobs.feed_route_high_low, reading_jobs.udaf_mean,
                                 reading_jobs.scalar_udf_length])
def test_native_jobs_have_no_python_stage(spark, job):
    p = plan(job(spark, BASE))
    assert not any(node in p for node in PYTHON_NODES)


def test_keyless_order_is_split_across_tasks(spark):
    p = plan(running_jobs.watermark_trace(spark, BASE))
    assert "hashpartitioning(_bkt" in p


def test_hot_key_is_split_across_tasks(spark):
    spark.conf.set("keyedflow.rowsPerBucket", "1000")
    try:
        p = plan(running_jobs.running_max_row(spark, BASE))
    finally:
        spark.conf.unset("keyedflow.rowsPerBucket")
    assert "hashpartitioning(id" in p and "_bkt" in p and "BroadcastExchange" in p
