"""Work of one busy key or of many small ones spreads over tasks, in few shuffles
and without Python workers that hold all rows of a key."""

import pytest

from tidewater.plans import clicks, sensors
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import bursts, heartbeats, patterns, running, sessions


def test_heartbeats_are_made_in_several_tasks(spark, sf001):
    assert sensors.key_heartbeat(spark, sf001).rdd.getNumPartitions() > 1


def test_streamed_heartbeats_are_made_in_several_tasks(spark, sf001):
    assert len(heartbeats.streaming_key_heartbeat(spark, sf001).inputFiles()) > 1


def test_sessions_of_ordinary_users_take_one_shuffle(spark, tmp_path):
    """Made-up clicks of 30 users, together more than one task scans of one user."""
    table = [(i, i % 30, 1, 1, "pv", 1_772_000_000 + i * 100) for i in range(3_000)]
    spark.createDataFrame(table, SCHEMAS["user_behavior"]).write.parquet(str(tmp_path / "user_behavior.parquet"))
    found = clicks.user_sessions(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.count() == 3_000  # a user clicks every 3000 seconds


def test_first_clicks_of_a_stream_are_merged_once(spark, sf001, monkeypatch):
    calls, merged = [], sessions._merged
    monkeypatch.setattr(sessions, "_merged", lambda pieces: calls.append(1) or merged(pieces))
    assert sessions.streaming_user_sessions(spark, sf001).count() > 0 and len(calls) == 1


JOBS = {"top k": running.streaming_running_top_k, "tumbling": running.streaming_count_window_tumbling, "sliding": running.streaming_count_window_sliding,
        "followed by": patterns.streaming_pattern_followed_by, "bursts": bursts.streaming_login_failure_bursts}


@pytest.mark.parametrize("name", JOBS)
def test_streams_keep_no_key_in_a_python_worker(spark, sf001, monkeypatch, name):
    def refuse(*args, **kwargs):
        raise AssertionError("a key's rows go to one Python worker")

    from pyspark.sql import GroupedData
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    JOBS[name](spark, sf001).count()
