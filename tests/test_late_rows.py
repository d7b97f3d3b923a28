"""Streams take rows that come late, up to and including the allowed delay.

Each list below is one micro-batch; the rows are made up for the tests.
"""

import os

import pytest

from tidewater.streaming import bursts, jobs, patterns, timers

READING = "seq long, sensor_id string, ts long, vc int, arrival_ts timestamp"


@pytest.fixture
def run(spark, tmp_path):
    """Feed batches one after the other to a query that restarts in between."""
    def feed(start, batches, schema):
        folder = str(tmp_path / "in")
        for i, batch in enumerate(batches):
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
            stream = spark.readStream.schema(schema).parquet(folder)
            jobs.run_available(start(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
        return os.path.join(tmp_path, "out")
    return feed


def readings(*batches):
    seq = iter(range(1, 100))
    return [[(next(seq), "s", ts, vc, None) for ts, vc in batch] for batch in batches]


def test_deadline_of_a_late_reading(spark, run):
    out = run(timers.deadline_query, readings([(1000, 1)], [(1100, 1)], [(1050, 1), (1000, 2)], [(1200, 1)]), READING)
    fired = spark.read.parquet(out).selectExpr("unix_seconds(fire_at) as t").collect()
    assert sorted(r.t for r in fired) == [1005, 1055, 1105]


def test_login_pair_with_an_attempt_at_the_delay(spark, run):
    batches = [[(1, 100, "fail"), (1, 106, "fail")], [(1, 107, "fail")], [(1, 101, "fail")], [(1, 130, "success")], [(1, 150, "success")]]
    out = run(bursts.failure_burst_query, batches, "user_id long, event_time long, event_type string")
    assert sorted((r.first_time, r.second_time) for r in spark.read.parquet(out).collect()) == [(100, 101), (106, 107)]


def test_first_low_reading_that_comes_at_the_delay(spark, run):
    out = run(patterns.followed_by_query, readings([(100, 120)], [(108, 10)], [(106, 20)], [(150, 70)], [(190, 70)]), READING)
    assert [(r.a_ts, r.b1_seq, r.b2_seq) for r in spark.read.parquet(out).collect()] == [(100, 3, 2)]


def test_pairs_with_a_reading_at_the_delay(spark, run):
    def start(stream, out, checkpoint):
        return patterns.pairs_within_query(stream, stream, stream.vc > 100, stream.vc < 50, out, checkpoint)
    out = run(start, readings([(4, 120)], [(8, 10)], [(6, 20)], [(50, 70)]), READING)
    assert sorted((r.a_ts, r.b_ts) for r in spark.read.parquet(out).collect()) == [(4, 6), (4, 8)]


def test_one_corrected_count_per_late_row(spark, run, tmp_path):
    def start(stream, out, checkpoint):
        return jobs.window_counts_with_late_query(stream, out, str(tmp_path / "late"), str(tmp_path / "state"), checkpoint)
    out = run(start, readings([(1, 1)], [(7, 1), (2, 1), (3, 1), (4, 1)], [(0, 1)]), READING)
    corrections = spark.read.parquet(out + "-corrections").orderBy("seq").collect()
    assert [(r.seq, r["count"]) for r in corrections] == [(3, 2), (4, 3), (5, 4), (6, 5)]
