"""Streams that carry their state in tables equal the batch jobs for any split."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import feed_in, land, rows, stream_of
from tidewater.plans import clicks, sensor_patterns, sensor_windows, sensors, words
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import carry, heartbeats, sequences, sessions, silence, totals, windows
from tidewater.streaming.jobs import run_available


def run_in_parts(spark, tables_dir, tmp_path, table, parts, start):
    """Stream a table in ``parts`` micro-batches with a restart after the second."""
    chunks = land(spark, tables_dir, table, parts, str(tmp_path))
    landing, root = str(tmp_path / "in"), str(tmp_path / "state")
    for upto in (2, parts):
        feed_in(chunks, landing, upto)
        run_available(start(stream_of(spark, landing, table), root, str(tmp_path / "checkpoint")))
    return root


WINDOWS = {
    "tumbling words": ("word_lines", windows.timed_words, windows.tumbling_words, words.arrival_tumbling_words),
    "sliding words": ("word_lines", windows.timed_words, windows.sliding_words, words.arrival_sliding_words),
    "session words": ("word_lines", windows.timed_words, windows.session_words, words.arrival_session_words),
    "sliding readings": ("sensor_readings", windows.timed_readings, windows.sliding_readings, sensor_windows.event_sliding),
    "session readings": ("sensor_readings", windows.timed_readings, windows.session_readings, sensor_windows.event_session),
}


@pytest.mark.parametrize("name", WINDOWS)
def test_windows_equal_batch(spark, sf001, tmp_path, name):
    table, timed, step, batch = WINDOWS[name]
    root = run_in_parts(spark, sf001, tmp_path, table, 5, lambda stream, root, checkpoint: windows.carried_query(timed(stream), root, checkpoint, "t", step()))
    key, kind = "word" if table == "word_lines" else "sensor_id", name.split()[0].replace("tumbling", "window").replace("sliding", "window")
    got, want = windows.all_windows(spark, root, key, kind), batch(spark, sf001)
    assert rows(got) == rows(want.select(got.columns)) and want.count() >= 20
    closed = carry.written(spark, root, "closed", f"{key} string, {windows.SPAN}")
    assert closed.count() == closed.select(key, "begin").distinct().count() > 0


def test_streaming_jobs_have_the_columns_of_batch_jobs(spark, sf001):
    for stream, batch in ((windows.streaming_arrival_sliding_words, words.arrival_sliding_words), (windows.streaming_event_session, sensor_windows.event_session)):
        got, want = stream(spark, sf001), batch(spark, sf001)
        assert got.columns == want.columns and rows(got) == rows(want)


def not_high(spark, tables_dir):
    """The batch pattern with any reading that is not high behind the loop."""
    from tidewater.operators import patterns
    ready = patterns.prepare(sensor_patterns.watermarked_readings(spark, tables_dir))
    return patterns.runs_followed_by(ready, sensor_patterns.high(), ~sensor_patterns.high(), 1, 3)


PATTERNS = {
    "times": (sequences.times, sensor_patterns.pattern_times),
    "times or more": (sequences.times_or_more, sensor_patterns.pattern_times_or_more),
    "next": (sequences.followed_directly, not_high),
    "followed by": (lambda: sequences.followed_within(600), lambda spark, tables_dir: sensor_patterns.pattern_followed_by(spark, tables_dir).where("b2_ts - a_ts <= 600")),
}


@pytest.mark.parametrize("name", PATTERNS)
def test_patterns_equal_batch(spark, sf001, sf01, tmp_path, name):
    kind, batch = PATTERNS[name]
    tables = sf01 if name == "followed by" else sf001  # the smallest tables have no such match
    root = run_in_parts(spark, tables, tmp_path, "sensor_readings", 5, lambda stream, root, checkpoint: sequences.pattern_query(stream, kind(), root, checkpoint))
    got, want = sequences.all_matches(spark, kind(), root), batch(spark, tables)
    assert rows(got) == rows(want.select(got.columns)) and want.count() > 5
    tail = carry.at_end(spark, root).before("tail", sequences.ROWS)
    if name == "times or more":
        newest = carry.at_end(spark, root).newest
        assert tail.where(F.col("ts") <= newest - 3 - 10).isEmpty()


RUNNING = {name: (getattr(totals, name), getattr(words if name == "running_word_count" else sensors, name))
           for name in ("running_sum", "running_avg", "running_reduce", "running_max_by", "running_word_count")}


@pytest.mark.parametrize("name", RUNNING)
def test_running_totals_equal_batch(spark, sf001, tmp_path, name):
    kind, batch = RUNNING[name]
    table, rows_of = ("word_lines", totals.word_occurrences) if name == "running_word_count" else ("sensor_readings", totals.readings_with_level)
    root = run_in_parts(spark, sf001, tmp_path, table, 3, lambda stream, root, checkpoint: totals.totals_query(rows_of(stream), kind(), root, checkpoint))
    got = carry.written(spark, root, "values", kind().columns)
    assert rows(got) == rows(batch(spark, sf001).select(got.columns)) and got.count() > 400


def test_user_sessions_equal_batch(spark, sf001, tmp_path):
    root = run_in_parts(spark, sf001, tmp_path, "user_behavior", 6, sessions.sessions_query)
    assert rows(sessions.all_sessions(spark, root)) == rows(clicks.user_sessions(spark, sf001))


def test_late_clicks_reopen_join_and_extend_sessions(spark, tmp_path):
    """Made-up clicks in random order of arrival, some dated a year ahead."""
    draw, table = random.Random(4), []
    for i in range(600):
        at = 1_772_000_000 + i * 900 - draw.choice([0, 0, 0, 5_000, 90_000]) + draw.choice([0] * 30 + [31_536_000])
        table.append((i, draw.randrange(4), 1, 1, draw.choice(["pv", "buy", None]), at))
    spark.createDataFrame(table, SCHEMAS["user_behavior"]).coalesce(1).write.parquet(str(tmp_path / "user_behavior.parquet"))
    root = run_in_parts(spark, str(tmp_path), tmp_path, "user_behavior", 8, sessions.sessions_query)
    assert rows(sessions.all_sessions(spark, root)) == rows(clicks.user_sessions(spark, str(tmp_path)))
    last = carry.at_end(spark, root)
    assert last.before("open", sessions.SESSION).where("session_start < 1780000000").count() < 30
    assert not sessions._written(last).where("not valid").isEmpty()


def test_heartbeats_equal_batch(spark, sf001, tmp_path):
    root = run_in_parts(spark, sf001, tmp_path, "sensor_readings", 4,
                        lambda stream, root, checkpoint: heartbeats.heartbeat_query(stream, root, checkpoint, step_ms=10_000, piece=50))
    got = carry.written(spark, root, "ticks", heartbeats.TICKS)
    assert rows(got) == rows(sensors.key_heartbeat(spark, sf001, step_ms=10_000)) and got.count() > 1000


def test_silences_equal_sql_and_are_told_before_the_return(spark, tmp_path):
    """Made-up arrivals: one sensor never rests, one pauses for exactly the limit,
    one comes back after a long silence, and one does not."""
    begin = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    times = {"steady": range(0, 12_000, 100), "pauses": range(0, 12_000, 600), "returns": [*range(0, 2_000, 90), 9_001, 9_002], "gone": [5, 5, 700]}
    arrivals = sorted((second, sensor) for sensor, seconds in times.items() for second in seconds)
    table = [(i, sensor, second, None, begin + datetime.timedelta(seconds=second)) for i, (second, sensor) in enumerate(arrivals)]
    spark.createDataFrame(table, SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    root = run_in_parts(spark, str(tmp_path), tmp_path, "sensor_readings", 6, silence.silence_query)
    got = {(r.sensor_id, r.last, r.back) for r in carry.written(spark, root, "alerts", silence.ALERTS).collect()}
    at = lambda second: int(begin.timestamp() + second) * 1_000_000
    assert got == {("returns", at(1_980), None), ("returns", at(1_980), at(9_001)), ("returns", at(9_002), None), ("gone", at(5), at(700)), ("gone", at(700), None)}
    assert silence.silences(spark, root).count() == 4
