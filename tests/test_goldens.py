"""Small hand-checked cases, run through the jobs on tiny tables the tests build."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.operators import patterns as P
from tidewater.plans import clicks, sensor_windows, sensors, words
from tidewater.sources.tables import SCHEMAS

T0 = datetime.datetime(2026, 3, 2, 0, 0, 0)


def tables(spark, **named_rows):
    d = tempfile.mkdtemp(prefix="tidewater-golden-")
    for name, data in named_rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1) \
            .write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def readings(rows):
    """(ts, vc) pairs of one sensor, arriving one second apart in seq order."""
    return [(i, "s1", ts, vc, T0 + datetime.timedelta(seconds=i)) for i, (ts, vc) in enumerate(rows)]


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


# --- word splitting ------------------------------------------------------------------

def test_word_split_rule(spark):
    d = tables(spark, word_lines=[(1, T0, " a  b  "), (2, T0, ""), (3, T0, "  "), (4, T0, "x\ty Z")])
    got = words.word_tokens(spark, d).orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.word) for r in got] == [
        (1, ""), (1, "a"), (1, ""), (1, "b"), (2, ""), (4, "x\ty"), (4, "Z")]


# --- running values ------------------------------------------------------------------

def test_running_max_by_ties_go_to_later_row(spark):
    d = tables(spark, sensor_readings=readings([(1, 5), (2, 5), (3, 1)]))
    assert by_seq(sensors.running_max_by(spark, d), "best_ts") == [(1,), (2,), (2,)]


def test_running_reduce_keeps_first_ts(spark):
    d = tables(spark, sensor_readings=readings([(1, 5), (2, 5), (3, 1)]))
    assert by_seq(sensors.running_reduce(spark, d), "first_ts", "vc_sum") == [(1, 5), (1, 10), (1, 11)]


def test_running_unique_visitors(spark):
    rows = [(i, u, 1, 1, "pv", 100 + i) for i, u in enumerate([1, 2, 1, 3])]
    d = tables(spark, user_behavior=rows)
    got = clicks.running_unique_visitors(spark, d).orderBy("log_offset").collect()
    assert [r.unique_visitors for r in got] == [1, 2, 2, 3]


def test_jump_alert(spark):
    d = tables(spark, sensor_readings=readings([(1, 50), (2, 60), (3, 71), (4, 60)]))
    assert by_seq(sensors.sensor_jump_alert(spark, d), "seq") == [(2,), (3,)]


def test_count_windows(spark):
    d = tables(spark, sensor_readings=readings([(t, t) for t in range(1, 8)]))
    assert [r.vc_sum for r in sensors.count_window_tumbling(spark, d).collect()] == [15]
    assert by_seq(sensors.count_window_sliding(spark, d), "vc_sum") == [(3,), (10,), (20,)]


def test_running_top_k(spark):
    d = tables(spark, sensor_readings=readings([(1, 5), (2, 9), (3, 5), (4, 7)]))
    assert [r.top_vc for r in sensors.running_top_k(spark, d).orderBy("seq").collect()] == [
        [5], [9, 5], [9, 5, 5], [9, 7, 5]]


# --- windows and lateness ------------------------------------------------------------

def test_dynamic_gap_session(spark):
    rows = [(i, "s1", 0, gap, T0 + datetime.timedelta(seconds=t))
            for i, (t, gap) in enumerate([(0, 10), (2, 1), (8, 1), (30, 2)])]
    d = tables(spark, sensor_readings=rows)
    got = sensor_windows.dynamic_gap_session(spark, d).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r["count"]) for r in got] == [
        (T0, T0 + datetime.timedelta(seconds=10), 3),
        (T0 + datetime.timedelta(seconds=30), T0 + datetime.timedelta(seconds=32), 1)]


def test_window_reduce(spark):
    rows = [(i, "s1", 7, vc, T0 + datetime.timedelta(seconds=i)) for i, vc in enumerate([10, 3, 2])]
    d = tables(spark, sensor_readings=rows)
    assert [r.result for r in sensor_windows.window_reduce(spark, d).collect()] == [5]


def test_event_sliding(spark):
    d = tables(spark, sensor_readings=readings([(1, 1), (2, 1), (4, 1), (6, 1)]))
    got = sensor_windows.event_sliding(spark, d).orderBy("window_start").collect()
    assert [(int(r.window_start.replace(tzinfo=datetime.timezone.utc).timestamp()), r["count"])
            for r in got] == [(-3, 2), (0, 3), (3, 2), (6, 1)]


def test_event_session(spark):
    d = tables(spark, sensor_readings=readings([(0, 1), (5, 1), (11, 1)]))
    got = sensor_windows.event_session(spark, d).orderBy("session_start").collect()
    assert [r["count"] for r in got] == [2, 1]


def test_allowed_lateness_and_late_rows(spark):
    d = tables(spark, sensor_readings=readings([(1, 1), (7, 1), (2, 1), (9, 1), (3, 1)]))
    got = sensor_windows.allowed_lateness(spark, d).where("window_start = '1970-01-01 00:00:00'") \
        .orderBy("emission_no").collect()
    assert [(r.emission_no, r["count"]) for r in got] == [(0, 1), (1, 2)]
    assert [r.ts for r in sensor_windows.late_rows(spark, d).collect()] == [3]


def test_sustained_rise(spark):
    rows = [(i, "s1", t, vc, T0 + datetime.timedelta(seconds=t))
            for i, (t, vc) in enumerate([(0, 1), (4, 2), (12, 3), (15, 3)])]
    d = tables(spark, sensor_readings=rows)
    got = sensors.sustained_rise_alert(spark, d).collect()
    assert [(r.armed_at, r.fire_at) for r in got] == [(T0, T0 + datetime.timedelta(seconds=10))]


# --- patterns (unkeyed: one constant key) --------------------------------------------

# Two gauges, A and B, read in turn; made up for these tests.
MIXED = [("A", 10, 12), ("B", 11, 35), ("A", 13, 22), ("A", 14, 61), ("B", 18, 44), ("B", 19, 15),
         ("A", 21, 70)]
NEAR_LIMIT = [("A", 1, 5), ("A", 2, 30), ("B", 3, 30), ("A", 5, 8), ("B", 6, 30), ("B", 7, 90)]


@pytest.fixture
def seq_rows(spark):
    def make(data):
        rows = [(i + 1, "all", name, ts, vc) for i, (name, ts, vc) in enumerate(data)]
        return P.prepare(spark.createDataFrame(rows, "seq long, sensor_id string, id string, ts long, vc int"))
    return make


def is_a():
    return F.col("id") == "A"


def is_b():
    return F.col("id") == "B"


def seqs(df, col="member_seqs"):
    return sorted(tuple(r[col]) for r in df.collect())


def test_times_and_ranges(seq_rows):
    df = seq_rows(MIXED)
    assert seqs(P.runs_of_a(df, is_a(), 2, 2)) == [(1, 3), (3, 4), (4, 7)]
    got = seqs(P.runs_of_a(df, is_a(), 1, 3))
    assert len(got) == 9 and (1, 3, 4) in got and (3, 4, 7) in got


def test_times_or_more_and_until(seq_rows):
    df = seq_rows(MIXED)
    assert len(seqs(P.runs_within(df, is_a(), 2, 100))) == 6
    assert len(seqs(P.runs_within(df, is_a(), 1, 100))) == 10
    seg = P.segment_by(df, F.col("vc") > 40)
    assert seqs(P.runs_within(seg, is_a(), 1, 100, segment="_segment")) == [(1,), (1, 3), (3,)]


def test_next_greedy_optional(seq_rows):
    got = P.runs_followed_by(seq_rows(MIXED), is_a(), is_b(), 1, 3)
    assert sorted((tuple(r.loop_seqs), r.next_seq) for r in got.collect()) == sorted(
        [((1,), 2), ((4,), 5), ((3, 4), 5), ((1, 3, 4), 5)])
    greedy = P.runs_followed_by(seq_rows(NEAR_LIMIT), is_a(), (F.col("vc") == 30) & ~is_a(), 1, 3)
    assert sorted((tuple(r.loop_seqs), r.next_seq) for r in greedy.collect()) == sorted(
        [((2,), 3), ((1, 2), 3), ((4,), 5), ((2, 4), 5), ((1, 2, 4), 5)])


def test_followed_by_any_consecutive_combinations(seq_rows):
    df = seq_rows(MIXED)
    three = P.followed_by_twice(df, is_a(), is_b())
    assert sorted((r.a_seq, r.b1_seq, r.b2_seq) for r in three.collect()) == [(1, 2, 5), (3, 5, 6), (4, 5, 6)]
    anyb = P.pairs_within(df, is_a(), is_b(), 100)
    assert sorted((r.a_seq, r.b_seq) for r in anyb.collect()) == [
        (1, 2), (1, 5), (1, 6), (3, 5), (3, 6), (4, 5), (4, 6)]
    assert seqs(P.adjacent_pairs(df, is_a())) == [(3, 4)]
    combos = P.pairs_within(df, is_a(), is_a(), 100)
    assert len(combos.collect()) == 6
