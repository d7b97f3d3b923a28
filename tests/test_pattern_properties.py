"""Pattern operators and gap sessions against brute-force models on random
sequences, with the scan bucket count varied so bucket edges fall anywhere."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import patterns as P
from tidewater.operators.sessions import gap_sessions

ROWS = st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 40),
                          st.sampled_from([10, 40, 60, 95, 105, 120, 160])),
                min_size=1, max_size=40)


def ordered(rows):
    by_key = {}
    for seq, (k, ts, vc) in enumerate(rows):
        by_key.setdefault(k, []).append((ts, seq, vc))
    return {k: sorted(v) for k, v in by_key.items()}


def model_runs(rows, is_a, lo, hi, within=None):
    out = set()
    for k, seqn in ordered(rows).items():
        a = [r for r in seqn if is_a(r[2])]
        for i in range(len(a)):
            for j in range(i, len(a)):
                n = j - i + 1
                if lo <= n <= (hi or n) and (within is None or a[j][0] - a[i][0] <= within):
                    out.add((k, tuple(r[1] for r in a[i:j + 1])))
    return out


def model_next(rows, is_a, is_next, lo, hi):
    out = set()
    for k, seqn in ordered(rows).items():
        pos = {r[1]: i for i, r in enumerate(seqn)}
        a = [r for r in seqn if is_a(r[2])]
        for i in range(len(a)):
            for j in range(i + lo - 1, min(i + hi, len(a))):
                p = pos[a[j][1]] + 1
                if p < len(seqn) and is_next(seqn[p][2]):
                    out.add((k, tuple(r[1] for r in a[i:j + 1]), seqn[p][1]))
    return out


def model_followed(rows, is_a, is_b):
    out = set()
    for k, seqn in ordered(rows).items():
        for i, r in enumerate(seqn):
            if not is_a(r[2]):
                continue
            bs = [x for x in seqn[i + 1:] if is_b(x[2])]
            if len(bs) >= 2:
                out.add((k, r[1], bs[0][1], bs[1][1]))
    return out


def model_sessions(rows, gap):
    out = set()
    for k, seqn in ordered(rows).items():
        times = sorted(r[0] for r in seqn)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                out.add((k, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        out.add((k, start, last + gap, n))
    return out


def frame(spark, rows):
    data = [(seq, k, ts, vc) for seq, (k, ts, vc) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, sensor_id string, ts long, vc int")


def high(v):
    return v > 100


def low(v):
    return v < 50


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, buckets=st.integers(1, 6))
def test_patterns_match_models(spark, rows, buckets):
    spark.conf.set("tidewater.scan.buckets", str(buckets))
    try:
        df = P.prepare(frame(spark, rows))
        hi_c, lo_c = F.col("vc") > 100, F.col("vc") < 50
        got = {(r.sensor_id, tuple(r.member_seqs)) for r in P.runs_of_a(df, hi_c, 1, 3).collect()}
        assert got == model_runs(rows, high, 1, 3)
        got = {(r.sensor_id, tuple(r.member_seqs)) for r in P.runs_within(df, hi_c, 2, 10).collect()}
        assert got == model_runs(rows, high, 2, None, within=10)
        got = {(r.sensor_id, tuple(r.loop_seqs), r.next_seq)
               for r in P.runs_followed_by(df, hi_c, lo_c, 1, 3).collect()}
        assert got == model_next(rows, high, low, 1, 3)
        got = {(r.sensor_id, r.a_seq, r.b1_seq, r.b2_seq)
               for r in P.followed_by_twice(df, hi_c, lo_c).collect()}
        assert got == model_followed(rows, high, low)
        s = gap_sessions(frame(spark, rows), ["sensor_id"], "ts", F.col("ts") + F.lit(5),
                         {"count": F.lit(1)})
        got = {(r.sensor_id, r.session_start, r.session_end, r["count"]) for r in s.collect()}
        assert got == model_sessions(rows, 5)
    finally:
        spark.conf.unset("tidewater.scan.buckets")
