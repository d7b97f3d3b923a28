"""Streaming jobs: final results equal the batch jobs, also when the input
arrives in several micro-batches and the query is stopped and restarted
from its checkpoint in between."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import _key, _norm
from tidewater.plans import clicks, marketing, orders, sensors, words
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.streaming import jobs as J


def rows(df):
    return sorted((_norm(r) for r in df.collect()), key=_key)


def land(spark, tables_dir, name, parts, root):
    """Copy a table into ``parts`` files of a landing folder; return the file list order."""
    df = read_table(spark, tables_dir, name)
    order = {"word_lines": "line_id", "sensor_readings": "seq", "user_behavior": "log_offset",
             "sensor_feed": "feed_offset", "login_events": "event_time"}.get(name)
    chunks = []
    if order:
        df = df.withColumn("_chunk", F.ntile(parts).over(
            __import__("pyspark.sql").sql.Window.orderBy(order)))
    else:
        df = df.withColumn("_chunk", (F.abs(F.hash(*df.columns[:2])) % parts) + 1)
    for i in range(1, parts + 1):
        path = os.path.join(root, "chunks", name, f"part{i:03d}")
        df.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def feed_in(chunks, landing, upto):
    """Copy the first ``upto`` chunks' files into the landing folder as new
    files, stamped in chunk order so the file source takes them in order."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(chunks[:upto]):
        stamp = 1_700_000_000 + 60 * i
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                dst = os.path.join(landing, f"c{i:03d}-{f}")
                if not os.path.exists(dst):
                    with open(os.path.join(path, f), "rb") as src, open(dst, "wb") as out:
                        out.write(src.read())
                    os.utime(dst, (stamp, stamp))


def stream_of(spark, landing, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(landing)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidewater-stream-test-")


def test_word_count_restart(spark, sf001, scratch):
    chunks = land(spark, sf001, "word_lines", 4, scratch)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    feed_in(chunks, landing, 2)
    J.run_available(J.word_count_query(stream_of(spark, landing, "word_lines"), out, ckpt))
    feed_in(chunks, landing, 4)
    J.run_available(J.word_count_query(stream_of(spark, landing, "word_lines"), out, ckpt))
    got = J.latest_totals(spark, out, "word string, count bigint", ["word"], "count")
    assert rows(got) == rows(words.batch_word_count(spark, sf001))


def test_unique_visitors_restart(spark, sf001, scratch):
    chunks = land(spark, sf001, "user_behavior", 3, scratch)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    feed_in(chunks, landing, 1)
    J.run_available(J.unique_visitors_query(stream_of(spark, landing, "user_behavior"), out, ckpt))
    feed_in(chunks, landing, 3)
    J.run_available(J.unique_visitors_query(stream_of(spark, landing, "user_behavior"), out, ckpt))
    b = J.read_batches(spark, out, J.TOTALS_COLUMNS)
    assert b.select("batch_id").distinct().count() >= 2
    last = b.orderBy(F.col("batch_id").desc()).first()
    pv = clicks.page_view_count(spark, sf001).first()["page_views"]
    uv = clicks.unique_visitor_count(spark, sf001).first()["unique_visitors"]
    assert (last["page_views"], last["unique_visitors"]) == (pv, uv)


def test_channel_counts_match_batch(spark, sf001, scratch):
    chunks = land(spark, sf001, "marketing_events", 3, scratch)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    feed_in(chunks, landing, 3)
    J.run_available(J.channel_counts_query(stream_of(spark, landing, "marketing_events"), out, ckpt))
    got = J.latest_totals(spark, out, "channel string, behavior string, events bigint",
                          ["channel", "behavior"], "events")
    assert rows(got) == rows(marketing.channel_behavior_counts(spark, sf001))


def test_order_reconciliation_restart(spark, sf001, scratch):
    oc = land(spark, sf001, "order_events", 3, scratch)
    rc = land(spark, sf001, "receipt_events", 3, scratch)
    lo, lr = os.path.join(scratch, "in_o"), os.path.join(scratch, "in_r")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    feed_in(oc, lo, 2)
    feed_in(rc, lr, 1)
    J.run_available(J.reconciliation_query(stream_of(spark, lo, "order_events"),
                                           stream_of(spark, lr, "receipt_events"), out, ckpt))
    feed_in(oc, lo, 3)
    feed_in(rc, lr, 3)
    J.run_available(J.reconciliation_query(stream_of(spark, lo, "order_events"),
                                           stream_of(spark, lr, "receipt_events"), out, ckpt))
    got = spark.read.schema(J.MATCH_COLUMNS).parquet(out)
    assert rows(got) == rows(orders.order_receipt_reconciliation(spark, sf001))


def test_jump_alerts_restart(spark, sf001, scratch):
    chunks = land(spark, sf001, "sensor_readings", 4, scratch)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    feed_in(chunks, landing, 2)
    J.run_available(J.jump_alert_query(stream_of(spark, landing, "sensor_readings"), out, ckpt))
    feed_in(chunks, landing, 4)
    J.run_available(J.jump_alert_query(stream_of(spark, landing, "sensor_readings"), out, ckpt))
    got = spark.read.schema(J.ALERT_COLUMNS).parquet(out)
    assert rows(got) == rows(sensors.sensor_jump_alert(spark, sf001))


def test_feed_ingest_restart(spark, sf001, scratch):
    chunks = land(spark, sf001, "sensor_feed", 3, scratch)
    landing = os.path.join(scratch, "in")
    good, bad, ckpt = (os.path.join(scratch, x) for x in ("good", "bad", "ckpt"))
    feed_in(chunks, landing, 1)
    J.run_available(J.feed_ingest_query(stream_of(spark, landing, "sensor_feed"), good, bad, ckpt))
    feed_in(chunks, landing, 3)
    J.run_available(J.feed_ingest_query(stream_of(spark, landing, "sensor_feed"), good, bad, ckpt))
    g = J.read_batches(spark, good, J.READING_COLUMNS).drop("batch_id")
    q = J.read_batches(spark, bad, J.QUARANTINE_COLUMNS).drop("batch_id")
    feed = read_table(spark, sf001, "sensor_feed")
    assert g.count() + q.count() == feed.count()
    keys = g.select("feed_partition", "feed_offset").unionByName(
        q.select("feed_partition", "feed_offset"))
    assert keys.distinct().count() == feed.select("feed_partition", "feed_offset").distinct().count()
    parsed = sensors.union_sensor_sources(spark, sf001).where("source = 'feed'")
    assert g.count() == parsed.count()


def test_window_counts_with_late_across_batches(spark, sf001, scratch):
    from tidewater.plans import sensor_windows
    chunks = land(spark, sf001, "sensor_readings", 4, scratch)
    landing = os.path.join(scratch, "in")
    counts, late, st, ckpt = (os.path.join(scratch, x) for x in ("c", "l", "s", "ckpt"))
    feed_in(chunks, landing, 2)
    J.run_available(J.window_counts_with_late_query(stream_of(spark, landing, "sensor_readings"),
                                                    counts, late, st, ckpt))
    feed_in(chunks, landing, 4)
    J.run_available(J.window_counts_with_late_query(stream_of(spark, landing, "sensor_readings"),
                                                    counts, late, st, ckpt))
    assert J.read_batches(spark, counts, J.WINDOW_COUNT_COLUMNS).select("batch_id").distinct().count() == 4
    got = J.corrected_counts(spark, counts)
    assert rows(got) == rows(sensor_windows.sensor_window_counts_with_late(spark, sf001))
    dropped = J.read_batches(spark, late, J.LATE_COLUMNS).drop("batch_id")
    assert rows(dropped) == rows(sensor_windows.late_rows(spark, sf001))


def test_event_window_counts_close_with_watermark(spark, sf001, scratch):
    from tidewater.plans import sensor_windows
    chunks = land(spark, sf001, "sensor_readings", 3, scratch)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    feed_in(chunks, landing, 3)
    J.run_available(J.event_window_counts_query(stream_of(spark, landing, "sensor_readings"), out, ckpt))
    got = {(r.sensor_id, r.window_start): r["count"]
           for r in spark.read.schema(J.EVENT_COUNT_COLUMNS).parquet(out).collect()}
    every = {(r.sensor_id, r.window_start): r["count"] for r in
             read_table(spark, sf001, "sensor_readings")
             .groupBy("sensor_id", F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(5)))
                      .alias("window_start")).count().collect()}
    strict = {(r.sensor_id, r.window_start): r["count"]
              for r in sensor_windows.event_tumbling(spark, sf001).collect()}
    assert got and all(0 < n <= every[k] for k, n in got.items())
    assert all(n >= strict.get(k, 0) for k, n in got.items())


@pytest.mark.parametrize("name", ["running_top_k", "count_window_tumbling", "count_window_sliding"])
def test_running_streams_match_batch(spark, sf001, scratch, name):
    from tidewater.streaming import running as R
    chunks = land(spark, sf001, "sensor_readings", 3, scratch)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    kind = R.kinds()[name]
    for upto in (1, 3):
        feed_in(chunks, landing, upto)
        J.run_available(R.running_query(R.stream_inputs(stream_of(spark, landing, "sensor_readings")), kind, out, ckpt))
    got = spark.read.schema(kind.output).parquet(out).drop("batch_id")
    assert rows(got) == rows(getattr(sensors, name)(spark, sf001).select(*got.columns))


@pytest.mark.parametrize("second_high", [False, True])
def test_stream_pairs_between_batch_and_unfiltered(spark, sf001, scratch, second_high):
    from tidewater.operators import patterns as P
    from tidewater.plans import sensor_patterns
    from tidewater.streaming import patterns as SP
    chunks = land(spark, sf001, "sensor_readings", 4, scratch)
    la, lb = os.path.join(scratch, "in_a"), os.path.join(scratch, "in_b")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    hi = F.col("vc") > 100
    lo = F.col("vc") > 100 if second_high else F.col("vc") < 50
    for upto in (2, 4):
        feed_in(chunks, la, upto)
        feed_in(chunks, lb, upto)
        J.run_available(SP.pairs_within_query(stream_of(spark, la, "sensor_readings"),
                                              stream_of(spark, lb, "sensor_readings"),
                                              hi, lo, out, ckpt))
    got = set(rows(spark.read.schema(SP.PAIR_COLUMNS).parquet(out)))
    if second_high:
        batch = set(rows(sensor_patterns.pattern_combinations(spark, sf001).select(
            "sensor_id", F.col("member_seqs")[0], F.col("member_seqs")[1], "first_ts", "last_ts")))
    else:
        batch = set(rows(sensor_patterns.pattern_followed_by_any(spark, sf001)))
    everything = read_table(spark, sf001, "sensor_readings").where("vc is not null") \
        .select("seq", "sensor_id", "ts", "vc")
    loose = set(rows(P.pairs_within(P.prepare(everything), hi, lo, 10)))
    assert batch <= got <= loose
    assert len(got) == len(rows(spark.read.schema(SP.PAIR_COLUMNS).parquet(out)))


def test_stream_timers_fire_what_batch_fires(spark, sf001, scratch):
    from tidewater.plans import sensors
    from tidewater.streaming import timers as T
    chunks = land(spark, sf001, "sensor_readings", 4, scratch)
    landing = os.path.join(scratch, "in")
    outs = {n: (os.path.join(scratch, n), os.path.join(scratch, n + "_ck"))
            for n in ("deadline", "notice", "rise")}
    starts = {"deadline": T.deadline_query, "notice": T.notice_query, "rise": T.rise_alert_query}
    for upto in (2, 4):
        feed_in(chunks, landing, upto)
        for n, start in starts.items():
            J.run_available(start(stream_of(spark, landing, "sensor_readings"), *outs[n]))
    r = read_table(spark, sf001, "sensor_readings")
    max_ts = r.agg(F.max("ts")).first()[0]
    last_arrival = r.agg(F.max("arrival_ts")).first()[0]
    got = set(rows(spark.read.schema(T.DEADLINE_COLUMNS).parquet(outs["deadline"][0]).drop("batch_id")))
    want = set(rows(sensors.event_deadline(spark, sf001)
                    .where(F.col("fire_at") <= F.timestamp_seconds(F.lit(max_ts)))))
    assert got == want
    got = set(rows(spark.read.schema(T.NOTICE_COLUMNS).parquet(outs["notice"][0])))
    want = set(rows(sensors.delayed_notice(spark, sf001)
                    .where(F.col("fire_at") <= F.lit(last_arrival).cast("timestamp"))))
    assert got == want
    got = set(rows(spark.read.schema(T.RISE_OUTPUT).parquet(outs["rise"][0])))
    batch = set(rows(sensors.sustained_rise_alert(spark, sf001)))
    assert got <= batch
    assert {x for x in batch if x[2] < last_arrival} <= got


@pytest.mark.parametrize("within", [None, 5])
def test_stream_followed_by_matches_batch_on_ordered_feed(spark, scratch, within):
    import datetime
    import random
    from tidewater.operators import patterns as P
    from tidewater.sources.tables import SCHEMAS
    from tidewater.streaming import patterns as SP
    # made-up readings of two sensors, in time order, with levels around the stages
    rng = random.Random(5)
    rows_, t = [], 1_000
    for seq in range(600):
        t += rng.choice([0, 1, 1, 2])
        rows_.append((seq, rng.choice(["s1", "s2"]), t, rng.choice([10, 40, 60, 120, 140]),
                      datetime.datetime(2026, 3, 2) + datetime.timedelta(seconds=seq)))
    df = spark.createDataFrame(rows_, SCHEMAS["sensor_readings"])
    landing = os.path.join(scratch, "in")
    for i in range(3):
        part = df.where(F.floor(F.col("seq") / 200) == i)
        part.coalesce(1).write.parquet(os.path.join(scratch, "chunks", f"p{i}"))
    chunks = [os.path.join(scratch, "chunks", f"p{i}") for i in range(3)]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (1, 3):
        feed_in(chunks, landing, upto)
        J.run_available(SP.followed_by_query(stream_of(spark, landing, "sensor_readings"), out, ckpt,
                                             within_s=within))
    got = set(rows(spark.read.schema(SP.FOLLOWED_OUTPUT).parquet(out)
                   .select("sensor_id", "a_seq", "b1_seq", "b2_seq")))
    want = P.followed_by_twice(P.prepare(df.select("seq", "sensor_id", "ts", "vc")),
                               F.col("vc") > 100, F.col("vc") < 50)
    want = want.where(F.col("b2_ts") < t - 2)
    if within is not None:
        want = want.where(F.col("b2_ts") - F.col("a_ts") <= within)
    want = set(rows(want.select("sensor_id", "a_seq", "b1_seq", "b2_seq")))
    # matches complete once the watermark (newest time - 2 s) has passed their last row
    assert got == want


def test_login_bursts_stream_equals_batch_behind_watermark(spark, sf001, scratch):
    from tidewater.plans import logins
    from tidewater.streaming import bursts as B
    chunks = land(spark, sf001, "login_events", 3, scratch)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for upto in (1, 3):
        feed_in(chunks, landing, upto)
        J.run_available(B.failure_burst_query(stream_of(spark, landing, "login_events"), out, ckpt))
    limit = read_table(spark, sf001, "login_events").agg(F.max("event_time")).first()[0] - 6
    got = sorted(rows(spark.read.schema(B.BURST_COLUMNS).parquet(out).drop("batch_id")))
    want = sorted(rows(logins.login_failure_bursts(spark, sf001).where(F.col("second_time") < limit)))
    assert got == want


def test_streaming_upsert_and_publish_restart(spark, sf001, scratch):
    from tests.clients import file_client
    from tidewater.sinks.messages import latest_per_key, publish, topic_messages, upsert_latest_stream
    chunks = land(spark, sf001, "sensor_readings", 3, scratch)
    landing = os.path.join(scratch, "in")
    store = os.path.join(scratch, "store")
    topic = os.path.join(scratch, "topic")
    for upto in (1, 3):
        feed_in(chunks, landing, upto)
        q = upsert_latest_stream(stream_of(spark, landing, "sensor_readings"),
                                 file_client(store), os.path.join(scratch, "kv_ckpt"),
                                 trigger={"availableNow": True})
        J.run_available(q)
        q = publish(topic_messages(stream_of(spark, landing, "sensor_readings")), topic,
                    checkpoint=os.path.join(scratch, "topic_ckpt"), trigger={"availableNow": True})
        J.run_available(q)
    latest = latest_per_key(read_table(spark, sf001, "sensor_readings")).collect()
    assert all(file_client(store)().hget("0325", r.field) == r.value for r in latest)
    sent = spark.read.schema("key string, value string").parquet(topic)
    assert sent.count() == read_table(spark, sf001, "sensor_readings").count()
    assert rows(sent.select("value")) == rows(topic_messages(
        read_table(spark, sf001, "sensor_readings")).select("value"))
