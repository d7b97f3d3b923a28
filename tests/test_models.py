"""Jobs without expected-result SQL, checked against plain-Python models, exact
round trips or accuracy bounds."""

import datetime
import json
import os
import random
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.operators.alerts import sustained_rise_alerts
from tidewater.plans import clicks, connectors, sensors
from tidewater.operators.mapper import map_with_lifecycle
from tests.clients import file_client
from tidewater.sinks.messages import latest_per_key, merged_latest, publish, topic_messages, upsert_hash
from tidewater.sources.tables import read_table

T0 = datetime.datetime(2026, 3, 2)


def rise_model(rows, hold_us):
    """Direct simulation of the rise timer, one key, rows in seq order."""
    out, last, deadline = [], None, None
    for t, v in rows:
        if deadline is not None and deadline <= t:
            out.append(deadline)
            deadline = None
        if last is None or v > last:
            if deadline is None:
                deadline = t + hold_us
        else:
            deadline = None
        last = v
    if deadline is not None:
        out.append(deadline)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sustained_rise_matches_model(spark, seed):
    rng = random.Random(seed)
    data, expected = [], []
    seq = 0
    for key in ["a", "b", "hot"]:
        n = 400 if key == "hot" else 60
        t, rows = 0, []
        for _ in range(n):
            # small steps with ties and occasional drops; arrival gaps of 0-6 s
            t += rng.choice([0, 500_000, 1_000_000, 3_000_000, 6_000_000])
            v = rng.choice([0, 1, 1, 2, 3, -1, -2, 0])
            rows.append((t, v))
        level = 100
        seq_rows = []
        for t, dv in rows:
            level += dv
            seq_rows.append((t, level))
            data.append((seq, key, 0, level, T0 + datetime.timedelta(microseconds=t)))
            seq += 1
        expected += [(key, d) for d in rise_model(seq_rows, 10_000_000)]
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts long, vc int, arrival_ts timestamp")
    got = sustained_rise_alerts(df, 10).select(
        "sensor_id", F.unix_micros("fire_at").alias("f"), F.unix_micros("armed_at").alias("a"))
    rows = got.collect()
    base = int(T0.replace(tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)
    assert all(r.f - r.a == 10_000_000 for r in rows)
    assert sorted((r.sensor_id, r.f - base) for r in rows) == sorted(expected)


def test_sustained_rise_on_table_matches_model(spark, sf001):
    got = sensors.sustained_rise_alert(spark, sf001).select(
        "sensor_id", F.unix_micros("fire_at").alias("f")).collect()
    r = read_table(spark, sf001, "sensor_readings").where("vc is not null") \
        .select("seq", "sensor_id", F.unix_micros("arrival_ts").alias("t"), "vc").collect()
    by_key = {}
    for row in sorted(r, key=lambda x: x.seq):
        by_key.setdefault(row.sensor_id, []).append((row.t, row.vc))
    expected = [(k, d) for k, rows in by_key.items() for d in rise_model(rows, 10_000_000)]
    assert sorted((x.sensor_id, x.f) for x in got) == sorted(expected)


def test_approx_unique_visitors_within_bound(spark, sf01):
    approx = {r.hour_start: r for r in clicks.approx_hourly_unique_visitors(spark, sf01).collect()}
    exact = {r.hour_start: r for r in clicks.hourly_page_views_uv(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for hour, e in exact.items():
        a = approx[hour]
        assert a.page_views == e.page_views
        assert abs(a.unique_visitors_est - e.unique_visitors) <= 0.05 * e.unique_visitors


def test_approx_unique_visitors_ignores_split(spark, sf01):
    a = clicks.approx_hourly_unique_visitors(spark, sf01).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = clicks.approx_hourly_unique_visitors(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a) == sorted(b)


def test_partition_layout(spark, sf001):
    df = sensors.partition_by_sensor(spark, sf001, n=5)
    per = df.select("sensor_id", F.spark_partition_id().alias("p")).distinct() \
        .groupBy("sensor_id").count().collect()
    assert all(r["count"] == 1 for r in per)
    sizes = [r["count"] for r in sensors.rebalance_readings(spark, sf001, n=5)
             .groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) - min(sizes) <= 5


def test_line_suffix_runs_setup_and_teardown(spark, sf001):
    out = sensors.line_suffix_map(spark, sf001).collect()
    lines = read_table(spark, sf001, "word_lines").collect()
    assert sorted((r.line_id, r.text) for r in out) == sorted((r.line_id, r.line + "1") for r in lines)


@pytest.mark.parametrize("broken", [False, True])
def test_mapper_sets_up_and_tears_down_once_per_task(spark, tmp_path, broken):
    def mark(kind):
        open(os.path.join(tmp_path, f"{kind}-{uuid.uuid4().hex}"), "w").close()

    def change(_resource, batch):
        if broken:
            raise ValueError("a mapper that fails, for the test")
        return batch

    rows = spark.range(0, 40, numPartitions=3).select(F.col("id").alias("n"))
    mapped = map_with_lifecycle(rows, "n long", lambda: mark("up"), change, lambda _resource: mark("down"))
    if broken:
        with pytest.raises(Exception, match="a mapper that fails"):
            mapped.coalesce(1).collect()
    else:
        assert mapped.count() == 40
    marks = [name.split("-")[0] for name in os.listdir(tmp_path)]
    assert marks.count("up") == marks.count("down") > 0
    assert broken or marks.count("up") == 3


def test_replaying_an_older_batch_leaves_the_hash_as_it_was(spark, sf001, tmp_path):
    readings = read_table(spark, sf001, "sensor_readings")
    older = latest_per_key(readings.where("seq % 100 < 50 and seq < 2000"))
    newer = latest_per_key(readings)
    for rows in (older, newer, older, newer):
        upsert_hash(rows, file_client(str(tmp_path)))
    store = file_client(str(tmp_path))()
    assert all(store.hget("0325", row.field) == row.value for row in newer.collect())


def test_a_hash_table_takes_replays_and_goes_on(spark, sf001, tmp_path):
    readings = read_table(spark, sf001, "sensor_readings")
    older = latest_per_key(readings.where("seq % 100 < 50 and seq < 2000"))
    newer = latest_per_key(readings)
    want = sorted(map(tuple, newer.collect()))
    assert sorted(map(tuple, merged_latest(older, newer, older, newer).collect())) == want
    older.write.parquet(str(tmp_path / "before"))
    got = connectors.sensor_latest_upsert(spark, sf001, before_dir=str(tmp_path / "before"), output_dir=str(tmp_path / "after"))
    assert sorted(map(tuple, got.collect())) == want == sorted(map(tuple, spark.read.parquet(str(tmp_path / "after")).select(newer.columns).collect()))


def test_messages_round_trip(spark, sf001):
    msgs = topic_messages(read_table(spark, sf001, "sensor_readings"))
    target = os.path.join(tempfile.mkdtemp(prefix="tidewater-topic-"), "topic")
    publish(msgs, target)
    back = spark.read.parquet(target).collect()
    src = {r.seq: r for r in read_table(spark, sf001, "sensor_readings").collect()}
    assert len(back) == len(src) and all(r.key is None for r in back)
    key = lambda t: tuple((x is None, x if x is not None else 0) for t_ in [t] for x in t_)
    decoded = sorted(((json.loads(r.value)["id"], json.loads(r.value)["ts"],
                       json.loads(r.value).get("vc")) for r in back), key=key)
    assert decoded == sorted(((r.sensor_id, r.ts, r.vc) for r in src.values()), key=key)


def test_bulk_export_files(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tidewater-bulk-"), "bulk")
    connectors.sensor_search_export(spark, sf001, output_dir=out)
    text = spark.read.text(out).collect()
    lines = [r.value for r in text]
    actions = [json.loads(x) for x in lines if x.startswith('{"index"')]
    docs = [x for x in lines if not x.startswith('{"index"')]
    n = read_table(spark, sf001, "sensor_readings").count()
    assert len(actions) == len(docs) == n
    assert len({a["index"]["_id"] for a in actions}) == n
