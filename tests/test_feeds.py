"""Feeds taken in from files and topics, with restarts."""

import json
import os

from tests.test_plans import plan_of
from tests.test_streaming import feed_in, land, rows, stream_of
from tidewater.plans import clicks, connectors
from tidewater.sources.delimited import split_clicks
from tidewater.sources.feed import parse_sensor_line
from tidewater.sources.tables import read_table
from tidewater.streaming import feeds
from tidewater.streaming.jobs import read_batches, run_available


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)


def test_only_line_feeds_end_lines_and_none_repeats(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    put(landing, "a.txt", "one\n\n  \nt\two\r\nthr\ree\r\r\n")  # made-up lines
    run_available(feeds.line_ingest_query(spark, landing, table, checkpoint))
    put(landing, "b.txt", "one\nCafé\n")
    for _ in range(2):
        run_available(feeds.line_ingest_query(spark, landing, table, checkpoint))
    got = spark.read.schema(feeds.LINE).parquet(table)
    assert sorted(r.line for r in got.collect()) == sorted(["one", "", "  ", "t\two", "thr\ree\r", "one", "Café"])
    assert got.where("arrival_ts is null").isEmpty()


def test_warnings_after_a_restart(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    chunks = land(spark, sf001, "sensor_feed", 4, str(tmp_path))
    landing, table, topic, checkpoint = (str(tmp_path / x) for x in ("in", "table", "topic", "checkpoint"))
    for upto in (2, 4):
        feed_in(chunks, landing, upto)
        run_available(feeds.warnings_query(stream_of(spark, landing, "sensor_feed"), table, topic, checkpoint))
    parsed = read_table(spark, sf001, "sensor_feed").withColumn("r", parse_sensor_line(F.col("line"))).where("r.vc > 5").collect()
    want = sorted((r.feed_partition, r.feed_offset, json.dumps({"id": r.r.sensor_id, "ts": r.r.ts, "vc": r.r.vc}, separators=(",", ":"), ensure_ascii=False)) for r in parsed)
    got = read_batches(spark, table, feeds.WARNING).drop("batch_id")
    assert sorted(map(tuple, got.collect())) == want
    sent = read_batches(spark, topic, "msg_key string, value string")
    assert sorted(r.value for r in sent.collect()) == sorted(value for *_, value in want) and sent.where("msg_key is not null").isEmpty()
    assert rows(feeds.sensor_topic_warnings(spark, sf001)) == rows(got)


def test_click_files_become_clicks_or_quarantined_lines(spark, tmp_path):
    good = ["1,2,3,pv,4", "-1,2,3,,4", "1,2,3, buy\t,9223372036854775807", "1,2,3,pv,4"]  # made-up lines
    bad = ["", "1,2,,pv,4", "1,2,3,pv", "1,2,3,p,v,4", "1,2,2147483648,pv,4", " 1,2,3,pv,4", "1,2,3,pv,4.0", "+1,2,3,pv,4", "1,2,3,pv,٤", "1,2,3,pv,4\r"]
    put(str(tmp_path / "logs"), "a.csv", "\n".join(good + bad[:-1]) + "\n")
    put(str(tmp_path / "logs"), "b.csv", bad[-1] + "\r\n")
    got = connectors.imported_clicks(spark, str(tmp_path / "logs"), str(tmp_path / "out"))
    assert got.columns == ["user_id", "item_id", "category_id", "behavior", "ts"]
    assert sorted(",".join(map(str, r)) for r in got.collect()) == sorted(good)
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "out" / "label=quarantine")).collect()) == sorted(bad)


def test_clicks_and_unreadable_lines_share_one_parse(spark):
    lines = spark.createDataFrame([("1,2,3,pv,4",), (None,), ("1,2",), ("1,2,3,pv,4",)], "line string")  # made-up lines
    with split_clicks(lines) as frames:
        assert all("InMemoryTableScan" in "".join(plan_of(frame)) for frame in frames)
        assert [sorted(map(str, map(tuple, frame.collect()))) for frame in frames] == [["(1, 2, 3, 'pv', 4)"] * 2, ["('1,2',)", "(None,)"]]
    assert "InMemoryTableScan" not in "".join(plan_of(frames[0].select("ts")))


def test_publishing_goes_on_from_a_checkpoint(spark, sf001, tmp_path):
    places = {"target": str(tmp_path / "topic"), "checkpoint": str(tmp_path / "checkpoint")}
    for _ in range(2):
        connectors.sensor_json_publish(spark, sf001, **places)
    assert spark.read.schema("value string").parquet(places["target"]).count() == read_table(spark, sf001, "sensor_readings").count()


def test_the_clean_click_log_is_its_own_result(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "user_behavior")
    clean = clicks.deduplicated_click_log(spark, sf001, str(tmp_path / "clean"))
    assert rows(clicks.deduplicated_clicks(spark.read.parquet(str(tmp_path / "clean")))) == rows(clean)
    users = lambda frame: rows(frame.select("behavior", "user_id").distinct())
    assert users(clean) == users(log) and clean.count() < log.count()
    assert len([x for x in os.listdir(tmp_path / "clean") if x.startswith("event_day=")]) >= 8
