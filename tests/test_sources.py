"""Text and delimited sources."""

import os
import tempfile

import pytest

from tidewater.functions.words import explode_words
from tidewater.sources.delimited import parse_record, read_records
from tidewater.sources.text import read_lines, stream_lines
from tidewater.sources.topic import as_feed


def test_read_lines_and_count_words(spark):
    d = tempfile.mkdtemp(prefix="tidewater-text-")
    # made-up lines for the test
    with open(os.path.join(d, "words.txt"), "w") as f:
        f.write("red fox\nred hen\nred  owl\n")
    counts = {r.word: r["count"] for r in explode_words(read_lines(spark, d))
              .groupBy("word").count().collect()}
    assert counts == {"red": 3, "fox": 1, "hen": 1, "owl": 1, "": 1}


def test_stream_lines_takes_files_as_they_land(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    os.mkdir(landing)
    for name, text in (("a", "red fox\n"), ("b", "red hen\n\n")):  # made-up lines
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)
        lines = stream_lines(spark, landing, max_files_per_trigger=1)
        lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start().awaitTermination()
    got = spark.read.parquet(out)
    assert sorted(r.line for r in got.collect()) == ["", "red fox", "red hen"]
    assert got.where("arrival_ts is null").count() == 0


def test_topic_messages_become_feed_rows(spark):
    # made-up messages with the columns that the topic connector delivers
    messages = spark.sql("""
        SELECT CAST('k' AS BINARY) AS key, CAST(line AS BINARY) AS value, 'levels' AS topic, 3 AS partition,
               offset, TIMESTAMP '2026-03-02 00:00:00' AS timestamp, 0 AS timestampType
        FROM VALUES ('gauge-7,1512,33', 8L), (NULL, 9L) AS t(line, offset)""")
    feed = as_feed(messages)
    assert feed.columns == ["feed_partition", "feed_offset", "arrival_ts", "line"]
    assert [(r.feed_partition, r.feed_offset, r.line) for r in feed.collect()] == [(3, 8, "gauge-7,1512,33"), (3, 9, None)]


def test_read_records_keeps_empty_ids(spark):
    d = tempfile.mkdtemp(prefix="tidewater-csv-")
    # made-up order log rows for the test
    with open(os.path.join(d, "orders.csv"), "w") as f:
        f.write("7,create,,1700000000\n7,pay,tx00000007,1700000060\n")
    rows = read_records(spark, d, "order").collect()
    assert [(r.event_type, r.tx_id) for r in rows] == [("create", ""), ("pay", "tx00000007")]


def test_read_records_fails_fast(spark):
    d = tempfile.mkdtemp(prefix="tidewater-csv-")
    # a deliberately broken row, made up for the test
    with open(os.path.join(d, "sensor.txt"), "w") as f:
        f.write("gauge-7,1512,33\ngauge-7,soon,34\n")
    with pytest.raises(Exception):
        read_records(spark, d, "sensor").collect()


def test_parse_record_from_line(spark):
    df = spark.createDataFrame([("gauge-9 1730 58",)], "line string")
    row = df.select(parse_record(df.line, "sensor", sep=" ").alias("r")).first().r
    assert (row.id, row.ts, row.vc) == ("gauge-9", 1730, 58)
