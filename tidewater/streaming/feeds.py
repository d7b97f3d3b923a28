"""Feeds taken in and passed on: text lines into a table, warnings from one topic
to another.

Lines are appended by Spark's file sink, whose log names the files of each
micro-batch, so a restart neither loses nor repeats one. Warnings are written to a
folder per micro-batch, which a replay writes again, and published from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import reading_json
from tidewater.session import work_dir
from tidewater.sinks.messages import publish
from tidewater.sources.feed import split_feed
from tidewater.sources.tables import stream_table
from tidewater.sources.text import stream_lines
from tidewater.streaming.jobs import _start, read_batches, run_available, write_batch

LINE = "line string, arrival_ts timestamp"
WARNING = "feed_partition int, feed_offset bigint, value string"


def line_ingest_query(spark: SparkSession, landing: str, output_dir: str, checkpoint: str, trigger: dict | None = None):
    """Append the lines of text files landing in a folder to a table, each with
    the time it was read."""
    lines = stream_lines(spark, landing)
    return _start(lines.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint, trigger)


def ingested_lines(spark: SparkSession, landing: str) -> DataFrame:
    """All lines that have landed so far, read from the table they went to."""
    root = work_dir(spark, "text_feed")
    table = os.path.join(root, "lines")
    run_available(line_ingest_query(spark, landing, table, os.path.join(root, "checkpoint")))
    return spark.read.schema(LINE).parquet(table)


def warnings_query(feed: DataFrame, output_dir: str, target: str, checkpoint: str, topic: str | None = None, level: int = 5,
                   trigger: dict | None = None):
    """Publish a message for every valid reading above ``level``.

    They go to ``topic`` at ``target``, or to a folder per micro-batch below
    ``target``. A topic may get the messages of a replayed micro-batch again, as
    any receiver of at-least-once delivery must expect; ``output_dir`` and the
    folder hold each once.
    """

    def batch(df: DataFrame, epoch_id: int) -> None:
        readings, _ = split_feed(df)
        write_batch(readings.where(F.col("vc") > level).select("feed_partition", "feed_offset", reading_json().alias("value")), output_dir, epoch_id)
        messages = read_batches(df.sparkSession, output_dir, WARNING).where(F.col("batch_id") == epoch_id) \
            .select(F.lit(None).cast("string").alias("msg_key"), "value")
        if topic:
            publish(messages, target, topic)
        else:
            write_batch(messages, target, epoch_id)

    return _start(feed.writeStream.foreachBatch(batch), checkpoint, trigger)


def sensor_topic_warnings(spark: SparkSession, tables_dir: str, target: str | None = None, topic: str | None = None) -> DataFrame:
    """A warning for every reading of the raw feed with a water level above 5,
    published to ``topic`` at ``target`` or to a folder that acts as the topic."""
    root = work_dir(spark, "sensor_topic_warnings")
    table = os.path.join(root, "warnings")
    run_available(warnings_query(stream_table(spark, tables_dir, "sensor_feed"), table, target or os.path.join(root, "topic"),
                                 os.path.join(root, "checkpoint"), topic))
    return read_batches(spark, table, WARNING).drop("batch_id")
