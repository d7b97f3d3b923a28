"""Jobs that hand sensor readings to other systems (a message topic, a
key-value hash and a search index) and take in click log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import work_dir
from tidewater.sinks.files import delivered
from tidewater.sinks.messages import (latest_per_key, merged_latest, publish, search_documents,
                                      topic_messages, upsert_hash, write_bulk)
from tidewater.sources.delimited import split_clicks
from tidewater.sources.tables import read_table, stream_table
from tidewater.sources.text import read_lines
from tidewater.streaming.jobs import run_available


def sensor_json_publish(spark: SparkSession, tables_dir: str, target: str | None = None,
                        topic: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every reading as a keyless JSON message, published to ``topic`` at
    ``target``, or to a new folder that acts as the topic.

    Readings are published as a stream; with the ``checkpoint`` of an earlier
    run, it goes on where that run stopped."""
    root = work_dir(spark, "sensor_topic")
    run_available(publish(topic_messages(stream_table(spark, tables_dir, "sensor_readings")), target or f"{root}/topic", topic,
                          checkpoint or f"{root}/checkpoint", trigger={"availableNow": True}))
    return topic_messages(read_table(spark, tables_dir, "sensor_readings"))


def sensor_latest_upsert(spark: SparkSession, tables_dir: str, client_factory=None, before_dir: str | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Per sensor, the JSON of its latest arrival, as hash upserts.

    They go to the store of ``client_factory``. Without one, they are merged with
    the hash at ``before_dir``, if given, and written as a table to ``output_dir``
    or a new working folder.
    """
    rows = latest_per_key(read_table(spark, tables_dir, "sensor_readings"))
    if client_factory:
        upsert_hash(rows, client_factory)
        return rows
    if before_dir:
        rows = merged_latest(spark.read.schema(rows.schema).parquet(before_dir), rows)
    return delivered(rows, output_dir, "sensor_hash")


def imported_clicks(spark: SparkSession, logs: str, output_dir: str | None = None) -> DataFrame:
    """Click log files as a typed table, below ``output_dir`` or a new working
    folder: ``label=main`` gets the clicks, ``label=quarantine`` unreadable lines."""
    target = output_dir or work_dir(spark, "click_log")
    with split_clicks(read_lines(spark, logs)) as (clicks, unreadable):
        delivered(unreadable, target, "click_log", label="quarantine")
        return delivered(clicks, target, "click_log", label="main")


def sensor_search_export(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Every reading as a search document keyed by seq, written as bulk
    files to ``output_dir`` or a new working folder."""
    docs = search_documents(read_table(spark, tables_dir, "sensor_readings"))
    write_bulk(docs, output_dir or work_dir(spark, "search_bulk"))
    return docs
