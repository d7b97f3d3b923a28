"""Schemas of the event tables and a reader that always applies them.

Nothing is inferred from the data: every table is read with the schema
below, so a drifted file fails loudly instead of silently changing types.
Timestamps are stored without a zone and read as UTC instants.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Most bytes that one micro-batch of a stream takes, whatever the file sizes.
MICRO_BATCH = 2 * 1024**3

# Column layout of each event table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "user_behavior": "log_offset bigint, user_id bigint, item_id bigint, "
                     "category_id int, behavior string, ts bigint",
    "sensor_readings": "seq bigint, sensor_id string, ts bigint, vc int, "
                       "arrival_ts timestamp",
    "sensor_feed": "feed_partition int, feed_offset bigint, arrival_ts timestamp, "
                   "line string",
    "word_lines": "line_id bigint, arrival_ts timestamp, line string",
    "order_events": "order_id bigint, event_type string, tx_id string, event_time bigint",
    "receipt_events": "tx_id string, pay_channel string, event_time bigint",
    "marketing_events": "user_id bigint, behavior string, channel string, ts bigint",
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login_events": "user_id bigint, ip string, event_type string, event_time bigint",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one event table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a folder of tables as a stream of parquet files.

    ``<name>.parquet`` may be one file or a folder of files; the one-entry
    glob below lets Spark's file source track either, on any file system.
    """
    return stream_folder(spark, glob_one(table_path(tables_dir, name)), name,
                         max_files_per_trigger)


def stream_folder(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` landing at ``path``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MICRO_BATCH))
    return reader.parquet(path)


def glob_one(path: str) -> str:
    """A glob pattern that matches exactly ``path`` (its last character as a class)."""
    return path[:-1] + "[" + path[-1] + "]"
