"""Partitioned message topics as streams of raw lines.

``read_topic`` reads a Kafka topic from the earliest offset of every
partition and shapes it like the feed tables: ``feed_partition``,
``feed_offset``, ``arrival_ts`` (the broker timestamp) and ``line`` (the
message value as text).  The Kafka connector must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", consumer_group: str | None = None) -> DataFrame:
    reader = spark.readStream.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers) \
        .option("subscribe", topic).option("startingOffsets", starting_offsets)
    if consumer_group:
        reader = reader.option("kafka.group.id", consumer_group)
    return as_feed(reader.load())


def as_feed(messages: DataFrame) -> DataFrame:
    """Messages as the connector delivers them, in the shape of the feed tables."""
    return messages.select(
        F.col("partition").alias("feed_partition"), F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("line"))
