"""Sensor readings as messages: topic records, key-value upserts and search
bulk files.

All three carry the reading's JSON (``tidewater.functions.records``).

* Topic messages have no key, so the topic spreads them over partitions.
  ``publish`` writes to a Kafka topic when the Kafka connector is on the
  classpath; a folder path gives a file-backed topic with the same rows.
* Key-value upserts keep, per sensor, the JSON of its latest arrival, in a
  store behind a client or in a table.  A later arrival always wins, so
  replaying any micro-batch leaves the hash as it was.
* Search bulk files pair an index action naming the document id with the
  document, so reloading replaces documents instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.records import reading_json
from tidewater.shipping import ship_package_code


def topic_messages(readings: DataFrame) -> DataFrame:
    """``seq``, ``msg_key`` (always null) and ``value`` (the reading's JSON)."""
    return readings.select("seq", F.lit(None).cast("string").alias("msg_key"),
                           reading_json().alias("value"))


def publish(messages: DataFrame, target: str, topic: str | None = None,
            checkpoint: str | None = None, trigger: dict | None = None):
    """Write messages to a Kafka topic (``target`` = bootstrap servers and
    ``topic`` given) or to a folder acting as the topic.

    Batch frames are written once; streaming frames start a query with a
    checkpoint so a restart resumes without dropping messages; ``trigger``
    takes Spark's trigger arguments (default: run continuously).  Returns
    the streaming query, or None for a batch write.
    """
    out = messages.select(F.col("msg_key").alias("key"), "value")
    kafka = topic is not None
    if messages.isStreaming:
        writer = out.writeStream.option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        if kafka:
            return writer.format("kafka").option("kafka.bootstrap.servers", target) \
                .option("topic", topic).start()
        return writer.format("parquet").option("path", target).start()
    if kafka:
        out.write.format("kafka").option("kafka.bootstrap.servers", target) \
            .option("topic", topic).save()
    else:
        out.write.mode("append").parquet(target)
    return None


def latest_per_key(readings: DataFrame, hash_name: str = "0325") -> DataFrame:
    """Per sensor, its latest arrival's JSON: ``hash_name``, ``field``,
    ``seq``, ``value``.  ``max_by`` is a partial aggregate, so a hot sensor
    costs one partial row per task."""
    enc = readings.select("sensor_id", "seq", reading_json().alias("_json"))
    return enc.groupBy("sensor_id").agg(F.max("seq").alias("seq"),
                                        F.max_by("_json", "seq").alias("value")) \
        .select(F.lit(hash_name).alias("hash_name"), F.col("sensor_id").alias("field"),
                "seq", "value")


def merged_latest(*hashes: DataFrame) -> DataFrame:
    """One hash from several tables of fields: the latest arrival of each field.

    Merging a table again, or an older one, changes nothing.
    """
    rows = hashes[0]
    for more in hashes[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("hash_name", "field").agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))


def upsert_hash(rows: DataFrame, client_factory: Callable[[], object]) -> None:
    """Write (hash_name, field, seq, value) rows with ``HSET`` from each task.

    A field's ``seq`` is kept in the hash ``<hash_name>:seq``, and a row older
    than that is skipped, so replaying any earlier batch changes nothing.
    ``client_factory`` builds a client with ``hset(name, key, value)`` and
    ``hget(name, key)`` (for example a Redis client) once per task, so
    connections are never shipped from the driver.
    """
    ship_package_code()

    def write(part: Iterable) -> None:
        client = client_factory()
        try:
            for row in part:
                name, field, seq = row["hash_name"], row["field"], row["seq"]
                known = client.hget(f"{name}:seq", field)
                if known is None or int(known) <= seq:
                    client.hset(name, field, row["value"])
                    client.hset(f"{name}:seq", field, str(seq))
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    rows.select("hash_name", "field", "seq", "value").foreachPartition(write)


def upsert_latest_stream(readings: DataFrame, client_factory: Callable[[], object],
                         checkpoint: str, hash_name: str = "0325", trigger: dict | None = None):
    """Streaming form: each micro-batch upserts the latest reading per sensor.

    Batches arrive in seq order, so the batch's latest row per sensor is the
    newest so far; a replayed batch rewrites the same values.
    """

    def batch(df: DataFrame, _epoch: int) -> None:
        upsert_hash(latest_per_key(df, hash_name), client_factory)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def search_documents(readings: DataFrame) -> DataFrame:
    """``doc_id`` (the reading's seq) and ``document`` (its JSON)."""
    return readings.select(F.col("seq").alias("doc_id"), reading_json().alias("document"))


def bulk_lines(documents: DataFrame) -> DataFrame:
    """Bulk-load text: an index action line naming the id, then the document."""
    action = F.to_json(F.struct(F.struct(F.col("doc_id").cast("string").alias("_id")).alias("index")))
    return documents.select(F.concat_ws("\n", action, F.col("document")).alias("value"))


def write_bulk(documents: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write bulk files (one action and one document line per reading)."""
    bulk_lines(documents).write.mode(mode).text(path)
