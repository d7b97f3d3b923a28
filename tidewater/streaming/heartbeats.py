"""Heartbeats of active sensors on a stream.

Each sensor has one chain of numbered ticks from its first arrival on. A tick is
written once a reading of the sensor has arrived at or after it. Only the chain's
start and last number go from one micro-batch to the next; the ticks between are
generated in pieces that spread over tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.layout import by_key
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import Tables, carried_query, written
from tidewater.streaming.jobs import run_available

CHAIN = "sensor_id string, first bigint, ticks bigint"
TICKS = "sensor_id string, tick_no bigint, tick_at timestamp"


def heartbeat_query(readings: DataFrame, root: str, checkpoint: str, step_ms: int = 200, piece: int = 100_000, trigger: dict | None = None):
    """Write new ticks to ``<root>/ticks`` in every micro-batch."""
    step_us = step_ms * 1000

    def step(df: DataFrame, newest: int | None, tables: Tables) -> None:
        seen = df.groupBy("sensor_id").agg(F.min("t").alias("first"), F.max("t").alias("last")).withColumn("ticks", F.lit(0).cast("bigint"))
        chains = seen.unionByName(tables.before("chains", CHAIN), allowMissingColumns=True).groupBy("sensor_id") \
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("ticks").alias("done"))
        reached = F.floor((F.col("last") - F.col("first")) / F.lit(step_us))
        chains = chains.withColumn("ticks", F.greatest("done", reached)).persist()
        try:
            pieces = chains.where("ticks > done").select(
                "sensor_id", "first", "ticks", F.explode(F.sequence(F.col("done") + 1, F.col("ticks"), F.lit(piece).cast("bigint"))).alias("from"))
            ticks = by_key(pieces, ["sensor_id", "from"]).select(
                "sensor_id", "first", F.explode(F.sequence(F.col("from"), F.least(F.col("from") + piece - 1, "ticks"))).alias("tick_no"))
            tables.write("ticks", ticks.select("sensor_id", "tick_no", F.timestamp_micros(F.col("first") + F.col("tick_no") * step_us).alias("tick_at")))
            tables.write("chains", chains.select("sensor_id", "first", "ticks"))
        finally:
            chains.unpersist()

    return carried_query(readings.select("sensor_id", F.unix_micros("arrival_ts").alias("t")), root, checkpoint, "t", step, trigger)


def streaming_key_heartbeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tick every 200 milliseconds per sensor, from its first arrival until its last."""
    root = work_dir(spark, "streaming_key_heartbeat")
    run_available(heartbeat_query(stream_table(spark, tables_dir, "sensor_readings"), root, os.path.join(root, "checkpoint")))
    return written(spark, root, "ticks", TICKS)
