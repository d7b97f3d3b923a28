"""Time-bounded sequence patterns on a stream.

A pair pattern "a row satisfying ``first``, then a later row of the same
key satisfying ``second`` at most ``within`` seconds after it" is a
stream-stream inner join on the key with an event-time range condition.
Both sides carry a watermark, so Spark drops each side's state once no
future row can match it: state stays bounded by ``within`` plus the delay,
however long the stream runs.  Rows behind the watermark are dropped, as a
streaming matcher drops late events.

The equi-join key is (key, time bin of width ``within``): the earlier row
keeps its own bin and the later row is copied into its own bin and the one
before, so each pair meets in exactly one bin and a busy key's rows are
only compared with rows at most two bins away, never with its whole state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.patterns import followed_by_twice, prepare
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import Tables, carried_query, settled_rows
from tidewater.streaming.jobs import past, read_batches, run_available, write_batch

PAIR_COLUMNS = "sensor_id string, a_seq bigint, b_seq bigint, a_ts bigint, b_ts bigint"


def _side(readings: DataFrame, cond: Column, prefix: str, delay_s: int, width: int,
          copies: int) -> DataFrame:
    own = F.floor(F.col("ts") / F.lit(width))
    bins = F.array(*[own - F.lit(j) for j in range(copies)])
    return readings.where(F.col("vc").isNotNull() & cond).select(
        F.col("sensor_id").alias(f"{prefix}_key"), F.col("seq").alias(f"{prefix}_seq"),
        F.col("ts").alias(f"{prefix}_ts"), F.explode(bins).alias(f"{prefix}_bin"),
        F.timestamp_seconds("ts").alias(f"{prefix}_time")) \
        .withWatermark(f"{prefix}_time", past(delay_s))


def pairs_within_query(first_rows: DataFrame, second_rows: DataFrame, first: Column,
                       second: Column, output_dir: str, checkpoint: str, within_s: int = 10,
                       delay_s: int = 2, trigger: dict | None = None):
    """Start the pair-pattern query over two streams of the same readings."""
    width = max(int(within_s), 1)
    a = _side(first_rows, first, "a", delay_s, width, 1)
    b = _side(second_rows, second, "b", delay_s, width, 2)
    cond = (F.col("a_key") == F.col("b_key")) & (F.col("a_bin") == F.col("b_bin")) \
        & (F.col("b_time") >= F.col("a_time")) \
        & (F.col("b_time") <= F.col("a_time") + F.expr(f"INTERVAL {within_s} SECONDS")) \
        & ((F.col("b_ts") > F.col("a_ts"))
           | ((F.col("b_ts") == F.col("a_ts")) & (F.col("b_seq") > F.col("a_seq"))))
    pairs = a.join(b, cond, "inner").select(
        F.col("a_key").alias("sensor_id"), "a_seq", "b_seq", "a_ts", "b_ts")
    writer = pairs.writeStream.format("parquet").option("path", output_dir) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _run(spark: SparkSession, tables_dir: str, name: str, first: Column, second: Column):
    root = work_dir(spark, name)
    out = os.path.join(root, "pairs")
    run_available(pairs_within_query(stream_table(spark, tables_dir, "sensor_readings"),
                                     stream_table(spark, tables_dir, "sensor_readings"),
                                     first, second, out, os.path.join(root, "checkpoint")))
    return spark.read.schema(PAIR_COLUMNS).parquet(out)


def streaming_pattern_followed_by_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each high reading (vc > 100) with every later low reading (vc < 50) of
    the same sensor within 10 seconds, matched as the readings stream in."""
    return _run(spark, tables_dir, "streaming_pattern_followed_by_any",
                F.col("vc") > 100, F.col("vc") < 50)


def streaming_pattern_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of high readings of a sensor within 10 seconds,
    matched as the readings stream in."""
    pairs = _run(spark, tables_dir, "streaming_pattern_combinations",
                 F.col("vc") > 100, F.col("vc") > 100)
    return pairs.select("sensor_id", F.array("a_seq", "b_seq").alias("member_seqs"),
                        F.col("a_ts").alias("first_ts"), F.col("b_ts").alias("last_ts"))


# --- high reading, then the first two later low readings -----------------------------

FOLLOWED_OUTPUT = ("sensor_id string, a_seq long, b1_seq long, b2_seq long, a_ts long, "
                   "b2_ts long, a_vc int, b1_vc int, b2_vc int")
FOLLOWED_ROWS = "sensor_id string, seq bigint, ts bigint, vc int"


def _unfinished(rows: DataFrame, low: int) -> DataFrame:
    """Per sensor, the readings after its last but one low reading: high ones that
    still wait for a low reading, and the low one that some have met already."""
    at = F.struct("ts", "seq")
    newest = Window.partitionBy("sensor_id").orderBy(F.desc("ts"), F.desc("seq"))
    second = rows.where(F.col("vc") < low).withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= 2) \
        .where(F.col("_n") == 2).select(F.col("sensor_id").alias("_key"), at.alias("_second"))
    return rows.join(second, F.col("sensor_id").eqNullSafe(F.col("_key")), "left").where(F.col("_second").isNull() | (at > F.col("_second"))).drop("_key", "_second")


def followed_by_query(readings: DataFrame, output_dir: str, checkpoint: str, high: int = 100,
                      low: int = 50, delay_s: int = 2, within_s: int | None = None,
                      trigger: dict | None = None):
    """Each high reading with the first later low reading and the next low
    after it, per sensor in (ts, seq) order, as the readings stream in.

    Readings are matched once the watermark has passed them, with those of
    earlier micro-batches that still wait for a low reading; these lie in
    ``<output_dir>-state``.  ``within_s`` limits a match's span and lets
    unmatched high readings expire."""

    def step(df: DataFrame, newest: int | None, tables: Tables) -> None:
        with settled_rows(df, newest, tables, FOLLOWED_ROWS, "ts", delay_s) as (ready, before, now):
            staged = ready.where((F.col("vc") > high) | (F.col("vc") < low))
            rows = staged.unionByName(tables.before("unfinished", FOLLOWED_ROWS)).persist()
            try:
                found = followed_by_twice(prepare(rows), F.col("vc") > high, F.col("vc") < low, extra=["vc"])
                if before is not None:
                    found = found.where(F.col("b2_ts") > before)
                rest = _unfinished(rows, low)
                if within_s is not None:
                    found = found.where(F.col("b2_ts") - F.col("a_ts") <= within_s)
                    rest = rest.where(F.col("ts") > F.lit(now).cast("bigint") - within_s)
                write_batch(found.select(*[c.split()[0] for c in FOLLOWED_OUTPUT.split(", ")]), output_dir, tables.epoch_id)
                tables.write("unfinished", rest)
            finally:
                rows.unpersist()

    rows = readings.where(F.col("vc").isNotNull()).select("sensor_id", "seq", "ts", "vc")
    return carried_query(rows, output_dir + "-state", checkpoint, "ts", step, trigger)


def _followed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = work_dir(spark, name)
    out = os.path.join(root, "matches")
    run_available(followed_by_query(stream_table(spark, tables_dir, "sensor_readings"),
                                    out, os.path.join(root, "checkpoint")))
    return read_batches(spark, out, FOLLOWED_OUTPUT).drop("batch_id")


def streaming_pattern_followed_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High reading, first later low reading, next low after it - on the stream."""
    return _followed(spark, tables_dir, "streaming_pattern_followed_by").select(
        "sensor_id", "a_seq", "b1_seq", "b2_seq", "a_ts", "b2_ts")


def streaming_pattern_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same matches projected to levels, drop and time span - on the stream."""
    return _followed(spark, tables_dir, "streaming_pattern_select").select(
        "sensor_id", "a_seq", "a_vc", "b1_vc", "b2_vc",
        (F.col("a_vc") - F.col("b2_vc")).alias("drop"),
        (F.col("b2_ts") - F.col("a_ts")).alias("span_s"))
