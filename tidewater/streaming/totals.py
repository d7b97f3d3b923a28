"""Running totals on a stream: one output row per input row, for any key size.

Each micro-batch runs the same ordered scan as the batch job, which cuts the rows
of a hot key into ranges. What a key has added up so far goes in front of its rows
as one more row, so a scan goes on where the last micro-batch stopped, and no task
sees all rows of a key. State is one row per key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.words import explode_words
from tidewater.operators.scan import BUCKET_COL, Scan, add_order_buckets, ordered_scan
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import Tables, carried_query, written
from tidewater.streaming.jobs import run_available

BEFORE_ALL = -(2**62)  # place of the carried row, ahead of every arrival


@dataclass(frozen=True)
class Running:
    """``scans`` over the rows of ``key`` in ``order``; ``state`` has their types
    and ``result`` the columns made of them."""

    key: str
    order: tuple[str, ...]
    scans: tuple[Scan, ...]
    state: str
    result: tuple[Column, ...]
    columns: str


AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def _sum_of_levels(name: str = "vc_sum") -> Scan:
    return Scan(name, "sum", F.col("vc").cast("bigint"))


def running_sum() -> Running:
    return Running("sensor_id", ("seq",), (_sum_of_levels(),), "vc_sum bigint",
                   (F.col("seq"), F.col("sensor_id"), F.col("vc_sum")), "seq bigint, sensor_id string, vc_sum bigint")


def running_avg() -> Running:
    return Running("sensor_id", ("seq",), (_sum_of_levels(), Scan("n", "sum", F.lit(1).cast("bigint"))), "vc_sum bigint, n bigint",
                   (F.col("seq"), F.col("sensor_id"), (F.col("vc_sum") / F.col("n")).alias("vc_avg")), "seq bigint, sensor_id string, vc_avg double")


def running_reduce() -> Running:
    return Running("sensor_id", ("seq",), (_sum_of_levels(), Scan("first", "min", F.struct("seq", "ts"))),
                   "vc_sum bigint, first struct<seq:bigint,ts:bigint>",
                   (F.col("seq"), F.col("sensor_id"), F.col("first.ts").alias("first_ts"), F.col("vc_sum")),
                   "seq bigint, sensor_id string, first_ts bigint, vc_sum bigint")


def running_max_by() -> Running:
    return Running("sensor_id", ("seq",), (Scan("best", "max", F.struct("vc", "seq", "ts")),), "best struct<vc:int,seq:bigint,ts:bigint>",
                   (F.col("seq"), F.col("sensor_id"), F.col("best.seq").alias("best_seq"), F.col("best.ts").alias("best_ts"), F.col("best.vc").alias("best_vc")),
                   "seq bigint, sensor_id string, best_seq bigint, best_ts bigint, best_vc int")


def running_word_count() -> Running:
    return Running("word", ("line_id", "pos"), (Scan("running_count", "sum", F.lit(1).cast("bigint")),), "running_count bigint",
                   (F.col("line_id"), F.col("pos"), F.col("word"), F.col("running_count")), "line_id bigint, pos int, word string, running_count bigint")


def totals_query(rows: DataFrame, running: Running, root: str, checkpoint: str, trigger: dict | None = None):
    """Write the running values of every row to ``<root>/values``."""
    key, (first, *rest) = running.key, running.order
    state = f"{key} string, {running.state}"
    names = [scan.name for scan in running.scans]

    def step(df: DataFrame, newest: int | None, tables: Tables) -> None:
        own = df.select(key, *running.order, *[scan.expr.alias(scan.name) for scan in running.scans])
        carried = tables.before("totals", state).withColumn(first, F.lit(BEFORE_ALL))
        every = own.unionByName(carried, allowMissingColumns=True).persist()
        try:
            ranges = add_order_buckets(every, first, bounds_from=df)
            scanned = ordered_scan(ranges, [key], list(running.order), [Scan(scan.name, scan.op, F.col(scan.name)) for scan in running.scans])
            tables.write("values", scanned.where(F.col(first) != BEFORE_ALL).drop(BUCKET_COL).select(*running.result))
            tables.write("totals", every.groupBy(key).agg(*[AGGREGATES[scan.op](scan.name).alias(scan.name) for scan in running.scans]).select(key, *names))
        finally:
            every.unpersist()

    return carried_query(rows, root, checkpoint, first, step, trigger)


def readings_with_level(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("vc").isNotNull())


def word_occurrences(stream: DataFrame) -> DataFrame:
    return explode_words(stream, keep=("line_id",))


def _run(spark: SparkSession, name: str, rows: DataFrame, running: Running) -> DataFrame:
    root = work_dir(spark, name)
    run_available(totals_query(rows, running, root, os.path.join(root, "checkpoint")))
    return written(spark, root, "values", running.columns)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_with_level(stream_table(spark, tables_dir, "sensor_readings"))


def streaming_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, its sensor's level sum so far."""
    return _run(spark, "streaming_running_sum", _readings(spark, tables_dir), running_sum())


def streaming_running_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, its sensor's mean level so far."""
    return _run(spark, "streaming_running_avg", _readings(spark, tables_dir), running_avg())


def streaming_running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the running level sum with the sensor's first ts."""
    return _run(spark, "streaming_running_reduce", _readings(spark, tables_dir), running_reduce())


def streaming_running_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the best reading so far of its sensor, later ones winning ties."""
    return _run(spark, "streaming_running_max_by", _readings(spark, tables_dir), running_max_by())


def streaming_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word occurrence, the count of the word so far."""
    return _run(spark, "streaming_running_word_count", word_occurrences(stream_table(spark, tables_dir, "word_lines")), running_word_count())
