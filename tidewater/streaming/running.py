"""Top-k levels and count windows per key on a stream, continuing across
micro-batches and restarts; :mod:`tidewater.streaming.totals` has running totals.

Each micro-batch runs the operator of the batch job, which spreads a busy key over
tasks, on its own readings and the few earlier ones of each key that later results
need.  Batches must arrive in ``seq`` order; the results then equal the batch jobs
of the same name.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.counts import sliding_count_windows, tumbling_count_windows
from tidewater.operators.topk import running_top_k
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import Tables, carried_query
from tidewater.streaming.jobs import read_batches, run_available, write_batch

#: ``counted``: how many readings a carried one stands for, itself included.
READINGS = "seq bigint, sensor_id string, ts bigint, vc int, counted bigint"


@dataclass(frozen=True)
class RunningKind:
    """``values(rows, after)`` gives the results that readings later than ``after``
    bring; ``keep(rows)`` the readings that later results need."""

    output: str
    values: Callable[[DataFrame, int | None], DataFrame]
    keep: Callable[[DataFrame], DataFrame]


def _later(rows: DataFrame, after: int | None) -> DataFrame:
    return rows if after is None else rows.where(F.col("seq") > after)


def _highest(k: int) -> Callable[[DataFrame], DataFrame]:
    place = Window.partitionBy("sensor_id").orderBy(F.desc("vc"))
    return lambda rows: rows.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= k).drop("_n")


def _latest(count: int) -> Callable[[DataFrame], DataFrame]:
    """The last ``count`` readings of each sensor, the first of them standing for
    all that came before it."""

    def keep(rows: DataFrame) -> DataFrame:
        place = Window.partitionBy("sensor_id").orderBy(F.desc("seq"))
        last = rows.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= count)
        size = rows.groupBy(F.col("sensor_id").alias("_key")).agg(F.sum("counted").alias("_all"), F.least(F.count(F.lit(1)), F.lit(count)).alias("_kept"))
        first = F.when(F.col("_n") == F.col("_kept"), F.col("_all") - F.col("_kept") + 1).otherwise(F.lit(1))
        return last.join(size, F.col("sensor_id").eqNullSafe(F.col("_key"))).withColumn("counted", first.cast("bigint"))

    return keep


def kinds(k: int = 3, size: int = 5, slide: int = 2) -> dict[str, RunningKind]:
    counted = F.col("counted")
    return {
        "running_top_k": RunningKind(
            "seq long, sensor_id string, top_vc array<int>",
            lambda rows, after: _later(running_top_k(rows, "sensor_id", "seq", "vc", k), after), _highest(k)),
        "count_window_tumbling": RunningKind(
            "sensor_id string, window_no long, first_seq long, first_ts long, vc_sum long",
            lambda rows, after: tumbling_count_windows(rows, "sensor_id", "seq", "vc", size, counted=counted, after=after), _latest(size)),
        "count_window_sliding": RunningKind(
            "sensor_id string, seq long, row_no long, vc_sum long",
            lambda rows, after: _later(sliding_count_windows(rows, "sensor_id", "seq", "vc", size, slide, counted), after), _latest(size)),
    }


def running_query(rows: DataFrame, kind: RunningKind, output_dir: str, checkpoint: str,
                  trigger: dict | None = None):
    """Write the results of ``kind`` over a stream of readings, a folder per
    micro-batch, to ``output_dir``; what is carried lies in ``<output_dir>-state``."""
    names = [field.split()[0] for field in kind.output.split(", ")]

    def step(df: DataFrame, newest: int | None, tables: Tables) -> None:
        every = df.withColumn("counted", F.lit(1).cast("bigint")).unionByName(tables.before("carried", READINGS)).persist()
        try:
            write_batch(kind.values(every, tables.newest).select(*names), output_dir, tables.epoch_id)
            tables.write("carried", kind.keep(every).select("seq", "sensor_id", "ts", "vc", "counted"))
        finally:
            every.unpersist()

    return carried_query(rows.select("seq", "sensor_id", "ts", "vc"), output_dir + "-state", checkpoint, "seq", step, trigger)


def stream_inputs(stream: DataFrame) -> DataFrame:
    """The input rows a kind takes: readings with a level."""
    return stream.where(F.col("vc").isNotNull())


def _run(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    kind = kinds()[name]
    root = work_dir(spark, f"streaming_{name}")
    out = os.path.join(root, "out")
    run_available(running_query(stream_inputs(stream_table(spark, tables_dir, "sensor_readings")), kind, out, os.path.join(root, "checkpoint")))
    return read_batches(spark, out, kind.output).drop("batch_id")


def streaming_running_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the three highest levels so far of its sensor, streamed."""
    return _run(spark, tables_dir, "running_top_k")


def streaming_count_window_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level sums of each completed block of 5 readings of a sensor, streamed."""
    return _run(spark, tables_dir, "count_window_tumbling")


def streaming_count_window_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every second reading of a sensor, the sum of its last 5, streamed."""
    return _run(spark, tables_dir, "count_window_sliding")
