"""Bursts of failed logins on a stream that is out of order.

An attempt waits until no earlier one can come any more, then it is compared with
the attempts before it by the operator of the batch job. Only attempts that are
recent enough to be half of a later pair go on to the next micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.bursts import failure_pairs
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import Tables, carried_query, settled_rows
from tidewater.streaming.jobs import read_batches, run_available, write_batch

BURST_COLUMNS = "user_id bigint, first_time bigint, second_time bigint"
ATTEMPTS = "user_id bigint, event_time bigint, event_type string"


def failure_burst_query(logins: DataFrame, output_dir: str, checkpoint: str,
                        max_gap_s: int = 2, delay_s: int = 6, trigger: dict | None = None):
    """Pairs of adjacent failed logins per user within ``max_gap_s`` seconds,
    on a feed up to ``delay_s`` seconds out of order (the watermark delay).
    What is carried between micro-batches lies in ``<output_dir>-state``."""

    def step(df: DataFrame, newest: int | None, tables: Tables) -> None:
        with settled_rows(df, newest, tables, ATTEMPTS, "event_time", delay_s) as (ready, before, now):
            rows = ready.unionByName(tables.before("recent", ATTEMPTS)).persist()
            try:
                pairs = failure_pairs(rows, max_gap_s)
                write_batch(pairs if before is None else pairs.where(F.col("second_time") > before), output_dir, tables.epoch_id)
                tables.write("recent", rows.where(F.col("event_time") > F.lit(now).cast("bigint") - max_gap_s))
            finally:
                rows.unpersist()

    return carried_query(logins.select("user_id", "event_time", "event_type"), output_dir + "-state", checkpoint, "event_time", step, trigger)


def streaming_login_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure pairs found while the login log streams in.  Attempts within
    the watermark delay of the newest event wait until later data moves the
    watermark past them."""
    root = work_dir(spark, "streaming_login_failure_bursts")
    out = os.path.join(root, "bursts")
    run_available(failure_burst_query(stream_table(spark, tables_dir, "login_events"), out, os.path.join(root, "checkpoint")))
    return read_batches(spark, out, BURST_COLUMNS).drop("batch_id")
