"""Click sessions on a stream, corrected by rows that come late.

A session is written once the clock has passed its end. A late row may still open
a session, extend one or join several: the written ones that it touches are
withdrawn, merged with it, and written again. So every row counts, however late,
and the result equals that of the batch job for any split into micro-batches.

The clock is the middle of a micro-batch's event times, so a few rows dated far
ahead cannot move it. If it is ever wrong, sessions are written too early and
corrected by the rows that follow.

Written sessions lie in a folder per micro-batch and day they cover. A
micro-batch reads only the days that its own rows touch, not all that was written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sessions import gap_sessions
from tidewater.plans.clicks import PAGE_VIEW
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import Tables, at_end, carried_query
from tidewater.streaming.jobs import run_available

SESSION = "user_id bigint, session_start bigint, session_end bigint, events bigint, page_views bigint"
WRITTEN = SESSION + ", valid boolean, batch_id bigint, day bigint"
DAY = 86400


def _day(seconds: Column) -> Column:
    return F.floor(seconds / F.lit(DAY))


def _merged(pieces: DataFrame) -> DataFrame:
    return gap_sessions(pieces, ["user_id"], "session_start", F.col("session_end"),
                        {"events": F.col("events"), "page_views": F.col("page_views")})


def _current(written: DataFrame) -> DataFrame:
    """The latest version of every written session, without withdrawn ones."""
    version = F.struct("batch_id", "valid", "session_end", "events", "page_views")
    return written.groupBy("user_id", "session_start").agg(F.max(version).alias("_v")).where("_v.valid") \
        .select("user_id", "session_start", "_v.session_end", "_v.events", "_v.page_views")


def _written(tables: Tables) -> DataFrame:
    return tables.spark.read.schema(WRITTEN).parquet(tables.path("sessions")).where(F.col("batch_id") < tables.epoch_id)


def _touched(tables: Tables, fresh: DataFrame) -> DataFrame:
    """Written sessions that overlap or touch a new piece of their user."""
    if not tables.epoch_id:
        return tables.spark.createDataFrame([], SESSION)
    days = fresh.select(F.explode(F.sequence(_day(F.col("session_start")), _day(F.col("session_end"))))).distinct().collect()
    near = _current(_written(tables).where(F.col("day").isin([row[0] for row in days])))
    piece = fresh.select(F.col("user_id").alias("_user"), F.col("session_start").alias("_start"), F.col("session_end").alias("_end"))
    return near.join(piece, (F.col("user_id") == F.col("_user")) & (F.col("session_start") <= F.col("_end"))
                     & (F.col("_start") <= F.col("session_end")), "left_semi")


def sessions_query(clicks: DataFrame, root: str, checkpoint: str, gap: int = 1800, trigger: dict | None = None):
    """Write the sessions of a click log below ``root`` as they close."""

    def step(df: DataFrame, newest: int | None, tables: Tables) -> None:
        now = df.agg(F.percentile_approx("ts", 0.5)).first()[0]
        rows = df.select("user_id", F.col("ts").alias("session_start"), (F.col("ts") + gap).alias("session_end"), F.lit(1).cast("bigint").alias("events"),
                         F.coalesce((F.col("behavior") == PAGE_VIEW).cast("bigint"), F.lit(0)).alias("page_views"))
        fresh = _merged(rows).persist()
        touched = _touched(tables, fresh).persist()
        merged = (_merged(fresh.unionByName(tables.before("open", SESSION)).unionByName(touched)) if tables.epoch_id else fresh).persist()
        try:
            closed = F.coalesce(F.col("session_end") <= F.lit(now), F.lit(False))
            changes = merged.where(closed).withColumn("valid", F.lit(True)).unionByName(touched.withColumn("valid", F.lit(False)))
            by_day = changes.withColumn("day", F.explode(F.sequence(_day(F.col("session_start")), _day(F.col("session_end")))))
            by_day.write.mode("overwrite").partitionBy("day").parquet(os.path.join(tables.path("sessions"), f"batch_id={tables.epoch_id}"))
            tables.write("open", merged.where(~closed))
        finally:
            for frame in (fresh, touched, merged):
                frame.unpersist()

    return carried_query(clicks.select("user_id", "behavior", "ts"), root, checkpoint, "ts", step, trigger)


def all_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Valid sessions and, the input having ended, those still open."""
    last = at_end(spark, root)
    sessions = _current(_written(last)).unionByName(last.before("open", SESSION))
    return sessions.select("user_id", F.timestamp_seconds("session_start").alias("session_start"),
                           F.timestamp_seconds("session_end").alias("session_end"), "events", "page_views")


def streaming_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user, cut by more than 30 minutes of silence."""
    root = work_dir(spark, "streaming_user_sessions")
    run_available(sessions_query(stream_table(spark, tables_dir, "user_behavior"), root, os.path.join(root, "checkpoint")))
    return all_sessions(spark, root)
