"""Time windows and sessions counted on streams, exactly as the batch jobs do.

Every row is judged by the newest event time that came before it, so the counts
do not depend on how the input is split into micro-batches. A window or session
is written once, when no further row can count in it; the end of the input closes
the rest. Only open windows are handed to the next micro-batch, as one count per
key; see :mod:`tidewater.streaming.carry`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timefn import window_start
from tidewater.functions.words import explode_words
from tidewater.operators.sessions import gap_sessions
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import at_end, carried_query, with_newest_before, written
from tidewater.streaming.jobs import run_available

SPAN = "begin bigint, end bigint, count bigint"
SECOND = 1_000_000


def _on_time(limit: Column) -> Column:
    return F.coalesce(F.col("newest_before") < limit, F.lit(True))


def windows_step(key: str, rows_of: Callable, size: int, slide: int, delay: int = 0):
    """Count rows in windows of ``size`` that start at multiples of ``slide``.

    A row is left out of a window whose end some earlier row had passed by
    ``delay`` or more.
    """

    def step(df: DataFrame, newest: int | None, tables) -> None:
        last = window_start(F.col("t"), slide)
        begins = F.explode(F.array(*[last - F.lit(k * slide) for k in range(-(-size // slide))]))
        rows = rows_of(df, tables).withColumn("begin", begins).withColumn("end", F.col("begin") + size)
        counted = rows.where((F.col("end") > F.col("t")) & _on_time(F.col("end") + delay)) \
            .groupBy(key, "begin", "end").agg(F.count(F.lit(1)).alias("count"))
        totals = counted.unionByName(tables.before("open", f"{key} string, {SPAN}")) \
            .groupBy(key, "begin", "end").agg(F.sum("count").alias("count"))
        tables.split(totals, F.col("end") + delay <= F.lit(newest), "closed", "open")

    return step


def sessions_step(key: str, rows_of: Callable, gap: int, delay: int | None = None):
    """Count rows in sessions that end after ``gap`` without a row of the key.

    With a ``delay``, a row is left out if some earlier row had passed the end of
    a session of its own by that much; without one, times never go back.
    """

    def step(df: DataFrame, newest: int | None, tables) -> None:
        rows = rows_of(df, tables)
        if delay is not None:
            rows = rows.where(_on_time(F.col("t") + gap + delay))
        pieces = rows.select(key, F.col("t").alias("begin"), (F.col("t") + gap).alias("end"), F.lit(1).cast("bigint").alias("count")) \
            .unionByName(tables.before("open", f"{key} string, {SPAN}"))
        merged = gap_sessions(pieces, [key], "begin", F.col("end"), {"count": F.col("count")})
        reach = 1 if delay is None else gap + delay  # rows to come are newer than the newest less this
        tables.split(merged.select(key, F.col("session_start").alias("begin"), F.col("session_end").alias("end"), "count"),
                     F.col("end") + reach <= F.lit(newest), "closed", "open")

    return step


def timed_words(lines: DataFrame) -> DataFrame:
    """Word occurrences with their arrival time ``t`` in microseconds."""
    return explode_words(lines, keep=("arrival_ts",)).select("word", F.unix_micros("arrival_ts").alias("t"))


def _words(df: DataFrame, tables) -> DataFrame:
    return df.withColumn("newest_before", F.lit(None).cast("bigint"))


def timed_readings(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "sensor_id", F.col("ts").alias("t"))


def _readings(df: DataFrame, tables) -> DataFrame:
    return with_newest_before(df, tables, "seq", "t")


def tumbling_words(size: int = 10 * SECOND):
    return windows_step("word", _words, size, size)


def sliding_words(size: int = 6 * SECOND, slide: int = 3 * SECOND):
    return windows_step("word", _words, size, slide)


def session_words(gap: int = 5 * SECOND):
    return sessions_step("word", _words, gap)


def sliding_readings(size: int = 6, slide: int = 3, delay: int = 2):
    return windows_step("sensor_id", _readings, size, slide, delay)


def session_readings(gap: int = 5, delay: int = 2):
    return sessions_step("sensor_id", _readings, gap, delay)


def all_windows(spark: SparkSession, root: str, key: str, kind: str = "window") -> DataFrame:
    """Written windows and, the input having ended, those still open."""
    schema = f"{key} string, {SPAN}"
    spans = written(spark, root, "closed", schema).unionByName(at_end(spark, root).before("open", schema))
    moment = F.timestamp_micros if key == "word" else F.timestamp_seconds
    return spans.select(key, moment("begin").alias(f"{kind}_start"), moment("end").alias(f"{kind}_end"), "count")


def _run(spark: SparkSession, name: str, rows: DataFrame, step, kind: str = "window") -> DataFrame:
    root = work_dir(spark, name)
    run_available(carried_query(rows, root, os.path.join(root, "checkpoint"), "t", step))
    return all_windows(spark, root, "word" if "word" in rows.columns else "sensor_id", kind)


def streaming_arrival_tumbling_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word and 10-second arrival window."""
    return _run(spark, "streaming_arrival_tumbling_words", timed_words(stream_table(spark, tables_dir, "word_lines")), tumbling_words())


def streaming_arrival_sliding_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word in 6-second arrival windows, one every 3 seconds;
    ``total`` adds up the one that each occurrence carries."""
    counts = _run(spark, "streaming_arrival_sliding_words", timed_words(stream_table(spark, tables_dir, "word_lines")), sliding_words())
    return counts.withColumn("total", F.col("count"))


def streaming_arrival_session_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word in sessions that 5 seconds without the word end."""
    return _run(spark, "streaming_arrival_session_words", timed_words(stream_table(spark, tables_dir, "word_lines")), session_words(), "session")


def streaming_event_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor in 6-second event windows, one every 3 seconds."""
    return _run(spark, "streaming_event_sliding", timed_readings(stream_table(spark, tables_dir, "sensor_readings")), sliding_readings())


def streaming_event_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor in event-time sessions with a 5-second gap."""
    return _run(spark, "streaming_event_session", timed_readings(stream_table(spark, tables_dir, "sensor_readings")), session_readings(), "session")
