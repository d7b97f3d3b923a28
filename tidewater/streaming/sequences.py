"""Sequence patterns on streams, with the operators of the batch jobs.

A reading waits until no earlier one of its sensor can come any more; the
watermark, two seconds behind the newest event time, tells when. Settled readings
are matched in order, after a short tail of the sensor's earlier readings: just
those that a match still to come may need. What ends in the tail was found
before. Rows behind the watermark are ignored, judged one by one, so the matches
do not depend on the split into micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import patterns as P
from tidewater.operators.watermark import behind_watermark
from tidewater.plans.sensor_patterns import WITHIN_S, high, low
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import at_end, carried_query, with_newest_before, written
from tidewater.streaming.jobs import run_available

ROWS = "seq bigint, sensor_id string, ts bigint, vc int"


@dataclass(frozen=True)
class Pattern:
    """``find`` gives the matches in a sequence; column ``end`` is the time of a
    match's last reading. ``tail(rows, settled)`` keeps what later matches need."""

    find: Callable[[DataFrame], DataFrame]
    end: str
    tail: Callable[[DataFrame, Column], DataFrame]
    columns: str


def last_rows(count: int, also_last: bool = False) -> Callable[[DataFrame, Column], DataFrame]:
    """Per sensor, the last ``count`` high readings, and the last reading of all."""

    def tail(rows: DataFrame, settled: Column) -> DataFrame:
        newest = [F.desc("ts"), F.desc("seq")]
        highs = rows.where(high()).withColumn("_n", F.row_number().over(Window.partitionBy("sensor_id").orderBy(*newest))) \
            .where(F.col("_n") <= count).drop("_n")
        if not also_last:
            return highs
        last = rows.groupBy("sensor_id").agg(F.max_by(F.struct("seq", "ts", "vc"), F.struct("ts", "seq")).alias("_r")) \
            .select("_r.seq", "sensor_id", "_r.ts", "_r.vc").where(~high())
        return highs.unionByName(last)

    return tail


def recent(seconds: int, of: Callable[[], Column]) -> Callable[[DataFrame, Column], DataFrame]:
    """The readings that a match of at most ``seconds`` may still begin in."""
    return lambda rows, settled: rows.where(of() & (F.col("ts") > settled - seconds))


def times(count: int = 2) -> Pattern:
    """Every ``count`` successive high readings of a sensor."""
    return Pattern(lambda rows: P.runs_of_a(P.prepare(rows), high(), count, count).drop("n"), "last_ts", last_rows(count - 1),
                   "sensor_id string, member_seqs array<bigint>, first_ts bigint, last_ts bigint")


def times_or_more(count: int = 2, within_s: int = WITHIN_S) -> Pattern:
    """Every run of ``count`` or more successive high readings within a time."""
    return Pattern(lambda rows: P.runs_within(rows, high(), count, within_s), "last_ts", recent(within_s, high),
                   "sensor_id string, member_seqs array<bigint>, n_members int, first_ts bigint, last_ts bigint")


def followed_directly(most: int = 3) -> Pattern:
    """Up to ``most`` successive high readings with one that is not high right after."""
    return Pattern(lambda rows: P.runs_followed_by(P.prepare(rows), high(), ~high(), 1, most), "next_ts", last_rows(most, also_last=True),
                   "sensor_id string, loop_seqs array<bigint>, next_seq bigint, first_ts bigint, next_ts bigint")


def followed_within(within_s: int = 600) -> Pattern:
    """A high reading and the next two low ones, at most ``within_s`` later."""

    def find(rows: DataFrame) -> DataFrame:
        found = P.followed_by_twice(P.prepare(rows), high(), low())
        return found.select("sensor_id", "a_seq", "b1_seq", "b2_seq", "a_ts", "b2_ts").where(F.col("b2_ts") - F.col("a_ts") <= within_s)

    return Pattern(find, "b2_ts", recent(within_s, lambda: high() | low()),
                   "sensor_id string, a_seq bigint, b1_seq bigint, b2_seq bigint, a_ts bigint, b2_ts bigint")


def _new_matches(pattern: Pattern, rows: DataFrame, settled: int | None) -> DataFrame:
    found = pattern.find(rows)
    return found if settled is None else found.where(F.col(pattern.end) > settled)


def pattern_query(readings: DataFrame, pattern: Pattern, root: str, checkpoint: str, delay: int = 2, trigger: dict | None = None):
    """Write the matches of ``pattern`` to ``<root>/matches`` as readings settle."""

    def settled_by(newest: int | None) -> int | None:
        return None if newest is None else newest - delay - 1

    def step(df: DataFrame, newest: int | None, tables) -> None:
        kept = with_newest_before(df, tables).where(F.col("vc").isNotNull() & ~behind_watermark(F.col("newest_before"), F.col("ts"), delay))
        waiting = kept.drop("newest_before").unionByName(tables.before("waiting", ROWS)).persist()
        settled = F.lit(settled_by(newest)).cast("bigint")
        ready = F.coalesce(F.col("ts") <= settled, F.lit(False))
        rows = waiting.where(ready).unionByName(tables.before("tail", ROWS)).persist()
        try:
            tables.write("waiting", waiting.where(~ready))
            tables.write("matches", _new_matches(pattern, rows, settled_by(tables.newest)))
            tables.write("tail", pattern.tail(rows, settled))
        finally:
            rows.unpersist()
            waiting.unpersist()

    return carried_query(readings.select("seq", "sensor_id", "ts", "vc"), root, checkpoint, "ts", step, trigger)


def all_matches(spark: SparkSession, pattern: Pattern, root: str, delay: int = 2) -> DataFrame:
    """Written matches and, the input having ended, those of waiting readings."""
    last = at_end(spark, root)
    rows = last.before("waiting", ROWS).unionByName(last.before("tail", ROWS))
    ending = _new_matches(pattern, rows, None if last.newest is None else last.newest - delay - 1)
    return written(spark, root, "matches", pattern.columns).unionByName(ending)


def _run(spark: SparkSession, tables_dir: str, name: str, pattern: Pattern) -> DataFrame:
    root = work_dir(spark, name)
    run_available(pattern_query(stream_table(spark, tables_dir, "sensor_readings"), pattern, root, os.path.join(root, "checkpoint")))
    return all_matches(spark, pattern, root)


def streaming_pattern_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two successive high readings of a sensor."""
    return _run(spark, tables_dir, "streaming_pattern_times", times())


def streaming_pattern_times_or_more(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of at least two successive high readings within 10 seconds."""
    return _run(spark, tables_dir, "streaming_pattern_times_or_more", times_or_more())


def streaming_pattern_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One to three successive high readings with one that is not high right after."""
    return _run(spark, tables_dir, "streaming_pattern_next", followed_directly())


def streaming_pattern_followed_by_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A high reading and the next two low ones within 10 minutes."""
    return _run(spark, tables_dir, "streaming_pattern_followed_by_within", followed_within())
