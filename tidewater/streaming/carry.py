"""State of a stream kept in tables and handed from micro-batch to micro-batch.

Spark's watermark moves once per micro-batch, so what it drops depends on how
the input was split. Jobs whose result must not depend on that judge each row by
the newest event time that arrived before it, in whatever micro-batch, and work
on a micro-batch with ordinary batch operators, which spread hot keys.

Each micro-batch writes its tables to folders of its own and reads those of the
one before. A batch replayed after a failure writes the same folders again, so
nothing is lost or counted twice. Once the input has ended, :func:`at_end` gives
what was still open.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.watermark import with_prior_max
from tidewater.streaming.jobs import _last_batch, _start, read_batches, write_batch

CLOCK = "newest bigint"


class Tables:
    """The tables below ``root`` as micro-batch ``epoch_id`` finds them."""

    def __init__(self, spark: SparkSession, root: str, epoch_id: int):
        self.spark, self.root, self.epoch_id = spark, root, epoch_id
        clock = self.before("clock", CLOCK).first()
        self.newest: int | None = clock[0] if clock else None

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def before(self, name: str, schema: str) -> DataFrame:
        """What the previous micro-batch left in ``name``; empty for the first."""
        last = _last_batch(self.spark, self.path(name), schema, self.epoch_id)
        return self.spark.createDataFrame([], schema) if last is None else last

    def write(self, name: str, rows: DataFrame) -> None:
        write_batch(rows, self.path(name), self.epoch_id)

    def split(self, rows: DataFrame, done, output: str, rest: str) -> None:
        """Write the rows that are ``done`` to one table, all others to another."""
        rows, done = rows.persist(), F.coalesce(done, F.lit(False))
        try:
            self.write(output, rows.where(done))
            self.write(rest, rows.where(~done))
        finally:
            rows.unpersist()


def carried_query(rows: DataFrame, root: str, checkpoint: str, time: str, step: Callable[[DataFrame, int | None, Tables], None],
                  trigger: dict | None = None):
    """Run ``step(rows, newest, tables)`` on every micro-batch.

    ``newest`` is the greatest value of the whole-number column ``time`` so far,
    this micro-batch included; ``tables.newest`` leaves it out.
    """

    def batch(df: DataFrame, epoch_id: int) -> None:
        tables = Tables(df.sparkSession, root, epoch_id)
        df = df.persist()
        try:
            times = [t for t in (tables.newest, df.agg(F.max(time)).first()[0]) if t is not None]
            newest = max(times, default=None)
            step(df, newest, tables)
            tables.write("clock", tables.spark.createDataFrame([(newest,)], CLOCK).coalesce(1))
        finally:
            df.unpersist()

    return _start(rows.writeStream.foreachBatch(batch), checkpoint, trigger)


def at_end(spark: SparkSession, root: str) -> Tables:
    """The tables as the last micro-batch left them."""
    last = read_batches(spark, os.path.join(root, "clock"), CLOCK).agg(F.max("batch_id")).first()[0]
    return Tables(spark, root, last + 1)


def written(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All rows that micro-batches have written to ``name``."""
    return read_batches(spark, os.path.join(root, name), schema).drop("batch_id")


def with_newest_before(rows: DataFrame, tables: Tables, order: str = "seq", time: str = "ts") -> DataFrame:
    """Add ``newest_before``: the greatest ``time`` of all rows that came earlier
    in ``order``, also in earlier micro-batches; null for the very first row."""
    found = with_prior_max(rows, order, time, "newest_before", n_buckets=1 if rows.isEmpty() else None)
    return found.withColumn("newest_before", F.greatest("newest_before", F.lit(tables.newest).cast("bigint")))


@contextmanager
def settled_rows(df: DataFrame, newest: int | None, tables: Tables, schema: str, time: str, delay: int) -> Iterator[tuple[DataFrame, int | None, int | None]]:
    """The rows that nothing can come before any more, as rows come at most
    ``delay`` late, and up to which time that held before this micro-batch and
    holds now. The others wait in table ``waiting``; rows later still are ignored."""
    before, now = (None if n is None else n - delay - 1 for n in (tables.newest, newest))
    fresh = df if before is None else df.where(F.col(time) > before)
    every = fresh.unionByName(tables.before("waiting", schema)).persist()
    settled = F.coalesce(F.col(time) <= F.lit(now).cast("bigint"), F.lit(False))
    try:
        tables.write("waiting", every.where(~settled))
        yield every.where(settled), before, now
    finally:
        every.unpersist()
