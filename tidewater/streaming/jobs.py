"""Structured Streaming jobs.

Each ``*_query`` function takes a streaming DataFrame, output folders and a
checkpoint folder, and starts a query; restarting it with the same
checkpoint resumes exactly where it stopped.  Sinks are either Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` writes that
replace the folder of their batch id, so a replayed batch rewrites the same
files instead of adding copies.

The functions named after the jobs run the query over the event tables
until all available data is processed (``availableNow``) and return the
final result read back from the sink.  Their working folders are created
below the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions.words import explode_words
from tidewater.operators.reconcile import payments_of
from tidewater.session import work_dir
from tidewater.shipping import ship_package_code
from tidewater.sources.feed import split_feed
from tidewater.sources.tables import stream_table
from tidewater.streaming import state as S

# --- shared pieces -------------------------------------------------------------------


def _batch_path(root: str, epoch_id: int) -> str:
    return os.path.join(root, f"batch_id={epoch_id}")


def write_batch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write micro-batch ``epoch_id`` to its own folder below ``root``.

    The folder belongs to this query's output: a batch replayed after a
    failure rewrites the same folder, which is what makes the sink
    idempotent.  Nothing outside the batch's own folder is touched.
    """
    df.write.mode("overwrite").parquet(_batch_path(root, epoch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch folders below ``root`` with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(root)


def _last_batch(spark: SparkSession, root: str, schema: str, epoch_id: int):
    """What the micro-batch before ``epoch_id`` wrote, or None for the first."""
    return spark.read.schema(schema).parquet(_batch_path(root, epoch_id - 1)) if epoch_id else None


def past(delay_s: int) -> str:
    """Watermark delay that still takes rows exactly ``delay_s`` late: Spark
    drops rows at the watermark as well as those behind it."""
    return f"{delay_s * 1000 + 1} milliseconds"


def run_available(query, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    if query.isActive:
        query.stop()


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- sensor feed ingest --------------------------------------------------------------

READING_COLUMNS = "feed_partition int, feed_offset bigint, sensor_id string, ts bigint, vc int, " \
                  "arrival_ts timestamp"
QUARANTINE_COLUMNS = "feed_partition int, feed_offset bigint, arrival_ts timestamp, line string"


def feed_ingest_query(feed: DataFrame, readings_dir: str, quarantine_dir: str, checkpoint: str,
                      trigger: dict | None = None):
    """Parse raw messages; valid readings and quarantined messages go to two
    tables, each written per micro-batch, together holding every message once."""

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        try:
            good, bad = split_feed(df)
            write_batch(good, readings_dir, epoch_id)
            write_batch(bad.select("feed_partition", "feed_offset", "arrival_ts", "line"),
                        quarantine_dir, epoch_id)
        finally:
            df.unpersist()

    return _start(feed.writeStream.foreachBatch(batch), checkpoint, trigger)


def sensor_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings parsed from the raw sensor feed, streamed from its start."""
    root = work_dir(spark, "sensor_feed_ingest")
    readings_dir, quarantine_dir = os.path.join(root, "readings"), os.path.join(root, "quarantine")
    q = feed_ingest_query(stream_table(spark, tables_dir, "sensor_feed"), readings_dir,
                          quarantine_dir, os.path.join(root, "checkpoint"))
    run_available(q)
    return read_batches(spark, readings_dir, READING_COLUMNS).drop("batch_id")


# --- word count ----------------------------------------------------------------------


def word_count_query(lines: DataFrame, output_dir: str, checkpoint: str,
                     trigger: dict | None = None):
    """Running word totals; every micro-batch writes the new totals of the
    words it touched.  The totals live in Spark's checkpointed state."""
    counts = explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch_id: write_batch(df, output_dir, epoch_id)), checkpoint, trigger)


def latest_totals(spark: SparkSession, root: str, schema: str, keys: list[str],
                  value: str) -> DataFrame:
    """The newest total per key over all written micro-batches."""
    b = read_batches(spark, root, schema)
    return b.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals after the whole text feed has streamed."""
    root = work_dir(spark, "streaming_word_count")
    out = os.path.join(root, "totals")
    run_available(word_count_query(stream_table(spark, tables_dir, "word_lines"), out,
                                   os.path.join(root, "checkpoint")))
    return latest_totals(spark, out, "word string, count bigint", ["word"], "count")


# --- channel and behaviour counts ----------------------------------------------------


def channel_counts_query(events: DataFrame, output_dir: str, checkpoint: str,
                         trigger: dict | None = None):
    """Running event totals per (channel, behavior), new totals per micro-batch."""
    counts = events.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch_id: write_batch(df, output_dir, epoch_id)), checkpoint, trigger)


def streaming_channel_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_channel_behavior_counts")
    out = os.path.join(root, "totals")
    run_available(channel_counts_query(stream_table(spark, tables_dir, "marketing_events"), out,
                                       os.path.join(root, "checkpoint")))
    return latest_totals(spark, out, "channel string, behavior string, events bigint",
                         ["channel", "behavior"], "events")


# --- page views and unique visitors --------------------------------------------------

TOTALS_COLUMNS = "page_views bigint, unique_visitors bigint"


def unique_visitors_query(clicks: DataFrame, output_dir: str, checkpoint: str,
                          trigger: dict | None = None):
    """Page-view and unique-visitor totals, updated every micro-batch.

    One branch passes every page view; the other keeps only a user's first
    page view, remembering seen users in Spark's checkpointed
    de-duplication state.  Each micro-batch adds its counts to the previous
    batch's totals and writes the new totals under its batch id.
    """
    pv = clicks.where(F.col("behavior") == "pv").select("user_id")
    tagged = pv.select(F.lit(0).alias("_new")).unionByName(
        pv.dropDuplicates(["user_id"]).select(F.lit(1).alias("_new")))

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        delta = df.agg(F.sum((F.col("_new") == 0).cast("long")).alias("dv"),
                       F.sum(F.col("_new").cast("long")).alias("du")).collect()[0]
        prev_v, prev_u = 0, 0
        last = _last_batch(spark, output_dir, TOTALS_COLUMNS, epoch_id)
        if last is not None:
            prev_v, prev_u = last.first()
        totals = spark.createDataFrame(
            [(prev_v + (delta["dv"] or 0), prev_u + (delta["du"] or 0))], TOTALS_COLUMNS)
        write_batch(totals, output_dir, epoch_id)

    return _start(tagged.writeStream.foreachBatch(batch), checkpoint, trigger)


def streaming_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_unique_visitors")
    out = os.path.join(root, "totals")
    run_available(unique_visitors_query(stream_table(spark, tables_dir, "user_behavior"), out,
                                        os.path.join(root, "checkpoint")))
    b = read_batches(spark, out, TOTALS_COLUMNS)
    return b.orderBy(F.col("batch_id").desc()).limit(1).select("page_views", "unique_visitors")


# --- order reconciliation ------------------------------------------------------------

MATCH_COLUMNS = "order_id bigint, tx_id string, pay_time bigint, receipt_time bigint, " \
                "pay_channel string"


def reconciliation_query(order_events: DataFrame, receipts: DataFrame, output_dir: str,
                         checkpoint: str, trigger: dict | None = None):
    """Stream-stream inner join of payments and receipts on tx_id.

    Both sides stay in the join state until matched, whichever comes first
    and however far apart; matches are appended to a file sink.
    """
    pay = payments_of(order_events).select("order_id", F.col("tx_id").alias("_tx"),
                                           F.col("event_time").alias("pay_time"))
    rec = receipts.select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    matches = pay.join(rec, F.col("_tx") == F.col("tx_id"), "inner") \
        .select("order_id", "tx_id", "pay_time", "receipt_time", "pay_channel")
    return _start(matches.writeStream.format("parquet").option("path", output_dir)
                  .outputMode("append"), checkpoint, trigger)


def streaming_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_order_reconciliation")
    out = os.path.join(root, "matches")
    run_available(reconciliation_query(stream_table(spark, tables_dir, "order_events"),
                                       stream_table(spark, tables_dir, "receipt_events"), out,
                                       os.path.join(root, "checkpoint")))
    return spark.read.schema(MATCH_COLUMNS).parquet(out)


# --- sensor jump alerts --------------------------------------------------------------

ALERT_COLUMNS = "seq bigint, sensor_id string, ts bigint, vc int, prev_vc int"


def jump_alert_query(readings: DataFrame, output_dir: str, checkpoint: str, threshold: int = 10,
                     trigger: dict | None = None):
    """Jump alerts with each sensor's last level kept in checkpointed state."""
    ship_package_code()
    alerts = readings.select("seq", "sensor_id", "ts", "vc").groupBy("sensor_id") \
        .applyInPandasWithState(S.jump_alert_state(threshold), S.JUMP_OUTPUT, S.JUMP_STATE,
                                "append", GroupStateTimeout.NoTimeout)
    return _start(alerts.writeStream.format("parquet").option("path", output_dir)
                  .outputMode("append"), checkpoint, trigger)


def streaming_sensor_jump_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_sensor_jump_alert")
    out = os.path.join(root, "alerts")
    run_available(jump_alert_query(stream_table(spark, tables_dir, "sensor_readings"), out,
                                   os.path.join(root, "checkpoint")))
    return spark.read.schema(ALERT_COLUMNS).parquet(out)


# --- event-time window counts with lateness ------------------------------------------

WINDOW_COUNT_COLUMNS = "sensor_id string, window_start timestamp, window_end timestamp, " \
                       "on_time_count bigint, final_count bigint"
OPEN_COLUMNS = "sensor_id string, _start bigint, total bigint"
CORRECTION_COLUMNS = "seq bigint, sensor_id string, window_start timestamp, window_end timestamp, " \
                     "count bigint"
LATE_COLUMNS = "seq bigint, sensor_id string, ts bigint, vc int, window_start timestamp"
MAX_TS_COLUMNS = "max_ts bigint"


def window_counts_with_late_query(readings: DataFrame, counts_dir: str, late_dir: str,
                                  state_dir: str, checkpoint: str, size: int = 5,
                                  delay: int = 2, allowed: int = 2,
                                  trigger: dict | None = None):
    """Exact per-row lateness on a stream that arrives in seq order.

    Each micro-batch is classified with the bucketed scan (largest event
    time among earlier rows of the batch) combined with the largest event
    time of all earlier batches, kept in a one-row state table per batch.
    The batch then writes its count corrections per (sensor, window) and
    its dropped rows; all three outputs are replaced per batch id, so a
    replayed batch rewrites them.  The final counts are the sums over batches.
    For each late row, ``<counts_dir>-corrections`` gets its window's count up
    to that row; the totals of windows that may still change are carried from
    batch to batch in ``<state_dir>-open``.
    """
    from tidewater.functions.timefn import window_start
    from tidewater.operators.watermark import DROPPED, LATE, ON_TIME, lateness, with_prior_max

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        prev = None
        last = _last_batch(spark, state_dir, MAX_TS_COLUMNS, epoch_id)
        if last is not None:
            prev = last.first()[0]
        rows = df.select("seq", "sensor_id", "ts", "vc").persist()
        try:
            r = with_prior_max(rows, n_buckets=1 if rows.isEmpty() else None)
            m = F.greatest(F.col("prior_max"), F.lit(prev).cast("bigint"))
            r = r.withColumn("_start", window_start(F.col("ts"), size)) \
                .withColumn("_class", lateness(m, F.col("_start") + size, delay, allowed))
            counted = r.where(F.col("_class") != DROPPED).groupBy("sensor_id", "_start").agg(
                F.sum((F.col("_class") == ON_TIME).cast("long")).alias("on_time_count"),
                F.count(F.lit(1)).alias("final_count"))
            write_batch(counted.select(
                "sensor_id", F.timestamp_seconds("_start").alias("window_start"),
                F.timestamp_seconds(F.col("_start") + size).alias("window_end"),
                "on_time_count", "final_count"), counts_dir, epoch_id)
            still_open = _last_batch(spark, state_dir + "-open", OPEN_COLUMNS, epoch_id)
            if still_open is None:
                still_open = spark.createDataFrame([], OPEN_COLUMNS)
            so_far = F.row_number().over(Window.partitionBy("sensor_id", "_start").orderBy("seq"))
            corrected = r.where(F.col("_class") != DROPPED).withColumn("_n", so_far) \
                .where(F.col("_class") == LATE).join(still_open, ["sensor_id", "_start"], "left")
            write_batch(corrected.select(
                "seq", "sensor_id", F.timestamp_seconds("_start").alias("window_start"),
                F.timestamp_seconds(F.col("_start") + size).alias("window_end"),
                (F.col("_n") + F.coalesce("total", F.lit(0))).cast("bigint").alias("count")),
                counts_dir + "-corrections", epoch_id)
            write_batch(r.where(F.col("_class") == DROPPED).select(
                "seq", "sensor_id", "ts", "vc", F.timestamp_seconds("_start").alias("window_start")),
                late_dir, epoch_id)
            batch_max = rows.agg(F.max("ts")).collect()[0][0]
            newest = max(x for x in (prev, batch_max) if x is not None) \
                if (prev is not None or batch_max is not None) else None
            totals = still_open.unionByName(counted.select(
                "sensor_id", "_start", F.col("final_count").alias("total")))
            write_batch(totals.where(F.col("_start") + size + delay + allowed > F.lit(newest))
                        .groupBy("sensor_id", "_start").agg(F.sum("total").alias("total")),
                        state_dir + "-open", epoch_id)
            write_batch(spark.createDataFrame([(newest,)], MAX_TS_COLUMNS), state_dir, epoch_id)
        finally:
            rows.unpersist()

    return _start(readings.writeStream.foreachBatch(batch), checkpoint, trigger)


def corrected_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Final on-time and corrected counts: the sum of every batch's corrections."""
    b = read_batches(spark, counts_dir, WINDOW_COUNT_COLUMNS)
    return b.groupBy("sensor_id", "window_start", "window_end").agg(
        F.sum("on_time_count").cast("bigint").alias("on_time_count"),
        F.sum("final_count").cast("bigint").alias("final_count"))


def sensor_window_counts_with_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and final counts per sensor and 5-second event window, read
    as a stream in seq order; dropped rows go to the late output folder."""
    root = work_dir(spark, "sensor_window_counts_with_late")
    counts, late, st = (os.path.join(root, x) for x in ("counts", "late", "max_ts"))
    run_available(window_counts_with_late_query(
        stream_table(spark, tables_dir, "sensor_readings"), counts, late, st,
        os.path.join(root, "checkpoint")))
    return corrected_counts(spark, counts)


# --- event-time window counts with Spark's watermark --------------------------------

EVENT_COUNT_COLUMNS = "sensor_id string, window_start timestamp, window_end timestamp, count bigint"


def event_window_counts_query(readings: DataFrame, output_dir: str, checkpoint: str,
                              size: int = 5, delay: int = 2, trigger: dict | None = None):
    """Counts per sensor and ``size``-second event window with Spark's
    watermark (``delay`` seconds), in append mode: a window is written once
    the watermark passes its end, and rows for windows already written are
    dropped.  The watermark advances between micro-batches, so it is more
    lenient than the per-row watermark of the batch jobs."""
    timed = readings.select("sensor_id", F.timestamp_seconds("ts").alias("event_time")) \
        .withWatermark("event_time", f"{delay} seconds")
    counts = timed.groupBy("sensor_id", F.window("event_time", f"{size} seconds")) \
        .agg(F.count(F.lit(1)).alias("count")) \
        .select("sensor_id", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "count")
    return _start(counts.writeStream.format("parquet").option("path", output_dir)
                  .outputMode("append"), checkpoint, trigger)


def streaming_event_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows closed by the watermark after the readings have streamed in."""
    root = work_dir(spark, "streaming_event_window_counts")
    out = os.path.join(root, "counts")
    run_available(event_window_counts_query(
        stream_table(spark, tables_dir, "sensor_readings"), out,
        os.path.join(root, "checkpoint")))
    return spark.read.schema(EVENT_COUNT_COLUMNS).parquet(out)
