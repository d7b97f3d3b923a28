"""Timer-style jobs on streams.

* Delayed notices are watermarked aggregates in append mode: a (sensor, due
  time) group is emitted once the arrival clock has passed the due time.
  Deadlines of event time, where readings can come late, carry what is still
  due from batch to batch.  Equal due times collapse into one, as timers of
  one key and time collapse.
* The sustained-rise alert keeps each sensor's last level and armed
  deadline in state and uses an event-time timeout on the arrival clock,
  so a deadline fires when the clock passes it even if the sensor sends
  nothing more.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.session import work_dir
from tidewater.shipping import ship_package_code
from tidewater.sources.tables import stream_table
from tidewater.streaming.jobs import _last_batch, read_batches, run_available, write_batch

DEADLINE_COLUMNS = "sensor_id string, fire_at timestamp"
NOTICE_COLUMNS = "sensor_id string, fire_at timestamp, requests bigint"
RISE_OUTPUT = "sensor_id string, armed_at timestamp, fire_at timestamp"
RISE_STATE = "last_vc int, deadline_us long"


def _sink(df: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None):
    writer = df.writeStream.format("parquet").option("path", output_dir) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def deadline_query(readings: DataFrame, output_dir: str, checkpoint: str, delay_s: int = 5,
                   trigger: dict | None = None):
    """Each distinct (sensor, ts + delay) once event time has passed it.

    Deadlines still to come are carried from one micro-batch to the next in
    ``<output_dir>-waiting``, with the newest event time beside them (as a row
    without a sensor).  The deadline of a reading that comes late has passed
    already and is reported at once, unless an equal one was reported before.
    """
    waiting_dir = output_dir + "-waiting"

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        due = df.select("sensor_id", F.timestamp_seconds(F.col("ts") + F.lit(delay_s)).alias("fire_at"))
        now = df.agg(F.timestamp_seconds(F.max("ts")).alias("fire_at")).select(F.lit(None).cast("string").alias("sensor_id"), "fire_at")
        before = _last_batch(spark, waiting_dir, DEADLINE_COLUMNS, epoch_id)
        if before is not None:
            due = due.unionByName(before.where("sensor_id is not null"))
            now = now.unionByName(before.where("sensor_id is null"))
        newest = now.agg(F.max("fire_at")).first()[0]
        passed = F.coalesce(F.col("fire_at") <= F.lit(newest), F.lit(False))
        fired = due.where(passed).distinct()
        if epoch_id:
            earlier = read_batches(spark, output_dir, DEADLINE_COLUMNS).where(F.col("batch_id") < epoch_id)
            fired = fired.join(earlier, ["sensor_id", "fire_at"], "left_anti")
        write_batch(fired, output_dir, epoch_id)
        write_batch(due.where(~passed).distinct().unionByName(spark.createDataFrame([(None, newest)], DEADLINE_COLUMNS)), waiting_dir, epoch_id)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def notice_query(readings: DataFrame, output_dir: str, checkpoint: str, delay_ms: int = 5000,
                 trigger: dict | None = None):
    """A notice per (sensor, arrival + delay) at millisecond precision, once
    the arrival clock has passed it, with the number of requests merged."""
    due = readings.select("sensor_id", F.timestamp_millis(
        F.unix_millis("arrival_ts") + F.lit(delay_ms)).alias("fire_at")) \
        .withWatermark("fire_at", f"{delay_ms} milliseconds")
    out = due.groupBy("sensor_id", "fire_at").agg(F.count(F.lit(1)).alias("requests"))
    return _sink(out, output_dir, checkpoint, trigger)


def rise_state(hold_us: int):
    """State step of the sustained-rise alert for one sensor."""

    def step(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        last, deadline = state.get if state.exists else (None, None)
        fires = []
        if state.hasTimedOut:
            if deadline is not None:
                fires.append(deadline)
            deadline = None
        else:
            rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
            for t, vc in zip(rows["t"].tolist(), rows["vc"].tolist()):
                if deadline is not None and deadline <= t:
                    fires.append(deadline)
                    deadline = None
                if last is None or vc > last:
                    if deadline is None:
                        deadline = t + hold_us
                else:
                    deadline = None
                last = int(vc)
        state.update((last, deadline))
        if deadline is not None:
            state.setTimeoutTimestamp(deadline // 1000)
        if fires:
            yield pd.DataFrame({
                "sensor_id": sensor,
                "armed_at": pd.to_datetime([f - hold_us for f in fires], unit="us", utc=True),
                "fire_at": pd.to_datetime(fires, unit="us", utc=True)})

    return step


def rise_alert_query(readings: DataFrame, output_dir: str, checkpoint: str, hold_s: int = 10,
                     trigger: dict | None = None):
    """Sustained-rise alerts per sensor, timed by the arrival clock."""
    ship_package_code()
    rows = readings.where(F.col("vc").isNotNull()).select(
        "sensor_id", "seq", "vc", "arrival_ts", F.unix_micros("arrival_ts").alias("t")) \
        .withWatermark("arrival_ts", "0 seconds")
    alerts = rows.groupBy("sensor_id").applyInPandasWithState(
        rise_state(hold_s * 1_000_000), RISE_OUTPUT, RISE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return _sink(alerts, output_dir, checkpoint, trigger)


def _run(spark, tables_dir, name, start, schema):
    root = work_dir(spark, name)
    out = os.path.join(root, "out")
    run_available(start(stream_table(spark, tables_dir, "sensor_readings"),
                        out, os.path.join(root, "checkpoint")))
    return spark.read.schema(schema).parquet(out).drop("batch_id")


def streaming_event_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor deadlines (ts + 5 s) reported once event time has passed them."""
    return _run(spark, tables_dir, "streaming_event_deadline", deadline_query, DEADLINE_COLUMNS)


def streaming_delayed_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices 5 s of arrival time after each reading, once that time has passed."""
    return _run(spark, tables_dir, "streaming_delayed_notice", notice_query, NOTICE_COLUMNS)


def streaming_sustained_rise_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sustained-rise alerts fired while the readings stream in."""
    return _run(spark, tables_dir, "streaming_sustained_rise_alert", rise_alert_query, RISE_OUTPUT)
