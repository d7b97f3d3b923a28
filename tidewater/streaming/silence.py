"""Alerts for sensors that fall silent while others go on sending.

The clock is the latest arrival of any sensor. Once it has passed a sensor's last
arrival by more than the limit, an alert is written; when the sensor comes back,
the alert is written again with the time of its return. Only each sensor's last
arrival goes from one micro-batch to the next.

Two arrivals within one stretch as long as the limit cannot have a silence between
them, so arrivals shrink to the first and last of each stretch before they are put
in order. A sensor that sends very much costs no more than others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timefn import window_start
from tidewater.session import work_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.carry import Tables, carried_query, written
from tidewater.streaming.jobs import run_available

LAST = "sensor_id string, t bigint"
ALERTS = "sensor_id string, last bigint, back bigint"


def silence_query(readings: DataFrame, root: str, checkpoint: str, limit: int = 600, trigger: dict | None = None):
    """Write alerts and returns to ``<root>/alerts`` in every micro-batch."""
    limit_us = limit * 1_000_000

    def step(df: DataFrame, newest: int | None, tables: Tables) -> None:
        arrivals = df.unionByName(tables.before("last", LAST))
        stretches = arrivals.groupBy("sensor_id", window_start(F.col("t"), limit_us).alias("_stretch")) \
            .agg(F.min("t").alias("first"), F.max("t").alias("last"))
        back = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("first"))
        ordered = stretches.select("sensor_id", "last", back.alias("back")).persist()
        try:
            alerted = F.coalesce(F.lit(tables.newest) - F.col("last") > limit_us, F.lit(False))
            silent = F.coalesce("back", F.lit(newest)) - F.col("last") > limit_us
            tables.write("alerts", ordered.where(silent & (F.col("back").isNotNull() | ~alerted)))
            tables.write("last", ordered.where(F.col("back").isNull()).select("sensor_id", F.col("last").alias("t")))
        finally:
            ordered.unpersist()

    return carried_query(readings.select("sensor_id", F.unix_micros("arrival_ts").alias("t")), root, checkpoint, "t", step, trigger)


def silences(spark: SparkSession, root: str, limit: int = 600) -> DataFrame:
    """Every silence once, with the sensor's return if it has come back."""
    alerts = written(spark, root, "alerts", ALERTS).groupBy("sensor_id", "last").agg(F.max("back").alias("back"))
    return alerts.select("sensor_id", F.timestamp_micros("last").alias("last_arrival"),
                         F.timestamp_micros(F.col("last") + limit * 1_000_000).alias("alert_at"), F.timestamp_micros("back").alias("back_at"))


def sensor_silence_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors from which nothing arrived for more than ten minutes."""
    root = work_dir(spark, "sensor_silence_alert")
    run_available(silence_query(stream_table(spark, tables_dir, "sensor_readings"), root, os.path.join(root, "checkpoint")))
    return silences(spark, root)


# Expected-result SQL (DuckDB dialect) for the job above.

SENSOR_SILENCE_ALERT_SQL = """
WITH a AS (SELECT sensor_id, arrival_ts AS last_arrival, arrival_ts + INTERVAL 10 MINUTE AS alert_at,
                  lead(arrival_ts) OVER (PARTITION BY sensor_id ORDER BY arrival_ts) AS back_at, max(arrival_ts) OVER () AS ended
           FROM sensor_readings)
SELECT sensor_id, last_arrival, alert_at, back_at FROM a WHERE coalesce(back_at, ended) > alert_at
"""
