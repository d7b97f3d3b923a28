"""Sensor alerts: level jumps and sustained rises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Scan, add_order_buckets, ordered_scan, previous_row


def jump_alerts(readings: DataFrame, threshold: int = 10, key: str = "sensor_id",
                order: str = "seq", value: str = "vc") -> DataFrame:
    """Rows whose value differs from the key's previous value by more than
    ``threshold``, with ``prev_vc``.  A key's first row never alerts."""
    with_prev = previous_row(readings, [key], [order], [value], name="_prev")
    return with_prev.withColumn("prev_vc", F.col(f"_prev.{value}")).drop("_prev") \
        .where(F.abs(F.col(value) - F.col("prev_vc")) > threshold)


def sustained_rise_alerts(readings: DataFrame, hold_s: int = 10, key: str = "sensor_id",
                          order: str = "seq", value: str = "vc",
                          clock: str = "arrival_ts") -> DataFrame:
    """Alerts for values that keep rising for ``hold_s`` seconds of ``clock``.

    Per key in ``order``: a rise (the first row, or a value above the last
    one) arms a deadline ``clock + hold_s`` unless one is armed; an equal or
    lower value disarms it.  A deadline fires (and disarms) when a later row
    arrives at or after it, or at the end of input.

    Rows are cut into segments at every non-rise row, so each segment is
    one run of rises.  Within a run the deadline chain is a fold over the
    run's arrival times (the ``aggregate`` higher-order function); the run's
    final deadline fires if it is due by the next segment's first row or if
    no such row exists.  Runs are bounded by the length of strictly rising
    sequences, not by the size of the data.
    """
    hold_us = hold_s * 1_000_000
    r = readings.select(key, order, value, F.unix_micros(F.col(clock)).alias("_t"))
    r = add_order_buckets(r, order)
    r = previous_row(r, [key], [order], [value], name="_prev")
    r = r.withColumn("_rise", F.col("_prev").isNull() | (F.col(value) > F.col(f"_prev.{value}")))
    r = ordered_scan(r, [key], [order], [Scan("_seg", "sum", (~F.col("_rise")).cast("int"))])
    segs = r.groupBy(key, "_seg").agg(
        F.array_sort(F.collect_list(F.when(F.col("_rise"), F.struct(F.col(order), F.col("_t")))))
        .alias("_run"),
        F.min(F.when(~F.col("_rise"), F.col("_t"))).alias("_head_t"))
    heads = segs.select(F.col(key).alias("_k2"), (F.col("_seg") - 1).alias("_seg2"),
                        F.col("_head_t").alias("_end_t"))
    runs = segs.where(F.size("_run") > 0) \
        .join(heads, (F.col(key) == F.col("_k2")) & (F.col("_seg") == F.col("_seg2")), "left")
    times = F.transform("_run", lambda x: x["_t"])
    start = F.struct((F.element_at(times, 1) + F.lit(hold_us)).alias("d"),
                     F.array().cast("array<bigint>").alias("fires"))
    folded = F.aggregate(
        F.slice(times, 2, F.greatest(F.size(times), F.lit(1))), start,
        lambda acc, t: F.when(acc["d"] <= t, F.struct((t + F.lit(hold_us)).alias("d"),
                                                      F.array_append(acc["fires"], acc["d"]).alias("fires")))
        .otherwise(acc))
    runs = runs.withColumn("_fold", folded)
    last_fires = F.when(F.col("_end_t").isNull() | (F.col("_fold.d") <= F.col("_end_t")),
                        F.array(F.col("_fold.d"))).otherwise(F.array().cast("array<bigint>"))
    fires = runs.select(key, F.explode(F.concat(F.col("_fold.fires"), last_fires)).alias("_f"))
    return fires.select(key, F.timestamp_micros(F.col("_f") - F.lit(hold_us)).alias("armed_at"),
                        F.timestamp_micros("_f").alias("fire_at"))
