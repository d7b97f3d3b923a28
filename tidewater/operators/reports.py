"""Counting reports: group counts, per-group top-k and distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Scan, ordered_scan


def count_by(df: DataFrame, keys: list[str | Column], name: str = "count") -> DataFrame:
    """Rows per distinct key; null key values form their own group.

    Spark aggregates partially before the shuffle, so a hot key costs one
    partial row per task, not one row per event.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ties broken by ``order``).

    ``row_number() <= k`` is planned as a window group limit, which keeps at
    most k rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)) \
        .where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def replicate(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times (used to expand pre-aggregated counts)."""
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), times.cast("int")))) \
        .drop("_rep")


def running_counts_by_time(events: DataFrame, keys: list[str], time: str,
                           name: str = "running_count") -> DataFrame:
    """For every row, the number of rows of its group with time at most its
    own.  Rows are counted per (group, time) first; the scan runs over those
    distinct times and each result is repeated once per original row, so no
    join back to the rows is needed."""
    per_ts = events.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("_n"))
    scanned = ordered_scan(per_ts, keys, [time], [Scan(name, "sum", F.col("_n"))], null_safe=True)
    return replicate(scanned, F.col("_n")).select(*keys, time, F.col(name).cast("bigint"))
