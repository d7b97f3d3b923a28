"""Gap sessions on integer times, balanced under hot keys.

Rows of a key cover intervals [t, end).  Intervals that overlap or touch,
directly or through others, form one session.  A fixed gap is the case
end = t + gap; a per-row gap gives dynamic sessions.

A session starts at t when t is greater than every earlier end (an ordered scan
with an exclusive max), and each row's session is the latest start so far (a
second scan).  Most keys are small enough for one task: their rows are shuffled and
sorted once, and both scans and the sums follow from that.  Keys with more rows
are first reduced to one row per time and then cut into time ranges, so one busy
key does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Scan, add_order_buckets, busy_keys, ordered_scan, split_by_keys


def gap_sessions(df: DataFrame, keys: list[str], time_col: str, end: Column,
                 measures: dict[str, Column], n_buckets: int | None = None,
                 bounds_from: DataFrame | None = None) -> DataFrame:
    """One row per key and session: keys, ``session_start`` and ``session_end``
    (epoch seconds) and one column per entry of ``measures``.

    ``measures`` maps an output name to an additive per-row value, such as
    ``F.lit(1)`` for a row count; it is summed over the session.
    ``bounds_from`` is a cheap DataFrame with the same time column from
    which to take the time-range bounds (default: ``df`` itself).
    """
    if n_buckets is None:
        counted = bounds_from if bounds_from is not None and set(keys) <= set(bounds_from.columns) else df
        busy = busy_keys(counted, keys)
        busy_rows, df = (None, df) if busy is None else split_by_keys(df, busy, keys)
        rows = df.select(*keys, time_col, end.alias("_end"), *[m.alias(name) for name, m in measures.items()])
        sessions = _scanned(add_order_buckets(rows, time_col, 1), keys, time_col, list(measures))
        if busy is None:
            return sessions
        return sessions.unionByName(_ranged(busy_rows, keys, time_col, end, measures, None, bounds_from))
    return _ranged(df, keys, time_col, end, measures, n_buckets, bounds_from)


def _ranged(df: DataFrame, keys: list[str], time_col: str, end: Column, measures: dict[str, Column],
            n_buckets: int | None, bounds_from: DataFrame | None) -> DataFrame:
    """Sessions of keys that are cut into time ranges."""
    per_time = df.groupBy(*keys, time_col).agg(
        F.max(end).alias("_end"),
        *[F.sum(m).alias(name) for name, m in measures.items()])
    per_time = add_order_buckets(per_time, time_col, n_buckets,
                                 bounds_from=df if bounds_from is None else bounds_from)
    return _scanned(per_time, keys, time_col, list(measures))


def _scanned(rows: DataFrame, keys: list[str], time_col: str, names: list[str]) -> DataFrame:
    flagged = ordered_scan(rows, keys, [time_col],
                           [Scan("_prior_end", "max", F.col("_end"))], inclusive=False, null_safe=True)
    flagged = flagged.withColumn(
        "_start", F.when(F.col("_prior_end").isNull() | (F.col(time_col) > F.col("_prior_end")),
                         F.col(time_col)))
    assigned = ordered_scan(flagged, keys, [time_col],
                            [Scan("session_start", "max", F.col("_start"))], null_safe=True)
    return assigned.groupBy(*keys, "session_start").agg(
        F.max("_end").alias("session_end"),
        *[F.sum(name).cast("bigint").alias(name) for name in names])
