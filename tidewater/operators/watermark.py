"""Event-time watermarks and late-data classification on arrival order.

A feed delivers rows in arrival order (an arrival position column such as
``seq``).  After each row the watermark is the largest event time seen so
far minus the allowed delay.  For a row, let ``m`` be the largest event
time among rows that arrived before it, of any key.  Relative to a window
ending at ``end``, the row is

* ``dropped`` when ``m >= end + delay + lateness`` (its window has closed
  and its allowed lateness has passed),
* ``late`` when ``m >= end + delay`` (the window already fired, but a
  corrected result is still allowed), and
* ``on_time`` otherwise.

``m`` is a global running maximum.  It is computed with the bucketed scan,
so the arrival log is split into ranges instead of being sorted in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Scan, ordered_scan

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_prior_max(df: DataFrame, order: str = "seq", time: str = "ts",
                   name: str = "prior_max", inclusive: bool = False,
                   n_buckets: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``time`` among rows earlier in ``order``
    (including the row itself when ``inclusive``); null for the first row."""
    return ordered_scan(df, [], [order], [Scan(name, "max", F.col(time))],
                        inclusive=inclusive, n_buckets=n_buckets)


def lateness(prior_max: Column, window_end: Column, delay: int, allowed_lateness: int = 0) -> Column:
    """Classify a row against its window end (all in epoch seconds)."""
    return (F.when(prior_max >= window_end + F.lit(delay + allowed_lateness), F.lit(DROPPED))
            .when(prior_max >= window_end + F.lit(delay), F.lit(LATE))
            .otherwise(F.lit(ON_TIME)))


def behind_watermark(prior_max: Column, time: Column, delay: int) -> Column:
    """True when ``time`` is behind the watermark ``max - delay - 1 ms``.

    With whole-second times this is ``prior_max >= time + delay + 1``.
    """
    return F.coalesce(prior_max * 1000 - F.lit(delay * 1000 + 1) > time * 1000, F.lit(False))


def watermark_ms(max_time: Column, delay: int) -> Column:
    """Watermark in milliseconds for a bounded-disorder delay in seconds."""
    return max_time * 1000 - F.lit(delay * 1000 + 1)
