"""Adjacent-pair detection over a user's attempts (login failure bursts).

Attempts of a user are ordered by (event_time, event_type); identical
attempts stay separate.  Attempts are first counted per (user, time, type):
a group of c identical failures holds c - 1 adjacent pairs, and two
neighbouring groups contribute one pair when both are failures within the
time limit.  The neighbour is found by a bucketed scan, so a user with a
huge number of attempts is still split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.reports import replicate
from tidewater.operators.scan import previous_row

FAIL = "fail"


def failure_pairs(attempts: DataFrame, max_gap_s: int = 2, user: str = "user_id",
                  time: str = "event_time", kind: str = "event_type") -> DataFrame:
    groups = attempts.groupBy(user, time, kind).agg(F.count(F.lit(1)).alias("_c"))
    groups = groups.withColumn("_fail", F.col(kind) == FAIL)
    inner = replicate(groups.where(F.col("_fail") & (F.col("_c") > 1)), F.col("_c") - 1) \
        .select(user, F.col(time).alias("first_time"), F.col(time).alias("second_time"))
    with_prev = previous_row(groups, [user], [time, kind], ["_fail"], name="_p")
    across = with_prev.where(F.col("_fail") & F.col("_p._fail")
                             & (F.col(time) - F.col(f"_p.{time}") <= max_gap_s)) \
        .select(user, F.col(f"_p.{time}").alias("first_time"), F.col(time).alias("second_time"))
    return inner.unionByName(across)
