"""Count windows: windows of a fixed number of rows per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Scan, ordered_scan


def number_rows(df: DataFrame, key: str, order: str, value: str | None = None,
                counted: Column | None = None) -> DataFrame:
    """Add ``row_no`` (1, 2, ... per key in ``order``) and, with ``value``,
    ``cum`` - the running sum of ``value`` - in one bucketed scan.

    ``counted`` is how many rows a row counts for: more than one if it also
    stands for earlier rows that are not given."""
    scans = [Scan("row_no", "sum", F.lit(1) if counted is None else counted)]
    if value:
        scans.append(Scan("cum", "sum", F.col(value).cast("bigint")))
    out = ordered_scan(df, [key], [order], scans)
    return out.withColumn("row_no", F.col("row_no").cast("bigint"))


def tumbling_count_windows(df: DataFrame, key: str, order: str, value: str, size: int,
                           time: str = "ts", counted: Column | None = None,
                           after: int | None = None) -> DataFrame:
    """Sum of ``value`` per block of ``size`` consecutive rows of a key.

    An incomplete last block gives no row.  Blocks are formed from row
    numbers, so grouping is by (key, block) and a hot key is spread over
    all of its blocks.  With ``after``, only blocks that end later in ``order``.
    """
    numbered = number_rows(df, key, order, counted=counted)
    blocks = numbered.withColumn("_block", F.floor((F.col("row_no") - 1) / size))
    agg = blocks.groupBy(key, "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(F.col(order), F.col(time))).alias("_first"),
        F.max(order).alias("_last"),
        F.sum(value).cast("bigint").alias("vc_sum"))
    full = F.col("_n") == size
    return agg.where(full if after is None else full & (F.col("_last") > after)).select(
        key, (F.col("_block") + 1).cast("bigint").alias("window_no"),
        F.col(f"_first.{order}").alias("first_seq"), F.col(f"_first.{time}").alias("first_ts"),
        "vc_sum")


def sliding_count_windows(df: DataFrame, key: str, order: str, value: str, size: int,
                          slide: int, counted: Column | None = None) -> DataFrame:
    """On every ``slide``-th row of a key, the sum of ``value`` over its last
    ``size`` rows (fewer at the start).

    The sum is a difference of running sums: the running sum at this row
    minus the running sum ``size`` rows earlier, fetched by an equi-join on
    (key, row number), which is unique and so spreads evenly.
    """
    numbered = number_rows(df, key, order, value, counted)
    earlier = numbered.select(F.col(key).alias("_k"), (F.col("row_no") + size).alias("_rn"),
                              F.col("cum").alias("_cum_before"))
    fire = numbered.where(F.col("row_no") % slide == 0)
    joined = fire.join(earlier, (F.col(key) == F.col("_k")) & (F.col("row_no") == F.col("_rn")),
                       "left")
    return joined.select(key, order, "row_no",
                         (F.col("cum") - F.coalesce("_cum_before", F.lit(0))).cast("bigint")
                         .alias("vc_sum"))
